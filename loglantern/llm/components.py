"""Connected components of a graph of documents that no single machine has to hold."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.llm.batches import Batches, map_slices
from loglantern.llm.stages import STAGE_SETTINGS, default_settings
from loglantern.operators.correlation import lowest_connected

LINK_SCHEMA = "high long, low long"

# The most links that a task contracts at once.
CONTRACTED_LINKS = 1_000_000


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Turn links between ``high`` and ``low`` ids into one from each id to the smallest of its component.

    Like a partial aggregate, each task first contracts the links that it holds, which saves distributed passes.
    """
    contracted = map_slices(
        links.select("high", "low").distinct(), _contract, LINK_SCHEMA, _gathered
    )
    with default_settings(links.sparkSession, STAGE_SETTINGS):
        return lowest_connected(contracted)


def labelled(
    rows: DataFrame, components: DataFrame, node: str, label: str
) -> DataFrame:
    """Add the smallest id of each node's component as ``label``. A node without links is its own."""
    joined = rows.join(
        components.select(F.col("high").alias(node), F.col("low").alias(label)),
        node,
        "left",
    )
    return joined.withColumn(label, F.coalesce(label, node))


def _gathered(batches: Batches) -> Batches:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= CONTRACTED_LINKS:
            yield pa.concat_batches(held)
            held, rows = [], 0
    if held:
        yield pa.concat_batches(held)


def _contract(links: pa.RecordBatch) -> dict:
    """Hook each root under its smallest neighbour and flatten the trees, until no link joins two of them."""
    ids, ends = np.unique(
        np.stack([column.to_numpy() for column in links.columns]), return_inverse=True
    )
    roots = np.arange(len(ids))
    while (ends := ends[:, ends[0] != ends[1]]).size:
        np.minimum.at(roots, ends.max(axis=0), ends.min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
        ends = roots[ends]
    is_leaf = roots != np.arange(len(ids))
    return {"high": ids[is_leaf], "low": ids[roots[is_leaf]]}
