"""Monitoring groups: time windows at several granularities, segmented by several slice dimensions.

With three granularities and four slices, every row belongs to twelve groups. To avoid exploding the
raw logs, operators first pre-aggregate them into cells (the finest window combined with all slice
values) and then expand each cell to its groups.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.clock import (
    EPOCH,
    MICROSECOND,
    bin_start,
    timestamp_literal,
    micros,
    parse_duration,
)
from loglantern.functions.values import stack_rows
from loglantern.operators.percentiles import Grouping
from loglantern.schema import EVENT_TIME

SLICE_KEYS = ("slice_key", "slice_value")
PROFILE_KEYS = ("granularity", "window_start_time", *SLICE_KEYS)


@dataclass(frozen=True)
class Slicing:
    """Groups rows by epoch-aligned windows of each granularity and each of ``slices`` (columns or SQL expressions).

    ``overall`` adds an ``all`` slice containing every row. Null is treated as a regular slice value.
    """

    granularities: tuple[str, ...] = ("5 minutes", "1 hour", "1 day")
    slices: tuple[str, ...] = ("service", "environment", "severity")
    overall: bool = True
    time_column: str = EVENT_TIME

    def __post_init__(self) -> None:
        if any(
            len(set(names)) < len(names) for names in (self.granularities, self.slices)
        ):
            raise ValueError(
                "a granularity or slice that is given twice would count its rows twice"
            )

    @property
    def widths(self) -> dict[str, timedelta]:
        """The window duration for each granularity."""
        return {name: parse_duration(name) for name in self.granularities}

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that identify a group."""
        return PROFILE_KEYS if self.granularities else SLICE_KEYS

    @property
    def cell_keys(self) -> list[str]:
        """The columns that identify a cell."""
        return ["cell_start", *(f"cell_{index}" for index in range(len(self.slices)))]

    def window_end(self) -> Column:
        """Return the exclusive end timestamp of a group's window."""
        widths = F.map_from_arrays(
            F.lit(list(self.widths)), F.lit([*map(micros, self.widths.values())])
        )
        return F.timestamp_micros(
            F.unix_micros("window_start_time") + widths[F.col("granularity")]
        )

    def over_all_time(self) -> "Slicing":
        """Return a copy with the same slices and no time windows, as used for a baseline."""
        return replace(self, granularities=())

    def with_cells(self, df: DataFrame) -> DataFrame:
        """Add the ``cell_keys`` columns."""
        columns = {
            f"cell_{index}": F.expr(name).cast("string")
            for index, name in enumerate(self.slices)
        }
        cell_width = gcd(*map(micros, self.widths.values())) * MICROSECOND
        start = (
            bin_start(self.time_column, cell_width)
            if self.granularities
            else timestamp_literal(EPOCH)
        )
        return df.withColumns(columns | {"cell_start": start})

    def spread(self, cells: DataFrame) -> DataFrame:
        """Explode each row into one row per group its cell belongs to, replacing ``cell_keys`` with ``keys``."""
        if self.granularities:
            windows = [
                (F.lit(name), bin_start("cell_start", width))
                for name, width in self.widths.items()
            ]
            cells = cells.select(
                "*", stack_rows(windows).alias("granularity", "window_start_time")
            )
        slices = [
            (F.lit(name), F.col(f"cell_{index}"))
            for index, name in enumerate(self.slices)
        ]
        if self.overall:
            slices.append((F.lit("all"), F.lit(None).cast("string")))
        return cells.select("*", stack_rows(slices).alias(*SLICE_KEYS)).drop(
            *self.cell_keys
        )

    def grouping(self, *subkeys: str) -> Grouping:
        """Return the percentile grouping, subdivided by ``subkeys``, for rows that already have ``cell_keys``."""
        return Grouping(
            [*self.keys, *subkeys], [*self.cell_keys, *subkeys], self.spread
        )

    def add_up(
        self,
        df: DataFrame,
        counters: Mapping[str, Column],
        distinct: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Aggregate additive ``counters`` (such as counts and sums) and ``distinct`` column counts per group."""
        distinct = distinct or {}
        cells = self.with_cells(df).groupBy(*self.cell_keys, *distinct.values())
        cell_totals = cells.agg(
            *(counter.alias(name) for name, counter in counters.items())
        )
        totals = [F.sum(name).alias(name) for name in counters]
        distinct_counts = [
            F.count_distinct(column).alias(name) for name, column in distinct.items()
        ]
        return (
            self.spread(cell_totals).groupBy(*self.keys).agg(*totals, *distinct_counts)
        )


DEFAULT_SLICING = Slicing()
DAILY_SLICING = Slicing(granularities=("1 day",))
