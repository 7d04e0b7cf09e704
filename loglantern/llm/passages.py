"""Find and remove long passages repeated across documents, using a distributed sparse suffix array.

The first pass shuffles only the prefix hash (``lead``) of each sampled suffix. Suffixes whose prefix occurs in
multiple documents are then joined to their text, sorted and compared with their neighbours. Suffixes with a frequent
prefix are salted into runs of bounded size, and matches across runs are resolved by aggregating on fingerprints.
"""

import re
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.llm.arrays import Words, lengths_to_segment_ids, find_run_offsets
from loglantern.llm.batches import Batches, by_size, map_slices
from loglantern.llm.stages import hint_shuffle_hash, store, stores_result
from loglantern.llm.suffixes import compare_windows, find_minimisers
from loglantern.llm.text import text_version, select_id_and_text
from loglantern.operators.matching import join_groups

WORD_PATTERN = re.compile(r"\S+", re.ASCII)

# Average number of suffixes with the same prefix that are compared in one task.
RUN_ROWS = 500

DOCUMENT_KEY = ["doc_id", "version"]
SUFFIX_SCHEMA = "lead long, runs long, doc_id long, version long, place long, before string, suffix string"
MATCH_SCHEMA = """doc_id long, version long, start long, end long,
    is_copy boolean, is_repeated boolean, fingerprint binary"""
SPANS_TYPE = "array<struct<start: long, end: long>>"
RESULT_SCHEMA = f"""doc_id long, has_repeat boolean, n_repeated_words long, n_removed_words long,
    repeated {SPANS_TYPE}, removed {SPANS_TYPE}, text string"""


def deduplicate_passages(
    docs: DataFrame, min_words: int = 50, lead_words: int = 16, run_rows: int = RUN_ROWS
) -> DataFrame:
    """Find and deduplicate each row's passages of at least ``min_words`` words that occur under another ``doc_id``.

    Words are split on whitespace and are case-sensitive. ``repeated`` lists the passages as end-exclusive code point
    spans, with overlaps merged. ``removed`` lists those that also occur under a smaller id, and ``text`` has them
    removed, so the document with the smallest id keeps each passage. ``lead_words`` and ``run_rows`` affect only
    performance.

    Texts are never truncated. Null text is treated and returned as an empty string. Rows with the same id never
    match each other, even if identical, and rows with a null id are not compared. Other columns are ignored, and
    empty input produces no rows.
    """
    texts = select_id_and_text(docs).select("*", text_version())
    spans = _find_repeated_spans(
        texts.filter("doc_id IS NOT NULL"),
        min_words,
        min(lead_words, min_words),
        run_rows,
    )
    return map_slices(
        join_groups(texts, hint_shuffle_hash(spans), DOCUMENT_KEY, "left"),
        _remove_passages_from_batch,
        RESULT_SCHEMA,
    )


@stores_result
def _find_repeated_spans(
    texts: DataFrame, min_words: int, lead_words: int, run_rows: int
) -> DataFrame:
    """Return the word spans (``stretches``) each document shares with another, flagging those a smaller id also has."""
    shared_prefixes = hint_shuffle_hash(
        _find_shared_prefixes(texts, min_words, lead_words, run_rows)
    )
    suffixes = map_slices(
        texts.join(shared_prefixes, "doc_id"),
        partial(_extract_suffixes, min_words, lead_words),
        SUFFIX_SCHEMA,
    )
    salted = suffixes.withColumn(
        "run", F.pmod(F.xxhash64(*DOCUMENT_KEY, "place"), "runs")
    ).repartition("lead", "run")
    sorted_suffixes = salted.sortWithinPartitions("lead", "run", "suffix")
    matches = store(
        map_slices(
            sorted_suffixes,
            partial(_match_adjacent_suffixes, min_words),
            MATCH_SCHEMA,
            _align_batches_to_runs,
        )
    )

    unresolved = matches.filter("fingerprint IS NOT NULL")
    is_shared = F.bool_or("is_repeated") | (F.min("doc_id") < F.max("doc_id"))
    fingerprint_stats = unresolved.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), is_shared.alias("is_shared")
    )
    cross_run_matches = unresolved.join(
        store(fingerprint_stats.filter("is_shared")), "fingerprint"
    )
    cross_run_matches = cross_run_matches.withColumn(
        "is_copy", F.col("doc_id") > F.col("first")
    ).select(*matches.columns)
    resolved = matches.filter("fingerprint IS NULL").unionByName(cross_run_matches)
    return resolved.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct("start", "end", "is_copy")).alias("stretches")
    )


@stores_result
def _find_shared_prefixes(
    texts: DataFrame, min_words: int, lead_words: int, run_rows: int
) -> DataFrame:
    """Return the prefix hashes each document shares with another, along with the number of ``runs`` for each."""

    def extract_prefixes(part: pa.RecordBatch) -> dict:
        minimisers = find_minimisers(Words.of(part["text"]), min_words, lead_words)
        return {
            "lead": minimisers.leads,
            "doc_id": part["doc_id"].take(minimisers.texts),
        }

    prefixes = store(
        map_slices(
            texts.select("doc_id", "text"), extract_prefixes, "lead long, doc_id long"
        )
    )
    prefix_stats = prefixes.groupBy("lead").agg(
        F.ceil(F.count("*") / run_rows).alias("runs"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
    )
    shared_prefixes = prefixes.join(
        store(prefix_stats.filter("is_shared").drop("is_shared")), "lead"
    )
    return shared_prefixes.groupBy("doc_id").agg(
        F.collect_list(F.struct("lead", "runs")).alias("shared")
    )


def _extract_suffixes(min_words: int, lead_words: int, part: pa.RecordBatch) -> dict:
    """Extract each suffix with a shared prefix and its preceding words, limited to the range its windows cover."""
    words = Words.of(part["text"])
    minimisers = find_minimisers(words, min_words, lead_words)
    shared_prefixes, run_counts = (
        column.to_numpy() for column in part["shared"].flatten().flatten()
    )
    order = np.argsort(shared_prefixes)
    prefix_indices = order[
        np.searchsorted(shared_prefixes, minimisers.leads, sorter=order)
        % len(shared_prefixes)
    ]
    is_shared = shared_prefixes[prefix_indices] == minimisers.leads
    rows, positions, prefixes, num_before, num_after = (
        column[is_shared] for column in minimisers
    )
    return {
        "lead": prefixes,
        "runs": run_counts[prefix_indices[is_shared]],
        **{name: part[name].take(rows) for name in DOCUMENT_KEY},
        "place": positions - words.bounds[rows],
        "before": words.phrases(positions - num_before, num_before),
        "suffix": words.phrases(positions, num_after),
    }


def _find_batch_run_offsets(part: pa.RecordBatch) -> np.ndarray:
    return find_run_offsets(part["lead"].to_numpy(), part["run"].to_numpy())


def _align_batches_to_runs(batches: Batches) -> Batches:
    """Yield batches that never split a run, by carrying each batch's last run over to the next."""
    carryover = []
    for part in by_size(batches):
        combined = pa.concat_batches([*carryover, part])
        last_run_start = _find_batch_run_offsets(combined)[-2]
        if last_run_start:
            yield combined.slice(0, last_run_start)
        carryover = [combined.slice(last_run_start)]
    yield from carryover


def _match_adjacent_suffixes(min_words: int, part: pa.RecordBatch) -> dict:
    """Return the spans covered by windows that repeat within their run.

    If a prefix has multiple runs, the first document to contain a window in one run may have a match in another run,
    possibly with a smaller id. Those windows are emitted individually with a fingerprint.
    """
    run_lengths = np.diff(_find_batch_run_offsets(part))
    preceding = Words.of(part["before"])
    suffixes = Words.of(part["suffix"])
    rows, lookback, window_ids = compare_windows(
        lengths_to_segment_ids(run_lengths).astype(np.int32),
        preceding,
        suffixes,
        min_words,
    )

    doc_ids = part["doc_id"].to_numpy()[rows]
    min_doc_ids = np.full(len(window_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, window_ids, doc_ids)
    is_copy = doc_ids > min_doc_ids[window_ids]
    is_repeated = np.bincount(window_ids, is_copy)[window_ids] > 0
    is_unresolved = (part["runs"].to_numpy()[rows] > 1) & ~is_copy

    span_offsets = find_run_offsets(
        rows, is_copy, is_repeated, np.cumsum(is_unresolved)
    )
    should_emit = (is_repeated | is_unresolved)[span_offsets[:-1]]
    first = span_offsets[:-1][should_emit]
    last = span_offsets[1:][should_emit] - 1
    starts = part["place"].to_numpy()[rows] - lookback

    fingerprints = np.full(len(first), None)
    unresolved_rows = rows[is_unresolved]
    unresolved_lookback = lookback[is_unresolved]
    heads = preceding.phrases(
        preceding.bounds[unresolved_rows + 1] - unresolved_lookback, unresolved_lookback
    ).to_pylist()
    tails = suffixes.phrases(
        suffixes.bounds[unresolved_rows], min_words - unresolved_lookback
    ).to_pylist()
    digests = [
        xxhash.xxh3_128_digest((head + tail).encode())
        for head, tail in zip(heads, tails)
    ]
    fingerprints[is_unresolved[first]] = np.array(digests, object)
    return {
        **{name: part[name].take(rows[first]) for name in DOCUMENT_KEY},
        "start": starts[first],
        "end": starts[last] + min_words,
        "is_copy": is_copy[first],
        "is_repeated": is_repeated[first],
        "fingerprint": fingerprints,
    }


def _remove_passages_from_batch(part: pa.RecordBatch) -> dict:
    rows = [
        _remove_passages_from_text(*row)
        for row in zip(part["text"].to_pylist(), part["stretches"].to_pylist())
    ]
    return {"doc_id": part["doc_id"]} | {
        name: [row[name] for row in rows] for name in rows[0]
    }


def _remove_passages_from_text(text: str, spans: list[dict] | None) -> dict:
    """Remove duplicate passages and their trailing whitespace, returning the text with its spans and word counts."""
    repeated = _merge_spans(spans or [])
    removed = _merge_spans(span for span in spans or [] if span["is_copy"])
    words = list(WORD_PATTERN.finditer(text)) if repeated else []
    segments, cursor = [], 0
    for start, end in removed:
        segments.append(text[cursor : words[start].start()])
        cursor = words[end].start() if end < len(words) else len(text)
    return {
        "has_repeat": bool(repeated),
        "n_repeated_words": sum(end - start for start, end in repeated),
        "n_removed_words": sum(end - start for start, end in removed),
        "repeated": [
            (words[start].start(), words[end - 1].end()) for start, end in repeated
        ],
        "removed": [
            (words[start].start(), words[end - 1].end()) for start, end in removed
        ],
        "text": "".join(segments) + text[cursor:],
    }


def _merge_spans(spans: Iterable[dict]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
