"""Substring deduplication with a sparse suffix array.

The minimiser of a window of ``min_words`` words is the position whose next ``anchor_words`` words have the smallest
hash. Identical windows have their minimiser at the same offset, so only the suffixes that start at minimisers (about
one in seventeen) need sorting. A suffix's context is the span covered by all windows that selected it. Contexts are
deduplicated first. The remaining suffixes are sorted, adjacent ones are compared to find their common prefix, and the
matches are extended to the left.

Words are delimited by ASCII whitespace and compared case-sensitively by their 64-bit hashes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from weekledger.llm.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from weekledger.llm.frames import (
    MaterializeFn,
    broadcast_if_small,
    explode_range,
    select_ids_and_texts,
    salted_join,
    deduplicate_by_id,
    stored_steps,
)
from weekledger.llm.texts import Words, map_slices, sliced_udf
from weekledger.operators.skew import get_shuffle_partitions
from weekledger.session import materialize, generate_unique_name

SUFFIXES_PER_SORT = 20_000

_SPAN_SCHEMA = "doc_id long, start int, end int, later boolean"
_SUFFIX_SCHEMA = "doc_id long, start int, anchor int, end int, key long, context long"
_REMOVAL_RESULT_FIELDS = {
    "text": "string",
    "n_words": "long",
    "n_repeated_words": "long",
    "n_removed_words": "long",
    "removed": "array<struct<start: long, end: long>>",
}


def remove_repeats(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 18
) -> DataFrame:
    """Remove from ``text`` every run of ``min_words`` words already seen under a smaller id or in the same text.

    Adds ``n_words`` (before removal), ``n_repeated_words`` (in runs that occur more than once, including the first
    occurrence), ``n_removed_words`` and ``removed`` (zero-based, end-exclusive word ranges). Each word is removed with
    its trailing whitespace and everything else is preserved, so a full duplicate becomes an empty text. Null and short
    texts are unchanged. Rows with a null id are dropped, the rest are deduplicated by id, and other columns are kept.
    The result does not depend on ``anchor_words``: lower values give fewer suffixes but more false candidates.
    """
    result_col = generate_unique_name("cut")
    fields = {name: col(result_col)[name] for name in _REMOVAL_RESULT_FIELDS}
    return (
        _with_removal_result(docs, result_col, min_words, anchor_words)
        .withColumns(fields)
        .drop(result_col)
    )


def drop_repeats(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 18
) -> DataFrame:
    """Deduplicate like ``remove_repeats``, but add no columns and drop documents whose words were all removed."""
    result_col = generate_unique_name("cut")
    result = col(result_col)
    fully_removed = (result["n_words"] > 0) & (
        result["n_removed_words"] == result["n_words"]
    )
    return (
        _with_removal_result(docs, result_col, min_words, anchor_words)
        .where(~fully_removed)
        .withColumn("text", result["text"])
        .drop(result_col)
    )


def _with_removal_result(
    docs: DataFrame, result_col: str, min_words: int, anchor_words: int
) -> DataFrame:
    if min_words < 1 or anchor_words < 1:
        raise ValueError("passages and anchors need at least one word")
    docs = deduplicate_by_id(docs, "doc_id", "text")
    with stored_steps(docs.sparkSession) as materialize_fn:
        spans = _find_repeated_spans(
            select_ids_and_texts(docs),
            min_words,
            min(anchor_words, min_words),
            materialize_fn,
        )
        spans = materialize(spans, "repeats")
    join_key = generate_unique_name("owner")
    spans_col = generate_unique_name("spans")
    span_list = collect_list(struct("start", "end", "later")).alias(spans_col)
    spans_by_doc = spans.groupBy(col("doc_id").alias(join_key)).agg(span_list)
    joined = docs.join(
        broadcast_if_small(spans_by_doc, spans.count()),
        col("doc_id") == col(join_key),
        "left",
    )
    remove_spans_udf = sliced_udf(
        _remove_spans, ", ".join(map(" ".join, _REMOVAL_RESULT_FIELDS.items()))
    )
    return joined.withColumn(
        result_col, remove_spans_udf(col("text").cast("string"), spans_col)
    ).drop(join_key, spans_col)


def _find_repeated_spans(
    texts: DataFrame, min_words: int, anchor_words: int, materialize_fn: MaterializeFn
) -> DataFrame:
    """Return spans covering every repeated window. Spans flagged ``later`` cover all but the first occurrence."""
    suffixes = materialize_fn(
        map_slices(
            texts,
            "text",
            lambda batch: _select_minimisers(batch, min_words, anchor_words),
            _SUFFIX_SCHEMA,
        )
    )
    has_distinct_contexts = F.min("context") != F.max("context")
    key_stats = suffixes.groupBy("key").agg(
        count("*").alias("size"), has_distinct_contexts.alias("varied")
    )
    candidates = salted_join(
        suffixes, materialize_fn(key_stats.where("size > 1")), ["key"], "doc_id"
    )
    candidates = materialize_fn(
        candidates.withColumn("crowded", col("size") > SUFFIXES_PER_SORT).drop("size")
    )
    marked = materialize_fn(_mark_duplicates(candidates, materialize_fn))
    spans = [marked.where("size > 1")]

    contexts = materialize_fn(
        _with_word_hashes(texts, marked.where("varied AND NOT later"))
    )
    n_sort_groups = max(
        get_shuffle_partitions(texts), contexts.count() // SUFFIXES_PER_SORT
    )
    sort_groups = (
        contexts.where("NOT crowded")
        .withColumn("sort", pmod("key", lit(n_sort_groups)))
        .groupBy("sort")
    )
    spans.append(
        sort_groups.applyInArrow(
            lambda group: _compare_adjacent_suffixes(group, min_words), _SPAN_SCHEMA
        )
    )

    # Hot keys have too many suffixes to sort in one task, so match them window by window with no loss of accuracy.
    hot_key_contexts = contexts.where("crowded")
    if not hot_key_contexts.isEmpty():
        start = col("start") + col("shift").cast("int")
        windows = hot_key_contexts.withColumn(
            "shift", explode_range(F.size("words") - min_words + 1)
        ).select(
            "doc_id",
            start.alias("start"),
            (start + min_words).alias("end"),
            "key",
            xxhash64(F.slice("words", col("shift").cast("int") + 1, min_words)).alias(
                "context"
            ),
        )
        spans.append(_mark_duplicates(windows, materialize_fn).where("size > 1"))
    span_dfs = (df.select("doc_id", "start", "end", "later") for df in spans)
    return _merge_overlapping_spans(reduce(DataFrame.union, span_dfs))


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans with the same ``later`` flag, extending each match to its full length."""
    window_spec = Window.partitionBy("doc_id", "later").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
    runs = marked.withColumn(
        "start", F.max(when(col("opens"), col("start"))).over(window_spec)
    )
    return runs.groupBy("doc_id", "later", "start").agg(F.max("end").alias("end"))


def _select_minimisers(
    batch: pa.RecordBatch, min_words: int, anchor_words: int
) -> dict:
    """Return the position, context bounds, anchor hash and context hash of each suffix that starts at a minimiser."""
    words = Words(batch["text"])
    positions = np.arange(max(len(words.hashes) - anchor_words + 1, 0))
    keys = words.phrase_hashes(positions, positions + anchor_words)
    # Pack the position into the low 32 bits, so a window's minimum also locates its leftmost smallest hash.
    window_min = keys & np.uint64(0xFFFFFFFF00000000) | positions.view(np.uint64)
    width = 1
    anchors_per_window = min_words - anchor_words + 1
    while width < anchors_per_window:
        stride = min(width, anchors_per_window - width)
        window_min = np.minimum(window_min[:-stride], window_min[stride:])
        width += stride
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    minimisers = window_min[window_starts].astype(np.uint32)
    runs = run_offsets(minimisers)
    start = window_starts[runs[:-1]]
    anchor = minimisers[runs[:-1]]
    end = window_starts[runs[1:] - 1] + min_words
    row = np.searchsorted(words.offsets, start, side="right") - 1
    batch_positions = {"start": start, "anchor": anchor, "end": end}
    return {
        "doc_id": batch["doc_id"].take(row),
        **{
            name: (position - words.offsets[row]).astype(np.int32)
            for name, position in batch_positions.items()
        },
        "key": keys[anchor].view(np.int64),
        "context": words.phrase_hashes(start, end).view(np.int64),
    }


def _mark_duplicates(spans: DataFrame, materialize_fn: MaterializeFn) -> DataFrame:
    """Add ``size``, the number of identical spans (null if unique), and flag all but the first as ``later``."""
    join_keys = ["key", "context"]
    position = struct("doc_id", "start")
    group_stats = spans.groupBy(*join_keys).agg(
        F.min(position).alias("first"), count("*").alias("size")
    )
    marked = salted_join(
        spans,
        materialize_fn(group_stats.where("size > 1")),
        join_keys,
        "doc_id",
        "left",
    )
    return marked.withColumn(
        "later", coalesce(position != col("first"), lit(False))
    ).drop("first")


def _with_word_hashes(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return each context with its word hashes in a ``words`` column."""
    fields = ("key", "crowded", "start", "anchor", "end")
    contexts_by_doc = contexts.groupBy("doc_id").agg(
        collect_list(struct(*fields)).alias("contexts")
    )

    def extract_word_hashes(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"])
        row, flat_contexts = _unnest(batch["contexts"])
        start = flat_contexts.field("start").to_numpy()
        end = flat_contexts.field("end").to_numpy()
        hashes = words.hashes[
            concat_ranges(words.offsets[row] + start, end - start)
        ].view(np.int64)
        return {
            "doc_id": batch["doc_id"].take(row),
            **{name: flat_contexts.field(name) for name in fields},
            "words": RaggedArray(hashes, lengths_to_offsets(end - start)).to_arrow(),
        }

    schema = "doc_id long, key long, crowded boolean, start int, anchor int, end int, words array<long>"
    return map_slices(
        texts.join(contexts_by_doc, "doc_id"), "text", extract_word_hashes, schema
    )


def _compare_adjacent_suffixes(contexts: pa.Table, min_words: int) -> pa.Table:
    """Sort the suffixes and find the windows each shares with any other suffix, and with an earlier one."""
    contexts = contexts.sort_by([("doc_id", "ascending"), ("anchor", "ascending")])
    words = RaggedArray.from_arrow(contexts["words"])
    anchor = contexts["anchor"].to_numpy()
    n_left = anchor - contexts["start"].to_numpy()
    n_right = contexts["end"].to_numpy() - anchor
    max_left = int(n_left.max())
    aligned = np.zeros((len(anchor), max_left + min_words), dtype=np.uint64)
    aligned[words.rows, concat_ranges(max_left - n_left, words.lengths)] = (
        words.values.view(np.uint64)
    )

    suffixes = np.ascontiguousarray(aligned[:, max_left:])
    order = np.argsort(suffixes.view(f"V{suffixes.strides[0]}").ravel())
    prefix_mask = np.logical_and.accumulate(
        suffixes[order[1:]] == suffixes[order[:-1]], axis=1
    )
    lcp_lengths = np.append(0, prefix_mask.sum(axis=1))

    # Column s is the window starting s words before the suffix, which needs s fewer matching words on the right.
    repeated, later = np.zeros((2, len(anchor), max_left + 1), dtype=bool)
    left_hash, right_group = np.zeros((2, len(anchor)), dtype=np.uint64)
    for shift in range(max_left + 1):
        if shift:
            left_hash = mix64(left_hash + aligned[:, max_left - shift])
        right_group[order] = np.cumsum(lcp_lengths < min_words - shift)
        rows = np.flatnonzero((n_left >= shift) & (n_right >= min_words - shift))
        rows = rows[np.lexsort((left_hash[rows], right_group[rows]))]
        is_first = run_start_mask(left_hash[rows], right_group[rows])
        later[rows, shift], repeated[rows, shift] = ~is_first, ~(
            is_first & np.roll(is_first, -1)
        )

    def build_spans(window_mask: np.ndarray, is_later: bool) -> pa.Table:
        rows = np.flatnonzero(window_mask.any(axis=1))
        min_shift = window_mask[rows].argmax(axis=1)
        max_shift = max_left - window_mask[rows, ::-1].argmax(axis=1)
        return pa.table(
            {
                "doc_id": contexts["doc_id"].take(rows),
                "start": (anchor[rows] - max_shift).astype(np.int32),
                "end": (anchor[rows] - min_shift + min_words).astype(np.int32),
                "later": np.full(len(rows), is_later),
            }
        )

    return pa.concat_tables([build_spans(repeated, False), build_spans(later, True)])


def _unnest(lists: pa.Array) -> tuple[np.ndarray, pa.StructArray]:
    """Flatten a list array, returning the parent row indices and the elements."""
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    row, flat_spans = _unnest(spans)
    start, end = (
        flat_spans.field(name).to_numpy() + words.offsets[row]
        for name in ("start", "end")
    )
    is_later = flat_spans.field("later").to_numpy(zero_copy_only=False)

    def build_word_mask(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        size = len(words.starts) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )

    removed_mask = build_word_mask(start[is_later], end[is_later])
    removed_idx = np.flatnonzero(removed_mask)
    text_idx = np.searchsorted(words.offsets, removed_idx, side="right") - 1
    runs = run_offsets(removed_idx - np.arange(len(removed_idx)), text_idx)
    run_start = removed_idx[runs[:-1]]
    run_end = removed_idx[runs[1:] - 1] + 1
    text_idx = text_idx[runs[:-1]]

    data = words.data
    byte_end = np.minimum(
        np.append(words.starts, len(data.values))[run_end], data.offsets[text_idx + 1]
    )
    n_bytes = byte_end - words.starts[run_start]
    keep_mask = np.ones(len(data.values), dtype=bool)
    keep_mask[concat_ranges(words.starts[run_start], n_bytes)] = False
    range_offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    cleaned_texts = (
        RaggedArray(
            data.values[keep_mask],
            data.offsets - lengths_to_offsets(n_bytes)[range_offsets],
        )
        .to_binary()
        .view(pa.string())
    )

    removed_ranges = pa.StructArray.from_arrays(
        [run_start - words.offsets[text_idx], run_end - words.offsets[text_idx]],
        ["start", "end"],
    )
    columns = {
        "text": pc.if_else(texts.is_null(), None, cleaned_texts),
        "n_words": words.counts,
        "n_repeated_words": RaggedArray(
            build_word_mask(start, end), words.offsets
        ).sums(),
        "n_removed_words": RaggedArray(removed_mask, words.offsets).sums(),
        "removed": RaggedArray(removed_ranges, range_offsets).to_arrow(),
    }
    return pa.record_batch(columns).to_struct_array()
