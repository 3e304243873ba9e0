"""Exact substring deduplication using one FM-index per shard.

Querying every shard with every document would be quadratic in the corpus size. Instead, passages
are partitioned by anchor, which co-locates all occurrences of a window, so each passage is queried
against a single index. Hashes are used only for partitioning; the index detects duplicates by
comparing the words themselves.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.llm.arrays import (
    lengths_to_bounds,
    iter_chunks,
    concat_ranges,
    split_words,
)
from watchfloor.llm.corpus import document_key, stage, materialize_result, text_or_empty
from watchfloor.llm.expressions import let
from watchfloor.llm.substrings.fm_index import FMIndex
from watchfloor.llm.substrings.passages import split_passages
from watchfloor.operators.joins import prepare_lookup, skew_join

_SPANS_SCHEMA = "array<struct<start bigint, end bigint>>"


def remove_repeats(
    documents: DataFrame, window: int = 35, shard_words: int = 500_000
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input, and all occurrences are removed, including those within one document.
    Returns per row: `doc_id`, `n_words`, `n_removed`, the `removed` spans (start, end; word
    offsets, end exclusive) and `kept_text`, the remaining words joined by single spaces.

    Each index holds about `shard_words` words; this setting doesn't affect the result. If the
    distinct passages of a single anchor would fill an index, they are split into individual
    windows, each partitioned by its own hash.

    Null and empty texts have no words, and a text shorter than `window` loses none. Duplicate rows
    count as repeats, and each input row produces an output row, even with a null or shared
    `doc_id`. Texts are never truncated. Other columns are ignored, and empty input returns an
    empty result.
    """
    if min(window, shard_words) < 1:
        raise InvalidRequest("window and shard_words must be at least 1")
    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))
    spans = materialize_result(
        texts.sparkSession, lambda: _find_repeated_spans(texts, window, shard_words)
    )
    annotated = skew_join(texts, spans, ["key"], "left").select(
        "key.doc_id", "text", "spans"
    )
    id_type = dict(annotated.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, n_words long, n_removed long, removed {_SPANS_SCHEMA}, kept_text string"
    return annotated.mapInArrow(_remove_spans, schema)


def _find_repeated_spans(texts: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Return the repeated `spans` for each `key` that has any. Spans may overlap."""
    occurrences = stage(_get_candidate_passages(texts, window))
    passages = stage(
        occurrences.groupBy("anchor", "text").agg(F.count("*").alias("copies"))
    )
    repeats = _find_repeats_by_passage(passages, window, shard_words)
    doc_spans = skew_join(
        occurrences.select("key", "offset", _passage_id()), repeats, ["passage"]
    )
    return _collect_spans(doc_spans.select("key", "offset", F.inline("spans")), "key")


def _passage_id() -> Column:
    return F.unhex(F.substring(F.sha2("text", 256), 1, 32)).alias("passage")


def _collect_spans(spans: DataFrame, group_key: str) -> DataFrame:
    """Shift spans by `offset` and collect them per passage or document, which bounds array size."""
    shifted = F.struct(
        *((F.col(field) + F.col("offset")).alias(field) for field in ("start", "end"))
    )
    return spans.groupBy(group_key).agg(F.collect_set(shifted).alias("spans"))


def _get_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return passages (key, offset, anchor, text), excluding those whose anchor occurs only once.

    Passages with a singleton anchor can't contain a repeat, and make up most of a corpus.
    Collecting the singletons rather than the repeated anchors takes one aggregation and avoids a
    join on `anchor`, which is heavily skewed.
    """
    texts = texts.withColumn("owner", F.xxhash64("key"))
    anchors = texts.select("owner", "text").mapInArrow(
        partial(_extract_anchors, window=window), "owner long, anchor long"
    )
    singleton_anchors = (
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("uses"), F.min("owner").alias("owner"))
        .filter(F.col("uses") == 1)
        .groupBy("owner")
        .agg(F.collect_list("anchor").alias("lone"))
    )
    schema = f"key {dict(texts.dtypes)['key']}, offset long, anchor long, text string"
    annotated = skew_join(texts, stage(singleton_anchors), ["owner"], "left")
    return annotated.mapInArrow(partial(_extract_passages, window=window), schema)


def _find_repeats_by_passage(
    passages: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return the repeated `spans` for each distinct passage that has any."""
    # A passage averages 4/3 of the window length and is always shorter than two windows.
    passages_per_shard = 1 + 3 * shard_words // (4 * window)
    anchor_counts = passages.groupBy("anchor").count()
    hot_anchors = prepare_lookup(
        anchor_counts.filter(F.col("count") > passages_per_shard).select("anchor")
    )
    windows = stage(
        skew_join(passages, hot_anchors, ["anchor"], "left_semi").select(
            _passage_id().alias("whole"),
            "copies",
            F.posexplode(_word_windows(F.col("text"), window)).alias("offset", "text"),
        )
    )
    distinct_windows = windows.groupBy("text").agg(F.sum("copies").alias("copies"))
    index_input = skew_join(passages, hot_anchors, ["anchor"], "left_anti").unionByName(
        distinct_windows.withColumn("anchor", F.xxhash64("text"))
    )

    n_shards = 1 + (passages.count() + windows.count()) // passages_per_shard
    repeats = stage(
        index_input.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards)))
        .select("shard", "text", "copies")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_shard_matches(shard, window),
            "text string, start long, end long",
        )
        .select(_passage_id(), "start", "end")
    )
    window_spans = skew_join(
        windows.select("whole", "offset", _passage_id()), repeats, ["passage"]
    )
    passage_spans = repeats.withColumn("offset", F.lit(0)).unionByName(
        window_spans.select(F.col("whole").alias("passage"), "offset", "start", "end")
    )
    return _collect_spans(passage_spans, "passage")


def _word_windows(passage: Column, window: int) -> Column:
    def build_windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - window + 1)
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, window), " ")
        )

    return let(F.split(passage, " "), build_windows)


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        passages = split_passages(split_words(chunk["text"]), window)
        key_hashes = chunk["owner"].take(passages.row)
        yield pa.record_batch({"owner": key_hashes, "anchor": passages.anchor})


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"])
        passages = split_passages(words, window)
        is_singleton = pc.is_in(pa.array(passages.anchor), chunk["lone"].flatten())
        rows, starts, lengths, anchors = (
            values[~np.asarray(is_singleton)] for values in passages
        )
        passage_words = words._replace(
            ids=words.ids[concat_ranges(starts, lengths)],
            bounds=lengths_to_bounds(lengths),
        )
        yield pa.record_batch(
            {
                "key": chunk["key"].take(rows),
                "offset": starts - words.bounds[rows],
                "anchor": anchors,
                "text": passage_words.texts(),
            }
        )


def _find_shard_matches(shard: pa.Table, window: int) -> pa.Table:
    """Index a shard and return its passages' maximal repeats of at least `window` words."""
    texts = shard["text"].combine_chunks()
    _, ids, bounds = split_words(texts)
    # Every passage matches itself, which counts as a repeat only if it has multiple copies.
    min_counts = np.where(shard["copies"].to_numpy() > 1, 1, 2)
    lengths = FMIndex(ids, bounds).matching_statistics(ids, bounds, min_counts)
    positions = np.flatnonzero((lengths >= window) & (np.diff(lengths, prepend=0) >= 0))
    rows = np.searchsorted(bounds, positions, side="right") - 1
    starts = positions - bounds[rows]
    return pa.table(
        {"text": texts.take(rows), "start": starts, "end": starts + lengths[positions]}
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words, spans = split_words(chunk["text"]), chunk["spans"]
        # Pad each text by one position so spans from adjacent texts are not merged.
        padded_bounds = words.bounds + np.arange(len(words.bounds))
        offsets = np.repeat(
            padded_bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        start_counts, end_counts = (
            np.bincount(endpoints.to_numpy() + offsets, minlength=padded_bounds[-1])
            for endpoints in spans.flatten().flatten()
        )
        is_covered = np.cumsum(start_counts - end_counts) > 0

        starts, ends = (
            np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
        )
        span_bounds = np.searchsorted(starts, padded_bounds)
        offsets = np.repeat(padded_bounds[:-1], np.diff(span_bounds))
        merged = pa.StructArray.from_arrays(
            [starts - offsets, ends - offsets], ["start", "end"]
        )

        keep_mask = ~np.delete(is_covered, padded_bounds[1:] - 1)
        kept_words = words._replace(
            ids=words.ids[keep_mask], bounds=lengths_to_bounds(keep_mask)[words.bounds]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(words.bounds - kept_words.bounds),
                "removed": pa.ListArray.from_arrays(
                    span_bounds.astype(np.int32), merged
                ),
                "kept_text": kept_words.texts(),
            }
        )
