"""Tokenize documents, split only those that are too long, and pack the pieces into sequences."""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.llm.arrays import lengths_to_bounds, concat_ranges
from watchfloor.llm.corpus import stage, text_or_empty
from watchfloor.llm.packing.sum_of_squares import pack_sizes
from watchfloor.llm.packing.tokens import TOKEN_DTYPE, Encoder


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize every `text`, append `end_id`, and store the ids in pieces of up to `capacity`.

    Only documents over `capacity` are split, with the remainder in the first piece. Returns
    `doc_id`, `piece` (0-based), `start` (token offset in the document), `length`, `ids`
    (little-endian uint32) and a unique `piece_id`. `tokenizer_file` is a local `tokenizers` JSON file.

    A null or empty text yields only `end_id`. Every row is a separate document, even with a null or
    duplicate `doc_id`; its pieces share the value of `piece_id - piece`. Other columns are ignored,
    and empty input produces an empty result.
    """
    if capacity < 1:
        raise InvalidRequest("capacity must be at least 1")
    texts = documents.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    pieces = texts.mapInArrow(
        partial(_cut, definition=definition, end_id=end_id, capacity=capacity),
        f"doc_id {dict(texts.dtypes)['doc_id']}, piece int, start long, length long, ids binary",
    )
    return stage(pieces.withColumn("piece_id", F.monotonically_increasing_id()))


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, pool_pieces: int = 50_000
) -> DataFrame:
    """Assign each row from `tokenize_into_pieces` a `sequence_id` and a contiguous `offset` in it.

    A full piece forms its own sequence and skips the shuffle. The rest are hash-partitioned into
    pools of about `pool_pieces`, and each pool is packed with the sum-of-squares heuristic, longest
    first and then by `piece_id`. Packing uses only piece ids and lengths. Other columns pass
    through, but existing `sequence_id` and `offset` columns are overwritten.
    """
    is_full = F.col("length") >= capacity
    sizes = pieces.filter(~is_full).select("piece_id", "length")
    num_pools = 1 + sizes.count() // pool_pieces
    assignments = (
        sizes.withColumn("pool", F.pmod(F.xxhash64("piece_id"), F.lit(num_pools)))
        .repartition(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, capacity),
            "piece_id long, sequence_id long, offset long",
        )
    )
    pieces = pieces.drop("sequence_id", "offset")
    full_piece_columns = {
        "sequence_id": F.col("piece_id"),
        "offset": F.lit(0).cast("long"),
    }
    packed = pieces.filter(~is_full).join(assignments, "piece_id")
    return pieces.filter(is_full).withColumns(full_piece_columns).unionByName(packed)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`: `ids`, plus per-piece `doc_ids` and `offsets` for masking."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _cut(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(definition)
        for rows, ids, bounds in encoder.encode(batch["text"]):
            ids = np.insert(ids, bounds[1:], end_id)
            doc_lengths = np.diff(bounds) + 1
            counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(counts)), counts)
            piece_idx = concat_ranges(0, counts)
            end = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
            length = np.minimum(end, capacity)
            byte_offsets = (lengths_to_bounds(length) * TOKEN_DTYPE.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers),
                }
            )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by("piece_id")
    piece_ids = pool["piece_id"].to_numpy()
    bins, offsets = pack_sizes(pool["length"].to_numpy(), capacity)
    return pa.table(
        {"piece_id": piece_ids, "sequence_id": piece_ids[bins], "offset": offsets}
    )
