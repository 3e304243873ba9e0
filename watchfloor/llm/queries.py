"""Queries that take (spark, data_dir) and run an operator on a full table with production settings.

Where an operator returns texts or token ids, its query reports their digests instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.llm.corpus import load_corpus_table, text_or_empty
from watchfloor.llm.mixing import mix_sources
from watchfloor.llm.near_duplicates.grouping import group_near_duplicates
from watchfloor.llm.neighbours.index import build_index, search_index
from watchfloor.llm.packing.sequences import tokenize_into_pieces, pack_pieces
from watchfloor.llm.personal_data.recognizers import RULE_BASED_KINDS
from watchfloor.llm.personal_data.spans import find_personal_data
from watchfloor.llm.quality import REJECT_REASONS, clean_lines
from watchfloor.llm.sharding import (
    assign_shards,
    balance_slots,
    number_within_shards,
    record_size,
)
from watchfloor.llm.substrings.dedup import remove_repeats
from watchfloor.llm.toxicity.scoring import (
    THRESHOLD,
    ToxicityModel,
    toxicity_score,
    train_toxicity,
)
from watchfloor.llm.warc.reader import list_pages, read_archives
from watchfloor.llm.warc.writer import write_archives
from watchfloor.sources.scratch import scratch_folder

SHARDS = 24
NEIGHBOURS = 20
QUERY_STRIDE = 20
ARCHIVE_RANGE_BYTES = 8 << 20
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, whose labels are never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the `documents` and non-holdout `labels` in `data_dir`."""
    train_labels = load_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(load_corpus_table(spark, data_dir, "documents"), train_labels)


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize into pieces and add `ids_crc32`; `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InvalidRequest(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    pieces = tokenize_into_pieces(
        documents, os.path.join(folder, TOKENIZER_FILE), END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    score = toxicity_score(corpus_toxicity_model(spark, data_dir))
    scored = load_corpus_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word sequences; return each document's word counts and text digest."""
    return remove_repeats(load_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back."""
    archive_dir = scratch_folder(spark, "warc")
    write_archives(load_corpus_table(spark, data_dir, "pages"), archive_dir)
    return list_pages(read_archives(spark, archive_dir, ARCHIVE_RANGE_BYTES))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th embedding."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    index = build_index(embeddings, scratch_folder(spark, "hnsw"))
    return search_index(
        index, embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def slot_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by bytes; `slot` is the position within the shard."""
    documents = load_corpus_table(spark, data_dir, "documents")
    slot_map = balance_slots(documents, scratch_folder(spark, "slot_map"), SHARDS)
    sharded = assign_shards(documents, slot_map).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    return number_within_shards(sharded, "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.75 on five-word shingles."""
    return group_near_duplicates(load_corpus_table(spark, data_dir, "documents")).drop(
        "key"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the rule-based kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    documents = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_personal_data(documents).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*RULE_BASED_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 1024 tokens and return their positions."""
    pieces = token_pieces(load_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids")).drop("piece_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(load_corpus_table(spark, data_dir, "documents"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter flags and rejected line counts."""
    return clean_lines(load_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
        *(f"n_{reason}_lines" for reason in REJECT_REASONS),
    )
