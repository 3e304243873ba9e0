"""Convert raw documents to packed training sequences in five stages, materializing each result.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus table directory. All stages
except the last preserve their input columns, regardless of name. Every stage processes texts
without truncation, treats null text as empty, and returns an empty result for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from watchfloor.llm.corpus import load_corpus_table, materialize_result
from watchfloor.llm.mixing import mix_sources
from watchfloor.llm.near_duplicates.grouping import drop_near_duplicates
from watchfloor.llm.packing.sequences import pack_pieces
from watchfloor.llm.personal_data.spans import redact_personal_data
from watchfloor.llm.queries import corpus_toxicity_model, token_pieces
from watchfloor.llm.toxicity.scoring import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`.

    Only the text is scored, so duplicate rows get the same result. Null and empty texts are kept.
    """
    return drop_toxic(docs, corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows, keeping the one with the smallest ID in each near-duplicate group.

    Texts without words are not grouped. A null ID is kept only if its group has no non-null ID.
    """
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with placeholders and update `n_chars`.

    All rows are kept, including duplicates and null IDs. Null and empty texts are unchanged.
    """
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch that rebalances the sources, treating null as its own source.

    Copies keep the original document ID, and duplicate rows are replicated equally.
    """
    return mix_sources(docs, show_draw=False)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including copies, into one row per piece with token IDs and position.

    Null or empty text yields one piece with only the end token. `doc_id` is the only input column kept.
    """
    return pack_pieces(token_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table, materializing each stage's output."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize_result(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
