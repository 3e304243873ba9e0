"""Train the toxicity model on a labelled corpus and use it to score or deobfuscate documents."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.arrays import iter_chunks
from watchfloor.llm.corpus import stage, materialize_result, text_or_empty
from watchfloor.llm.near_duplicates.grouping import group_near_duplicates
from watchfloor.llm.toxicity.character_model import (
    CharacterModel,
    train_character_model,
)
from watchfloor.llm.toxicity.classifier import NgramClassifier, fit_classifier
from watchfloor.llm.toxicity.lattice import restore
from watchfloor.operators.joins import fits_broadcast, uncompressed_bytes, prefilter
from watchfloor.sources.scratch import materialize, materialize_with_metrics

THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation and a classifier for the deobfuscated text."""

    spelling: CharacterModel
    classifier: NgramClassifier


def train_toxicity(
    documents: DataFrame, labels: DataFrame, rows_per_label: int = 10_000
) -> ToxicityModel:
    """Train the character model on all `documents` and the classifier on the labelled subset.

    `labels` has columns (doc_id, toxic). Exact and near-duplicate texts are deduplicated within
    each label, keeping the smallest id. At most `rows_per_label` rows per label are then sampled
    by id hash. The classifier's only input is the text.

    Labels are ignored if they are not 0 or 1, have a null id or match no document. An id with both
    labels is treated as toxic, and an id with several texts uses the lexicographically greatest.
    Null text is treated as empty, and other columns are ignored. With no toxic examples, as with
    empty tables, no text reaches the threshold.
    """
    spelling = train_character_model(documents)
    examples = materialize_result(
        documents.sparkSession,
        partial(_sample_training_examples, documents, labels, rows_per_label, spelling),
    )
    return ToxicityModel(spelling, fit_classifier(examples))


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the probability that the deobfuscated `text` column is toxic, without a shuffle.

    The score depends only on the full, untruncated text, so identical texts and duplicate rows
    score the same. Null is treated as empty text, which has the lowest possible score.
    """
    spelling = model.spelling
    classifier = model.classifier
    return _chunked_text_udf(
        lambda texts: pa.array(classifier.score(restore(texts, spelling))), "double"
    )


def restored_text(spelling: CharacterModel) -> Column:
    """Return the `text` column lowercased and deobfuscated, as it is passed to the classifier."""
    return _chunked_text_udf(partial(restore, model=spelling), "string")


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below the toxicity threshold, unchanged."""
    return documents.filter(toxicity_score(model) < THRESHOLD)


def _join_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one (doc_id, text, label) row for each id that has both a document and a label.

    If the labels fit within the broadcast threshold, only texts with duplicate ids are shuffled.
    """
    doc_ids = documents.groupBy("doc_id").agg((F.count("*") > 1).alias("repeated"))
    doc_labels, metrics = materialize_with_metrics(
        labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.max("label").alias("label"))
        .join(doc_ids, F.col("labelled_id") == F.col("doc_id"))
        .drop("labelled_id"),
        n=F.count("*"),
        n_repeated=F.count_if("repeated"),
        size_bytes=uncompressed_bytes(),
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    if not fits_broadcast(documents.sparkSession, metrics["size_bytes"]):
        return _max_text_per_doc(texts, doc_labels, metrics["n"]).drop("repeated")
    labelled = texts.join(F.broadcast(doc_labels.filter(~F.col("repeated"))), "doc_id")
    if metrics["n_repeated"]:
        deduplicated = _max_text_per_doc(
            texts, doc_labels.filter("repeated"), metrics["n_repeated"]
        )
        labelled = labelled.unionByName(deduplicated)
    return labelled.drop("repeated")


def _max_text_per_doc(
    texts: DataFrame, doc_labels: DataFrame, label_count: int
) -> DataFrame:
    prefiltered = prefilter(texts, doc_labels, ["doc_id"], label_count)
    return (
        prefiltered.groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .join(doc_labels, "doc_id")
    )


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int,
    spelling: CharacterModel,
) -> DataFrame:
    """Deduplicate, then sample (label, deobfuscated text) rows. Blank texts count as duplicates."""
    labelled = stage(_join_labels(documents, labels))
    deduplicated = materialize(
        group_near_duplicates(labelled)
        .join(labelled.select("doc_id", "label"), "doc_id")
        .groupBy("label", F.when(F.col("n_shingles") > 0, F.col("component_id")))
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "label")
    )
    clean, toxic = (
        deduplicated.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_label)
        for label in (0, 1)
    )
    sample = labelled.join(F.broadcast(clean.union(toxic)), "doc_id", "left_semi")
    return sample.select("label", restored_text(spelling).alias("text"))


def _chunked_text_udf(
    transform: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        results = [transform(chunk["text"]) for chunk in chunks]
        return pa.concat_arrays(results) if results else transform(texts)

    return F.arrow_udf(apply_in_chunks, result_type)(F.make_valid_utf8(text_or_empty()))
