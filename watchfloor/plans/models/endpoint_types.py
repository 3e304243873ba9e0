"""Infer an endpoint's type from its behaviour.

An endpoint with no reported type is excluded from process counts, and its containers are
misclassified as non-Kubernetes activity.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.text import null_to_zero, present, trim_whitespace

# Event types are feature-hashed into this many buckets, so new types need no vocabulary update.
_EVENT_TYPE_BUCKETS = 64
_CONTEXT_COLUMNS = ("container_image", "cluster_name", "task_arn")


def profile_endpoints(telemetry: DataFrame) -> DataFrame:
    """Return one row per endpoint with its `known_type` (null if unreported) and `features`.

    Features are derived from the fraction of events in each event type bucket, and the fractions
    with an image, a cluster and a task. The endpoint's name, ID and reported type are excluded.
    """
    events = telemetry.filter(present("agent_uuid"))
    known_types = (
        events.filter(present("endpoint_type"))
        .groupBy("agent_uuid", F.lower("endpoint_type").alias("type"))
        .count()
        .groupBy("agent_uuid")
        .agg(F.min_by("type", F.struct(-F.col("count"), "type")).alias("known_type"))
    )
    bucket = F.pmod(
        F.hash(F.lower(trim_whitespace("event_type"))), _EVENT_TYPE_BUCKETS
    ).alias("slot")
    sums = [F.sum(name).alias(name) for name in ("events", *_CONTEXT_COLUMNS)]
    activity = (
        events.groupBy("agent_uuid", "event_type")
        .agg(
            F.count("*").alias("events"),
            *(F.count_if(present(name)).alias(name) for name in _CONTEXT_COLUMNS),
        )
        .groupBy("agent_uuid", bucket)
        .agg(*sums)
        .groupBy("agent_uuid")
        .agg(
            *sums,
            F.map_from_entries(F.collect_list(F.struct("slot", "events"))).alias(
                "slots"
            ),
        )
    )
    buckets = F.sequence(F.lit(0), F.lit(_EVENT_TYPE_BUCKETS - 1))
    bucket_counts = F.transform(
        buckets, lambda index: null_to_zero(F.col("slots")[index])
    )
    counts = F.concat(bucket_counts, F.array(*_CONTEXT_COLUMNS))
    # The square root stabilizes the variance across rare and common event types.
    features = F.transform(counts, lambda count: F.sqrt(count / F.col("events")))
    return activity.join(known_types, "agent_uuid", "left").select(
        "agent_uuid", "known_type", array_to_vector(features).alias("features")
    )


def train_type_model(profiles: DataFrame, model_path: str) -> bool:
    """Fit a classifier on the labelled profiles and save it; return False if there are none."""
    labelled = profiles.filter(F.col("known_type").isNotNull())
    if labelled.isEmpty():
        return False
    stages = [
        StringIndexer(
            inputCol="known_type", outputCol="label", stringOrderType="alphabetAsc"
        ),
        LogisticRegression(family="multinomial", regParam=0.01, maxIter=25, tol=1e-3),
    ]
    Pipeline(stages=stages).fit(labelled).save(model_path)
    return True


def predict_types(profiles: DataFrame, model_path: str) -> DataFrame:
    """Add a `predicted_type` column to the profiles using the saved model."""
    indexer, classifier = PipelineModel.load(model_path).stages
    predicted_type = F.lit(indexer.labels)[F.col("prediction").cast("int")].alias(
        "predicted_type"
    )
    return classifier.transform(profiles).select(*profiles.columns, predicted_type)
