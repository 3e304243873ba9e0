"""Train a false positive classifier on analyst verdicts to rank alerts for bulk resolution."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.operators.columns import create_literal_df
from watchfloor.sources.scratch import materialize

# Known at detection time. Status, verdict and notes are set later and would cause target leakage.
FEATURE_COLUMNS = ["alert_name", "detection_product", "severity"]

# One featureless example per class, so the model can be fitted before any verdicts exist.
_PRIOR = [{"label": 0.0, "weight": 1.0}, {"label": 1.0, "weight": 1.0}]


def is_spurious() -> Column:
    """Return true for a false positive verdict, false for a true positive, and null otherwise."""
    verdict = F.col("analyst_verdict")
    is_false_positive = verdict.startswith("FALSE_POSITIVE")
    is_true_positive = verdict.startswith("TRUE_POSITIVE")
    return F.when(is_false_positive | is_true_positive, is_false_positive)


def train_false_positive_model(alerts: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the labelled alerts and save it.

    Alerts with the same features and label are first aggregated into one weighted example, so the
    table is scanned once and an alert flood doesn't increase the cost of each optimizer iteration.
    """
    examples = (
        alerts.filter(is_spurious().isNotNull())
        .groupBy(*FEATURE_COLUMNS, is_spurious().cast("double").alias("label"))
        .agg(F.count("*").cast("double").alias("weight"))
    )
    prior = create_literal_df(
        alerts.sparkSession, _PRIOR, "label double, weight double"
    )
    stages = [
        FeatureHasher(
            inputCols=FEATURE_COLUMNS, outputCol="features", numFeatures=2**15
        ),
        LogisticRegression(weightCol="weight", regParam=0.01, maxIter=25, tol=1e-3),
    ]
    training_set = materialize(examples.unionByName(prior, allowMissingColumns=True))
    Pipeline(stages=stages).fit(training_set).save(model_path)


def score_alerts(alerts: DataFrame, model_path: str) -> DataFrame:
    """Return each alert's label, if any, and its `spurious_score` (0 to 1) from the saved model."""
    scored = PipelineModel.load(model_path).transform(alerts)
    score = vector_to_array("probability")[1].alias("spurious_score")
    return scored.select("alert_id", is_spurious().alias("is_spurious"), score)
