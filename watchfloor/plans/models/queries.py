"""Train, save and apply each model on the tables in `data_dir`.

Models are saved to a new folder under `out_dir`, which defaults to the session's output folder.
Each result includes held-out rows and their labels so the model can be evaluated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.plans.defaults import REPORT_DAY
from watchfloor.plans.models.endpoint_types import (
    predict_types,
    profile_endpoints,
    train_type_model,
)
from watchfloor.plans.models.spurious_alerts import (
    score_alerts,
    train_false_positive_model,
)
from watchfloor.sources.scratch import materialize, run_folder
from watchfloor.sources.tables import load_table
from watchfloor.windows import TimeWindow


def alert_false_positive_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: TimeWindow = REPORT_DAY,
) -> DataFrame:
    """Train on alerts detected before the report day and score the remaining alerts."""
    alerts = load_table(spark, data_dir, "alerts")
    model_path = run_folder(spark, "spurious_alert_model", out_dir)
    in_training_set = F.col("detected_at") < F.timestamp_millis(F.lit(day.start_ms))
    train_false_positive_model(alerts.filter(in_training_set), model_path)
    return score_alerts(
        alerts.filter(~in_training_set | F.col("detected_at").isNull()), model_path
    )


def endpoint_type_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict every endpoint's type, holding out IDs that start with 0-3 from training."""
    model_path = run_folder(spark, "endpoint_type_model", out_dir)
    profiles = materialize(profile_endpoints(load_table(spark, data_dir, "telemetry")))
    profiles = profiles.withColumn("held_out", F.col("agent_uuid").rlike("^[0-3]"))
    if train_type_model(profiles.filter(~F.col("held_out")), model_path):
        return predict_types(profiles, model_path).drop("features")
    return profiles.withColumn("predicted_type", F.lit(None).cast("string")).drop(
        "features"
    )
