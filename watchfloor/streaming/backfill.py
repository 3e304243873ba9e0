"""Backfill a streaming job from a table of historical data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.sources import files
from watchfloor.sources.scratch import run_folder
from watchfloor.streaming.job import StreamJob


def backfill(
    job: StreamJob,
    history: DataFrame,
    deliveries: int = 3,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay `history` through the job's input directory, `<folder>/inbox`, and return the result.

    The rows are split, unchanged, into `deliveries` equal batches. The job is started and stopped
    for each one, so each runs as a separate micro-batch that resumes from the checkpoint.
    `state_partitions` is passed to `StreamJob.start`; size it for future load, not the backfill.

    Only the job's source columns are copied. If the history is already a directory of many files,
    no copy is needed: start the job with that directory as its input.
    """
    spark = job.spark
    input_dir = f"{job.folder}/inbox"
    rows = history.select(*job.source_columns)
    staging = run_folder(spark, "staging", job.folder)
    batched = rows.withColumn("delivery", F.monotonically_increasing_id() % deliveries)
    batched.write.partitionBy("delivery").parquet(staging)

    files.make_folder(spark, input_dir)
    for index in range(deliveries):
        source = f"{staging}/delivery={index}"
        target = run_folder(spark, "delivery", input_dir)
        if files.exists(spark, source):
            files.move(spark, source, target)
        else:
            rows.limit(0).write.parquet(target)
        job.start(input_dir, state_partitions=state_partitions).awaitTermination()
    return job.result()
