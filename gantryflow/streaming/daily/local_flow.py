"""Passage and vehicle counts per checkpoint and local calendar day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock, usable
from gantryflow.storage.tables import Layout
from gantryflow.streaming import members
from gantryflow.streaming.runner import Job, start_foreach_batch

_KEY = ("local_day", "card")
LOCAL_FLOW = Layout(
    "local_flow",
    "local_day date, card bigint, flux bigint, vehicles bigint",
    key=_KEY,
    time="local_day",
)
_PLATES = Layout(
    "local_plates",
    "local_day date, card bigint, car string",
    time="local_day",
    partitioned=True,
)


def start_local_flow(spark: SparkSession, job: Job) -> StreamingQuery:
    """Count streamed passages and distinct plates per day in the job's time zone, writing to ``LOCAL_FLOW``."""
    counts = LOCAL_FLOW.under(spark, job.output)
    plates = _PLATES.under(spark, job.output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_plates = members.admit(
            plates, batch_df.filter(usable.all_not_null("car")), batch_id
        )
        combined_df = new_plates.unionByName(
            batch_df.drop("car"), allowMissingColumns=True
        )
        partials = combined_df.groupBy(*_KEY).agg(
            (count("*") - count("car")).alias("flux"), count("car").alias("vehicles")
        )
        counts.accumulate(
            partials, {"flux": F.sum("flux"), "vehicles": F.sum("vehicles")}, batch_id
        )

    passages = job.source.stream(spark).filter(
        usable.all_not_null("card") & usable.time()
    )
    projected_df = passages.select(
        clock.to_local_date("time_s", job.time_zone).alias("local_day"), "card", "car"
    )
    return start_foreach_batch(projected_df, job, "local_flow", write_batch)


def local_day_flow(
    spark: SparkSession, data_dir: str, time_zone: str = "Asia/Shanghai"
) -> DataFrame:
    """Count passages and vehicles per checkpoint and day in ``time_zone``, regardless of the session time zone.

    Returns one row per ``local_day`` and ``card`` in the stored passages. ``flux`` is the row count and
    ``vehicles`` is the exact count of distinct plates.
    """
    job = Job.over(spark, data_dir, "passages", time_zone)
    start_local_flow(spark, job).awaitTermination()
    return LOCAL_FLOW.read(spark, job.output)
