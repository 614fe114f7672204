"""Raises throttled alerts for watchlisted plates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock, usable
from gantryflow.operators.band_join import band_join
from gantryflow.operators.throttle import throttle
from gantryflow.sources.dataset import read_path, table_path
from gantryflow.storage.tables import Layout, Table
from gantryflow.storage.workspace import cached
from gantryflow.streaming.runner import Job, start_foreach_batch

COOLDOWN_SECONDS = 10 * clock.MINUTE

_HIT_SCHEMA = (
    "passage_id bigint, car string, card bigint, arrived_at timestamp, arrived_s bigint"
)
HITS = Layout("watch_hits", _HIT_SCHEMA, time="arrived_s")
ALERTS = Layout(
    "watch_alerts",
    f"{_HIT_SCHEMA}, suppressed bigint",
    key=("passage_id",),
    time="arrived_s",
)


def throttle_alerts(
    hits: DataFrame, quiet_seconds: int = COOLDOWN_SECONDS
) -> DataFrame:
    """Throttle deduplicated hits into alerts, each with the number of hits ``suppressed`` during its cooldown."""
    cooldown_us = quiet_seconds * clock.MICROS_PER_SECOND
    timestamped_hits = hits.withColumn("hit_at", unix_micros("arrived_at"))
    alert_times = throttle(
        timestamped_hits.select("car", col("hit_at").alias("at")).distinct(),
        "car",
        cooldown_us,
    )
    first_hit = F.min(struct("arrived_at", "passage_id", "card", "arrived_s"))
    return (
        band_join(
            alert_times, timestamped_hits, ["car"], ("at", "hit_at"), 0, cooldown_us - 1
        )
        .groupBy("car", "at")
        .agg(first_hit.alias("first"), (count("*") - 1).alias("suppressed"))
        .select("car", "first.*", "suppressed")
    )


def _get_affected_alerts_and_hits(
    new_hits: DataFrame, hits_table: Table, alerts_table: Table, quiet_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return stored alerts whose cooldown ends after a plate's earliest new hit, and all hits to reprocess."""
    earliest_arrivals = new_hits.groupBy("car").agg(F.min("arrived_at").alias("since"))
    is_recent = col("arrived_s") >= lit(
        new_hits.agg(F.min("arrived_s") - quiet_seconds).first()[0]
    )
    cooldown_not_expired = (
        unix_micros("since") - unix_micros("arrived_at")
        < quiet_seconds * clock.MICROS_PER_SECOND
    )
    stale_alerts = (
        alerts_table.read(is_recent)
        .join(earliest_arrivals, "car")
        .filter(cooldown_not_expired)
        .drop("since")
    )
    replay_starts = (
        earliest_arrivals.union(stale_alerts.select("car", "arrived_at"))
        .groupBy("car")
        .agg(F.min("since").alias("since"))
    )
    pending_hits = (
        hits_table.read(is_recent)
        .join(replay_starts, "car")
        .filter(col("arrived_at") >= col("since"))
    )
    return stale_alerts, pending_hits.drop("since").distinct()


def start_watch_alerts(
    spark: SparkSession, job: Job, watchlist: str, quiet_seconds: int = COOLDOWN_SECONDS
) -> StreamingQuery:
    """Upsert at most one alert per watchlisted plate and cooldown into ``ALERTS``, reloading the list every batch.

    Alerts are keyed by passage, so a restart creates no duplicates; later hits only update the suppressed count.
    """
    hits_table = HITS.under(spark, job.output)
    alerts_table = ALERTS.under(spark, job.output)

    def write_batch(passages: DataFrame, batch_id: int) -> None:
        hits_table.append(
            passages.join(
                read_path(spark, watchlist, "watchlist"), "car", "left_semi"
            ).distinct(),
            batch_id,
        )
        new_hits = hits_table.written_by(batch_id)
        stale_alerts, pending_hits = (
            (None, new_hits)
            if alerts_table.is_new()
            else _get_affected_alerts_and_hits(
                new_hits, hits_table, alerts_table, quiet_seconds
            )
        )
        with cached(pending_hits):
            alerts_table.upsert(
                throttle_alerts(pending_hits, quiet_seconds),
                batch_id,
                instead_of=stale_alerts,
            )

    passages = job.source.stream(spark).filter(usable.all_not_null("car"))
    stream_df = passages.select(
        "passage_id",
        "car",
        "card",
        "arrived_at",
        clock.arrival_second().alias("arrived_s"),
    )
    return start_foreach_batch(
        stream_df, job, "watch_alerts", write_batch, reused=False
    )


def read_watch_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts written by :func:`start_watch_alerts`."""
    return ALERTS.read(spark, output).drop("arrived_s")


def watchlist_alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each watchlisted plate at most once every ten minutes to avoid flooding operators.

    Returns one row per alert, with the passage that triggered it. ``suppressed`` counts the plate's other passages
    that arrived within the next ten minutes; they do not extend the cooldown.
    """
    job = Job.over(spark, data_dir, "passages")
    start_watch_alerts(spark, job, table_path(data_dir, "watchlist")).awaitTermination()
    return read_watch_alerts(spark, job.output)
