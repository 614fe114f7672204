"""Records every passage of a watchlisted plate, picking up watchlist changes while the job runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json
from pyspark.sql.streaming import StreamingQuery

from gantryflow.plans.watch.history import with_history_position, record_json
from gantryflow.plans.watch.membership import filter_watched_messages
from gantryflow.sources import schemas
from gantryflow.sources.dataset import read_path, table_path
from gantryflow.storage.tables import Layout
from gantryflow.streaming.runner import Job, start_feed_batches

HISTORY = Layout(
    "watch_history", "car string, msg_id bigint, arrived_at timestamp, record string"
)


def start_watchlist_monitor(
    spark: SparkSession, job: Job, watchlist: str, changes: str | None = None
) -> StreamingQuery:
    """Append each message for a watchlisted plate to ``HISTORY`` as JSON. Hits are immutable and never expire.

    The list at ``watchlist`` and the changelog at ``changes`` are reloaded for every batch. With a
    changelog, a job processing a backlog finds the same hits as one that ran live.
    """
    history_table = HISTORY.under(spark, job.output)

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        watchlist_df = read_path(spark, watchlist, "watchlist")
        if changes is None:
            hits = messages.join(watchlist_df, "car", "left_semi")
        else:
            hits = filter_watched_messages(
                messages, watchlist_df, read_path(spark, changes, "watchlist_changes")
            )
        history_table.append(hits.withColumn("record", record_json()), batch_id)

    return start_feed_batches(spark, job, "watchlist_monitor", write_batch)


def read_watch_history(spark: SparkSession, output: str) -> DataFrame:
    """Read and decode the hits written by :func:`start_watchlist_monitor`, numbered newest first per plate."""
    hits = with_history_position(HISTORY.read(spark, output), "msg_id")
    decoded_hits = hits.withColumn("record", from_json("record", schemas.RECORD))
    return decoded_hits.select("msg_id", "record.*", "history_position")


def watchlist_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the passage history of each watchlisted plate, applying watchlist changes over time.

    Streams the stored feed through :func:`start_watchlist_monitor`. Returns one row per message whose plate was
    watchlisted at the end of its five-second batch; later edits are not retroactive. ``history_position`` is 1
    for a plate's latest hit.
    """
    job = Job.over(spark, data_dir, "passage_feed")
    watchlist, changes = (
        table_path(data_dir, name) for name in ("watchlist", "watchlist_changes")
    )
    start_watchlist_monitor(spark, job, watchlist, changes).awaitTermination()
    return read_watch_history(spark, job.output)
