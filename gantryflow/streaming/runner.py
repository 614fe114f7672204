"""Shared streaming job infrastructure: configuration, micro-batch execution and quarantine of invalid messages.

Spark checkpoints a job's offsets and state in its state directory and replays an uncommitted batch after a
restart. Result tables skip batches that are already committed. Together these give exactly-once semantics.

No job sets a watermark. A camera can upload days late and a clock can run hours ahead, and
either would make a watermark drop valid rows.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gantryflow.functions import clock
from gantryflow.plans.feed import decode
from gantryflow.session import default_settings, is_local
from gantryflow.sources import schemas
from gantryflow.sources.dataset import table_path
from gantryflow.sources.streams import ParquetSource, Source
from gantryflow.storage.files import Location
from gantryflow.storage.workspace import cached, new_folder
from gantryflow.streaming.shared_feed import SharedFeed

BatchWriter = Callable[[DataFrame, int], None]

# Per-query defaults, applied unless the deployment overrides them.
_QUERY_SETTINGS = {
    # A few panes expand into many windows, so even a small shuffle is worth spreading across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A batch is cached for only a few seconds, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Keep state off-heap and upload only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_IDENTITY_FILE = "_job"


@dataclass(frozen=True)
class Job:
    """Configuration for a streaming job.

    Attributes:
        source: the input source.
        output: the directory for result tables.
        state: the Spark checkpoint directory for offsets and state.
        time_zone: the time zone for day boundaries and formatted window ends.
        batch_seconds: the trigger interval in seconds.
        drain: stop after processing the input available at startup.
    """

    source: Source
    output: str
    state: str
    time_zone: str = clock.UTC
    batch_seconds: int = 5
    drain: bool = False

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, table: str, time_zone: str = clock.UTC
    ) -> "Job":
        """Create a one-off job over a table in ``data_dir``, with new output and state directories."""
        job_dir = new_folder(spark, "job")
        source = ParquetSource(table_path(data_dir, table), schemas.TABLES[table])
        return cls(
            source, f"{job_dir}/output", f"{job_dir}/state", time_zone, drain=True
        )


def start_foreach_batch(
    stream_df: DataFrame,
    job: Job,
    name: str,
    write_batch: BatchWriter,
    reused: bool = True,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``. ``reused`` caches it for repeated reads."""

    def write_cached(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_batch(batch_df, batch_id)

    return _start_query(
        stream_df, job, name, write_cached if reused else write_batch, "append"
    )


def start_stateful_aggregation(
    aggregated_df: DataFrame, job: Job, name: str, write_batch: BatchWriter
) -> StreamingQuery:
    """Maintain an aggregation in Spark's state store and pass each batch's updated rows to ``write_batch``."""

    def write_cached(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # State is committed only if the whole batch is evaluated, so force that even when the tables skip it.
            batch_df.write.format("noop").mode("append").save()
            write_batch(batch_df, batch_id)

    return _start_query(aggregated_df, job, name, write_cached, "update")


def start_feed_batches(
    spark: SparkSession,
    job: Job,
    name: str,
    write_batch: BatchWriter,
    columns: Sequence[str] = decode.MESSAGE_COLUMNS,
) -> StreamingQuery:
    """Decode the feed once, quarantine invalid messages and pass ``columns`` of the valid ones to ``write_batch``."""
    source = job.source
    write_with_quarantine = _with_quarantine(spark, job, write_batch)
    if not isinstance(source, SharedFeed):
        return start_foreach_batch(
            decode.decode_with_rejects(source.stream(spark), columns),
            job,
            name,
            write_with_quarantine,
        )

    def write_shared(files_df: DataFrame, batch_id: int) -> None:
        with cached(source.decoded(files_df).select(*columns, "_reject")) as batch_df:
            # Materialize the cache so joins are planned from the in-memory size, not the compressed file size.
            batch_df.count()
            write_with_quarantine(batch_df, batch_id)

    return start_foreach_batch(
        source.feed.file_names(spark), job, name, write_shared, reused=False
    )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. Stop the rest if one fails, even at startup, or the wait is interrupted."""
    with ExitStack() as stack:
        running = []
        for query in queries:
            stack.callback(query.stop)
            running.append(query)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]


def _with_quarantine(
    spark: SparkSession, job: Job, write_valid: BatchWriter
) -> BatchWriter:
    quarantine_table = decode.QUARANTINE.under(spark, job.output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = decode.split_rejects(batch_df)
        write_valid(valid_df, batch_id)
        if not rejected_df.isEmpty():
            quarantine_table.append(rejected_df, batch_id)

    return write_batch


def _start_query(
    stream_df: DataFrame,
    job: Job,
    name: str,
    write_batch: BatchWriter,
    output_mode: str,
) -> StreamingQuery:
    spark = stream_df.sparkSession
    trigger = (
        {"availableNow": True}
        if job.drain
        else {"processingTime": f"{job.batch_seconds} seconds"}
    )
    writer = (
        stream_df.writeStream.queryName(f"{name}-{_resolve_identity_token(spark, job)}")
        .option("checkpointLocation", job.state)
        .outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    settings = dict(_QUERY_SETTINGS)
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        return writer.start()


def _resolve_identity_token(spark: SparkSession, job: Job) -> str:
    """Get or create the token that links an output directory to its state directory. Raise on a mismatch.

    Batch IDs are only meaningful within one state directory. New state with existing tables would skip
    batches; existing state with new tables would omit previously processed data.
    """
    output_token_file, state_token_file = (
        Location(spark, directory) / _IDENTITY_FILE
        for directory in (job.output, job.state)
    )
    if not state_token_file.exists() and not output_token_file.exists():
        state_token_file.create_text(uuid.uuid4().hex[:12])
    if (
        not output_token_file.exists()
        and not (Location(spark, job.state) / "offsets").names()
    ):
        output_token_file.create_text(state_token_file.read_text())
    tokens = {
        file.read_text() if file.exists() else None
        for file in (output_token_file, state_token_file)
    }
    if len(tokens) > 1:
        raise ValueError(
            f"the tables in {job.output} were not written with the state in {job.state}"
        )
    return tokens.pop()
