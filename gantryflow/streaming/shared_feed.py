"""Shares decoded batches between jobs that process the same backlog, since decoding dominates their cost."""

import threading
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from gantryflow.plans.feed import decode
from gantryflow.sources.streams import ParquetSource
from gantryflow.storage.files import Location


class SharedFeed:
    """A feed that caches decoded batches in a temporary directory under ``parent`` until the ``with`` block exits.

    Each job still tracks its own offsets in the source files, so it can also be run independently at any time.
    The first job to reach a batch of files decodes it, and jobs with the same set of files reuse the result.
    """

    def __init__(self, feed: ParquetSource, parent: Location):
        self.feed = feed
        self._folder = parent / f"_decoded-{uuid.uuid4().hex}"
        self._lock = threading.Lock()
        self._turns = defaultdict(threading.Lock)
        self._written = {}

    def __enter__(self) -> "SharedFeed":
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.discard()

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the raw feed as a streaming DataFrame."""
        return self.feed.stream(spark)

    def stored(self, spark: SparkSession) -> DataFrame:
        """Read the currently stored raw rows as a batch DataFrame."""
        return self.feed.stored(spark)

    def decoded(self, files_df: DataFrame) -> DataFrame:
        """Return the decoded messages for a ``file_names`` batch, with all message columns and the reject column."""
        spark = files_df.sparkSession
        files = tuple(sorted(row.file for row in files_df.distinct().collect()))
        with self._lock:
            batch_lock = self._turns[files]
        with batch_lock:
            if files not in self._written:
                messages = decode.decode_with_rejects(
                    self.feed.rows_in(spark, files), decode.MESSAGE_COLUMNS
                )
                path = (self._folder / uuid.uuid4().hex).path
                messages.write.parquet(path)
                self._written[files] = messages.schema, path
        schema, path = self._written[files]
        return spark.read.schema(schema).parquet(path)
