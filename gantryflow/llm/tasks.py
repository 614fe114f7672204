"""Helpers for running Arrow functions on size-bounded batches in Spark tasks and materializing the results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from gantryflow.session import default_settings
from gantryflow.storage.files import Location
from gantryflow.storage.workspace import new_folder

Batches = Iterator[pa.RecordBatch]

# Added to each row's text size so that a run of empty texts still fills a batch.
_ROW_OVERHEAD_BYTES = 64

# A step's shuffle files are no longer needed once its output is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Without this, AQE leaves a skewed join key in one task if splitting it would add a shuffle to the next join.
_SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_PACKAGE_DIR = Path(__file__).parents[1]
_LIBRARY_SHIPPED_TO = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, unless it was loaded from an archive."""
    context = spark.sparkContext
    if context in _LIBRARY_SHIPPED_TO or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
            )
    target = Location(spark, f"{new_folder(spark, 'code')}.zip")
    target.create_bytes(buffer.getvalue())
    context.addPyFile(target.path)
    _LIBRARY_SHIPPED_TO.add(context)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this library to the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Apply ``func`` to batches of whole rows with about ``batch_bytes`` of ``text``, which must not be null."""
    return map_batches(
        df,
        lambda batches: map(func, rebatch_by_text_size(batches, batch_bytes)),
        schema,
    )


def rebatch_by_text_size(batches: Batches, target_bytes: int) -> Batches:
    """Regroup rows into batches, ending each batch at the row that brings its text size to ``target_bytes``."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        while len(batch):
            num_rows = int(np.searchsorted(np.cumsum(sizes), remaining_bytes)) + 1
            buffer.append(batch[:num_rows])
            remaining_bytes -= sizes[:num_rows].sum()
            batch, sizes = batch[num_rows:], sizes[num_rows:]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)


class StepWriter:
    """Materializes a run's intermediate results as Parquet in the shared directory, so they survive executor loss."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written = 0
        self.folder = new_folder(spark, "steps")

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, so that it is computed only once."""
        return self._write(df, {"compression": "zstd"})

    def keep_blocks(self, blocks: DataFrame) -> DataFrame:
        """Like :meth:`keep`, but for pre-compressed, multi-megabyte rows that are written and read one at a time."""
        one_row_per_group = {
            "parquet.block.size": 2**20,
            "parquet.page.size.row.check.min": 1,
        }
        return self._write(
            blocks,
            {
                "compression": "none",
                "parquet.enable.dictionary": False,
                **one_row_per_group,
            },
        )

    def _write(self, df: DataFrame, options: dict) -> DataFrame:
        self._written += 1
        path = f"{self.folder}/{self._written}"
        with freeing_shuffles(self._spark), default_settings(
            self._spark, _SKEW_JOIN_CONF
        ):
            df.write.options(**options).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def kept(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory. The files are retained because a returned result will read them."""
    return StepWriter(df.sparkSession).keep(df)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[StepWriter]:
    """Yield a :class:`StepWriter` with a temporary directory that is deleted on exit."""
    steps = StepWriter(spark)
    try:
        yield steps
    finally:
        Location(spark, steps.folder).discard()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action that runs within the context."""
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        yield
