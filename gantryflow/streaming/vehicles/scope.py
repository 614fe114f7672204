"""Limits incremental processing to the stored history that a batch of sightings can affect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gantryflow.functions import clock
from gantryflow.storage.pruning import Stretches
from gantryflow.storage.tables import Table


class BatchScope:
    """A batch's time ranges per plate, padded by ``lookback_seconds`` and ``lookahead_seconds``."""

    def __init__(
        self, sightings: DataFrame, lookback_seconds: int, lookahead_seconds: int
    ):
        self._plates = sightings.select("car")
        self._spans = sightings.groupBy(
            col("car").alias("_car"), clock.slot("time_s", clock.DAY)
        ).agg(
            (F.min("time_s") - lookback_seconds).alias("_low"),
            (F.max("time_s") + lookahead_seconds).alias("_high"),
        )

    def keep(self, df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        """Filter to rows whose interval from ``start_col`` to ``end_col`` overlaps the scope."""
        overlaps = (
            (col("car") == col("_car"))
            & (col(start_col) <= col("_high"))
            & (col(end_col) >= col("_low"))
        )
        return df.join(self._spans, overlaps, "left_semi")

    def read(self, table: Table, start_col: str, end_col: str) -> DataFrame:
        """Apply :meth:`keep` to a table, scanning only the scope's time ranges and shuffling only its plates."""
        time_ranges = Stretches.of(self._spans, col("_low"), col("_high"))
        return self.keep(
            table.read(time_ranges.meet(start_col, end_col), self._plates),
            start_col,
            end_col,
        )
