"""Tiered retention for passages: recent days stay in full, older ones are pseudonymized, the oldest keep only counts.

Rows are stored under ``passages/tier=.../write=.../arrival_day=...``, and the daily counts table records each day's
active tier. A day's hashed rows are written first, then a single upsert stores its counts and switches its tier, and
only then are its old rows deleted. Hashes are always computed from the raw rows, so a run can safely be interrupted
or repeated at any point.
"""

import uuid
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from gantryflow.functions import clock, usable
from gantryflow.functions.plates import pseudonymize_plate
from gantryflow.plans.exports.pseudonyms import EXAMPLE_SALT
from gantryflow.sources import schemas
from gantryflow.sources.dataset import read_passages
from gantryflow.storage.files import Location
from gantryflow.storage.tables import Layout
from gantryflow.storage.workspace import new_folder

FULL, HASHED, SUMMARY = TIERS = ("full", "hashed", "summary")
# Ages in days at which a day moves to the hashed and summary tiers.
HASH_AGE, SUMMARY_AGE = 3, 10

_GROUP_KEY = ("arrival_day", "card")
DAILY_COUNTS = Layout(
    "daily_counts",
    "arrival_day date, card bigint, tier string, passages bigint, vehicles bigint",
    key=_GROUP_KEY,
    time="arrival_day",
)
_ROW_SCHEMA = f"{schemas.PASSAGES}, tier string, write string, arrival_day date"


class _PartitionFolder(NamedTuple):
    """A partition folder holding one day's rows from a single write."""

    tier: str
    write: str
    day: date

    @property
    def folder(self) -> str:
        return f"tier={self.tier}/write={self.write}/arrival_day={self.day}"


class PassageStore:
    """Passages partitioned by UTC arrival day, each day in one of the ``TIERS``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = Location(spark, folder) / "passages"
        self._counts = DAILY_COUNTS.under(spark, folder)
        self._written_here: set[str] = set()

    def add(self, passages: DataFrame) -> None:
        """Append passages that are not yet stored. Days that have begun to age are closed and accept no new rows."""
        partitions = self._parts()
        closed_days = {
            *self._tiers(),
            *(partition.day for partition in partitions if partition.tier == HASHED),
        }
        incoming = passages.withColumn(
            "arrival_day", clock.to_local_date(clock.arrival_second())
        )
        new_rows = incoming.filter(~col("arrival_day").isin(closed_days)).distinct()
        existing_rows = self._rows(
            partition for partition in partitions if partition.day not in closed_days
        )
        self._write(new_rows.join(existing_rows, "passage_id", "left_anti"), FULL)

    def age(
        self,
        salt: str,
        today: date | None = None,
        hash_age: int = HASH_AGE,
        summary_age: int = SUMMARY_AGE,
    ) -> None:
        """Move days that are due to their target tier. Other days are unchanged, and no day moves to an earlier tier.

        ``today`` defaults to the latest stored day. Superseded partitions are deleted if this instance wrote them,
        and are otherwise listed by :meth:`obsolete_folders`.
        """
        if not 0 <= hash_age <= summary_age:
            raise ValueError(
                "the age for hashing must lie between 0 and the age for summaries"
            )
        partitions, tiers = self._parts(), self._tiers()
        days = {*tiers, *(partition.day for partition in partitions)}
        today = today or max(days, default=None)
        target_tiers = {
            day: TIERS[
                sum((today - day).days >= age for age in (hash_age, summary_age))
            ]
            for day in days
        }
        transitions = {
            day: tier
            for day, tier in target_tiers.items()
            if _is_earlier_tier(tiers.get(day, FULL), tier)
        }
        raw_partitions = [
            p
            for p in partitions
            if p.tier == FULL and p.day in transitions and p.day not in tiers
        ]

        hashed_days = {
            partition.day for partition in partitions if partition.tier == HASHED
        }
        if to_hash := [
            p
            for p in raw_partitions
            if transitions[p.day] == HASHED and p.day not in hashed_days
        ]:
            hashed_plate = when(
                usable.all_not_null("car"), pseudonymize_plate(col("car"), salt)
            )
            self._write(self._rows(to_hash).withColumn("car", hashed_plate), HASHED)
        if transitions:
            self._switch(transitions, self._rows(raw_partitions))
        for partition in self._superseded():
            if partition.write in self._written_here:
                (self._root / partition.folder).discard()

    def passages(self) -> DataFrame:
        """Return the retained rows with their ``tier`` and ``arrival_day``."""
        tiers = self._tiers()
        return self._rows(
            partition
            for partition in self._parts()
            if partition.tier == tiers.get(partition.day, FULL)
        )

    def inventory(self) -> DataFrame:
        """Summarize ingested and retained data per day and checkpoint."""
        is_raw = col("tier") == FULL
        grouped = self.passages().groupBy(*_GROUP_KEY, "tier")
        retained = grouped.agg(
            count_if(is_raw).alias("passages"),
            count_distinct(when(is_raw, col("car"))).alias("vehicles"),
            count("*").alias("stored_rows"),
            F.min("car").alias("min_car"),
        )
        counts = retained.unionByName(
            self._counts.read().withColumn("stored_rows", lit(0)),
            allowMissingColumns=True,
        )
        sums = (
            F.sum(name).alias(name) for name in ("passages", "vehicles", "stored_rows")
        )
        return counts.groupBy(*_GROUP_KEY, "tier").agg(
            *sums, F.min("min_car").alias("min_car")
        )

    def obsolete_folders(self) -> list[str]:
        """List superseded folders left by earlier runs. Readers ignore them, but they may contain plaintext plates."""
        return [
            f"{self._root.path}/{partition.folder}"
            for partition in sorted(self._superseded())
        ]

    def _switch(self, transitions: dict[date, str], raw_rows: DataFrame) -> None:
        """Commit the tier transitions. Each day is counted only once, while it still has its raw plates."""
        day = col("arrival_day")
        new_counts = raw_rows.groupBy(*_GROUP_KEY).agg(
            count("*").alias("passages"), count_distinct("car").alias("vehicles")
        )
        counts = new_counts.unionByName(
            self._counts.read(day.isin(list(transitions))).drop("tier")
        )
        is_hashed = day.isin(
            [arrival_day for arrival_day, tier in transitions.items() if tier == HASHED]
        )
        self._counts.upsert(
            counts.withColumn("tier", when(is_hashed, HASHED).otherwise(SUMMARY))
        )

    def _tiers(self) -> dict[date, str]:
        """Return the active tier of each day that has left the full tier."""
        return dict(
            self._counts.read().select("arrival_day", "tier").distinct().collect()
        )

    def _parts(self) -> list[_PartitionFolder]:
        return [
            _PartitionFolder(tier, write_id, date.fromisoformat(day))
            for tier in _partition_values(self._root)
            for write_id in _partition_values(self._root / f"tier={tier}")
            for day in _partition_values(self._root / f"tier={tier}/write={write_id}")
        ]

    def _superseded(self) -> list[_PartitionFolder]:
        tiers = self._tiers()
        return [
            p for p in self._parts() if _is_earlier_tier(p.tier, tiers.get(p.day, FULL))
        ]

    def _rows(self, partitions: Iterable[_PartitionFolder]) -> DataFrame:
        paths = [f"{self._root.path}/{partition.folder}" for partition in partitions]
        reader = self._spark.read.schema(_ROW_SCHEMA).option(
            "basePath", self._root.path
        )
        return (
            reader.parquet(*paths)
            if paths
            else self._spark.createDataFrame([], _ROW_SCHEMA).limit(0)
        ).drop("write")

    def _write(self, df: DataFrame, tier: str) -> None:
        write_id = uuid.uuid4().hex
        folder = self._root / f"tier={tier}"
        staging = folder / f"_writing-{write_id}"
        try:
            df.drop("tier").write.partitionBy("arrival_day").parquet(staging.path)
            staging.publish_as(folder / f"write={write_id}")
        except Exception:
            staging.discard()
            raise
        self._written_here.add(write_id)


def _is_earlier_tier(tier: str, other: str) -> bool:
    return TIERS.index(tier) < TIERS.index(other)


def _partition_values(folder: Location) -> list[str]:
    return [name.partition("=")[2] for name in folder.names() if "=" in name]


def passage_retention_job(
    spark: SparkSession,
    data_dir: str,
    salt: str = EXAMPLE_SALT,
    today: str | None = None,
    hash_age: int = HASH_AGE,
    summary_age: int = SUMMARY_AGE,
) -> DataFrame:
    """Apply the retention policy: keep raw plates for only a few days and individual passages slightly longer.

    Loads a :class:`PassageStore` and ages it as of ``today`` (``yyyy-MM-dd``), which defaults to the latest arrival
    day. Returns one row per ``arrival_day`` and ``card``, including null. ``passages`` and ``vehicles`` count the
    ingested ids and plates; ``stored_rows`` and ``min_car`` describe what is retained in the day's ``tier``.
    """
    store = PassageStore(spark, new_folder(spark, "retention"))
    store.add(read_passages(spark, data_dir))
    store.age(salt, date.fromisoformat(today) if today else None, hash_age, summary_age)
    return store.inventory()
