"""Loads delivered ``card,lon,lat`` lines into the keyed checkpoint table, and accounts for every line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, get, lit, split, when

from gantryflow.operators.ordering import first_per_key
from gantryflow.plans.checkpoints.locations import parse_card_number, stored_position
from gantryflow.sources import schemas
from gantryflow.sources.dataset import read_path, read_table, table_path
from gantryflow.sources.text_files import read_deliveries, read_line_log
from gantryflow.storage.tables import Layout, Table
from gantryflow.storage.workspace import new_folder

CHECKPOINTS = Layout(
    "checkpoints",
    f"{schemas.CHECKPOINTS}, source_line_id bigint, delivered_at timestamp, file_name string",
    key=("card",),
    newest_by=("delivered_at", "file_name", "source_line_id"),
)
REJECTED_LINES = Layout(
    "_rejected_lines",
    f"{schemas.CHECKPOINT_LINES}, reason string, file_name string",
    key=("delivered_at", "file_name", "line_id"),
)

LINE_READERS = {
    "csv": read_deliveries,
    "line-log": read_line_log,
    "parquet": lambda spark, path: read_path(spark, path, "checkpoint_lines"),
}

# Requires a non-comma character after the second comma: at least three fields, ignoring trailing empty ones.
_HAS_THREE_FIELDS = r"\A[^,]*+,[^,]*+,++[^,]"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the first three fields as raw strings, and a rejection ``reason`` (``short``, ``no_key``) for invalid lines.

    Every comma is a delimiter; quotes and header lines get no special handling.
    Lines that did not come from a delivered file get a null ``file_name``.
    """
    if "file_name" not in lines.columns:
        lines = lines.withColumn("file_name", lit(None).cast("string"))
    fields = split("line_text", ",", 4)
    reason = when(~col("line_text").rlike(_HAS_THREE_FIELDS), "short").when(
        get(fields, 0) == "", "no_key"
    )
    parsed_cols = {
        name: get(fields, index) for index, name in enumerate(("card", "lon", "lat"))
    }
    return lines.withColumns({**parsed_cols, "reason": reason})


def accepted_entries(lines: DataFrame) -> DataFrame:
    """Return the accepted lines, projected to the checkpoint table schema."""
    accepted = parse_lines(lines).filter(col("reason").isNull())
    return accepted.select(
        "card",
        "lon",
        "lat",
        col("line_id").alias("source_line_id"),
        "delivered_at",
        "file_name",
    )


def union_entries(existing: DataFrame, lines: DataFrame) -> DataFrame:
    """Union the accepted lines with the existing rows, which have no source line or delivery time."""
    return accepted_entries(lines).unionByName(existing, allowMissingColumns=True)


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each card."""
    return first_per_key(
        entries, ["card"], [desc(name) for name in CHECKPOINTS.newest_by]
    )


def load_lines(lines: DataFrame, path: str, seed_df: DataFrame | None = None) -> Table:
    """Upsert lines into the checkpoint table at ``path``, in one atomic write, and quarantine the rejected ones.

    Each card keeps its latest delivery regardless of load order, so loads are idempotent and late-arriving
    deliveries are safe. Ties on delivery time go to the file whose name sorts last.
    ``seed_df`` seeds the table if it does not exist yet.
    """
    spark = lines.sparkSession
    table = Table(spark, path, CHECKPOINTS)
    rejected_lines_table(spark, path).upsert(
        parse_lines(lines).filter(col("reason").isNotNull())
    )
    should_seed = seed_df is not None and table.is_new()
    table.upsert(
        get_latest_entries(
            union_entries(seed_df, lines) if should_seed else accepted_entries(lines)
        )
    )
    return table


def load_checkpoints(
    spark: SparkSession,
    source_dir: str,
    path: str,
    seed_df: DataFrame | None = None,
    file_format: str = "csv",
) -> Table:
    """Run :func:`load_lines` on the files in ``source_dir``, in one of the formats of ``LINE_READERS``."""
    return load_lines(LINE_READERS[file_format](spark, source_dir), path, seed_df)


def rejected_lines_table(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table stored alongside the checkpoint table at ``path``."""
    return Table(spark, path.rstrip("/") + REJECTED_LINES.name, REJECTED_LINES)


def read_current_checkpoints(spark: SparkSession, path: str) -> DataFrame:
    """Read the current checkpoints from a table maintained by the loader or from plain Parquet."""
    table = Table(spark, path, CHECKPOINTS)
    return read_path(spark, path, "checkpoints") if table.is_new() else table.read()


def audit_lines(lines: DataFrame) -> DataFrame:
    """Classify each line as ``short``, ``no_key``, ``superseded``, ``bad_key``, ``bad_coordinates`` or ``loaded``.

    The latest entries are joined back on ``line_id``, so a hot key in a delivery does not skew the join.
    """
    status = (
        when(parse_card_number(col("card")).isNull(), "bad_key")
        .when(stored_position().isNull(), "bad_coordinates")
        .otherwise("loaded")
    )
    latest_entries = get_latest_entries(accepted_entries(lines))
    latest_statuses = latest_entries.select(
        col("source_line_id").alias("line_id"), status.alias("verdict")
    )
    return (
        parse_lines(lines)
        .join(latest_statuses, "line_id", "left")
        .select(
            "line_id",
            when(col("reason").isNull(), col("card")).alias("card"),
            coalesce("reason", "verdict", lit("superseded")).alias("status"),
        )
    )


def checkpoint_load_job(
    spark: SparkSession,
    data_dir: str,
    deliveries: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Load deliveries of ``card,lon,lat`` lines into the checkpoint table, which gives passages their coordinates.

    Loads the folder ``deliveries``, or else the stored lines, into a copy of the stored checkpoints. One row
    per ``card``, all values as unchanged text. A card's last line wins; ``source_line_id`` names it, and is
    null where the stored row stayed.
    """
    if deliveries is None:
        deliveries = table_path(data_dir, "checkpoint_lines")
        file_format = "parquet"
    target_path = f"{new_folder(spark, 'load')}/checkpoints"
    existing = read_table(spark, data_dir, "checkpoints")
    return (
        load_checkpoints(spark, deliveries, target_path, existing, file_format)
        .read()
        .drop("delivered_at", "file_name")
    )


def checkpoint_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status of each delivered checkpoint line, so that the supplier can fix invalid ones.

    Returns one row per line. ``status`` is the first that applies of: ``short`` (fewer than three fields), ``no_key``,
    ``superseded`` by a later line, ``bad_key`` (no passage can match it), ``bad_coordinates`` and ``loaded``.
    """
    return audit_lines(read_table(spark, data_dir, "checkpoint_lines"))
