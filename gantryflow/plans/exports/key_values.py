"""Format results as the string keys and values expected by the dashboards' key-value store.

Inputs use the schemas of the streaming jobs' tables. ``now`` is the reference timestamp for computing
the remaining TTL; ``ttl_seconds`` is null for keys that never expire.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    greatest,
    inline,
    least,
    lit,
    struct,
    timestamp_seconds,
    unix_micros,
)

from gantryflow.functions import clock
from gantryflow.plans.feed import metrics
from gantryflow.plans.feed.decode import feed_decode
from gantryflow.plans.watch.history import with_history_position, record_json
from gantryflow.plans.watch.membership import filter_watched_messages
from gantryflow.sources.dataset import read_table
from gantryflow.storage.tables import Layout
from gantryflow.storage.workspace import materialize, new_folder

# The key prefixes and field names that the dashboards read.
DAY_FLOW_PREFIX = "SumCardOnDayFlux"
DAY_VEHICLES_PREFIX = "SumRoadOnDayFlux"
DAY_PLATES_PREFIX = "SumRoadOnDayFluxCars"
WINDOW_FLOW_PREFIX = "SumCardOnWindowFlux"
WINDOW_SPEED_PREFIX = "SumReadAvgSpeed"
WATCH_HISTORY_PREFIX = "dcs"
SPEED_FIELDS = {"avgSpeed": "avg_speed", "sumCar": "sum_car"}

DAY_KEYS = Layout(
    "day_keys",
    "result_key string, result_value string, ttl_seconds bigint",
    followed=True,
)
WINDOW_KEYS = Layout(
    "window_keys",
    "result_key string, field string, result_value string, ttl_seconds bigint",
    followed=True,
)
SET_KEYS = Layout(
    "set_keys", "result_key string, member string, ttl_seconds bigint", followed=True
)
LIST_KEYS = Layout(
    "list_keys", "result_key string, list_index bigint, element string", followed=True
)

_ROAD_DAY_KEY = ["day", "road_id"]


def _key(separator: str, prefix: str, *parts: Column | str) -> Column:
    return concat_ws(separator, lit(prefix), *parts).alias("result_key")


def _value(column: str) -> Column:
    return col(column).cast("string").alias("result_value")


def _ttl(now: Column) -> Column:
    """Return the seconds until ``expires_at``, rounded up and clamped between 0 and the full TTL."""
    remaining_s = -clock.slot(
        unix_micros(now) - unix_micros("expires_at"), clock.MICROS_PER_SECOND
    )
    return least(greatest(remaining_s, lit(0)), lit(clock.RESULT_TTL)).alias(
        "ttl_seconds"
    )


def card_count_key(separator: str) -> Column:
    """Build the counter key for a ``day`` and ``card``. These two are joined by a colon regardless of ``separator``."""
    return _key(separator, DAY_FLOW_PREFIX, concat_ws(":", "day", "card"))


def road_count_key(separator: str) -> Column:
    """Build the counter key for a ``day`` and ``road_id``."""
    return _key(separator, DAY_VEHICLES_PREFIX, *_ROAD_DAY_KEY)


def road_set_key(separator: str) -> Column:
    """Build the plate set key for a ``day`` and ``road_id``."""
    return _key(separator, DAY_PLATES_PREFIX, *_ROAD_DAY_KEY)


def build_day_keys(
    day_flow: DataFrame, day_vehicles: DataFrame, now: Column, separator: str = ":"
) -> DataFrame:
    """Build key-value rows for the daily checkpoint and road counters."""
    card_key = card_count_key(separator)
    road_key = road_count_key(separator)
    value_columns = _value("flux"), _ttl(now)
    return day_flow.select(card_key, *value_columns).union(
        day_vehicles.select(road_key, *value_columns)
    )


def build_window_keys(
    window_flow: DataFrame, window_speed: DataFrame, now: Column, separator: str = ":"
) -> DataFrame:
    """Format checkpoint flow as scalar values with a null ``field``, and road speed as two-field records."""
    fields = array(
        *(
            struct(lit(field).alias("field"), _value(column))
            for field, column in SPEED_FIELDS.items()
        )
    )
    road_key = _key(separator, WINDOW_SPEED_PREFIX, "window_end", "road_id")
    speeds = window_speed.select(road_key, inline(fields), _ttl(now))
    flows = window_flow.select(
        _key(separator, WINDOW_FLOW_PREFIX, "window_end", "card"), _value("flux")
    )
    return speeds.unionByName(flows, allowMissingColumns=True)


def build_plate_set_keys(
    plates: DataFrame, expirations: DataFrame, now: Column, separator: str = ":"
) -> DataFrame:
    """Return one row per distinct ``day``, ``road_id`` and ``car``, for roads and days that have an ``expires_at``."""
    plates_with_expiry = plates.join(expirations, _ROAD_DAY_KEY)
    return plates_with_expiry.select(
        road_set_key(separator), col("car").alias("member"), _ttl(now)
    )


def build_watch_history_keys(history: DataFrame, separator: str = ":") -> DataFrame:
    """Return each watched plate's list of JSON records, one row per element. Index 0 is the most recent."""
    index = (col("history_position") - 1).alias("list_index")
    key = _key(separator, WATCH_HISTORY_PREFIX, "car")
    return with_history_position(history, "msg_id").select(
        key, index, col("record").alias("element")
    )


def _latest_arrival(spark: SparkSession, data_dir: str) -> Column:
    return read_table(spark, data_dir, "passage_feed").agg(F.max("arrived_at")).scalar()


def _written(layout: Layout, df: DataFrame) -> DataFrame:
    table = layout.under(df.sparkSession, new_folder(df.sparkSession, "keys"))
    table.append(df)
    return table.read()


def result_key_export(
    spark: SparkSession, data_dir: str, separator: str = ":"
) -> DataFrame:
    """Export the daily checkpoint and road counts as the string keys and values that the dashboards read.

    Writes and returns one row per day and checkpoint and one per day and road in the stored feed.
    ``ttl_seconds`` is the remainder of the key's 24-hour TTL as of the feed's latest arrival. When run as a
    deployment job, it instead exports changes from the running core jobs, including windows, plate sets and histories.
    """
    messages = materialize(
        feed_decode(spark, data_dir).select(
            "time", "card", "road_id", "car", "arrived_at"
        )
    )
    now = _latest_arrival(spark, data_dir)
    return _written(
        DAY_KEYS,
        build_day_keys(
            metrics.day_flow(messages), metrics.day_vehicles(messages), now, separator
        ),
    )


def window_key_export(
    spark: SparkSession, data_dir: str, separator: str = ":"
) -> DataFrame:
    """Export checkpoint flow and road speed per window as the keys, fields and values that the dashboards read.

    Writes and returns one row per window and checkpoint, without ``field`` or TTL, and two per window and
    road, for the mean speed and the count.
    """
    messages = materialize(
        feed_decode(spark, data_dir).select("card", "road_id", "speed", "arrived_at")
    )
    counts = metrics.window_flow(
        messages,
        clock.arrival_second(),
        zeros_in=metrics.reported_window_bounds(messages),
    )
    flow = counts.withColumn("window_end", clock.format_minute("window_end_s"))
    speed = metrics.window_speed_sums(messages, clock.arrival_second()).select(
        "*",
        metrics.mean_speed(),
        clock.format_second("window_end_s").alias("window_end"),
        clock.expiration_time(timestamp_seconds("window_end_s")).alias("expires_at"),
    )
    return _written(
        WINDOW_KEYS,
        build_window_keys(flow, speed, _latest_arrival(spark, data_dir), separator),
    )


def plate_set_key_export(
    spark: SparkSession, data_dir: str, separator: str = ":"
) -> DataFrame:
    """Export the distinct plates in each road's daily count as sets for a key-value store.

    Writes and returns one row per set key and ``member`` in the stored feed, with the set's remaining TTL.
    """
    visits = materialize(metrics.road_visits(feed_decode(spark, data_dir)))
    plates = visits.select(*_ROAD_DAY_KEY, "car").distinct()
    expirations = visits.groupBy(*_ROAD_DAY_KEY).agg(
        clock.expiration_time(F.max("arrived_at")).alias("expires_at")
    )
    return _written(
        SET_KEYS,
        build_plate_set_keys(
            plates, expirations, _latest_arrival(spark, data_dir), separator
        ),
    )


def watch_history_key_export(
    spark: SparkSession, data_dir: str, separator: str = ":"
) -> DataFrame:
    """Export each watched plate's hits as a list of JSON records for a key-value store.

    Writes and returns one row per hit in the stored feed. ``list_index`` is 0 for a plate's most recent hit.
    """
    watchlist, changes = (
        read_table(spark, data_dir, name) for name in ("watchlist", "watchlist_changes")
    )
    hits = filter_watched_messages(
        materialize(feed_decode(spark, data_dir)), watchlist, changes
    )
    history = materialize(
        hits.select("car", "msg_id", "arrived_at", record_json().alias("record"))
    )
    return _written(LIST_KEYS, build_watch_history_keys(history, separator))
