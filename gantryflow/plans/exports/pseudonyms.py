"""Export pseudonymised passages for analysts who are not authorised to see plates.

Plates are short, so anyone who knows the salt can recover them by brute force. Keep the salt secret.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gantryflow.functions.plates import (
    pseudonymize_plate,
    register_pseudonymize_function,
)
from gantryflow.sources.dataset import read_passages
from gantryflow.storage.workspace import new_folder

EXAMPLE_SALT = "roadsalt"

_PASSTHROUGH_COLUMNS = (
    "city_code",
    "county_code",
    "card",
    "camera_id",
    "orientation",
    "road_id",
    "time_s",
    "speed",
)


def pseudonymise(passages: DataFrame, salt: str) -> DataFrame:
    """Deduplicate passages and replace each plate with a salted hash. Equal plates get equal hashes."""
    unique_passages = passages.select(
        "passage_id", "car", *_PASSTHROUGH_COLUMNS
    ).distinct()
    return unique_passages.select(
        "passage_id",
        pseudonymize_plate(col("car"), salt).alias("car_hash"),
        *_PASSTHROUGH_COLUMNS
    )


def export_pseudonymised(passages: DataFrame, output_dir: str, salt: str) -> DataFrame:
    """Write the output of :func:`pseudonymise` as Parquet and read it back. ``output_dir`` must not exist yet."""
    pseudonymised = pseudonymise(passages, salt)
    pseudonymised.write.parquet(output_dir)
    return passages.sparkSession.read.schema(pseudonymised.schema).parquet(output_dir)


def plate_pseudonym_export(
    spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT
) -> DataFrame:
    """Export passages with each plate replaced by a salted hash, for analysts not authorised to see plates.

    Writes and returns one row per ``passage_id``. Equal plates get the same ``car_hash``. The hash is also
    registered as a SQL function, so that someone who knows the salt can look up a plate.
    """
    register_pseudonymize_function(spark, salt)
    return export_pseudonymised(
        read_passages(spark, data_dir), new_folder(spark, "pseudonyms"), salt
    )
