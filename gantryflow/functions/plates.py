"""Column expressions for license plates."""

import string

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, md5, translate, unhex

# Function name that existing SQL queries use for the salted hash.
SQL_HASH_NAME = "hashMd5"

_SEPARATORS = " -·"
_FULL_WIDTH_OFFSET = 0xFF01 - ord("!")


def normalize_plate(plate: Column) -> Column:
    """Convert full-width characters to half-width, uppercase ASCII letters and remove separators."""
    mapping = {
        chr(code): chr(code - _FULL_WIDTH_OFFSET).upper()
        for code in range(0xFF01, 0xFF5F)
    }
    mapping.update(zip(string.ascii_lowercase, string.ascii_uppercase))
    half_width = translate(plate, "".join(mapping), "".join(mapping.values()))
    return translate(half_width, _SEPARATORS, "")


def document_id(plate: Column, epoch_second: Column) -> Column:
    """Build the passage document key ``<plate>_<epoch_second>``. Return null if either input is null."""
    return concat(plate, lit("_"), epoch_second.cast("string"))


def pseudonymize_plate(plate: Column, salt: str) -> Column:
    """Return the uppercase MD5 of the plate with the salt appended. A null plate is hashed as ``"null"``."""
    # hex() already returns uppercase and is much cheaper than the Unicode case mapping in upper().
    return F.hex(unhex(md5(concat(coalesce(plate, lit("null")), lit(salt)))))


def register_pseudonymize_function(
    spark: SparkSession, salt: str, name: str = SQL_HASH_NAME
) -> None:
    """Register a SQL equivalent of :func:`pseudonymize_plate`. Spark inlines the body, avoiding UDF overhead."""
    if not name.isidentifier():
        raise ValueError(f"not a function name: {name!r}")
    salt_literal = f"CAST(X'{salt.encode().hex()}' AS STRING)"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(plate STRING) RETURNS STRING "
        f"RETURN hex(unhex(md5(concat(coalesce(plate, 'null'), {salt_literal}))))"
    )
