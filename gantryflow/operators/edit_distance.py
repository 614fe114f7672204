"""Fuzzy join for texts within edit distance 1, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    col,
    explode,
    greatest,
    lit,
    overlay,
    sequence,
    shiftright,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

# Hashing every deletion is quadratic in the text length, so longer texts are keyed by their prefix and suffix.
LONG_TEXT_THRESHOLD = 512


def join_within_one_edit(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    length_threshold: int = LONG_TEXT_THRESHOLD,
) -> DataFrame:
    """Return all pairs of rows whose texts are equal or differ by one code point, with their edit ``distance``.

    Two such texts become equal after deleting at most one code point from each, so an equi-join on
    those variants finds every pair. The number of texts sharing a variant is bounded by its length times
    the alphabet size. The inputs must have distinct rows and no column names in common.
    """
    return (
        _explode_join_keys(left, left_col, length_threshold)
        .join(_explode_join_keys(right, right_col, length_threshold), "_variant")
        .drop("_variant")
        .filter(_is_within_one_edit(col(left_col), col(right_col)))
        .distinct()
        .withColumn("distance", (col(left_col) != col(right_col)).cast("int"))
    )


def _is_within_one_edit(a: Column, b: Column) -> Column:
    """Check that the texts match after their first difference. Unlike ``levenshtein``, this runs in linear time."""
    first_difference = array_position(
        zip_with(split(a, ""), split(b, ""), lambda x, y: x.eqNullSafe(y)), False
    )
    suffix_length = greatest(F.length(a), F.length(b)) - first_difference
    return (F.abs(F.length(a) - F.length(b)) <= 1) & (
        F.right(a, suffix_length) == F.right(b, suffix_length)
    )


def _explode_join_keys(
    df: DataFrame, text_col: str, length_threshold: int
) -> DataFrame:
    """Emit one row per join key. Texts at the threshold get both key types, to match shorter and longer texts."""
    text = col(text_col)
    deletion_keys = when(
        F.length(text) <= length_threshold, _deletion_hashes(text)
    ).otherwise(array())
    prefix_suffix_keys = when(
        F.length(text) >= length_threshold, _prefix_suffix_hashes(text)
    ).otherwise(array())
    return df.withColumn(
        "_variant", explode(array_union(deletion_keys, prefix_suffix_keys))
    )


def _deletion_hashes(text: Column) -> Column:
    """Hash the text itself and every variant with one code point deleted."""
    positions = sequence(lit(1), F.length(text) + 1)
    return transform(
        positions, lambda pos: xxhash64(overlay(text, lit(""), pos, lit(1)))
    )


def _prefix_suffix_hashes(text: Column) -> Column:
    """Hash the prefix and suffix, each half as long as the shorter text of a pair. One edit cannot change both."""
    lengths = shiftright(F.length(text), 1), shiftright(F.length(text) - 1, 1)
    return array(
        *(
            xxhash64(slice_fn(text, length))
            for length in lengths
            for slice_fn in (F.left, F.right)
        )
    )
