"""Mix corpus sources at the block level.

Each source's documents are concatenated in pseudorandom order and split into fixed-size blocks. The output is a
sequence of shards, and the schedule assigns a block to each slot in a shard. Slots are then joined to documents on the
block index. Planning uses only text sizes; the text itself is shuffled once, when an output requires it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from gantryflow.llm.corpus import (
    nest_rows,
    doc_id,
    document_key,
    unnest_rows_with_text,
    text_or_empty,
)
from gantryflow.llm.mixing.schedule import (
    SLOTS_SCHEMA,
    Schedule,
    compute_capped_targets,
    compute_slot_quota,
)
from gantryflow.llm.tasks import Batches, kept, map_batches, passing_steps
from gantryflow.operators.ordering import explode_range

# Returns one weight per source. Source names are passed in code point order, with null last.
Weights = Callable[[list[str | None]], Sequence[float]]

# Every source needs a weight, so all are collected and broadcast. Inputs with more sources than this are rejected.
MAX_SOURCES = 100_000

_WORD = r"[^\x20\x09-\x0D]+"
_SPACE = r"[\x20\x09-\x0D]*"

# Sources are bucketed so tasks can sort them in parallel: minimum bucket count and approximate max rows per bucket.
_LEAST_BUCKETS, _BUCKET_ROWS = 256, 100_000

_ROW_KEY = ["doc_order", "row_hash"]


def cyclic_weights(*pattern: float) -> Weights:
    """Return a function that assigns source weights by cycling through ``pattern``."""
    return lambda sources: [pattern[i % len(pattern)] for i in range(len(sources))]


@dataclass(frozen=True)
class Mixture:
    """A mixture plan: the input, each row's word offset in its source (``placed``) and the assigned ``slots``."""

    input: DataFrame
    placed: DataFrame
    slots: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, source ``target`` and words ``taken`` for each input row."""
        segments = self._pieces().join(
            self.slots.select("source_no", "block", "epoch"),
            ["source_no", "block"],
            "left",
        )
        sampled_words = F.sum(
            when(col("epoch").isNotNull(), col("words")).otherwise(0)
        ).alias("taken")
        usage_df = segments.groupBy(
            "doc_id", "size", "source_size", "target", "row_hash", "copy"
        ).agg(sampled_words)
        return usage_df.drop("row_hash", "copy")

    def blocks(self) -> DataFrame:
        """Return ``shard``, ``slot``, ``source``, ``words`` and ``doc_ids`` for each training block."""
        sampled = self._pieces().join(self.slots, ["source_no", "block"])
        span_struct = struct("shard", "slot", "offset", "first_word", "words")
        spans = sampled.groupBy(*_ROW_KEY, "copy", "doc_id", "source").agg(
            collect_list(span_struct).alias("cuts")
        )

        def extract_segments(words: Column) -> Column:
            return transform(
                "cuts", lambda span: span.withField("words", _slice_words(span, words))
            )

        joined = self._distinct_rows().join(spans, _ROW_KEY)
        segments = joined.select(
            "doc_id", "source", inline(_with_matches(_WORD, extract_segments))
        )
        sorted_segments = sort_array(collect_list(struct("offset", "doc_id", "words")))
        return segments.groupBy("shard", "slot", "source").agg(
            flatten(sorted_segments["words"]).alias("words"),
            sorted_segments["doc_id"].alias("doc_ids"),
        )

    def documents(self) -> DataFrame:
        """Return the mixture with the input columns, one row per document for each epoch that samples it.

        If an epoch samples only some of a document's blocks, ``text`` holds those words and ``n_chars`` is recomputed.
        """
        sampled = self._pieces().join(self.slots, ["source_no", "block"])
        spans = sampled.groupBy(*_ROW_KEY, "copy", "epoch").agg(
            sort_array(collect_list(struct("first_word", "words"))).alias("cuts"),
            (F.sum("words") == F.max("size")).alias("is_whole"),
        )

        def build_excerpt(words: Column) -> Column:
            return array_join(
                flatten(transform("cuts", lambda span: _slice_words(span, words))), ""
            )

        text = when(col("is_whole"), col("row.text")).otherwise(
            _with_matches(_WORD + _SPACE, build_excerpt)
        )
        return unnest_rows_with_text(self._distinct_rows().join(spans, _ROW_KEY), text)

    def _pieces(self) -> DataFrame:
        """Explode each row into one segment per overlapping ``block``, with start ``first_word``, length ``words``."""
        offset = col("offset")
        size = col("size")
        width = self.block_words
        word_bounds = offset, offset + greatest(size - 1, lit(0))
        first_block, last_block = (
            call_function("div", bound, lit(width)) for bound in word_bounds
        )
        start = col("block") * width - offset
        first_word = greatest(start, lit(0))
        exploded = self.placed.withColumn(
            "block", explode(sequence(first_block, last_block))
        )
        return exploded.withColumns(
            {"first_word": first_word, "words": least(start + width, size) - first_word}
        )

    def _distinct_rows(self) -> DataFrame:
        return nest_rows(self.input, *_row_key()).dropDuplicates(_ROW_KEY)


def mix_sources(
    documents: DataFrame,
    weight_fn: Weights,
    share: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 128,
    shard_blocks: int = 65_536,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``share`` times the corpus word count, weighted by ``source``.

    No word is sampled more than ``max_epochs`` times; a source's shortfall is redistributed to the others by weight.
    Each source ends up within half a block of its target. The result depends on the rows and seed, not on row order.

    Words are split on ASCII whitespace. Null, empty and blank texts have size 0 and are never sampled. Long texts
    span multiple blocks. Null is treated as a regular source. Every row is a separate document, including duplicates
    and rows with null IDs. Other columns pass through regardless of name. Empty input produces an empty mixture.
    """
    spark = documents.sparkSession
    size = regexp_count(text_or_empty(), lit(_WORD)).cast("long").alias("size")
    with passing_steps(spark) as steps:
        doc_sizes = documents.select(
            doc_id(), *_row_key(), col("source").cast("string"), size
        )
        doc_sizes = steps.keep(
            doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("copies"))
        )
        words = F.sum(col("size") * col("copies"))
        totals = (
            doc_sizes.groupBy("source")
            .agg(words.alias("words"), count("*").alias("rows"))
            .take(MAX_SOURCES + 1)
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"more than {MAX_SOURCES} sources cannot each have a weight; group them first"
            )
        totals.sort(key=lambda row: (row.source is None, row.source))

        names = [row.source for row in totals]
        sizes = [row.words for row in totals]
        targets = compute_capped_targets(sizes, weight_fn(names), share, max_epochs)
        sources = {
            "source": pa.array(names, pa.string()),
            "source_no": np.arange(len(names)),
            "source_size": np.array(sizes, np.int64),
            "target": np.array(targets, float),
        }
        num_buckets = max(
            [_LEAST_BUCKETS, *(row.rows // _BUCKET_ROWS for row in totals)]
        )
        offsets = kept(
            _assign_word_offsets(
                doc_sizes, spark.createDataFrame(pa.table(sources)), num_buckets, seed
            )
        )

    quotas = np.array(
        [compute_slot_quota(*source, block_words) for source in zip(targets, sizes)],
        np.int64,
    )
    schedule = Schedule(sources["source_size"], quotas, block_words, shard_blocks, seed)

    def assign_slots(batches: Batches) -> Batches:
        return (
            schedule.slots(shard)
            for batch in batches
            for shard in batch["id"].to_pylist()
        )

    return Mixture(
        documents,
        offsets,
        kept(map_batches(spark.range(schedule.shards), assign_slots, SLOTS_SCHEMA)),
        block_words,
    )


def _assign_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, num_buckets: int, seed: int
) -> DataFrame:
    """Assign each ``copy`` of a row its starting word ``offset`` within its source, using a two-level prefix sum."""
    sort_key = xxhash64("row_hash", lit(seed))
    source_lookup = broadcast(sources.withColumnRenamed("source", "name"))
    df = doc_sizes.join(source_lookup, col("source").eqNullSafe(col("name")))
    df = df.withColumns(
        {
            "bucket": pmod(sort_key, lit(num_buckets)),
            "span": col("size") * col("copies"),
        }
    )

    def prefix_sum(keys: list[str], *order_by: Column | str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("span").over(window) - col("span")

    bucket_key = ["source_no", "bucket"]
    starts = df.groupBy(*bucket_key).agg(F.sum("span").alias("span"))
    starts = starts.select(
        *bucket_key, prefix_sum(["source_no"], "bucket").alias("start")
    )
    offsets = df.join(starts, bucket_key).withColumn(
        "start", col("start") + prefix_sum(bucket_key, sort_key, *_ROW_KEY)
    )
    copies = explode_range(offsets, lit(0), col("copies") - 1, "copy")
    offset = (col("start") + col("copy") * col("size")).alias("offset")
    return copies.select(
        "doc_id",
        *_ROW_KEY,
        "copy",
        "source",
        "source_no",
        "source_size",
        "target",
        "size",
        offset,
    )


def _row_key() -> list[Column]:
    """Return key columns that match only for rows that are equal in every column."""
    metadata = struct("*").dropFields("text").cast("string")
    doc_order, text_hash = document_key()
    return [
        doc_order,
        xxhash64(text_hash, metadata, col("source").isNull()).alias("row_hash"),
    ]


def _with_matches(pattern: str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the regex matches in a row's text.

    Binding the matches to a lambda argument evaluates the regex once per row rather than once per span.
    """
    return transform(array(regexp_extract_all("row.text", lit(pattern), 0)), func)[0]


def _slice_words(span: Column, words: Column) -> Column:
    return F.slice(words, span["first_word"].cast("int") + 1, span["words"].cast("int"))
