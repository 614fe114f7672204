"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

Identical shingle sets are deduplicated, and sets with the same prefix and size are grouped. Groups that share a prefix
shingle go through size and positional filters. Only the remaining group pairs are expanded into set pairs and verified.

A cluster of near-duplicates needs only a few of its edges to be connected. Each group is therefore first compared with
the leader group of each of its prefix shingles, which connects most of a cluster in linear work. The full join then
covers only pairs still in different clusters. No cap is applied, so the clusters match those of the full edge set.

A very large cluster turns its id, leader and prefix shingles into hot keys. Aggregates on these keys are materialized
before being joined back, because Spark can only split a skewed key across tasks when joining to a materialized table.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    xxhash64,
)

from gantryflow.llm.blocks import BLOCK_BYTES
from gantryflow.llm.corpus import DOCUMENT_KEY, nest_rows, document_key
from gantryflow.llm.dedup.shingles import SIGNATURE_WORDS, profiles
from gantryflow.llm.tasks import StepWriter, kept, passing_steps
from gantryflow.operators.graphs.components import connected_components
from gantryflow.operators.ordering import first_per_key

# Groups that share a prefix shingle are salted into buckets of about this size.
_GROUPS_PER_SALT = 256


def cluster_by_jaccard(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents, returning each row's ``doc_id``, ``n_shingles``, ``component_id``, ``is_first`` flag and key.

    A document's shingles are its distinct sequences of ``words`` words, split on ASCII whitespace, with A-Z lowercased.
    A shorter text is a single shingle. Documents match if the Jaccard similarity of their shingle sets is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component; ``is_first`` marks its first document.

    Null, empty and blank texts have an empty set and match nothing. Texts are never truncated. Every row counts as a
    document, even if rows or ids are duplicated. Null ids sort last, so ``component_id`` is null only if every id in
    the cluster is null. Columns other than ``doc_id`` and ``text`` are ignored. Empty input returns an empty result.
    """
    with passing_steps(documents.sparkSession) as writer:
        prefix_join = _PrefixJoin(documents, words, threshold, writer, block_bytes)
        members = prefix_join.connect(prefix_join.members, prefix_join.leader_pairs())
        members = prefix_join.connect(
            members, prefix_join.pairs_across_classes(members)
        )

        doc_profiles = prefix_join.profiles.select(
            "doc_id", *DOCUMENT_KEY, "size", "set_id"
        )
        sort_key = struct(*DOCUMENT_KEY, "doc_id")
        assignments = writer.keep(
            doc_profiles.join(members.select("set_id", "class"), "set_id")
        )
        representatives = writer.keep(
            assignments.groupBy("class").agg(F.min(sort_key).alias("first"))
        )
        clustered_docs = assignments.join(representatives, "class").drop("class")
        singletons = doc_profiles.filter(col("set_id").isNull()).withColumn(
            "first", sort_key
        )
        return kept(
            clustered_docs.unionByName(singletons).select(
                "doc_id",
                col("size").alias("n_shingles"),
                col("first.doc_id").alias("component_id"),
                (col("first") == sort_key).alias("is_first"),
                *DOCUMENT_KEY,
            )
        )


def find_jaccard_pairs(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets and a document-to-set mapping. See :func:`cluster_by_jaccard` for rules.

    The first DataFrame has ``left_set``, ``right_set`` and ``similarity``, with one row per pair. The second has
    ``doc_id`` and ``set_id`` for every document with a match or an exact duplicate, and may include other documents.
    """
    with passing_steps(documents.sparkSession) as writer:
        prefix_join = _PrefixJoin(documents, words, threshold, writer, block_bytes)
        matches = prefix_join.verify(
            prefix_join.pairs_across_classes(prefix_join.members)
        ).select("left_set", "right_set", "similarity")
        return kept(matches), kept(
            prefix_join.profiles.select("doc_id", "set_id").filter(
                col("set_id").isNotNull()
            )
        )


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first row of each cluster from :func:`cluster_by_jaccard`, preserving all columns.

    Documents with no words are never near-duplicates. Rows with the same id and text are deduplicated to one row.
    """
    duplicate_keys = (
        cluster_by_jaccard(documents, words, threshold)
        .filter(~col("is_first"))
        .select(*DOCUMENT_KEY)
    )
    nested_rows = nest_rows(documents, *document_key())
    unique_rows = first_per_key(
        nested_rows, DOCUMENT_KEY, [col("row").dropFields("text").cast("string")]
    )
    return unique_rows.join(duplicate_keys, DOCUMENT_KEY, "left_anti").select("row.*")


class _PrefixJoin:
    """Stages of a prefix-filter join. ``members`` holds each distinct set with its group and current cluster (``class``)."""

    def __init__(
        self,
        documents: DataFrame,
        words: int,
        threshold: float,
        writer: StepWriter,
        block_bytes: int,
    ):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie above 0 and not above 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._steps = writer
        self.profiles = profiles(documents, words, self._threshold, writer, block_bytes)
        set_profiles = self.profiles.filter(col("group").isNotNull()).drop(
            "doc_id", *DOCUMENT_KEY
        )
        self._sets = writer.keep(set_profiles.dropDuplicates(["set_id"]))
        self.members = self._sets.drop("shingles").withColumn("class", col("set_id"))

    def leader_pairs(self) -> DataFrame:
        """Pair each set with each prefix shingle's leader: the first set of the group where its position is lowest."""
        postings = _build_postings(
            first_per_key(self.members, ["group"], [col("set_id")])
        )
        leaders = self._steps.keep(
            postings.groupBy("shingle").agg(F.min("posting").alias("right"))
        )
        group_pairs = (
            postings.withColumnRenamed("posting", "left")
            .join(leaders, "shingle")
            .filter(self._may_overlap_enough())
            .select("left.group", col("right.class").alias("set_id"))
            .distinct()
        )
        return self._expand(
            group_pairs,
            _alias_join_side("left", self.members, "group"),
            _alias_join_side("right", self.members, "set_id"),
        )

    def pairs_across_classes(self, members: DataFrame) -> DataFrame:
        """Return all candidate pairs of sets in different clusters that pass the filters."""
        postings = _build_postings(members.dropDuplicates(["group", "class"]))
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("posting")["class"].alias("leading_class"),
            ceil(count("*") / _GROUPS_PER_SALT).alias("salts"),
            (F.min("posting.class") != F.max("posting.class")).alias("is_contested"),
        )
        postings = self._steps.keep(
            postings.join(
                self._steps.keep(shingle_stats.filter("is_contested")), "shingle"
            )
        )

        # Exclude the leader's cluster from the probe side to avoid joining a large cluster with itself.
        probes = postings.filter(col("posting.class") != col("leading_class")).select(
            "shingle",
            explode(sequence(lit(0), col("salts") - 1)).alias("salt"),
            col("posting").alias("left"),
        )
        salt = pmod(xxhash64("posting"), col("salts")).alias("salt")
        inverted_index = postings.select(
            "shingle", salt, "leading_class", col("posting").alias("right")
        )
        is_canonical_pair = (col("right.class") == col("leading_class")) | (
            col("left.class") < col("right.class")
        )
        group_keys = [
            struct(f"{side}.group", f"{side}.class") for side in ("left", "right")
        ]
        group_pairs = (
            probes.join(inverted_index, ["shingle", "salt"])
            .filter(self._may_overlap_enough() & is_canonical_pair)
            .select(
                least(*group_keys).alias("left_part"),
                greatest(*group_keys).alias("right_part"),
            )
            .distinct()
        )
        join_sides = (
            _alias_join_side(
                side, members, struct("group", "class").alias(f"{side}_part")
            )
            for side in ("left", "right")
        )
        return self._expand(group_pairs, *join_sides)

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Compute the exact Jaccard ``similarity`` of candidate pairs and keep those that meet the threshold."""
        for side in ("right", "left"):
            shingle_sets = self._sets.select(
                col("set_id").alias(f"{side}_set"), col("shingles").alias(side)
            )
            pairs = pairs.join(shingle_sets, f"{side}_set")
        overlap = size(array_intersect("left", "right")).cast("long")
        total_size = size("left") + size("right")
        matches = pairs.filter(self._is_enough(overlap, total_size.cast("long")))
        return matches.withColumn("similarity", overlap / (total_size - overlap)).drop(
            "left", "right"
        )

    def connect(self, members: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs, merge the clusters they connect and return the updated members."""
        edges = self._steps.keep(self.verify(pairs).select("source", "target"))
        if edges.isEmpty():
            return members
        merged = members.join(
            connected_components(edges).withColumnRenamed("node", "class"),
            "class",
            "left",
        )
        return self._steps.keep(
            merged.withColumn("class", coalesce("component", "class")).drop("component")
        )

    def _expand(
        self, group_pairs: DataFrame, left: DataFrame, right: DataFrame
    ) -> DataFrame:
        """Expand groups into set pairs, pruning on signature Hamming distance (a lower bound on differing shingles)."""
        left_bits = col("left.signature")
        right_bits = col("right.signature")
        hamming_distance = sum(
            bit_count(left_bits[i].bitwiseXOR(right_bits[i]))
            for i in range(SIGNATURE_WORDS)
        )
        total_size = col("left.size") + col("right.size")
        return (
            group_pairs.join(left, left.columns[0])
            .join(right, right.columns[0])
            .filter(col("left.set_id") != col("right.set_id"))
            .filter(
                self._is_enough(
                    shiftright(total_size - hamming_distance, 1), total_size
                )
            )
            .select(
                col("left.set_id").alias("left_set"),
                col("right.set_id").alias("right_set"),
                col("left.class").alias("source"),
                col("right.class").alias("target"),
            )
        )

    def _may_overlap_enough(self) -> Column:
        """Build the positional filter: overlap is bounded by the shorter suffix starting at the first common shingle."""
        suffix_lengths = (
            col(f"{side}.size") - col(f"{side}.position") for side in ("left", "right")
        )
        return self._is_enough(
            least(*suffix_lengths), col("left.size") + col("right.size")
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        return self._threshold.denominator * overlap >= self._threshold.numerator * (
            total_size - overlap
        )


def _build_postings(groups: DataFrame) -> DataFrame:
    """Build inverted index postings, with one row per shared prefix shingle of each group."""
    exploded = groups.select("*", posexplode("prefix").alias("place", "shingle"))
    position = (col("unshared") + col("place")).alias("position")
    return exploded.select(
        "shingle", struct(position, "size", "group", "class").alias("posting")
    )


def _alias_join_side(
    side: str, members: DataFrame, join_key: Column | str
) -> DataFrame:
    return members.select(
        join_key, struct("set_id", "class", "size", "signature").alias(side)
    )
