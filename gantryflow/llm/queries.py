"""Queries that run each operator on its full input table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from gantryflow.llm.corpus import read_documents, read_embeddings, read_labels
from gantryflow.llm.dedup.jaccard_join import cluster_by_jaccard
from gantryflow.llm.dedup.repeats import find_duplicate_spans
from gantryflow.llm.language_model.model import train_and_score
from gantryflow.llm.licenses.scan import scan_licenses
from gantryflow.llm.mixing.mixture import mix_sources, cyclic_weights
from gantryflow.llm.quality.hierarchy import score_quality
from gantryflow.llm.search.no_random_access import exact_top_k
from gantryflow.llm.search.projections import approximate_neighbours
from gantryflow.llm.tokens.encoding import encode
from gantryflow.llm.tokens.tokenizer import get_tokenizer_path

BASE_LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th vector, with components floored to 1/256 steps."""
    vectors = read_embeddings(spark, data_dir)
    return exact_top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5, scale=256)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours by inner product for every 20th vector, using the projected index."""
    vectors = read_embeddings(spark, data_dir)
    return approximate_neighbours(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the documents.

    A document is ``held_out`` if the CRC-32 of its id as a string is divisible by 10. A document with a null id is
    scored but excluded from training, and its ``held_out`` is null.
    """
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0
    model, scores = train_and_score(read_documents(spark, data_dir), ~held_out, order=3)
    train_tokens = lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    count_cols = "n_tokens", "n_known", train_tokens
    return scores.select(
        "doc_id", held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those whose 3-word shingles have Jaccard similarity of at least 0.9."""
    clusters = cluster_by_jaccard(
        read_documents(spark, data_dir), words=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate spans of at least 200 bytes, and a hash of the remaining text."""
    spans_df = find_duplicate_spans(
        read_documents(spark, data_dir), min_bytes=200, keep_first=False
    )
    return spans_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The corpus has no URLs, so ``source`` is the host and ``lang`` is the path."""
    documents = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    scores = score_quality(documents, labels, host=col("source"), path=col("lang"))
    return scores.select(
        "doc_id", "score", "keep", "evidence", "host_prior", "path_prior"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words used per document in a 150% mixture, with at most 2 epochs and cyclic source weights 5, 2, 1."""
    return mix_sources(
        read_documents(spark, data_dir),
        cyclic_weights(5, 2, 1),
        share=1.5,
        max_epochs=2,
    ).usage()


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded text."""
    encoded = encode(
        read_documents(spark, data_dir),
        get_tokenizer_path("word_bpe_49k.json"),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase match positions and labels, and those labels merged with the rule labels."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, data_dir), BASE_LICENSE_PHRASES).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.first_word").alias("first_word"),
        array_max("phrases.first_word").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "detections.label")).alias("labels"),
        "score",
    )
