"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes the session, the previous stage's output and the corpus directory. Every stage handles nulls in any
column, empty and very long texts, duplicate rows, empty input, and extra columns with arbitrary names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from gantryflow.llm.corpus import read_documents, read_labels
from gantryflow.llm.dedup.jaccard_join import drop_near_duplicates
from gantryflow.llm.dedup.repeats import remove_duplicate_spans
from gantryflow.llm.mixing.mixture import mix_sources, cyclic_weights
from gantryflow.llm.quality.hierarchy import drop_low_quality
from gantryflow.llm.tasks import kept, passing_steps
from gantryflow.llm.tokens.encoding import encode
from gantryflow.llm.tokens.tokenizer import get_tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(
        docs, read_labels(spark, sf_dir), host=col("source"), path=col("lang")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates using a Jaccard similarity threshold of 0.8 on five-word shingles.

    Keeps one row with the smallest ID per cluster. Documents with no words are retained.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of at least 200 bytes, keeping the first occurrence.

    No rows are dropped, and null text stays null.
    """
    return remove_duplicate_spans(docs, min_bytes=200, keep_first=True)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to 150% of its word count, cycling through source weights 5, 2 and 1.

    Each row is sampled at most twice. Documents with no words are excluded.
    """
    return mix_sources(
        docs, cyclic_weights(5, 2, 1), share=1.5, max_epochs=2
    ).documents()


def encode_to_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``ids`` and the SHA-256 of the decoded text.

    Null text produces no token IDs.
    """
    encoded = encode(docs, get_tokenizer_path("word_bpe_49k.json"), with_decoded=True)
    digest = sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", digest
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_to_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with passing_steps(spark) as steps:
        for _, stage in intermediate_stages:
            docs = steps.keep(stage(spark, docs, sf_dir))
        return kept(final_stage(spark, docs, sf_dir))
