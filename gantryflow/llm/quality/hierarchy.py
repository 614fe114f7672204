"""Document quality scoring with hierarchical empirical Bayes.

Quality clusters by site, so a document's prior is the rate of good documents under its path. That rate is shrunk
towards the host rate, which is in turn shrunk towards the corpus rate. The shrinkage strength is estimated from the
between-site variance. The text's log-likelihood ratio then updates the prior to a posterior.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    ln,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
)

from gantryflow.llm.corpus import (
    DOCUMENT_KEY,
    nest_rows,
    doc_id,
    document_key,
    text_bytes,
)
from gantryflow.llm.quality.evidence import fit_classifier, extract_features
from gantryflow.llm.tasks import StepWriter, kept, map_texts, passing_steps

# Maximum number of labelled rows used to fit the classifier. All other steps use every row.
MAX_TRAINING_ROWS = 50_000

# Bounds on the strength of a parent level's prior, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e9


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercased host without ``www.`` and its first path segment. Both are null for a malformed URL."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]*)/", 1
    )


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``keep``, ``evidence``, ``host_prior``, ``path_prior`` and the key of each row.

    ``labels`` has the columns ``doc_id`` and ``quality`` (1 is good). ``score`` is the probability that the document
    is good, and ``keep`` is true if it is at least ``threshold``. Each document is excluded from its own priors.

    Null, empty and blank texts score 0, have null evidence and priors, and are excluded from site statistics. Texts
    are never truncated. A null host or path forms its own group. Every row is scored, including rows with a null or
    duplicate id. Label rows containing a null are ignored, and multiple labels for an id are averaged. With no labels,
    every non-blank text scores 0.5. Other columns are ignored. Empty input returns an empty result.
    """

    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns("text").append_column(
            "shape", extract_features(batch["text"])
        )

    site = struct(
        host.cast("string").alias("host"), path.cast("string").alias("path")
    ).alias("site")
    schema = "doc_id long, doc_order long, text_hash long, site struct<host: string, path: string>, shape array<float>"
    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy(
        doc_id().alias("doc_order")
    )
    doc_labels = doc_labels.agg(avg((col("quality") > 0).cast("int")).alias("label"))

    with passing_steps(documents.sparkSession) as steps:
        features = map_texts(
            documents.select(doc_id(), *document_key(), site, text_bytes()),
            featurize_batch,
            schema,
        )
        features = steps.keep(features.join(doc_labels, "doc_order", "left"))
        non_blank_df = features.filter(F.size("shape") > 0)
        classifier = fit_classifier(
            non_blank_df.select("doc_id", "shape", "label").dropna(), max_training_rows
        )

        text_only_score = _logistic(
            col("evidence")
            + math.log(classifier.good_share / (1 - classifier.good_share))
        )
        evidence_df = non_blank_df.withColumn(
            "evidence", classifier.evidence(col("shape"))
        )
        evidence_df = _with_priors(
            evidence_df.withColumn("outcome", coalesce("label", text_only_score)), steps
        )
        scored_df = evidence_df.withColumn(
            "score", _logistic(col("evidence") + _log_odds(col("path_prior")))
        )
        blank_df = features.filter(F.size("shape") == 0).withColumn("score", lit(0.0))
        keep = (col("score") >= threshold).alias("keep")
        result = scored_df.unionByName(blank_df, allowMissingColumns=True)
        return kept(
            result.select(
                "doc_id",
                "score",
                keep,
                "evidence",
                "host_prior",
                "path_prior",
                *DOCUMENT_KEY,
            )
        )


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop the rows that :func:`score_quality` scores below ``threshold``, preserving all columns."""
    rejected = (
        score_quality(documents, labels, host, path, threshold)
        .filter(~col("keep"))
        .select(*DOCUMENT_KEY)
    )
    return (
        nest_rows(documents, *document_key())
        .join(rejected, DOCUMENT_KEY, "left_anti")
        .select("row.*")
    )


def _with_priors(df: DataFrame, steps: StepWriter) -> DataFrame:
    """Add ``host_prior`` and ``path_prior``. Sites are aggregated before any shuffle, so a large one adds no cost.

    To avoid double counting, the host prior excludes the current path and the path prior excludes the current document.
    """
    outcome = col("outcome")
    size = col("size")
    good = col("good")
    aggs = (
        count("*").cast("double").alias("size"),
        F.sum(outcome).alias("good"),
        F.sum(outcome**2).alias("squares"),
    )
    paths = steps.keep(
        df.groupBy("site").agg(*aggs).withColumn("host", struct("site.host"))
    )
    base_rate, host_strength, path_strength = _estimate_priors(paths)

    def effective_sample_size(doc_count: Column) -> Column:
        """Discount a document count for between-path variance, which caps how much one path can inform another."""
        return doc_count * path_strength / (doc_count + path_strength)

    weight = effective_sample_size(size)
    weighted_good = effective_sample_size(size) * good / size
    hosts = paths.groupBy("host").agg(
        F.sum(weight).alias("host_weight"), F.sum(weighted_good).alias("host_good")
    )
    total_weight = col("host_weight") - weight + host_strength
    host_prior = (
        (col("host_good") - weighted_good + host_strength * base_rate) / total_weight
    ).alias("host_prior")
    strength = effective_sample_size(total_weight).alias("strength")
    sites = paths.join(hosts, "host").select("site", size, good, host_prior, strength)
    path_prior = (good - outcome + col("strength") * col("host_prior")) / (
        size - 1 + col("strength")
    )
    return df.join(steps.keep(sites), "site").withColumn("path_prior", path_prior)


def _estimate_priors(paths: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus base rate of good documents and the host and path prior strengths, as pseudo-counts.

    Each strength is the ratio of within-path variance to between-host or between-path variance, from a nested ANOVA.
    """
    size, good = col("size"), col("good")
    per_host = {"paths": lit(1), "by_path": good**2 / size, "path_pairs": size**2}
    hosts = (
        paths.withColumns(per_host)
        .groupBy("host")
        .agg(*_sum_columns("size", "good", "squares", *per_host))
    )
    overall = {
        "hosts": lit(1),
        "by_host": good**2 / size,
        "host_pairs": size**2,
        "mates": col("path_pairs") / size,
    }
    total = (
        hosts.withColumns(overall)
        .agg(*_sum_columns("size", "good", "squares", *per_host, *overall))
        .first()
    )
    if not total.size:
        return 0.5, _STRONGEST_PRIOR, _STRONGEST_PRIOR

    def variance(sum_squares: float, divisor: float) -> float:
        return max(0.0, sum_squares / divisor) if divisor > 0.5 else 0.0

    doc_var = variance(total.squares - total.by_path, total.size - total.paths)
    path_var = variance(
        total.by_path - total.by_host - (total.paths - total.hosts) * doc_var,
        total.size - total.mates,
    )
    explained_ss = (total.hosts - 1) * doc_var + (
        total.mates - total.path_pairs / total.size
    ) * path_var
    between_host_ss = total.by_host - total.good**2 / total.size
    host_var = variance(
        between_host_ss - explained_ss, total.size - total.host_pairs / total.size
    )
    host_strength, path_strength = (
        (
            min(max(doc_var / group_var, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
            if group_var > 1e-12
            else _STRONGEST_PRIOR
        )
        for group_var in (host_var, path_var)
    )
    return (total.good + 1) / (total.size + 2), host_strength, path_strength


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _log_odds(probability: Column) -> Column:
    return ln(greatest(probability, lit(1e-12)) / greatest(1 - probability, lit(1e-12)))
