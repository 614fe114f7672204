"""Tests for the quality classifier on held-out labels, and for the effect of the site hierarchy on its scores."""

import random

from pyspark.sql.functions import col

from gantryflow.llm import queries
from gantryflow.llm.corpus import read_documents, read_labels
from gantryflow.llm.quality.hierarchy import (
    drop_low_quality,
    score_quality,
    parse_host_and_path,
)
from tests.llm.corpora import documents, generate_text


def get_site_columns():
    return {"host": col("source"), "path": col("lang")}


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def make_low_quality_text(seed):
    """Generate synthetic low-quality text."""
    return " ".join(f"{word}!!!" for word in generate_text(seed, 60).upper().split())


def test_predicts_held_out_labels(spark, sample_dir):
    labels = read_labels(spark, sample_dir)
    is_held_out = col("doc_id") % 3 == 0
    df = read_documents(spark, sample_dir)
    scores = score_quality(
        df, labels.filter(~is_held_out), **get_site_columns(), max_training_rows=200
    )
    held_out_rows = scores.join(labels.filter(is_held_out), "doc_id").collect()
    assert sum(row.quality == 0 for row in held_out_rows) > 10
    assert sum(row.keep == row.quality for row in held_out_rows) >= 0.98 * len(
        held_out_rows
    )


def test_assigns_probability_to_every_sample_document(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).collect()
    assert len(scores) == read_documents(spark, sample_dir).count()
    assert all(0 <= row.score <= 1 and row.keep == (row.score >= 0.5) for row in scores)


def test_site_determines_score_for_uninformative_text_and_sparse_sites_shrink_to_prior(
    spark,
):
    site_specs = {
        ("good", "news"): (200, 0.95),
        ("good", "forum"): (100, 0.1),
        ("bad", "news"): (150, 0.05),
    }
    site_specs |= {
        (f"host{n}", path): (30, n / 39) for n in range(40) for path in ("a", "b")
    } | {("tiny", "news"): (1, 0)}
    rng = random.Random(1)
    site_labels = [
        (site, int(rng.random() < positive_rate))
        for site, (size, positive_rate) in site_specs.items()
        for _ in range(size)
    ]
    eval_sites = [
        ("good", "news"),
        ("good", "forum"),
        ("bad", "news"),
        ("bad", "new"),
        ("tiny", "news"),
        (None, None),
    ]
    doc_sites = [*(site for site, _ in site_labels), *eval_sites]
    df = documents(
        spark,
        [
            (doc_id, "All texts are alike.", path, host)
            for doc_id, (host, path) in enumerate(doc_sites)
        ],
    )
    labels = make_labels_df(
        spark, [(doc_id, label) for doc_id, (_, label) in enumerate(site_labels)]
    )

    scores = (
        score_quality(df, labels, **get_site_columns())
        .filter(col("doc_id") >= len(site_labels))
        .orderBy("doc_id")
    )
    (
        good_score,
        forum_score,
        bad_score,
        unseen_path_score,
        sparse_score,
        unknown_score,
    ) = (row.score for row in scores.collect())
    assert good_score > 0.9 and forum_score < 0.2 and bad_score < 0.1
    assert bad_score < unseen_path_score < unknown_score - 0.1
    assert (
        abs(unknown_score - sum(label for _, label in site_labels) / len(site_labels))
        < 0.01
    )
    assert 0.2 < sparse_score < unknown_score


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (
            doc_id,
            (
                make_low_quality_text(doc_id)
                if doc_id % 4 == 0
                else generate_text(doc_id, 20 + 9 * doc_id)
            ),
        )
        for doc_id in range(60)
    ]
    rows += [
        (100, None),
        (101, " \n"),
        (None, generate_text(1, 90), None, None),
        (102, generate_text(2, 50_000)),
    ]
    rows += [(103, generate_text(3, 70))] * 2
    rows += [(103, make_low_quality_text(5))]
    labels = make_labels_df(
        spark,
        [
            *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(40)),
            (None, 0),
            (1, None),
            (2, 1),
            (999, 0),
        ],
    )
    df = documents(spark, rows, "row", "score", "keep", "site")
    filtered_df = drop_low_quality(df, labels, **get_site_columns())
    assert filtered_df.columns == df.columns
    clean_texts = [
        text for _, text, *_ in rows if text and "." in text and "!" not in text
    ]
    assert sorted(row.text for row in filtered_df.collect()) == sorted(clean_texts)


def test_keeps_all_documents_without_labels_and_handles_empty_input(spark):
    df = documents(spark, [(1, "a"), (2, make_low_quality_text(1)), (3, "b c")])
    empty_labels = make_labels_df(spark, [])
    assert (
        score_quality(df, empty_labels, **get_site_columns())
        .select("score", "keep")
        .collect()
        == [(0.5, True)] * 3
    )
    assert (
        score_quality(
            documents(spark, []), empty_labels, **get_site_columns()
        ).collect()
        == []
    )


def test_parses_host_and_first_directory_from_url(spark):
    urls = ["https://WWW.Example.org/en/7?x=1", "http://example.net/7", "no url", None]
    urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
    expected = [("example.org", "en"), ("example.net", ""), (None, None), (None, None)]
    assert urls_df.select(*parse_host_and_path(col("url"))).collect() == expected
