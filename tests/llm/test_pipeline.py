"""Tests that each corpus pipeline stage handles the rows designed for it and leaves the others unchanged."""

from collections import Counter

import corpus_pipeline
from gantryflow.llm.tasks import kept
from tests.llm.corpora import documents, apply_random_edits, generate_text, write_corpus

SHARED_PASSAGE = generate_text(500, 55)
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 60 + 7 * doc_id), "en", f"source{doc_id % 4}")
    for doc_id in range(40)
]
# Synthetic low-quality documents.
LOW_QUALITY_ROWS = [
    (100 + n, "$$$ ".join(generate_text(n, 80).split()), "en", f"source{n % 4}")
    for n in range(12)
]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[3][1], "en", "source0"),
    (201, apply_random_edits(CLEAN_ROWS[30][1], 1, 2), "en", "source1"),
    CLEAN_ROWS[5],
]
SHARED_PASSAGE_ROWS = [
    (
        300 + n,
        f"{generate_text(600 + n, 90)}{n}{SHARED_PASSAGE}{n}{generate_text(700 + n, 90)}",
        "en",
        "source2",
    )
    for n in range(3)
]
EDGE_CASE_ROWS = [
    (400, None, None, None),
    (401, ""),
    (None, generate_text(800, 70), None, None),
    (402, generate_text(801, 30_000)),
]
LABELS = [*((doc_id, 1) for doc_id in range(25)), *((100 + n, 0) for n in range(8))]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = (
        CLEAN_ROWS
        + LOW_QUALITY_ROWS
        + DUPLICATE_ROWS
        + SHARED_PASSAGE_ROWS
        + EDGE_CASE_ROWS
    )
    corpus_dir = write_corpus(tmp_path, rows, LABELS)
    df = documents(spark, rows, "row", "score", "spans", "size", "text_hash")
    results = []
    input_dtypes = df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = kept(stage(spark, df, corpus_dir))
        results.append(df.collect())
    filtered, deduped, span_deduped, mixed, encoded = results

    def count_documents(result):
        return Counter((row[0], row[1]) for row in result)

    assert count_documents(filtered) == count_documents(
        CLEAN_ROWS + DUPLICATE_ROWS + SHARED_PASSAGE_ROWS + EDGE_CASE_ROWS[2:]
    )
    assert count_documents(deduped) == count_documents(
        CLEAN_ROWS + SHARED_PASSAGE_ROWS + EDGE_CASE_ROWS[2:]
    )
    without_passage = [
        (doc_id, text.replace(SHARED_PASSAGE, ""))
        for doc_id, text, *_ in SHARED_PASSAGE_ROWS[1:]
    ]
    assert count_documents(span_deduped) == count_documents(
        CLEAN_ROWS + SHARED_PASSAGE_ROWS[:1] + without_passage + EDGE_CASE_ROWS[2:]
    )
    words_before, words_after = (
        sum(len(row.text.split()) for row in result) for result in (span_deduped, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 6 * 64
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert result.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
    assert result.collect() == []
