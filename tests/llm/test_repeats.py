"""Tests for duplicate span detection against a brute-force count of all byte windows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from gantryflow.llm import queries
from gantryflow.llm.dedup.repeats import remove_duplicate_spans, find_duplicate_spans
from gantryflow.llm.dedup.suffix_arrays import (
    longest_previous_factors,
    build_suffix_array,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, apply_random_edits, generate_text, stored


def brute_force_repeated_spans(rows, length, keep_first):
    rows = sorted(
        ((doc_id, (text or "").encode()) for doc_id, text in rows),
        key=lambda row: (row[0] is None, row[0]),
    )
    counts = Counter(
        hash(text[offset : offset + length])
        for _, text in rows
        for offset in range(len(text) - length + 1)
    )
    first_seen = {}
    for doc_id, text in rows:
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            window_hash = hash(text[offset : offset + length])
            if counts[window_hash] > 1 and not (
                keep_first
                and first_seen.setdefault(window_hash, (doc_id, offset))
                == (doc_id, offset)
            ):
                duplicate_mask[offset : offset + length] = b"\x01" * length
        spans = [run.span() for run in re.finditer(b"\x01+", duplicate_mask)]
        yield doc_id, len(text), spans, b"".join(
            text[slice(*run.span())] for run in re.finditer(b"\x00+", duplicate_mask)
        )


def collect_as_tuples(spans_df):
    return [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], row.kept)
        for row in spans_df.collect()
    ]


def make_edge_case_rows():
    rng = random.Random(2)
    passage = generate_text(1, 50)
    texts = [
        f"{generate_text(100 + n, n % 9)} {passage[n % 7 :]} {generate_text(200 + n, n % 5)}"
        for n in range(40)
    ]
    texts += [
        apply_random_edits(generate_text(2, 200), seed, seed % 4) for seed in range(20)
    ]
    texts += ["".join(rng.choices("aé", k=rng.randrange(60))) for _ in range(100)]
    texts += [
        "ab" * 3000,
        "\0" * 201,
        "z" * 200,
        "q" * 199,
        "q" * 199,
        generate_text(3, 20) * 4,
        "",
        None,
    ]
    texts += [
        generate_text(4, 20_000) + passage + generate_text(4, 6_000),
        generate_text(5, 99)[:150],
        generate_text(5, 99)[150:300],
        generate_text(5, 99),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (-1, generate_text(6, 80)),
        (-1, generate_text(6, 80)),
        (None, generate_text(6, 60)),
    ]


@pytest.mark.parametrize(
    "length, keep_first, crowd",
    [(200, False, 10**6), (200, True, 150), (19, False, 20), (19, True, 10**6)],
)
def test_spans_match_brute_force(spark, length, keep_first, crowd):
    rows = make_edge_case_rows()
    spans_df = find_duplicate_spans(
        documents(spark, rows, "spans", "bytes"), length, keep_first, 20_000, crowd
    )
    assert_same_rows(
        collect_as_tuples(spans_df),
        brute_force_repeated_spans(rows, length, keep_first),
    )


@pytest.mark.parametrize("seed", range(20))
def test_longest_previous_factors_match_brute_force(seed):
    rng, depth = random.Random(seed), 12
    text = bytes(rng.choices(b"\0\xffc"[: 1 + seed % 3], k=rng.randrange(depth, 200)))
    prefixes = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text, np.uint8), np.arange(len(prefixes)), depth
    )
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)
    for sign in (1, -1):
        candidate_lists = (
            [
                prefix
                for offset, prefix in enumerate(prefixes)
                if sign * offset < sign * start
            ]
            for start in suffix_array
        )
        match_lengths = (
            [
                len(os.path.commonprefix([prefixes[start], prefix]))
                for prefix in candidates
            ]
            for start, candidates in zip(suffix_array, candidate_lists)
        )
        assert list(longest_previous_factors(sign * suffix_array, lcp)) == [
            max(lengths, default=0) for lengths in match_lengths
        ]


def test_removes_later_duplicates_at_character_boundaries(spark):
    passage = generate_text(1, 60)
    # In UTF-8, the two umlauts share their first byte, and the two symbols before the passage share their last byte.
    rows = [
        (1, f"€{passage}ä"),
        (2, f"before¬{passage}öafter"),
        (3, passage),
        (4, None),
        (5, "untouched"),
    ]
    df = documents(spark, rows, "row", "spans", "bytes")
    deduped_df = remove_duplicate_spans(df)
    assert deduped_df.columns == df.columns
    expected = [(1, rows[0][1], len(passage) + 2), (2, "beforeafter", 11), (3, "", 0)]
    expected += [(4, None, None), (5, "untouched", 9)]
    assert_same_rows(deduped_df.select("doc_id", "text", "n_chars").collect(), expected)


def test_empty_input_returns_no_spans(spark):
    assert find_duplicate_spans(documents(spark, [])).collect() == []


def test_spans_match_brute_force_on_sample_data(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_repeated_spans(
            stored(sample_dir, "documents", "doc_id", "text"), 200, False
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir).collect(), expected)
