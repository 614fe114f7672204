"""Tests for encoding, decoding and incremental token counts against the tokenizers library."""

import hashlib
import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gantryflow.llm import queries
from gantryflow.llm.tokens.edit_counts import EDITS_TYPE, apply_edits, count_tokens
from gantryflow.llm.tokens.encoding import decode, encode
from gantryflow.llm.tokens.tokenizer import Tokenizer, get_tokenizer_path, tokenizer_of
from gantryflow.llm.tokens.transducer import Transducer, compute_lookahead_bound
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, generate_text, stored

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"

FRAGMENTS = [
    *[
        " ",
        "  ",
        "\n",
        "\t\r",
        "\x0b",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u180e",
        "\0",
    ],
    *["the", "It'S", "'ll", "'", "42", "½", "!?", "e\u0301", "\u0301"],
    *["İ", "ß", "ΟΔΟΣ", "漢字", "각", "👩\u200d👩\u200d👧", "\u212a"],
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|endof",
        "</w>",
        "\U00010d50",
        "\U000323b0",
    ],
]


@cache
def library(name):
    return tokenizers.Tokenizer.from_file(get_tokenizer_path(name))


def load_tokenizer_under_test(name):
    return tokenizer_of(Path(get_tokenizer_path(name)).read_text("utf-8"))


def reference_encode(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def reference_decode(name, ids):
    return library(name).decode(ids, skip_special_tokens=False)


def make_random_text(seed, num_fragments):
    return "".join(random.Random(seed).choices(FRAGMENTS, k=num_fragments))


def reference_bpe_merge(merges, symbols):
    for left, right, merged in merges:
        result = []
        for symbol in symbols:
            if result and (result[-1], symbol) == (left, right):
                result[-1] = merged
            else:
                result.append(symbol)
        symbols = result
    return symbols


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_encode_matches_reference_for_edge_cases(name):
    texts = [make_random_text(seed, seed % 12) for seed in range(3000)]
    texts += [
        f"a{char}b {char}{char}  {char}1 {char}" for char in map(chr, range(0x3100))
    ]
    texts += [
        "".join(generate_text(1, 2000).replace(".", "").split()),
        "a" * 30_001,
        "=-" * 9000,
        " " * 20_000 + "x",
    ]
    assert load_tokenizer_under_test(name).encode(pa.array(texts)).to_pylist() == [
        reference_encode(name, text) for text in texts
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(st.sampled_from([WORDS, BYTES]), st.lists(st.text(), min_size=1))
def test_encode_matches_reference_for_arbitrary_text(name, texts):
    assert load_tokenizer_under_test(name).encode(pa.array(texts)).to_pylist() == [
        reference_encode(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_encode_matches_reference_for_very_long_word(name):
    word = "".join(random.Random(1).choices("etaoinshrdlu", k=300_000))
    assert load_tokenizer_under_test(name).encode(pa.array([word])).to_pylist() == [
        reference_encode(name, word)
    ]


@pytest.mark.parametrize("words", [1, 40])
@pytest.mark.parametrize("seed", range(60))
def test_lookahead_is_sufficient_for_random_merge_lists(seed, words):
    rng, pairs = random.Random(seed), {}
    while len(pairs) < 1 + seed % 12:
        pairs.setdefault(
            (rng.randrange(3 + len(pairs)), rng.randrange(3 + len(pairs))),
            3 + len(pairs),
        )
    merges = [(*pair, merged) for pair, merged in pairs.items()]
    symbols = rng.choices(range(3), [1 + seed % 7, 2, 1], k=2000)
    offsets = np.arange(words + 1) * len(symbols)
    steps = list(
        Transducer(merges, 3 + len(merges)).stream(np.tile(symbols, words), offsets)
    )
    tokens, word_indices = map(np.concatenate, zip(*steps))
    assert [tokens[word_indices == i].tolist() for i in range(words)] == [
        reference_bpe_merge(merges, symbols)
    ] * words
    assert len(steps) > 10


def test_lookahead_bound_equals_merge_chain_length():
    merges = [(left, left + 1, 20 + left) for left in reversed(range(9))]
    assert (
        reference_bpe_merge(merges, list(range(9)))[0]
        != reference_bpe_merge(merges, list(range(10)))[0]
    )
    assert compute_lookahead_bound(merges) == 9
    with pytest.raises(ValueError):
        compute_lookahead_bound([(5, 1, 6), (0, 1, 5)])


def test_decoder_buffers_partial_characters_across_tokens():
    rng = random.Random(0)
    for ids in [
        reference_encode(BYTES, make_random_text(1, 200)),
        *(rng.choices(range(94, 256), k=20) for _ in range(300)),
    ]:
        decoder = load_tokenizer_under_test(BYTES).decoder()
        assert "".join(
            decoder.feed(pa.array([token_id])) for token_id in ids
        ) + decoder.finish() == reference_decode(BYTES, ids)


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(Path(get_tokenizer_path(BYTES)).read_text("utf-8"))
    with pytest.raises(ValueError):
        Tokenizer(config | {"normalizer": {"type": "NFKC"}})


def test_encode_decode_round_trips_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "no id"),
        *[(4, make_random_text(4, 50))] * 2,
        (5, generate_text(5, 80_000)),
    ]
    encoded_df = encode(
        documents(spark, rows, "ids", "decoded"), get_tokenizer_path(BYTES)
    )
    assert_same_rows(
        decode(encoded_df, get_tokenizer_path(BYTES)).collect(),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert (
        encode(
            documents(spark, []), get_tokenizer_path(WORDS), with_decoded=True
        ).collect()
        == []
    )


def test_decode_can_restore_word_boundaries_and_skips_unknown_ids(spark):
    rows = [
        (1, [None, -1, *reference_encode(WORDS, "Grüße,  World"), 10**6]),
        (2, None),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"),
        get_tokenizer_path(WORDS),
        True,
    )
    assert_same_rows(decoded_df.collect(), [(1, "grüße , world "), (2, "")])


def test_token_digests_match_reference_on_sample_documents(spark, sample_dir):
    def build_expected_row(doc_id, text):
        ids = reference_encode(WORDS, text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), reference_decode(WORDS, ids))
        )
        return doc_id, len(ids), *digests

    expected = [
        build_expected_row(*document)
        for document in stored(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(queries.token_digests(spark, sample_dir).collect(), expected)


def with_edits(spark, counts_df, edits, name):
    edits_df = spark.createDataFrame(
        list(edits.items()), f"doc_id long, edits {EDITS_TYPE}"
    )
    return apply_edits(
        counts_df.join(edits_df, "doc_id", "left"),
        col("edits"),
        get_tokenizer_path(name),
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_token_counts_match_reference_after_successive_edit_batches(spark, name):
    rng = random.Random(5)
    texts = {
        doc_id: (
            make_random_text(doc_id, 4 * doc_id)
            if doc_id % 2
            else generate_text(doc_id, 3 * doc_id)
        )
        for doc_id in range(120)
    }
    counts_df = count_tokens(
        documents(spark, texts.items(), "tree", "n_tokens"), get_tokenizer_path(name)
    )
    for _ in range(3):
        edits, previous_texts = {}, dict(texts)
        for doc_id, text in previous_texts.items():
            offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randrange(5)))
            span_bounds = zip(offsets[::2], offsets[1::2])
            spans = [
                (start, rng.choice([start, min(start + 2, stop), stop]))
                for start, stop in span_bounds
            ]
            edits[doc_id] = [
                (
                    *span,
                    rng.choice(
                        [
                            "",
                            make_random_text(rng.random(), 2),
                            generate_text(doc_id, 200),
                        ]
                    ),
                )
                for span in spans
            ]
            for start, stop, replacement in reversed(edits[doc_id]):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][stop:]
                )
        counts_df = with_edits(spark, counts_df, edits, name)
    expected = [
        (
            doc_id,
            text,
            len(reference_encode(name, text)),
            len(reference_encode(name, previous_texts[doc_id])),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        counts_df.select("doc_id", "text", "n_tokens", "n_tokens_before").collect(),
        expected,
    )


def test_apply_edits_handles_edge_cases_and_limits_reencoding(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        (1, None),
        (2, "abcdef"),
        (2, "abcdef"),
        (3, "same"),
        (None, "no id"),
        (4, long_text),
    ]
    edits = {
        1: [(5, 9, "new"), None, (None, 2, "x")],
        2: [(2, 5, "Y"), (-3, 3, "X"), (99, None, "1"), (99, 0, "2"), (5, 5, None)],
        4: [(1000, 1003, "\n"), (200_000, 200_000, "x")],
    }
    result = with_edits(
        spark,
        count_tokens(documents(spark, rows), get_tokenizer_path(BYTES)),
        edits,
        BYTES,
    ).collect()
    edited_long_text = (
        f"{long_text[:1000]}\n{long_text[1003:200_000]}x{long_text[200_000:]}"
    )
    expected_texts = ["new", "XYf12", "XYf12", "same", "no id", edited_long_text]
    assert_same_rows(
        [(row.text, row.n_tokens) for row in result],
        [(text, len(reference_encode(BYTES, text))) for text in expected_texts],
    )
    assert max(row.n_chars_encoded for row in result) < 600
    assert count_tokens(documents(spark, []), get_tokenizer_path(BYTES)).collect() == []
