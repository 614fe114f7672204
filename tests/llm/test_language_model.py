"""Tests for the sharded trie language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gantryflow.llm import blocks, queries
from gantryflow.llm.language_model import smoothing
from gantryflow.llm.language_model.elias_fano import EliasFano
from gantryflow.llm.language_model.model import (
    LanguageModel,
    score,
    train,
    train_and_score,
)
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.corpora import documents, generate_text, run_corpus_reference_sql


def tokens(text):
    return ["start", *(text or "").encode().lower().split(), "end"]


class ReferenceNgramModel:
    def __init__(
        self,
        texts,
        order,
        stored=lambda p: smoothing.PROBABILITIES[smoothing.quantise(np.array(p))],
    ):
        self.order, self.stored = order, stored
        self.counts = Counter(
            tuple(doc_tokens[start : start + length])
            for doc_tokens in map(tokens, texts)
            for length in range(1, order + 1)
            for start in range(len(doc_tokens) - length + 1)
        )
        self.words = {
            ngram[0]: count
            for ngram, count in self.counts.items()
            if len(ngram) == 1 and ngram != ("start",)
        }
        self.total = sum(self.words.values()) + 0.1 * (len(self.words) + 1)

    def probability(self, ngram):
        count = self.counts[ngram]
        context_count = self.counts[ngram[:-1]]
        if len(ngram) == 1:
            return (count + 0.1) / self.total
        backoff = (
            4 * context_count**0.75 / (context_count + 4 * context_count**0.75)
            if context_count
            else 1
        )
        discounted_prob = (
            self.stored((1 - backoff) * count / context_count) if count else 0
        )
        return min(
            1,
            discounted_prob
            + (self.stored(backoff) if len(ngram) > 2 else backoff)
            * self.probability(ngram[1:]),
        )

    def row(self, doc_id, text):
        text = tokens(text)
        ngrams = [
            tuple(text[max(0, stop - self.order) : stop])
            for stop in range(2, len(text) + 1)
        ]
        scores = (
            sum(math.log10(self.probability(ngram[-length:])) for ngram in ngrams)
            for length in (1, self.order)
        )
        return (
            doc_id,
            len(ngrams),
            sum(ngram[-1] in self.words for ngram in ngrams),
            *map(float, scores),
        )


def make_edge_case_rows():
    rng = random.Random(3)
    texts = [
        " ".join(f"of the {word}" for word in generate_text(seed, 30).split())
        for seed in range(40)
    ]
    texts += [
        " ".join(rng.choices(["a", "B", "b", "c"], k=rng.randrange(12)))
        for _ in range(60)
    ]
    texts += [
        None,
        "",
        " \n",
        "\x0bÄ ä\u00a0x\x1c\0y\r",
        generate_text(50, 4000),
        "w" * 70_000,
    ]
    return [
        *enumerate(texts),
        (1, texts[1]),
        (2, "another text"),
        (None, "a nameless text"),
    ]


@pytest.mark.parametrize("order, fan_out", [(2, 100), (3, 5), (5, 100)])
def test_scores_match_reference_model(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    rows = make_edge_case_rows()
    df = documents(spark, rows, "training", "score", "block")
    model, scores = train_and_score(
        df, col("doc_id") % 3 != 0, order, block_bytes=12_000
    )
    reference = ReferenceNgramModel(
        [text for doc_id, text in rows if doc_id and doc_id % 3], order
    )
    assert_same_rows(scores.collect(), [reference.row(*row) for row in rows])
    assert model.layout.shards > 5
    assert bool(model.layout.spread_pairs) == (order > 2)


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceNgramModel(["a b a c", "a b b", "c", ""], 3, stored=float)
    for context in [("start",), ("start", "a"), ("a", "b"), ("c", "c"), ("new", "a")]:
        context = tuple(word if word == "start" else word.encode() for word in context)
        assert sum(
            model.probability((*context, word)) for word in [*model.words, b"unseen"]
        ) == pytest.approx(1)


def test_quantisation_error_is_bounded():
    exact = np.logspace(-14, 0, 5000)
    assert (
        np.abs(
            np.log10(smoothing.PROBABILITIES[smoothing.quantise(exact)] / exact)
        ).max()
        < 0.06
    )


def test_saved_model_scores_new_documents(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    rows = [(1, "a b"), (2, "b a"), (3, generate_text(1, 50))]
    train_df = documents(spark, [(n, "a b") for n in range(3)])
    model = train(train_df, model_dir, block_bytes=10)
    assert model == LanguageModel.load(spark, model_dir)
    assert model.empty_shards
    reference = ReferenceNgramModel(["a b"] * 3, 3)
    assert_same_rows(
        score(documents(spark, rows), model).collect(),
        [reference.row(*row) for row in rows],
    )
    with pytest.raises(FileExistsError):
        train(train_df, model_dir)


def test_handles_empty_input_and_empty_training_set(spark):
    assert train_and_score(documents(spark, []), lit(True))[1].collect() == []
    assert train_and_score(documents(spark, [(1, "a b")]), lit(False))[1].collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


@pytest.mark.parametrize(
    "length, largest", [(1, 1), (1, 2**62), (500, 3), (500, 700), (3000, 2**40)]
)
def test_elias_fano_round_trip_and_successor_search(length, largest):
    rng = np.random.default_rng(length)
    values = np.sort(rng.integers(0, largest, length))
    encoded = EliasFano.encode(values)
    targets = np.concatenate(
        [values, values + 1, rng.integers(0, largest + largest // 2 + 200, 500)]
    )
    assert list(EliasFano(encoded)[np.arange(length)]) == list(values)
    assert list(EliasFano(encoded).successor(targets)) == list(
        np.searchsorted(values, targets)
    )
    overhead_bits = 8 * 35
    extra_high_bits = largest >> 56
    bits_per_value = 3 + math.log2(max(1, largest / length))
    assert 8 * len(encoded) <= length * bits_per_value + overhead_bits + extra_high_bits


def test_ngram_model_beats_unigram_on_held_out_sample_data(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir)
    assert_same_table(
        scores.drop("score"), run_corpus_reference_sql(sample_dir, "unigram_scores")
    )
    unigram_score, ngram_score = (
        scores.filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert unigram_score < ngram_score < 0
