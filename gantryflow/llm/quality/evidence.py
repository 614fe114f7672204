"""Text-only quality classifier: logistic regression on language-agnostic text features."""

import math
import operator
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from gantryflow.llm.arrays import list_array

_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
]
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _CHARACTER_CLASSES] for byte in range(256)], float
)

NUM_FEATURES = len(_CHARACTER_CLASSES) + 5

# Added to the denominator of the byte ratios so that very short texts carry little signal.
_SMOOTHING_BYTES = 20

_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 25


def extract_features(texts: pa.Array) -> pa.Array:
    """Return ``NUM_FEATURES`` features per UTF-8 encoded text, or an empty list for a text with no words."""
    compress = zstandard.ZstdCompressor(level=1).compress

    def featurize(text: bytes) -> list[float]:
        words = text.split()
        smoothed_size = len(text) + _SMOOTHING_BYTES
        return words and [
            *np.sqrt(
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                @ _BYTE_CLASS_MATRIX
                / smoothed_size
            ),
            math.log(len(words)),
            math.log(len(text) / len(words)),
            math.log1p(len(set(words))) / math.log1p(len(words)),
            sum(map(operator.eq, words, words[1:])) / (len(words) + 1),
            len(compress(text)) / smoothed_size,
        ]

    features = [featurize(text) for text in texts.to_pylist()]
    return list_array(
        np.concatenate(features, dtype=np.float32), np.cumsum([0, *map(len, features)])
    )


@dataclass(frozen=True)
class Classifier:
    """Fitted model: the base rate of good documents and the coefficients of the good-to-bad log-likelihood ratio."""

    good_share: float
    intercept: float
    weights: list[float]

    def evidence(self, features: Column) -> Column:
        """Return the log-likelihood ratio (natural log) of a feature vector for good versus bad documents."""
        return sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            lit(self.intercept),
        )


def fit_classifier(labelled_df: DataFrame, max_rows: int) -> Classifier:
    """Fit the classifier on a hash-based sample of at most ``max_rows`` rows of ``shape`` (features) and ``label``.

    The coefficients are zero if the sample has fewer than two distinct labels.
    """
    sample_hash = pmod(xxhash64(*labelled_df.columns), lit(2**40))
    sampled_df = labelled_df.filter(
        sample_hash < 2**40 * max_rows / max(1, labelled_df.count())
    )
    sample = (
        sampled_df.orderBy(sample_hash)
        .limit(max_rows)
        .select("shape", "label")
        .toArrow()
    )
    labels = sample["label"].to_numpy()
    base_rate = float((labels.sum() + 1) / (len(labels) + 2))
    if len(set(labels)) < 2:
        return Classifier(base_rate, 0.0, [0.0] * NUM_FEATURES)

    features = (
        sample["shape"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
        .astype(float)
    )
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([np.ones(len(labels)), (features - mean) / std])
    coefficients = np.zeros(NUM_FEATURES + 1)
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(design @ coefficients / 2)) / 2
        hessian = (
            design.T * (predicted * (1 - predicted))
        ) @ design + _RIDGE_PENALTY * np.eye(NUM_FEATURES + 1)
        coefficients += np.linalg.solve(
            hessian, design.T @ (labels - predicted) - _RIDGE_PENALTY * coefficients
        )
    weights = coefficients[1:] / std
    intercept = coefficients[0] - weights @ mean - math.log(base_rate / (1 - base_rate))
    return Classifier(base_rate, float(intercept), weights.tolist())
