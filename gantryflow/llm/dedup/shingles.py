"""Build each document's shingle set and its prefix, ordered by corpus-wide frequency."""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from gantryflow.llm.arrays import is_run_start, lengths_to_offsets, mix64
from gantryflow.llm.dedup.frequencies import with_frequencies
from gantryflow.llm.tasks import StepWriter

SIGNATURE_WORDS = 4

_SET_SCHEMA = pa.schema(
    {
        "set_id": pa.binary(),
        "group": pa.binary(),
        "unshared": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "signature": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
    }
)
_PROFILES_SCHEMA = (
    "doc_id long, doc_order long, text_hash long, size long, set_id binary, group binary, unshared long, "
    "prefix array<long>, signature array<long>, shingles array<long>"
)


def profiles(
    documents: DataFrame,
    words: int,
    threshold: Fraction,
    writer: StepWriter,
    block_bytes: int,
) -> DataFrame:
    """Return one row per document with its shingle set ``size``, plus a ``set_id`` if the set could have a match.

    A set's prefix holds its rarest shingles: one more than it can lose while still meeting the threshold. Similar sets
    must share a prefix shingle. Most prefixes contain only shingles unique to their document and need no further work.

    For the remaining sets, at least one row also holds the hashes of all ``shingles``, the ``unshared`` shingle count,
    the rest of the ``prefix``, and a ``signature`` in which each bit is the parity of the shingles that hash to it. Sets
    with the same size and prefix share a ``group``; unshared shingles are interchangeable here, as they match nothing.
    """
    analyse = partial(_build_shingle_sets, words)
    finalize = partial(_build_profiles, threshold)
    return with_frequencies(
        documents, analyse, finalize, _PROFILES_SCHEMA, writer, block_bytes
    )


def _build_shingle_sets(words: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, with per-text offsets."""
    # Zero-pad each text so that the first shingle of a short text covers exactly its own words.
    chunks, padding = [], np.zeros(words - 1, np.uint64)
    for text in texts.to_pylist():
        chunks += [
            np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64),
            padding,
        ]
    word_hashes = shingles = np.concatenate(chunks)
    for position in range(1, words):
        shingles = mix64(shingles[:-1]) + word_hashes[position:]

    shingle_sets = []
    for start, chunk in zip(
        lengths_to_offsets([len(chunk) for chunk in chunks])[::2].tolist(), chunks[::2]
    ):
        sorted_shingles = np.sort(
            shingles[start : start + max(len(chunk) - words + 1, min(len(chunk), 1))]
        )
        shingle_sets.append(sorted_shingles[is_run_start(sorted_shingles)])
    return np.concatenate(shingle_sets).view(np.int64), lengths_to_offsets(
        [len(shingle_set) for shingle_set in shingle_sets]
    )


def _build_profiles(
    threshold: Fraction,
    rows: pa.RecordBatch,
    shingles: np.ndarray,
    offsets: np.ndarray,
    levels: np.ndarray,
) -> pa.Table:
    set_profiles, seen_set_ids = [], set()
    unshared_counts = np.diff(lengths_to_offsets(levels == 0)[offsets])
    for start, stop, num_unshared in zip(
        offsets.tolist(), offsets[1:].tolist(), unshared_counts.tolist()
    ):
        doc_shingles = shingles[start:stop]
        prefix_length = len(doc_shingles) - math.ceil(threshold * len(doc_shingles)) + 1
        if not len(doc_shingles) or num_unshared >= prefix_length:
            set_profiles.append({})
            continue
        profile = {"set_id": xxhash.xxh3_128_digest(doc_shingles)}
        if profile["set_id"] not in seen_set_ids:
            seen_set_ids.add(profile["set_id"])
            prefix = doc_shingles[
                np.argsort(levels[start:stop], kind="stable")[
                    num_unshared:prefix_length
                ]
            ]
            parities = (
                np.bincount(
                    doc_shingles % (64 * SIGNATURE_WORDS),
                    minlength=64 * SIGNATURE_WORDS,
                )
                % 2
            )
            profile |= {
                "group": xxhash.xxh3_128_digest(np.append(prefix, len(doc_shingles))),
                "unshared": num_unshared,
                "prefix": prefix,
                "signature": np.packbits(parities).view(np.int64),
                "shingles": doc_shingles,
            }
        set_profiles.append(profile)
    set_table = pa.Table.from_pylist(set_profiles, _SET_SCHEMA)
    doc_keys = rows.drop_columns("text").append_column("size", np.diff(offsets))
    return pa.table(
        [*doc_keys.columns, *set_table.columns],
        names=[*doc_keys.column_names, *set_table.column_names],
    )
