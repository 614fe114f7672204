"""A byte-level BPE tokenizer for Arrow batches, built from a ``tokenizer.json``."""

import codecs
import itertools
import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from gantryflow.llm.arrays import binary_array, get_binary_buffers, list_array
from gantryflow.llm.tokens.pretokens import PreTokenizer, chunk_offsets
from gantryflow.llm.tokens.transducer import Transducer
from gantryflow.storage.files import Location

# In a byte-level vocabulary, printable bytes map to themselves and the rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 256)
)
_BYTE_TO_CHAR = [
    chr(codepoint)
    for codepoint in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
]


def get_tokenizer_path(file_name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def read_definition(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file from local disk, falling back to any other storage. Its content is shipped with tasks."""
    return (
        Path(path).read_text("utf-8")
        if os.path.isfile(path)
        else Location(spark, path).read_text()
    )


@lru_cache(maxsize=2)
def tokenizer_of(definition: str) -> "Tokenizer":
    """Return the tokenizer for a JSON definition, cached per worker."""
    return Tokenizer(json.loads(definition))


class TextDecoder:
    """Incrementally decodes token ids to text, buffering at most three bytes of an incomplete UTF-8 character."""

    def __init__(self, pieces: pa.Array, leading_bytes: int):
        self._pieces = pieces
        self._leading_bytes = leading_bytes
        self._unfinished = b""

    def feed(self, ids: pa.Array) -> str:
        """Decode the next ids and return the completed characters. Invalid bytes are replaced with U+FFFD."""
        data = (
            self._unfinished + get_binary_buffers(self._pieces.take(ids))[0].tobytes()
        )
        if data:
            data, self._leading_bytes = data[self._leading_bytes :], 0
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._unfinished = data[consumed:]
        return text

    def finish(self) -> str:
        """Decode any bytes still buffered at the end of the input."""
        return self._unfinished.decode(errors="replace")


class Tokenizer:
    """Encodes whole batches. Each distinct chunk in a batch is split once, and each distinct pre-token merged once."""

    def __init__(self, definition: dict):
        model = definition["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain byte-pair encoding is supported")
        self._splitter = PreTokenizer(definition)
        vocab = model["vocab"] | self._splitter.specials
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.size = max(vocab.values()) + 1
        self.transducer = Transducer(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            self.size,
        )
        self._symbols, self._last_symbols = (
            np.array([vocab[char + suffix] for char in _BYTE_TO_CHAR])
            for suffix in ("", word_suffix)
        )

        id_to_token = {token_id: token for token, token_id in vocab.items()}
        id_to_token = [id_to_token.get(token_id, "") for token_id in range(self.size)]
        self._spelled = pa.array(
            [self._spell(token, word_suffix) for token in id_to_token],
            pa.large_binary(),
        )
        self._listed = (
            None
            if definition["decoder"]
            else pa.array([f" {token}" for token in id_to_token], pa.large_binary())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = get_binary_buffers(texts)
        boundaries = chunk_offsets(data, text_offsets)
        ids = self.encode_chunks(data, boundaries)
        return list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def encode_chunks(self, data: np.ndarray, boundaries: np.ndarray) -> pa.ListArray:
        """Return the token ids of each chunk, given the boundaries from :func:`chunk_offsets`."""
        chunks = binary_array(data, boundaries).dictionary_encode()
        special_tokens = self._splitter.specials
        split = self._splitter.split
        words_per_chunk = (
            split(chunk.decode(errors="replace"))
            for chunk in chunks.dictionary.to_pylist()
        )
        word_lists = pa.array(
            itertools.chain([list(special_tokens)], words_per_chunk),
            pa.list_(pa.string()),
        )
        words = word_lists.values.dictionary_encode()

        word_bytes, offsets = get_binary_buffers(
            words.dictionary[len(special_tokens) :]
        )
        symbols = self._symbols[word_bytes]
        symbols[offsets[1:] - 1] = self._last_symbols[word_bytes[offsets[1:] - 1]]
        tokens, token_offsets = self.transducer.encode(symbols, offsets)

        special_ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], pa.list_(pa.int32())
        )
        word_ids = list_array(tokens.astype(np.int32), token_offsets)
        ids_by_word = pa.concat_arrays([special_ids, word_ids]).take(words.indices)
        ids_by_chunk = list_array(
            ids_by_word.values,
            ids_by_word.offsets.to_numpy()[word_lists.offsets.to_numpy()[1:]],
        )
        return ids_by_chunk.take(chunks.indices)

    def decoder(self, force_text: bool = False) -> TextDecoder:
        """Create a decoder for one text. If the file defines none, it emits raw tokens unless ``force_text`` is set."""
        return (
            TextDecoder(self._spelled, 0)
            if force_text or self._listed is None
            else TextDecoder(self._listed, 1)
        )

    def _spell(self, token: str, word_suffix: str) -> bytes:
        if token in self._splitter.specials:
            return token.encode()
        stem = token.removesuffix(word_suffix)
        return stem.translate(_CODEPOINT_TO_BYTE).encode("latin-1") + b" " * (
            stem != token
        )
