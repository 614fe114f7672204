"""Splits texts into pre-tokens (roughly words), whose boundaries byte-pair merges never cross."""

import json

import numpy as np
import regex
import tokenizers

# Split patterns for the two supported tokenizer types: one keeps whitespace, the other drops it.
_KEEP_WHITESPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_DROP_WHITESPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_NON_LATIN_PATTERN = r"[^\x00-\N{LATIN SMALL LETTER Y WITH STROKE}]"

_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_LOWERCASE_NORMALIZER = {"type": "Lowercase"}


def chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which UTF-8 texts can be split without changing their tokenization.

    A boundary falls where ASCII whitespace follows non-whitespace, so each one depends on only two characters.
    """
    is_space = (data == ord(" ")) | (data - ord("\t") < 5)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    # All non-ASCII whitespace starts with one of the lead bytes C2, E1, E2 or E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= data[:-2] - 0xE1 >= 3
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class PreTokenizer:
    """Applies the special tokens, normalizer and pre-tokenizer defined in a ``tokenizer.json``."""

    def __init__(self, definition: dict):
        *splits, byte_level = _steps(definition["pre_tokenizer"], "pretokenizers") or [
            {}
        ]
        normalizers = _steps(definition["normalizer"], "normalizers")
        word_split = {
            "type": "Split",
            "pattern": {"Regex": _DROP_WHITESPACE_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        supported_normalizers = [
            {"type": "NFC"},
            _LOWERCASE_NORMALIZER,
            *[_WHITESPACE_NORMALIZER] * len(splits),
        ]
        added_tokens = definition["added_tokens"]
        if (
            byte_level.get("type") != "ByteLevel"
            or byte_level["add_prefix_space"]
            or splits != ([] if byte_level["use_regex"] else [word_split])
            or any(step not in supported_normalizers for step in normalizers)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
        ):
            raise ValueError(
                "this tokenizer normalizes or splits its texts in a way that is not supported"
            )

        self.specials = {token["content"]: token["id"] for token in added_tokens}
        special_pattern = (
            "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True)))
            or "(?!)"
        )
        self._around_specials = regex.compile(f"({special_pattern})").split
        self._is_unusual = regex.compile(
            f"{_NON_LATIN_PATTERN}|{special_pattern}"
        ).search
        self._find_all = regex.compile(
            _DROP_WHITESPACE_PATTERN if splits else _KEEP_WHITESPACE_PATTERN
        ).findall
        self._lowers = _LOWERCASE_NORMALIZER in normalizers

        minimal_definition = definition | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        minimal_definition["pre_tokenizer"] = word_split | {
            "pattern": {
                "Regex": (
                    _DROP_WHITESPACE_PATTERN if splits else _KEEP_WHITESPACE_PATTERN
                )
            }
        }
        self._unicode_rules = tokenizers.Tokenizer.from_str(
            json.dumps(minimal_definition)
        )

    def split(self, chunk: str) -> list[str]:
        """Split text into normalized pre-tokens. Each special token is a single pre-token."""
        if not self._is_unusual(chunk):
            return self._find_all(chunk.lower() if self._lowers else chunk)
        parts = self._around_specials(chunk)
        return [
            word
            for i, part in enumerate(parts)
            for word in ([part] if i % 2 else self._beyond_latin(part))
        ]

    def _beyond_latin(self, text: str) -> list[str]:
        """Pre-tokenize with the tokenizers library's own tables, since Unicode versions differ on non-Latin text."""
        normalizer = self._unicode_rules.normalizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return [
            word
            for word, _ in self._unicode_rules.pre_tokenizer.pre_tokenize_str(
                normalized
            )
        ]


def _steps(config: dict | None, key: str) -> list[dict]:
    return [] if config is None else config.get(key, [config])
