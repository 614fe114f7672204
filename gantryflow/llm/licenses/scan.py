"""Detect licenses by applying ordered signature rules within each partition, without a shuffle.

A single Aho-Corasick pass finds all keywords and acts as a prefilter: a rule's regex runs only if its keyword is
present, so most texts need no regex matching. A match contained in a longer, more specific one is dropped, such as
"General Public License" within "Lesser General Public License". Remaining overlaps are resolved by higher priority,
then longer match, then earlier rule.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gantryflow.llm.corpus import doc_id, text_bytes
from gantryflow.llm.licenses.rules import RULES, Priority, Rule
from gantryflow.llm.tasks import map_texts

CONFIDENCE = {
    Priority.MENTION: 0.5,
    Priority.NAME: 0.8,
    Priority.LINK: 0.9,
    Priority.WORDING: 0.95,
    Priority.TAG: 1.0,
}

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_SCAN_RESULT_SCHEMA = (
    "doc_id long, n_words long, score double, phrases array<struct<label: string, first_word: long>>, "
    "detections array<struct<label: string, first_word: long, n_words: long, confidence: double>>"
)


class Match(NamedTuple):
    """The span of a rule match, from the space before its first word to the space after its last."""

    start: int
    stop: int
    priority: int
    rule_no: int


def scan_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str] | None = None,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``score``, matched ``phrases`` and rule ``detections`` for each row.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. Word positions are zero-based.
    ``phrases`` maps normalized phrases to labels; every occurrence is reported and none is suppressed. ``score`` is
    the highest detection confidence, counting a phrase as a mention, or 0 if there are no detections or phrases.

    Null and empty texts have no words or matches. Long texts are not truncated. Every row is scanned, including those
    with null or duplicate IDs. Other columns are ignored. Empty input produces an empty result.
    """
    scanner_args = tuple(rules), tuple((phrases or {}).items())
    _get_scanner(*scanner_args)
    schema = to_arrow_schema(StructType.fromDDL(_SCAN_RESULT_SCHEMA))

    def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        scan = _get_scanner(*scanner_args).scan
        return pa.RecordBatch.from_pylist(
            [row | scan(row["text"]) for row in batch.to_pylist()], schema
        )

    return map_texts(
        documents.select(doc_id(), text_bytes()), scan_batch, _SCAN_RESULT_SCHEMA
    )


def resolve_overlaps(matches: Iterable[Match]) -> list[Match]:
    """Drop nested matches and lower-ranked overlapping ones, and return the rest sorted by position."""
    outermost, max_stop = [], 0
    for match in sorted(
        matches,
        key=lambda match: (match.start, -match.stop, -match.priority, match.rule_no),
    ):
        if match.stop > max_stop:
            outermost.append(match)
            max_stop = match.stop

    selected, covered = [], np.zeros(max_stop, bool)
    for match in sorted(
        outermost,
        key=lambda match: (-match.priority, match.start - match.stop, match.rule_no),
    ):
        if not covered[match.start : match.stop].any():
            covered[match.start : match.stop] = True
            selected.append(match)
    return sorted(selected)


class Scanner:
    """Compiled matcher for rules and phrases. Text is decoded as Latin-1 so each byte maps to one character."""

    def __init__(self, rules: Sequence[Rule], phrases: Iterable[tuple[str, str]] = ()):
        self._rules = rules
        self._patterns = [
            re.compile(_utf8_as_latin1(f" (?:{rule.pattern})(?= )"), re.ASCII)
            for rule in rules
        ]
        self._phrases = {
            _utf8_as_latin1(f" {phrase} "): label for phrase, label in phrases
        }
        self._gated = defaultdict(list)
        for rule_no, rule in enumerate(rules):
            self._gated[_utf8_as_latin1(f" {rule.keyword}")].append(rule_no)
        self._keywords = ahocorasick.Automaton()
        for keyword in [*self._gated, *self._phrases]:
            self._keywords.add_word(keyword, keyword)
        self._keywords.make_automaton()

    def scan(self, text: bytes) -> dict:
        """Scan a single text and return the results described in :func:`scan_licenses`."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        normalized = b" ".join([b"", *words, b""])
        search_text = normalized.decode("latin-1")
        hits = [
            (end_pos - len(keyword) + 1, keyword)
            for end_pos, keyword in self._keywords.iter(search_text)
        ]
        if not hits:
            return {
                "n_words": len(words),
                "score": 0.0,
                "phrases": [],
                "detections": [],
            }

        spaces = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
        phrases = [
            (self._phrases[hit], spaces.searchsorted(pos))
            for pos, hit in sorted(hits)
            if hit in self._phrases
        ]
        candidates = {
            rule_no
            for keyword in {hit for _, hit in hits}
            for rule_no in self._gated.get(keyword, ())
        }
        matches = (
            Match(*regex_match.span(), self._rules[rule_no].priority, rule_no)
            for rule_no in candidates
            for regex_match in self._patterns[rule_no].finditer(search_text)
        )
        detections = []
        for match in resolve_overlaps(matches):
            first_word, stop_word = spaces.searchsorted([match.start, match.stop])
            if label := self._rules[match.rule_no].label:
                detections.append(
                    (
                        label,
                        first_word,
                        stop_word - first_word,
                        CONFIDENCE[match.priority],
                    )
                )
        score = max(
            [
                CONFIDENCE[Priority.MENTION] * bool(phrases),
                *(confidence for *_, confidence in detections),
            ]
        )
        return {
            "n_words": len(words),
            "score": score,
            "phrases": phrases,
            "detections": detections,
        }


@lru_cache(maxsize=2)
def _get_scanner(
    rules: tuple[Rule, ...], phrases: tuple[tuple[str, str], ...]
) -> Scanner:
    return Scanner(rules, phrases)


def _utf8_as_latin1(text: str) -> str:
    return text.encode().decode("latin-1")
