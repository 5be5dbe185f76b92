"""Fuzzy matching of short license notices.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly. An
Aho-Corasick automaton finds all seeds in one pass, and the `regex` library's fuzzy matching runs
only on a small window around each seed. No shuffle is required.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmeter.llm.blocks import as_list, split_batches
from reelmeter.llm.columns import select_texts

# Normalization lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_SEPARATORS = bytes(range(128)).translate(
    None, (string.ascii_letters + string.digits).encode()
)
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_NUMBER_PATTERN = regex.compile("[0-9]+")

_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, matches array<struct<label string, phrase string, "
    "word bigint, start bigint, end bigint, edits int>>"
)


@dataclass(frozen=True)
class LicenseNotice:
    """A `phrase` that identifies a license, matched up to a Levenshtein distance of `max_edits`.

    Keep `max_edits` below the edit distance to other licenses' notices. Numbers must match exactly
    because they distinguish license versions.
    """

    label: str
    phrase: str
    max_edits: int = 0


DEFAULT_NOTICES = (
    LicenseNotice("agpl-3", "gnu affero general public license version 3", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
    LicenseNotice("apache-2", "apache license version 2", 2),
    LicenseNotice("apache-2", "spdx license identifier apache 2", 2),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial", 3),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike", 3),
    LicenseNotice("cc0", "cc0 1 0 universal", 1),
    LicenseNotice("gpl-2", "gnu general public license version 2", 3),
    LicenseNotice("gpl-3", "gnu general public license version 3", 3),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("mit", "under the mit license", 2),
    LicenseNotice("mit", "spdx license identifier mit", 1),
    LicenseNotice("mpl-2", "mozilla public license version 2", 3),
    LicenseNotice(
        "unlicense", "free and unencumbered software released into the public domain", 4
    ),
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = DEFAULT_NOTICES
) -> DataFrame:
    """Scan each document for notices and return `doc_id`, `n_words` and `matches` in text order.

    Words are runs of ASCII letters, digits and non-ASCII characters. Matching ignores ASCII case
    and differences in separators. Each match spans whole words and contains the notice's `label`
    and `phrase`, the index of its first `word`, its `start` and `end` as code point offsets in the
    original text, and its number of `edits`.

    All exact matches are reported. A fuzzy match is dropped if it overlaps a better match of the
    same notice, ranked by edit count and then position. Null or empty text has no words or matches,
    and long texts are not truncated. Returns one row per input row, including duplicates and rows
    with a null `doc_id`. Other columns are ignored.
    """
    scanner = _LicenseScanner(notices)
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            texts = as_list(batch["text"].cast(pa.large_binary()))
            n_words, matches = zip(*map(scanner.scan, texts))
            yield pa.record_batch([batch["doc_id"], n_words, matches], schema=schema)

    return select_texts(docs).mapInArrow(scan_batches, _RESULT_SCHEMA)


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicenseNotice]):
        if not notices:
            raise ValueError("there is no notice to look for")
        self._notices = list(dict.fromkeys(notices))
        self._phrases = [
            b" ".join(_split_normalized_words(n.phrase.encode())).decode()
            for n in self._notices
        ]
        self._patterns = []
        seed_locations = defaultdict(list)
        for index, (notice, phrase) in enumerate(zip(self._notices, self._phrases)):
            n_seeds = notice.max_edits + 1
            if not 0 < n_seeds <= len(phrase):
                raise ValueError(f"{notice} needs more characters than edits")
            boundaries = [len(phrase) * seed // n_seeds for seed in range(n_seeds + 1)]
            for start, end in zip(boundaries, boundaries[1:]):
                seed_locations[phrase[start:end]].append((index, end - 1))
            self._patterns.append(
                [
                    regex.compile(f"(?:{regex.escape(phrase)}){{e<={n}}}")
                    for n in range(n_seeds)
                ]
            )
        self._seeds = ahocorasick.Automaton()
        for seed, locations in seed_locations.items():
            self._seeds.add_word(seed, locations)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[dict]]:
        words = _split_normalized_words(text)
        normalized = b" ".join([b"", *words, b""]).decode()
        candidates = defaultdict(set)
        for seed_end, locations in self._seeds.iter(normalized):
            for index, phrase_offset in locations:
                candidates[index].add(seed_end - phrase_offset)
        matches = sorted(
            (start, end, edits, index)
            for index, starts in candidates.items()
            for edits, start, end in self._verified(normalized, index, starts)
        )
        return len(words), (
            list(self._located(matches, normalized, text)) if matches else []
        )

    def _verified(
        self, normalized: str, index: int, starts: set[int]
    ) -> Iterator[tuple]:
        """Verify one notice's candidate start offsets and yield `(edits, start, end)` per match."""
        best_matches = {
            self._closest(normalized, index, candidate) for candidate in starts
        } - {None}
        covered_offsets = set()
        for edits, start, end in sorted(best_matches):
            if edits == 0 or covered_offsets.isdisjoint(range(start, end)):
                covered_offsets.update(range(start, end))
                yield edits, start, end

    def _closest(
        self, normalized: str, index: int, start: int
    ) -> tuple[int, int, int] | None:
        """Return the best match near `start`, if any. With n edits, each end moves by at most n."""
        phrase = self._phrases[index]
        numbers = set(_NUMBER_PATTERN.findall(phrase))
        for edits, pattern in enumerate(self._patterns[index]):
            for leading_space in _find_nearby_spaces(normalized, start - 1, edits):
                for end in _find_nearby_spaces(normalized, start + len(phrase), edits):
                    span = normalized[leading_space + 1 : end]
                    if pattern.fullmatch(span) and numbers.issubset(
                        _NUMBER_PATTERN.findall(span)
                    ):
                        return edits, leading_space + 1, end
        return None

    def _located(
        self, matches: list[tuple], normalized: str, text: bytes
    ) -> Iterator[dict]:
        """Map sorted matches in the normalized text back to offsets in the original text."""
        data = np.frombuffer(text.translate(_NORMALIZATION_TABLE), np.uint8)
        in_word = data[data >> 6 != 0b10] != ord(" ")
        spans = np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(
            -1, 2
        )
        word_index, prev_start = -1, 0
        for start, end, edits, index in matches:
            word_index = word_index + normalized.count(" ", prev_start, start)
            prev_start = start
            yield {
                "label": self._notices[index].label,
                "phrase": self._notices[index].phrase,
                "word": word_index,
                "start": spans[word_index, 0],
                "end": spans[word_index + normalized.count(" ", start, end), 1],
                "edits": edits,
            }


def _split_normalized_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _find_nearby_spaces(normalized: str, offset: int, distance: int) -> list[int]:
    window = range(
        max(offset - distance, 0), min(offset + distance + 1, len(normalized))
    )
    return [index for index in window if normalized[index] == " "]
