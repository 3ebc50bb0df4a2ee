"""Detect short licence notices in text with fuzzy matching and report their positions.

A notice that allows k edits is split into k + 1 seeds. Since k edits cannot alter every seed, each
occurrence contains at least one exact seed. A single Aho-Corasick pass finds all seeds in a text,
and fuzzy matching then verifies only the few words around each hit.

Texts and notices are normalised by lowercasing A-Z and joining words with single spaces. A word is
a run of ASCII letters, digits and non-ASCII characters, so case, punctuation and line breaks do not
count as edits. Matches start and end on word boundaries.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    length,
    lit,
    sort_array,
    transform,
)

from meterwatch.llm.columns import map_texts


class LicenseNotice(NamedTuple):
    """A phrase that identifies a licence, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# Phrases that name or grant common licences.
COMMON_NOTICES = (
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 5),
    LicenseNotice("cc-by", "cc by", 0),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc0", "cc0 1.0", 0),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license", 0),
    LicenseNotice("mit", "the mit license", 1),
    LicenseNotice("mit", "permission is hereby granted, free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "into the public domain", 1),
    LicenseNotice("reserved", "all rights reserved", 2),
)

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SCAN_SCHEMA = """n_words long, matches array<struct<
    label: string, phrase: string, edits: int, word: long, start: long, end: long>>"""


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = COMMON_NOTICES
) -> DataFrame:
    """Scan ``text`` for ``notices`` and add ``n_words`` and ``matches`` columns to ``docs``.

    Each match has the notice's ``label`` and ``phrase``, the edit distance (``edits``), the
    zero-based index of its first ``word``, and ``start`` and ``end`` (exclusive) code point offsets
    in the original text. Matches are sorted by position. Exact matches are always reported. A fuzzy
    match is dropped if it overlaps a match of the same notice that has fewer edits, or that has
    the same number of edits and comes earlier.

    Null text is treated as empty, with no words or matches. Every row is scanned in full, including
    duplicates, and empty input produces empty output. Existing columns are preserved unless an
    output column has the same name.
    """
    result = map_texts("text", NoticeMatcher(notices).scan, _SCAN_SCHEMA)
    return docs.withColumns(
        {"n_words": result["n_words"], "matches": result["matches"]}
    )


def format_match_labels(matches: Column) -> Column:
    """Return the distinct labels in ``matches`` as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(matches["label"])), ",")


def best_similarity(matches: Column) -> Column:
    """Return the highest ``1 - edits / phrase length``: 1 for an exact match, 0 for no matches."""
    scores = transform(matches, lambda match: 1 - match.edits / length(match.phrase))
    return coalesce(array_max(scores), lit(0.0))


class NoticeMatcher:
    """Matches licence notices using exact seed lookup followed by fuzzy regex verification."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        if not notices:
            raise ValueError("There must be a notice to look for.")
        self._patterns = {}
        seeds = defaultdict(list)
        for notice in dict.fromkeys(notices):
            phrase = _normalise_text(notice.phrase.encode()).strip(" ")
            if not 0 <= notice.max_edits < len(phrase):
                raise ValueError(
                    f"{notice} must have more characters than it allows edits."
                )
            n_seeds = notice.max_edits + 1
            fuzzy_patterns = (
                f"(?:{regex.escape(phrase)}){{e<={edits}}}" for edits in range(n_seeds)
            )
            self._patterns[notice] = list(map(regex.compile, fuzzy_patterns))
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seeds[phrase[start:end]].append((notice, end, len(phrase) - end))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seeds.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and notice matches for UTF-8 encoded text."""
        normalised = _normalise_text(text)
        hits = sorted(
            (start, end, notice, edits)
            for notice, spans in self._candidates(normalised).items()
            for start, end, edits in self._verified(normalised, notice, spans)
        )
        matches = []
        if hits:
            spans = [
                word.span() for word in _WORD.finditer(text.decode(errors="replace"))
            ]
            first_word, prev_start = -1, 0
            for start, end, notice, edits in hits:
                first_word = first_word + normalised.count(" ", prev_start, start)
                prev_start = start
                last_word = first_word + normalised.count(" ", start, end)
                span = spans[first_word][0], spans[last_word][1]
                matches.append((notice.label, notice.phrase, edits, first_word, *span))
        return normalised.count(" ") - 1, matches

    def _candidates(self, normalised: str) -> dict[LicenseNotice, set[tuple[int, int]]]:
        """Return word-aligned candidate spans around each seed hit, grouped by notice."""

        def find_nearby_spaces(offset: int, tolerance: int) -> list[int]:
            window = range(
                max(0, offset - tolerance), min(len(normalised), offset + tolerance + 1)
            )
            return [position for position in window if normalised[position] == " "]

        candidates = defaultdict(set)
        for seed_end, entries in self._seeds.iter(normalised):
            for notice, prefix_length, suffix_length in entries:
                candidates[notice].update(
                    (space + 1, end)
                    for space in find_nearby_spaces(
                        seed_end - prefix_length, notice.max_edits
                    )
                    for end in find_nearby_spaces(
                        seed_end + 1 + suffix_length, notice.max_edits
                    )
                    if space < end
                )
        return candidates

    def _verified(
        self, normalised: str, notice: LicenseNotice, spans: set[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        patterns = self._patterns[notice]
        matches = []
        for start, end in spans:
            if patterns[-1].fullmatch(candidate := normalised[start:end]):
                edits = next(
                    n
                    for n, pattern in enumerate(patterns)
                    if pattern.fullmatch(candidate)
                )
                matches.append((edits, start, end))
        covered_offsets = set()
        for edits, start, end in sorted(matches):
            if not edits or covered_offsets.isdisjoint(range(start, end)):
                covered_offsets.update(range(start, end))
                yield start, end, edits


def _normalise_text(text: bytes) -> str:
    """Lowercase A-Z and join the words with single spaces, adding a leading and trailing space."""
    return b" ".join([b"", *text.translate(_NORMALISATION_TABLE).split(), b""]).decode(
        errors="replace"
    )
