"""Tests for license scanning. The notices are synthetic and deliberately misspelled."""

import random
import re

import pytest

from meterwatch.llm import queries
from meterwatch.llm.licenses import LicenseNotice, NoticeMatcher, scan_licenses
from tests.llm.prose import prose

BASE_LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_finds_all_matches_within_max_edit_distance(max_edits):
    rng = random.Random(max_edits)
    phrase = "all rights reserved"
    matcher = NoticeMatcher([LicenseNotice("reserved", phrase, max_edits)])
    for _ in range(300):
        mutated = list(phrase)
        for _ in range(rng.randint(0, max_edits + 1)):
            position = rng.randrange(len(mutated) + 1)
            mutated[position : position + rng.randint(0, 1)] = rng.choice(
                ["", " ", "r", "é", "x"]
            )
        words = f"{rng.choice(['', 'so a '])}{''.join(mutated)}{rng.choice(['', ' d'])}".split()
        ngrams = (" ".join(words[i:j]) for j in range(len(words) + 1) for i in range(j))
        min_distance = min(edit_distance(ngram, phrase) for ngram in ngrams)
        _, matches = matcher.scan(" ".join(words).encode())
        assert [match[2] for match in matches] == [min_distance] * (
            min_distance <= max_edits
        ), words


def test_match_offsets_refer_to_original_text(table):
    filler = prose(random.Random(0), 100_000)
    text = f"😀 ALL\n rihgts -- Reserved!{filler} (CC-BY) acc by, cc bye. General Public Licence"
    rows = [(text, 1, 2), (text, 1, 2), (None, 1, 2), ("", 1, 2), (filler, 1, 2)]
    scanned = scan_licenses(table(rows, "text string, matches int, scan int")).collect()
    assert scanned[0] == scanned[1] and scanned[0].scan == 2
    assert [
        (m.label, m.edits, m.word, text[m.start : m.end]) for m in scanned[0].matches
    ] == [
        ("reserved", 2, 1, "ALL\n rihgts -- Reserved"),
        ("cc-by", 0, 100_004, "CC-BY"),
        ("gpl", 1, 100_010, "General Public Licence"),
    ]
    assert [(row.n_words, row.matches) for row in scanned[2:]] == [
        (0, []),
        (0, []),
        (100_000, []),
    ]
    assert scan_licenses(table([], "text string")).collect() == []


def test_base_phrase_results_match_exact_word_search(spark, larger_dir):
    actual = {
        row.doc_id: row for row in queries.license_matches(spark, larger_dir).collect()
    }
    for doc in spark.read.parquet(f"{larger_dir}/documents.parquet").collect():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", doc.text.encode().lower().decode()
        )
        labels_by_position = {
            start: label
            for phrase, label in BASE_LICENSE_PHRASES.items()
            for start, word in enumerate(words)
            if phrase.startswith(word)
            and words[start:][: phrase.count(" ") + 1] == phrase.split()
        }
        row = actual[doc.doc_id]
        bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_position),
            *bounds,
            ",".join(sorted(set(labels_by_position.values()))),
        )
        assert set(labels_by_position.values()) <= set(row.labels.split(","))
        assert (
            bool(row.labels)
            == (row.score > 0)
            == bool(labels_by_position or "license" in words)
        )
