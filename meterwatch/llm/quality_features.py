"""Language-agnostic surface features that distinguish prose from spam, menus and noise."""

import math
import operator
import string

import numpy as np
from pyspark.sql import Column

from meterwatch.llm.columns import map_texts

# Each character class yields one feature, based on its fraction of the text.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+=@^~",
    "separators": "|/\\_<>[]{}",
    "line_breaks": "\n",
}
FEATURE_NAMES = (
    *_CHARACTER_CLASSES,
    "stuttered_words",
    "repeated_word_pairs",
    "repeated_lines",
    "word_length",
    "shortness",
)

_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in _CHARACTER_CLASSES.values()
    ],
    float,
)
# Additive smoothing: ratios are computed as if the text had this much extra plain prose, so that
# a few characters in a very short text do not produce extreme values.
_PRIOR_BYTES = 24
_PRIOR_WORDS = 4
_PRIOR_LINES = 2


def text_features(text: Column | str) -> Column:
    """Return an array of finite values for :data:`FEATURE_NAMES`. Null text is treated as empty."""
    return map_texts(text, _extract_features, "array<double>")


def _extract_features(text: bytes) -> list[float]:
    words = text.split()
    lines = [line for line in text.splitlines() if line]
    smoothed_bytes = len(text) + _PRIOR_BYTES
    smoothed_words = len(words) + _PRIOR_WORDS
    next_words = words[1:]
    class_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    ratios = [
        *(class_counts / smoothed_bytes),
        sum(map(operator.eq, words, next_words)) / smoothed_words,
        (len(next_words) - len(set(zip(words, next_words, strict=False))))
        / smoothed_words,
        (len(lines) - len(set(lines))) / (len(lines) + _PRIOR_LINES),
    ]
    # The square root amplifies small ratios, so a defect in only part of the text is detectable.
    return [
        *map(math.sqrt, ratios),
        math.log(smoothed_bytes / smoothed_words),
        smoothed_words**-0.5,
    ]
