"""Hash word shingles to sorted 64-bit tokens and build signatures for similarity join filters."""

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column

from meterwatch.llm.columns import map_texts

PARITY_WORDS = 16

# The multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)
# An extended prefix grows by one token per this many tokens of required overlap.
_EXTENSION_RATIO = 12


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and minimum Jaccard similarity (``percent``) for two texts to match.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words yields one shingle of all its words; a text without words yields none.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100."
            )

    def is_reached(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether two sets meet the threshold, given their overlap and summed sizes."""
        return (100 + self.percent) * overlap >= self.percent * size_sum

    def is_in_prefix(self, position: Column, size: Column) -> Column:
        """Check whether a match is possible with no overlap before the 0-based ``position``."""
        return 100 * (size - position) >= self.percent * size

    def sketch(self, text: Column | str) -> Column:
        """Return the set's ``digest``, ``size`` and extended ``prefix`` (longest shingles first).

        At most ``may_lack`` of its prefix tokens can be missing from the prefix of a matching set.
        """
        schema = "digest binary, size long, prefix array<long>, may_lack long"
        return map_texts(text, self._sketch, schema)

    def profile(self, text: Column | str) -> Column:
        """Return all ``tokens``, their prefixes in two global orderings, and a ``parity`` bitmap.

        The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
        """
        array_fields = "tokens", "longest_first", "scrambled", "parity"
        schema = ", ".join(
            ["size long", *(f"{name} array<long>" for name in array_fields)]
        )
        return map_texts(text, self._profile, schema)

    def _least_overlap(self, size: int) -> int:
        return -(-self.percent * size // 100)

    def _extension(self, size: int) -> int:
        return -(-self._least_overlap(size) // _EXTENSION_RATIO)

    def _sketch(self, text: bytes) -> tuple:
        tokens = shingle_tokens(text, self.shingle_words)
        size = len(tokens)
        min_overlap = self._least_overlap(len(tokens))
        # The first n shared tokens lie within the first size - min_overlap + n tokens of either
        # set, and any matching set has at least min_overlap tokens.
        prefix_length = size - min_overlap + self._extension(size)
        digest = xxhash.xxh3_128_digest(tokens)
        return (
            digest,
            size,
            tokens[:prefix_length],
            prefix_length - self._extension(min_overlap),
        )

    def _profile(self, text: bytes) -> tuple:
        tokens = shingle_tokens(text, self.shingle_words)
        prefix_length = len(tokens) - self._least_overlap(len(tokens)) + 1
        rehashed = np.sort(tokens.view(np.uint64) * _GOLDEN).view(np.int64)
        num_bits = 64 * PARITY_WORDS
        parity = np.packbits(
            np.bincount(tokens % num_bits, minlength=num_bits) & 1
        ).view(np.int64)
        return (
            len(tokens),
            tokens,
            tokens[:prefix_length],
            rehashed[:prefix_length],
            parity,
        )


def shingle_tokens(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct shingle hashes of a text, sorted with long shingles first.

    Long shingles tend to be rare, so this ordering is selective without needing frequency counts.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.int64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    word_lengths = np.fromiter(map(len, words), np.uint64, len(words))
    window_size = min(shingle_words, len(words))
    num_shingles = len(words) - window_size + 1
    hashes, lengths = np.zeros((2, num_shingles), np.uint64)
    for offset in range(window_size):
        hashes = (
            hashes ^ (hashes >> 31) ^ word_hashes[offset : offset + num_shingles]
        ) * _MIXER
        lengths += word_lengths[offset : offset + num_shingles]
    tokens = np.sort((63 - np.minimum(lengths, 63)) << 58 | hashes >> 6)
    return tokens[np.append(True, tokens[1:] != tokens[:-1])].view(np.int64)
