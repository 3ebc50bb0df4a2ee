"""Tokenize text into ids packed as little-endian unsigned 32-bit integers."""

import os
import struct
from pathlib import Path

from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from meterwatch.llm.columns import map_texts

TOKEN_ID_BYTES = 4
WORD_CACHE_SIZE = 800_000

_MAX_CACHED_WORD_LENGTH = 64
# Trailing punctuation that is tokenized separately from the preceding word. Characters that end
# special tokens are excluded.
_PUNCTUATION = b'.,;:!?")#$%&*'
# Exercises every fast path of the word cache to check that a tokenizer is compatible with them.
_PROBE_TEXT = "The  METER'S dial,\n\tat 10:45... (Déjà vu?!) \"It's\" 100% fine; e.g.: A1# b$ c& d*\r\n"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def token_ids(
    spark: SparkSession,
    text: Column | str,
    tokenizer_path: str,
    eos_id: int,
    cached_words: int = WORD_CACHE_SIZE,
) -> Column:
    """Encode the full text as binary token ids, appending ``eos_id`` but no other special tokens.

    Null text is treated as empty. The tokenizer file is read on the driver and broadcast. Each
    Python worker reuses its encoder across tasks and caches the ids of up to ``cached_words``
    words. The cache size trades memory for speed and never affects the ids.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"json": Path(tokenizer_path).read_text("utf-8")}
    )
    eos_bytes = _pack_token_ids([eos_id])

    def encode(data: bytes) -> bytes:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["json"], cached_words)
        return state["encoder"].encode(data) + eos_bytes

    return map_texts(text, encode, "binary")


class CachingEncoder(dict):
    """Text encoder that caches token ids per word if the tokenizer encodes words independently.

    This holds for tokenizers that lowercase, drop whitespace and split off punctuation. Cache
    lookups are many times faster than tokenizing. Other tokenizers encode the full text uncached.
    """

    def __init__(self, tokenizer_json: str, cached_words: int = WORD_CACHE_SIZE):
        super().__init__()
        self._cached_words = cached_words
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._model = self._tokenizer.model
        self._has_added_words = any(token.content.isalpha() for token in added_tokens)
        self.goes_by_word = self._by_word(_PROBE_TEXT.encode()) == self._tokenized(
            _PROBE_TEXT.encode()
        )

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids."""
        return self._by_word(text) if self.goes_by_word else self._tokenized(text)

    def __missing__(self, word: bytes) -> bytes:
        # Case and punctuation variants are cheap to derive, so reserve half the cache for base words.
        cache_limit = self._cached_words // 2
        if word.isalpha() and word.islower() and not self._has_added_words:
            # No normalization or pre-tokenization is needed, which saves most of the cost.
            tokens = self._model.tokenize(word.decode())
            ids = _pack_token_ids([token.id for token in tokens])
            cache_limit = self._cached_words
        elif (stripped := word.rstrip(_PUNCTUATION)) != word and stripped[
            -1:
        ].isalnum():
            ids = self[stripped] + self[word[len(stripped) :]]
        elif word.isalnum() and word != word.lower():
            ids = self[word.lower()]
        else:
            ids = self._tokenized(word)
            cache_limit = self._cached_words
        if len(self) >= self._cached_words:
            self.clear()
        if len(self) < cache_limit and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def _tokenized(self, text: bytes) -> bytes:
        decoded = text.decode(errors="replace")
        return _pack_token_ids(
            self._tokenizer.encode(decoded, add_special_tokens=False).ids
        )


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
