import math
import random
import struct
import zlib
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterwatch.llm import packing, queries
from meterwatch.llm.tokens import CachingEncoder, resolve_tokenizer_path
from tests.llm.prose import prose

FRAGMENTS = [
    *"aJİΣé7²'.,!?)=<|_ \n\x0b\x1c\x85\xa0\u2003\u030c\u0301\u0338\x00😀",
    *["'s", "'LL", "The", "<|endoftext|>", "<|ENDOFTEXT|>"],
]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILENAME))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = CachingEncoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"))
    assert encoder.goes_by_word == name.startswith("word")
    rng = random.Random(0)
    for _ in range(5000):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode()) == pack_token_ids(expected), text


def test_caching_encoder_matches_tokenizer_with_full_cache_and_added_tokens():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILENAME))
    text = f"{prose(random.Random(1), 2000)} submeterings"
    for added_tokens in ([], ["submetering"]):
        tokenizer.add_tokens(added_tokens)
        encoder = CachingEncoder(tokenizer.to_str(), cached_words=50)
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode()) == pack_token_ids(expected)
        assert encoder.goes_by_word and len(encoder) <= 50


@pytest.mark.parametrize("cached_words", [0, 20])
def test_packed_token_ids_are_independent_of_cache_size(table, ids_of, cached_words):
    texts = [None, "", prose(random.Random(2), 3000)]
    docs = table(enumerate(texts), "doc_id long, text string")
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER_FILENAME)
    chunks = sorted(
        packing.pack_documents(
            docs, tokenizer_path, cached_words=cached_words
        ).collect()
    )
    for doc_id, text in enumerate(texts):
        doc_token_ids = (chunk.token_ids for chunk in chunks if chunk.doc_id == doc_id)
        assert b"".join(doc_token_ids) == pack_token_ids(ids_of(text))


@settings(deadline=None, database=None)
@given(st.integers(1, 40), st.lists(st.integers(0, 999), max_size=80))
def test_best_fit_packer_selects_fullest_sequence_that_fits(capacity, draws):
    packer = packing.BestFitPacker(capacity)
    sequence_lengths = Counter()
    for length in (1 + draw % capacity for draw in draws):
        best_fit_offset = max(
            (n for n in sequence_lengths.values() if n + length <= capacity), default=0
        )
        sequence_id, offset = packer.place(length)
        assert offset == sequence_lengths[sequence_id] == best_fit_offset
        sequence_lengths[sequence_id] += length


def test_documents_round_trip_through_packed_sequences(table, ids_of):
    rng = random.Random(3)
    rows = [(n, prose(rng, rng.randint(1, 60))) for n in range(200)]
    rows += [rows[0], (None, "a"), (300, None), (301, ""), (302, prose(rng, 20_000))]
    rows += [(303, "a " * 63), (304, "a " * 64)]
    docs = table(
        [(*row, 1, 2) for row in rows], "doc_id long, text string, ids int, length int"
    )
    chunks = packing.chunk_documents(
        docs, resolve_tokenizer_path(queries.TOKENIZER_FILENAME), capacity=64
    )
    packed = packing.pack_chunks(chunks, len(rows), capacity=64, shard_documents=80)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }

    actual = Counter()
    for row in packed.collect():
        chunk_bytes = sequences[row.sequence_id].token_ids[4 * row.offset :][
            : 4 * row.length
        ]
        actual[row.doc_id, row.piece, row.start, bytes(chunk_bytes)] += 1
    tokenized_docs = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start // 64, start, pack_token_ids(ids[start : start + 64]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )
    assert max(len(row.token_ids) for row in sequences.values()) == 4 * 64


def test_empty_input_returns_no_rows(table):
    empty_df = table([], "doc_id long, text string")
    assert (
        packing.pack_documents(
            empty_df, resolve_tokenizer_path(queries.TOKENIZER_FILENAME)
        ).collect()
        == []
    )


def test_sample_documents_pack_into_near_optimal_sequence_count(
    spark, data_dir, ids_of
):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    ids_by_doc = {doc.doc_id: ids_of(doc.text) for doc in docs}
    sequence_lengths = Counter()
    for row in queries.packed_chunks(spark, data_dir).orderBy("offset").collect():
        assert row.ids_crc32 == zlib.crc32(
            pack_token_ids(ids_by_doc[row.doc_id][row.start :][:2048])
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sequence_lengths.total() == sum(map(len, ids_by_doc.values()))
        and max(sequence_lengths.values()) == 2048
    )
    assert len(sequence_lengths) <= 1.02 * math.ceil(sequence_lengths.total() / 2048)
