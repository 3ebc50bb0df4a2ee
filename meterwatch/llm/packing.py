"""Pack documents into training sequences by best-fit decreasing, splitting only oversized ones.

Chunks are repartitioned evenly into shards, and each shard is sorted by descending length. A task
then streams through its shard and assigns each chunk to the open sequence with the smallest
remaining capacity that fits it, found in logarithmic time with a segment tree (Ding et al.).
Shards have similar length distributions, so sharding adds negligible padding.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, desc, sort_array, struct
from pyspark.sql.types import StructType

from meterwatch.llm.tokens import WORD_CACHE_SIZE, TOKEN_ID_BYTES, token_ids

SEQUENCE_LENGTH = 2048
DOCUMENTS_PER_SHARD = 32_768


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
    cached_words: int = WORD_CACHE_SIZE,
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` for each chunk.

    ``eos_token_id`` is appended to each document's tokens. A document longer than ``capacity`` is
    split into full chunks and a remainder. Null or empty text yields one single-token chunk. Rows
    with null or duplicate ids are chunked as usual, and other columns are ignored.
    """
    ids = token_ids(
        docs.sparkSession, "text", tokenizer_path, eos_token_id, cached_words
    )
    chunk_bytes = capacity * TOKEN_ID_BYTES
    return (
        docs.select("doc_id", ids.alias("ids"))
        .selectExpr(
            "*",
            f"explode(sequence(0, int((length(ids) - 1) DIV {chunk_bytes}))) AS piece",
        )
        .selectExpr(
            "*",
            f"substring(ids, piece * {chunk_bytes} + 1, {chunk_bytes}) AS token_ids",
        )
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(token_ids) DIV {TOKEN_ID_BYTES} AS length",
            "token_ids",
        )
    )


def pack_chunks(
    chunks: DataFrame,
    n_documents: int,
    capacity: int = SEQUENCE_LENGTH,
    shard_documents: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk, preserving other columns.

    Every ``length`` must be between 1 and ``capacity``. ``n_documents`` is the number of source
    documents and determines the shard count. Offsets are contiguous from 0. Chunks of equal length
    are packed in ``doc_id`` and ``piece`` order, and duplicate rows are packed separately.
    Empty input produces empty output.
    """
    chunks = chunks.drop("sequence_id", "offset")
    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(
            capacity, first_number=TaskContext.get().partitionId() << 32
        )
        for batch in batches:
            sequence_ids, offsets = zip(
                *map(packer.place, batch["length"].to_pylist()), strict=True
            )
            batch = batch.append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield batch.append_column("offset", pa.array(offsets, pa.int64()))

    return (
        chunks.repartition(max(1, math.ceil(n_documents / shard_documents)))
        .sortWithinPartitions(desc("length"), "doc_id", "piece")
        .mapInArrow(pack_partition, schema)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
    cached_words: int = WORD_CACHE_SIZE,
) -> DataFrame:
    """Split documents with :func:`chunk_documents`, then pack them with :func:`pack_chunks`."""
    chunks = chunk_documents(docs, tokenizer_path, capacity, eos_token_id, cached_words)
    return pack_chunks(chunks, docs.count(), capacity)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate ``token_ids`` per ``sequence_id`` and list its ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by remaining capacity.

    Leaf r of a segment tree represents the sequences with r free tokens, and each node stores the
    minimum remaining capacity in its subtree. A new, empty sequence is always available.
    """

    def __init__(self, capacity: int, first_number: int = 0):
        self._capacity = capacity
        self._next_number = first_number
        self._leaves = 1 << capacity.bit_length()
        self._least_room = [capacity] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting sequence and return the sequence id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}."
            )
        remaining = self._tightest(length)
        if remaining == self._capacity:
            sequence_id = self._next_number
            self._next_number += 1
        else:
            sequence_id = self._with_room[remaining].pop()
            self._refresh(remaining)
        if remaining > length:
            self._with_room[remaining - length].append(sequence_id)
            self._refresh(remaining - length)
        return sequence_id, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = self._leaves + length
        remaining = self._least_room[node]
        while node > 1 and remaining == self._capacity:
            if node % 2 == 0:
                remaining = self._least_room[node + 1]
            node //= 2
        return remaining

    def _refresh(self, remaining: int) -> None:
        tree = self._least_room
        node = self._leaves + remaining
        tree[node] = remaining if self._with_room[remaining] else self._capacity
        while node := node // 2:
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
