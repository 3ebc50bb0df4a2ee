"""Deduplicate cumulative conversation snapshots and render the result as training text.

A chat service that logs the whole history with each request stores a conversation many times, each
time a few turns longer. A rolling hash over the turns gives every prefix of every conversation a
128-bit fingerprint. An anti-join then drops each conversation whose fingerprint matches a proper
prefix of another. This shuffles only fingerprints; the text is shuffled once, for rendering.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``.

- Rows with a null ``conv_id`` are dropped. Duplicate rows count once.
- A null role becomes ``unknown``, and a null text becomes empty. Text is never truncated.
- Turns are ordered by ``turn``, with nulls last and ties broken by content digest. Only the order
  matters, so turn numbers may start anywhere and have gaps.
- Other columns are ignored, and empty input produces no rows.

No task holds more of a conversation than one *part*: the turns with the same value of
``floor(turn / turns_per_part)``. Typical conversations have only part 0.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    floor,
    isnull,
    length,
    lit,
    md5,
    row_number,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from meterwatch.runtime import materialize, release_checkpoints

TURNS_PER_PART = 1024

_PART_KEYS = ["conv_id", "part"]
_HASH_COLUMNS = ["hash_a", "hash_b"]


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around a turn's role and text, and the role the model is trained on."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def deduplicate_conversations(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Drop conversations that are a duplicate or a proper prefix of another.

    Returns ``conv_id``, ``n_turns`` and ``n_copies``, keeping the smallest id among ``n_copies``
    identical conversations.
    """
    prefixes_df = materialize(
        _compute_prefix_hashes(_assign_parts(turns_df, turns_per_part))
    )
    fingerprint_cols = ["n_turns", *_HASH_COLUMNS]
    conversations_df = (
        prefixes_df.filter("is_whole")
        .groupBy(*fingerprint_cols)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    proper_prefixes_df = (
        prefixes_df.filter("NOT is_whole").select(*fingerprint_cols).distinct()
    )
    deduplicated_df = materialize(
        conversations_df.join(proper_prefixes_df, fingerprint_cols, "left_anti").select(
            "conv_id", "n_turns", "n_copies"
        )
    )
    release_checkpoints(prefixes_df)
    return deduplicated_df


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations kept by :func:`deduplicate_conversations` as training text.

    Returns one row per ``conv_id`` and ``part``. For each turn of the trained role, ``loss_spans``
    holds the code point range ``[start, end)`` of its content and closing delimiter in ``text``.
    """
    turn_struct = struct(isnull("turn"), "turn", "digest", "role", "text")
    parts_df = (
        _assign_parts(turns_df, turns_per_part)
        .groupBy(*_PART_KEYS)
        .agg(sort_array(collect_set(turn_struct)).alias("turns"))
    )
    deduplicated_df = parts_df.select(*_PART_KEYS).join(
        deduplicate_conversations(turns_df, turns_per_part), "conv_id"
    )

    def render_header(turn: Column) -> Column:
        return concat(lit(template.before_role), turn.role, lit(template.before_text))

    def render_turn(turn: Column) -> Column:
        return concat(render_header(turn), turn.text, lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = (acc.end + length(render_turn(turn))).alias("end")
        span = struct((acc.end + length(render_header(turn))).alias("start"), end)
        updated_spans = when(
            turn.role == template.trained_role, array_append(acc.spans, span)
        )
        return struct(end, updated_spans.otherwise(acc.spans).alias("spans"))

    initial_acc = struct(lit(0), array()).cast(
        "struct<end:int,spans:array<struct<start:int,end:int>>>"
    )
    return parts_df.join(deduplicated_df, _PART_KEYS).select(
        *_PART_KEYS,
        "n_turns",
        "n_copies",
        array_join(transform("turns", render_turn), "").alias("text"),
        aggregate("turns", initial_acc, accumulate_spans)["spans"].alias("loss_spans"),
    )


def _assign_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``digest`` to each turn. Unnumbered turns are assigned to the last part."""
    valid_df = turns_df.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
        floor(col("turn") / turns_per_part).alias("part"),
    )
    last_parts_df = valid_df.groupBy("conv_id").agg(
        coalesce(F.max("part"), lit(0)).alias("part")
    )
    unnumbered_df = (
        valid_df.filter("turn IS NULL").drop("part").join(last_parts_df, "conv_id")
    )
    digest = unhex(md5(concat(md5("role"), "text")))
    return (
        valid_df.filter("turn IS NOT NULL")
        .unionByName(unnumbered_df)
        .withColumn("digest", digest)
    )


def _compute_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Hash each prefix of ``n_turns`` turns and flag whether it is the whole conversation.

    The rolling hash is the XOR of each turn's digest, hashed with its position. XOR is associative,
    so each part is hashed independently and combined with one value from the preceding parts.
    """
    part_window = Window.partitionBy(*_PART_KEYS).orderBy(
        asc_nulls_last("turn"), "digest"
    )
    running_window = part_window.rowsBetween(Window.unboundedPreceding, 0)
    conversation_window = Window.partitionBy("conv_id")
    preceding_window = conversation_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def aggregate_preceding_parts(agg_expr: Column) -> Column:
        return coalesce(agg_expr.over(preceding_window), lit(0))

    distinct_df = turns_df.select(*_PART_KEYS, "turn", "digest").distinct()
    offsets_df = (
        distinct_df.groupBy(*_PART_KEYS)
        .count()
        .select(
            *_PART_KEYS,
            aggregate_preceding_parts(F.sum("count")).alias("turns_before"),
            F.sum("count").over(conversation_window).alias("all_turns"),
        )
    )
    turn_hashes_df = (
        distinct_df.join(offsets_df, _PART_KEYS)
        .withColumn("n_turns", col("turns_before") + row_number().over(part_window))
        .withColumns(
            {
                hash_col: xxhash64(lit(hash_col), "n_turns", "digest")
                for hash_col in _HASH_COLUMNS
            }
        )
    )
    preceding_hashes_df = (
        turn_hashes_df.groupBy(*_PART_KEYS)
        .agg(*(bit_xor(hash_col).alias(hash_col) for hash_col in _HASH_COLUMNS))
        .select(
            *_PART_KEYS,
            *(
                aggregate_preceding_parts(bit_xor(hash_col)).alias(f"{hash_col}_before")
                for hash_col in _HASH_COLUMNS
            ),
        )
    )
    rolling_hashes = (
        bit_xor(hash_col)
        .over(running_window)
        .bitwiseXOR(col(f"{hash_col}_before"))
        .alias(hash_col)
        for hash_col in _HASH_COLUMNS
    )
    return turn_hashes_df.join(preceding_hashes_df, _PART_KEYS).select(
        "conv_id", "n_turns", expr("n_turns = all_turns AS is_whole"), *rolling_hashes
    )
