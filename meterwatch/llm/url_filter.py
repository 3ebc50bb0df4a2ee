"""Allow or block URLs using a curated list, falling back to mined association rules.

FP-growth finds short token itemsets that are frequent among blocked URLs. Each is then counted
against all labelled URLs, and those that meet the support and confidence thresholds become rules.
Frequent itemsets with low confidence are extended one token at a time until none remain. Rules are
matched through an inverted index, so a URL is only compared with rules indexed by its own tokens.

URLs with the same tokens form one *pattern*, which is matched once and weighted by its distinct
URL count. Pages that differ only in a number therefore all count, while repeated crawls of the
same page count only once.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    lower,
    md5,
    min_by,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from meterwatch.llm.columns import unique_column_name, url_host, url_path
from meterwatch.runtime import (
    broadcast_if_small,
    materialize,
    release_checkpoints,
    create_local_df,
)

RULE_SCHEMA = (
    "antecedent array<string>, filed_under string, support long, confidence double"
)

_MAX_SHORT_ITEMSET_SIZE = 3
_TOKENS_PER_SLICE = 3
_COPIES_PER_BATCH = 1_000


class ListedRule(NamedTuple):
    """A curated verdict for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def match_listed_rule(url: Column | str, rules: Sequence[ListedRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest rule that matches the URL, or null.

    Ties are broken by the longer host, then in favour of ``block``.
    """
    dotted_host = concat(lit("."), url_host(url))
    path = url_path(url)
    by_precedence = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
    )
    match_exprs = (
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in reversed(by_precedence)
    )
    return coalesce(*match_exprs, lit(None).cast("struct<rule:string,verdict:string>"))


def url_tokens(url: Column | str) -> Column:
    """Return sorted, distinct alphabetic tokens prefixed by URL part, such as ``host:casino``."""
    query = coalesce(regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), lit(""))

    def tokenize(prefix: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(prefix), word))

    parts = (
        tokenize("host:", url_host(url)),
        tokenize("path:", url_path(url)),
        tokenize("query:", query),
    )
    return sort_array(array_distinct(concat(*parts)))


def weak_label(
    url: Column | str, listed_rules: Sequence[ListedRule], seed_words: Sequence[str]
) -> Column:
    """Return a weak label for mining: true if a listed rule blocks or the host has a seed word."""
    is_blocklisted = match_listed_rule(url, listed_rules)["verdict"].eqNullSafe("block")
    seed_tokens = lit([f"host:{word}" for word in seed_words]).cast("array<string>")
    return is_blocklisted | arrays_overlap(url_tokens(url), seed_tokens)


def mine_block_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_urls: int = 2,
    min_confidence: float = 0.95,
) -> DataFrame:
    """Mine rules (:data:`RULE_SCHEMA`) that predict the boolean ``blocked`` from ``url`` tokens.

    A rule's ``support`` is the number of distinct blocked URLs that contain all tokens of its
    ``antecedent``. It must reach both ``min_urls`` and the fraction ``min_support`` of distinct
    blocked URLs. ``confidence`` is the blocked fraction of all distinct URLs that contain the
    tokens. A rule whose antecedent is a superset of another rule's is dropped as redundant.

    The search is exhaustive, regardless of antecedent size or URL length.

    Rows with a null label are ignored, and a URL with mixed labels is blocked by strict majority.
    A null URL has no tokens. The result is empty if there are no blocked rows.
    """
    patterns = materialize(
        labelled.select("url", col("blocked").cast("int"))
        .filter("blocked IS NOT NULL")
        .groupBy("url")
        .agg((avg("blocked") > 0.5).alias("blocked"))
        .groupBy(url_tokens("url").alias("tokens"))
        .agg(count("*").alias("urls"), count_if("blocked").alias("blocked_urls"))
    )
    blocked_count = patterns.agg(F.sum("blocked_urls")).first()[0] or 0
    min_count = max(1, min_urls, math.ceil(min_support * blocked_count))
    if blocked_count < min_count:
        return create_local_df(labelled.sparkSession, [], RULE_SCHEMA)

    token_stats = materialize(
        _compute_support_confidence(
            patterns.withColumn("token", explode("tokens")), "token"
        ).filter(col("support") >= min_count)
    )
    full_baskets = _build_baskets(
        patterns.filter("blocked_urls > 0"), token_stats, min_confidence
    )
    baskets = materialize(
        _replicate_baskets(
            _split_long_baskets(full_baskets, _MAX_SHORT_ITEMSET_SIZE), min_count
        )
    )
    # Subtract 0.5 so that rounding cannot raise the minimum count that FP-growth derives.
    fp_growth = FPGrowth(
        itemsCol="basket", minSupport=(min_count - 0.5) / baskets.count()
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(
        size("items") <= _MAX_SHORT_ITEMSET_SIZE
    )
    candidates = materialize(_index_by_rarest_token(itemsets, token_stats))
    short_itemsets = materialize(
        _find_frequent_itemsets(patterns, candidates, min_count)
    )
    longer_itemsets = _mine_longer_itemsets(
        patterns, token_stats, short_itemsets, min_count, min_confidence
    )
    confident_rules = (
        reduce(DataFrame.unionByName, longer_itemsets, short_itemsets)
        .filter(col("confidence") >= min_confidence)
        .drop("allowed")
    )
    redundant_rules = (
        _match_rules(
            confident_rules.select(col("antecedent").alias("tokens")), confident_rules
        )
        .filter("tokens != antecedent")
        .select(col("tokens").alias("antecedent"))
    )
    rules = materialize(
        confident_rules.join(redundant_rules, "antecedent", "left_anti")
    )
    release_checkpoints(
        patterns, token_stats, baskets, candidates, short_itemsets, *longer_itemsets
    )
    return rules


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` columns.

    ``rule`` is the listed rule that matches ``url``, and determines the ``verdict``. Without one,
    the URL is blocked if a mined rule matches. ``mined_rule`` is the highest-confidence match, with
    ties broken by higher support and then alphabetically.

    A null URL, or one without ``://``, has an empty host and path. Every row, including duplicates,
    is classified on its full URL, and empty input gives empty output. Other columns are preserved
    unless a new column has the same name.
    """
    join_key = unique_column_name(pages, "pattern")
    best_match_col = unique_column_name(pages, "best_match")
    sort_key = struct(-col("confidence"), -col("support"), "antecedent")
    best_matches = materialize(
        _match_rules(
            pages.select(url_tokens("url").alias("tokens")).distinct(), mined_rules
        )
        .groupBy(_hash_tokens(col("tokens")).alias(join_key))
        .agg(min_by(struct("antecedent", "confidence"), sort_key).alias(best_match_col))
    )
    listed_match = match_listed_rule("url", listed_rules)
    mined_verdict = when(col(best_match_col).isNull(), "allow").otherwise("block")
    return (
        pages.withColumn(join_key, _hash_tokens(url_tokens("url")))
        .join(broadcast_if_small(best_matches, best_matches.count()), join_key, "left")
        .withColumns(
            {
                "host": url_host("url"),
                "path": url_path("url"),
                "rule": listed_match["rule"],
                "verdict": coalesce(listed_match["verdict"], mined_verdict),
                "mined_rule": array_join(col(best_match_col)["antecedent"], " "),
                "confidence": col(best_match_col)["confidence"],
            }
        )
        .drop(join_key, best_match_col)
    )


def _hash_tokens(tokens: Column) -> Column:
    return unhex(md5(array_join(tokens, " ")))


def _compute_support_confidence(patterns: DataFrame, *group_cols: str) -> DataFrame:
    support = F.sum("blocked_urls")
    url_count = F.sum("urls")
    return patterns.groupBy(*group_cols).agg(
        support.alias("support"),
        (support / url_count).alias("confidence"),
        (url_count - support).alias("allowed"),
    )


def _find_frequent_itemsets(
    patterns: DataFrame, candidates: DataFrame, min_count: int
) -> DataFrame:
    itemset_stats = _compute_support_confidence(
        _match_rules(patterns, candidates), *candidates.columns
    )
    return itemset_stats.filter(col("support") >= min_count)


def _mine_longer_itemsets(
    patterns: DataFrame,
    token_stats: DataFrame,
    short_itemsets: DataFrame,
    min_count: int,
    min_confidence: float,
) -> list[DataFrame]:
    """Extend ``short_itemsets`` level by level, returning a DataFrame of potential rules per size.

    Each token must exclude an allowed URL that the other tokens match. Otherwise the itemset and
    all its extensions have at least the same confidence without that token. This pruning prevents
    a combinatorial explosion from tokens that always co-occur.
    """
    is_low_confidence = col("confidence") < min_confidence
    has_no_redundant_token = col("allowed") < col("part_allowed")
    largest_itemsets = short_itemsets.filter(
        size("antecedent") == _MAX_SHORT_ITEMSET_SIZE
    )
    seeds = materialize(
        _prune_candidate_itemsets(
            largest_itemsets, short_itemsets.filter(is_low_confidence)
        ).filter(has_no_redundant_token)
    )
    frontier = seeds.filter(is_low_confidence)
    levels = []
    while not frontier.isEmpty():
        extended = _index_by_rarest_token(
            _generate_candidate_itemsets(frontier), token_stats
        )
        candidates = materialize(_prune_candidate_itemsets(extended, frontier))
        level = _find_frequent_itemsets(patterns, candidates, min_count).filter(
            has_no_redundant_token
        )
        levels.append(materialize(level.drop("part_allowed")))
        release_checkpoints(candidates)
        frontier = levels[-1].filter(is_low_confidence)
    release_checkpoints(seeds)
    return levels


def _generate_candidate_itemsets(itemsets: DataFrame) -> DataFrame:
    """Merge each pair of ``itemsets`` that differ only in their last token (Apriori join step)."""
    prefix_and_last = itemsets.selectExpr(
        "slice(antecedent, 1, size(antecedent) - 1)", "element_at(antecedent, -1)"
    )
    return (
        prefix_and_last.toDF("stem", "one")
        .join(prefix_and_last.toDF("stem", "other"), "stem")
        .filter("one < other")
        .selectExpr("concat(stem, array(one, other)) AS items")
    )


def _prune_candidate_itemsets(candidates: DataFrame, subsets: DataFrame) -> DataFrame:
    """Keep the k-item ``candidates`` whose (k-1)-item subsets are all in ``subsets``.

    ``part_allowed`` is the minimum number of allowed URLs matched by any of these subsets.
    """
    subset_expr = "explode(transform(antecedent, token -> array_remove(antecedent, token))) AS part"
    return (
        candidates.selectExpr("*", subset_expr)
        .join(
            subsets.selectExpr("antecedent AS part", "allowed AS part_allowed"), "part"
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("parts"), F.min("part_allowed").alias("part_allowed"))
        .filter("parts = size(antecedent)")
        .drop("parts")
    )


def _build_baskets(
    patterns: DataFrame, token_stats: DataFrame, min_confidence: float
) -> DataFrame:
    """Collect each pattern's frequent tokens. A single-token rule gets a separate basket."""
    is_rule = col("confidence") >= min_confidence
    frequent_tokens = collect_list(when(col("support").isNotNull(), col("token")))
    return (
        patterns.select(
            _hash_tokens(col("tokens")).alias("pattern"),
            "blocked_urls",
            explode_outer("tokens").alias("token"),
        )
        .join(token_stats, "token", "left")
        .groupBy("pattern", "blocked_urls", when(is_rule, col("token")))
        .agg(sort_array(frequent_tokens).alias("tokens"))
    )


def _split_long_baskets(baskets: DataFrame, itemset_size: int) -> DataFrame:
    """Split long baskets so that any ``itemset_size`` tokens still co-occur at least once.

    FP-growth enumerates itemsets of every size, and their number doubles with each token in a
    basket. A long basket is therefore sliced and replaced by every combination of ``itemset_size``
    slices. This can only overcount an itemset, which the later exact count corrects.
    """
    num_slices = (
        f"greatest(int(ceil(size(tokens) / {_TOKENS_PER_SLICE})), {itemset_size})"
    )
    slice_expr = f"slice(tokens, chosen * {_TOKENS_PER_SLICE} + 1, {_TOKENS_PER_SLICE})"
    base_cols = "tokens", "blocked_urls"
    expanded = baskets.selectExpr(
        *base_cols, "-1 AS previous", "slice(tokens, 1, 0) AS basket"
    )
    for remaining in range(itemset_size, 0, -1):
        expanded = expanded.selectExpr(
            "*",
            f"explode(sequence(previous + 1, {num_slices} - {remaining})) AS chosen",
        ).selectExpr(
            *base_cols, "chosen AS previous", f"concat(basket, {slice_expr}) AS basket"
        )
    return expanded.select("basket", "blocked_urls")


def _replicate_baskets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Replicate each basket once per blocked URL, since FP-growth does not support weights.

    Copies are capped at ``min_count``, which already makes every itemset in the basket frequent.
    They are generated in batches to spread heavily weighted baskets across tasks.
    """
    num_copies = f"least(blocked_urls, {min_count})"
    return (
        baskets.selectExpr(
            "basket", f"explode(sequence({num_copies}, 1, -{_COPIES_PER_BATCH})) AS due"
        )
        .hint("rebalance")
        .selectExpr(
            f"explode(array_repeat(basket, int(least(due, {_COPIES_PER_BATCH})))) AS basket"
        )
    )


def _index_by_rarest_token(itemsets: DataFrame, token_stats: DataFrame) -> DataFrame:
    frequency = struct(col("support") / col("confidence"), "token")
    return (
        itemsets.select(
            sort_array("items").alias("antecedent"), explode("items").alias("token")
        )
        .join(token_stats, "token")
        .groupBy("antecedent")
        .agg(min_by("token", frequency).alias("filed_under"))
    )


def _match_rules(patterns: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each pattern to the rules it satisfies, using the inverted token index."""
    return (
        patterns.withColumn("filed_under", explode("tokens"))
        .join(broadcast_if_small(rules, rules.count()), "filed_under")
        .filter(size(array_except("antecedent", "tokens")) == 0)
    )
