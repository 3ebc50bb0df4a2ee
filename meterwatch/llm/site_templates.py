"""Extract the main text of web pages by removing each site's template.

Content repeated across many pages of a site is treated as boilerplate. The first pass hashes the
element subtrees of all pages and counts them per host. The second joins each page's subtrees
against the recurring ones, with no limit per host, and the third removes the matches.
Only hashes are shuffled during template learning and lookup.

Ads, comments and similar elements vary between pages, and a host may have too few pages to detect
a template, so anything the markup itself identifies as boilerplate is removed as well.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    md5,
    size,
    unhex,
    when,
)

from meterwatch.llm.columns import map_texts, unique_column_name, url_host
from meterwatch.llm.html_blocks import ParsedPage
from meterwatch.runtime import broadcast_if_small, materialize, release_checkpoints

_OUTLINE_SCHEMA = (
    "content long, subtrees array<struct<digest: long, in_article: boolean>>"
)


class RecurrenceThresholds(NamedTuple):
    """Minimum count and fraction of a host's distinct pages that must contain a template subtree.

    The fraction is ignored once the count reaches ``enough_pages``.
    """

    pages: int
    share: float
    enough_pages: float = math.inf

    def is_met(self, page_count: Column, host_pages: Column) -> Column:
        """Check whether a subtree on ``page_count`` of ``host_pages`` pages meets the thresholds."""
        is_frequent = (page_count / host_pages >= self.share) | (
            page_count >= self.enough_pages
        )
        return (page_count >= self.pages) & is_frequent


def learn_templates(
    pages: DataFrame,
    outside_article: RecurrenceThresholds = RecurrenceThresholds(
        3, 0.4, enough_pages=20
    ),
    in_article: RecurrenceThresholds = RecurrenceThresholds(5, 0.8),
) -> DataFrame:
    """Return ``host`` and ``digest`` for each recurring subtree, given ``url`` and ``html``.

    A section- or language-specific menu appears on only a small fraction of a large host's pages,
    so outside an ``<article>`` a high enough page count is sufficient.

    Subtrees inside an ``<article>`` have stricter thresholds, since authors do repeat lines. Pages
    are deduplicated by content, so copies of an article are not mistaken for a template. Pages
    without a host or without text are ignored.
    """
    # Append a null sentinel to each page so that the same aggregation also counts pages per host.
    subtree_entries = explode(array_append("subtrees", lit(None)))
    subtree_counts = materialize(
        pages.select(url_host("url").alias("host"), "html")
        .filter("host != ''")
        .select(
            "host", map_texts("html", _extract_outline, _OUTLINE_SCHEMA).alias("page")
        )
        .groupBy("host", "page.content")
        .agg(F.max("page.subtrees").alias("subtrees"))
        .filter(size("subtrees") > 0)
        .select("host", subtree_entries.alias("subtree"))
        .groupBy("host", "subtree.digest", "subtree.in_article")
        .count()
        .filter(col("count") >= min(outside_article.pages, in_article.pages))
    )
    host_counts = subtree_counts.filter("digest IS NULL").selectExpr(
        "host", "count AS host_pages"
    )
    count_cols = col("count"), col("host_pages")
    is_template = when(col("in_article"), in_article.is_met(*count_cols))
    templates = materialize(
        subtree_counts.filter("digest IS NOT NULL")
        .join(host_counts, "host")
        .filter(is_template.otherwise(outside_article.is_met(*count_cols)))
        .select("host", "digest")
    )
    release_checkpoints(subtree_counts)
    return templates


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add ``text`` and ``template_blocks`` (the number of template blocks removed) to ``pages``.

    The text has one line per block in page order, with character references decoded and whitespace
    collapsed; it is never truncated. Null or textless ``html`` yields an empty string. A page whose
    ``url`` is null or has no template is cleaned using only its markup. Every row is processed,
    including duplicates, and empty input returns no rows. Other columns are preserved unless an
    output column has the same name.
    """

    @arrow_udf("text string, template_blocks long")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        result_type = pa.struct({"text": pa.string(), "template_blocks": pa.int64()})
        for markup_batch, digest_batch in batches:
            results = [
                _parse_page(markup.as_py() or b"").main_text(set(digests.as_py() or ()))
                for markup, digests in zip(
                    markup_batch.cast(pa.binary()), digest_batch, strict=True
                )
            ]
            yield pa.array(results, result_type)

    join_key = unique_column_name(pages, "page_key")
    digests_col = unique_column_name(pages, "template")
    host_digests = materialize(templates.select("host", "digest"))
    page_digests = materialize(
        _templates_per_page(pages, host_digests).toDF(join_key, digests_col)
    )
    release_checkpoints(host_digests)
    lookup = broadcast_if_small(
        page_digests, page_digests.agg(F.sum(size(digests_col))).first()[0] or 0
    )
    extracted = extract("html", digests_col)
    return (
        pages.withColumn(join_key, _page_key())
        .join(lookup, join_key, "left")
        .withColumns({name: extracted[name] for name in ("text", "template_blocks")})
        .drop(join_key, digests_col)
    )


def _page_key() -> Column:
    """Build a join key from host and HTML; pages with equal keys have the same subtrees removed."""
    return unhex(md5(concat_ws("/", url_host("url"), md5("html"))))


def _templates_per_page(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the key and template digests of each page that contains template subtrees."""
    digests = map_texts("html", _extract_subtree_digests, "array<long>")
    return (
        pages.select(_page_key().alias("key"), url_host("url").alias("host"), "html")
        .filter("host != ''")
        .select("key", "host", explode(digests).alias("digest"))
        .join(
            broadcast_if_small(templates, templates.count()),
            ["host", "digest"],
            "left_semi",
        )
        .groupBy("key")
        .agg(collect_set("digest"))
    )


def _parse_page(markup: bytes) -> ParsedPage:
    return ParsedPage(markup.decode("utf-8-sig", errors="replace"))


def _extract_subtree_digests(markup: bytes) -> list[int]:
    return list({subtree.digest for subtree in _parse_page(markup).subtrees})


def _extract_outline(markup: bytes) -> tuple[int, list[tuple[int, bool]]]:
    page = _parse_page(markup)
    content_hash = xxhash.xxh3_64_intdigest(page.main_text()[0].encode()) >> 1
    return content_hash, sorted(
        {(subtree.digest, subtree.in_article) for subtree in page.subtrees}
    )
