"""Predefined corpus queries over a directory of Parquet tables, and their configuration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, crc32, size

from meterwatch.llm import (
    chat,
    licenses,
    mixing,
    packing,
    quality,
    site_templates,
    url_filter,
)
from meterwatch.llm.hamming_search import HammingIndex
from meterwatch.llm.jaccard_join import cluster_similar_documents
from meterwatch.llm.shingles import SimilarityConfig
from meterwatch.llm.tokens import resolve_tokenizer_path
from meterwatch.llm.top_k import top_k_by_histograms
from meterwatch.llm.url_filter import ListedRule
from meterwatch.sources.tables import read_table

LISTED_URL_RULES = (
    ListedRule("allow", "com", "/"),
    ListedRule("block", "example.com", "/en/"),
    ListedRule("allow", "www.example.com", "/en/"),
    ListedRule("block", "net", "/es/"),
    ListedRule("block", "net", "/fr/"),
)
# Hostname keywords that indicate adult content, advertising, gambling, drug sales or spam.
BLOCKED_HOST_WORDS = tuple(
    "adult porn xxx ads adserver bets betting casino poker pills viagra spam warez".split()
)
# License phrases whose exact matches are counted and located.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
TOKENIZER_FILENAME = "word_bpe_49k.json"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Listed rules take precedence. Unmatched URLs fall back to rules mined from the URLs that the
    list blocks or whose host contains a blocked keyword.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_blocked = url_filter.weak_label("url", LISTED_URL_RULES, BLOCKED_HOST_WORDS)
    mined_rules = url_filter.mine_block_rules(pages.withColumn("blocked", is_blocked))
    return url_filter.classify_urls(pages, LISTED_URL_RULES, mined_rules).drop("url")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 by inner product for each ``vec_id`` divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return HammingIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training text and loss spans per conversation, excluding snapshots of other ones."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 20% holdout split reserved for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def training_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels of the training split as ``doc_id`` and ``grade``."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", col("quality").alias("grade"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from 0 to 1 and its pass/fail prediction."""
    doc_features = quality.extract_document_features(
        read_table(spark, data_dir, "documents")
    )
    model = quality.fit_to_grades(doc_features, training_grades(spark, data_dir))
    return doc_features.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score("features").alias("score"),
    ).withColumn("predicted", (col("score") >= quality.PASS_THRESHOLD).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a 90% Jaccard threshold on 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_similar_documents(
        docs, SimilarityConfig(shingle_words=3, percent=90)
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [concat_ws(' ', w[i], w[i + 1], w[i + 2]) FOR i IN range(1, greatest(len(w) - 1, 2))]
    ) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), links AS (
    SELECT a, b, shared = x.n AND shared = y.n AS is_same
    FROM (
        SELECT s.doc_id AS a, t.doc_id AS b, count(*) AS shared
        FROM shingles s JOIN shingles t USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id,
       coalesce((SELECT min(b) FROM links WHERE a = doc_id AND is_same), doc_id) AS class_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions and the positions of exact base phrase matches."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    matches = col("matches")
    base_matches = F.filter(
        matches, lambda m: (m.edits == 0) & m.phrase.isin(*BASE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        licenses.format_match_labels(base_matches).alias("base_labels"),
        licenses.format_match_labels(matches).alias("labels"),
        licenses.best_similarity(matches).alias("score"),
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.chunk_documents(docs, resolve_tokenizer_path(TOKENIZER_FILENAME))
    checksummed = chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return packing.pack_chunks(checksummed, docs.count())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document with source weights 5, 2, 1, 5, ..."""
    doc_sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    rates = mixing.plan_mix(doc_sizes, SOURCE_WEIGHT_CYCLE)
    return mixing.add_copy_counts(doc_sizes, rates, col("key")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def exact_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 by integer inner product for each ``vec_id`` divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k_by_histograms(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5, scale=256
    )


TOP_SCORES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its site's template."""
    pages = read_table(spark, data_dir, "pages")
    extracted = site_templates.extract_main_text(
        pages, site_templates.learn_templates(pages)
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "template_blocks"
    )
