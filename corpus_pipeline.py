"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the columns of ``docs``.
Handling of nulls, empty texts, duplicate rows and empty tables follows the underlying operators.
Stages can run independently, so each one configures the session to use small buffers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from meterwatch.llm import mixing, packing, quality
from meterwatch.llm.columns import use_small_buffers
from meterwatch.llm.jaccard_join import remove_near_duplicates
from meterwatch.llm.queries import (
    SOURCE_WEIGHT_CYCLE,
    TOKENIZER_FILENAME,
    training_grades,
)
from meterwatch.llm.shingles import SimilarityConfig
from meterwatch.llm.tokens import resolve_tokenizer_path
from meterwatch.runtime import new_work_folder
from meterwatch.sources.tables import read_table, write_table

# Executors still hold memory from earlier stages when packing starts, so use a smaller word cache.
WORD_CACHE_SIZE = 300_000


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality model rejects. Keep all if either label class is missing."""
    use_small_buffers(spark)
    model = quality.fit_to_grades(
        quality.extract_document_features(docs), training_grades(spark, sf_dir)
    )
    return model.accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles).

    Exact duplicate rows are kept once. Rows without words are not clustered and are retained.
    """
    use_small_buffers(spark)
    return remove_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that word counts follow the source weights.

    Copies keep their ``doc_id``. A null source is treated as a separate source.
    """
    use_small_buffers(spark)
    rates = mixing.plan_mix(mixing.compute_document_sizes(docs), SOURCE_WEIGHT_CYCLE)
    return mixing.resample_documents(docs, rates, mixing.document_sampling_key())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids, their checksum and its sequence position.

    Null or empty text produces a single end-of-document token.
    """
    use_small_buffers(spark)
    packed = packing.pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), cached_words=WORD_CACHE_SIZE
    )
    return packed.withColumn("ids_crc32", crc32("token_ids"))


PIPELINE_STAGES = [
    ("quality_filter", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, each writing Parquet under ``spark.checkpoint.dir``."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
