import random
from collections import Counter

import corpus_pipeline
from meterwatch.llm.columns import use_small_buffers
from meterwatch.sources.tables import write_table
from tests.llm.prose import apply_random_edits, junk, prose

DOCS_SCHEMA = "doc_id long, text string, source string, score int, key int"
LABELS_SCHEMA = "doc_id long, quality int"


def test_each_stage_processes_previous_stage_output(spark, table, tmp_path):
    rng = random.Random(9)
    texts = {
        n: (prose if n % 4 else junk)(rng, rng.randint(150, 300)) for n in range(200)
    }
    texts |= {
        300: texts[1],
        301: apply_random_edits(rng, texts[2], 2),
        302: prose(rng, 3000),
    }
    texts |= {None: prose(rng, 200)}
    rows = [(n, text, rng.choice(["a", "b", None]), 1, 2) for n, text in texts.items()]
    docs_df = table(
        [*rows, rows[3], (400, None, "a", 1, 2), (401, "", "a", 1, 2)], DOCS_SCHEMA
    )
    labels_df = table([(n, int(n % 4 > 0)) for n in range(150)], LABELS_SCHEMA)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    outputs = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        outputs.append(
            docs_df := write_table(
                stage(spark, docs_df, str(tmp_path)), f"{tmp_path}/{name}"
            )
        )
    assert all(
        output.columns == table([], DOCS_SCHEMA).columns for output in outputs[:-1]
    )
    filtered_counts, deduped_counts, mixed_counts = (
        Counter(row.doc_id for row in output.collect() if row.text)
        for output in outputs[:-1]
    )
    assert deduped_counts == Counter([*(n for n in range(200) if n % 4), 302, None])
    assert filtered_counts == deduped_counts + Counter([3, 300, 301])
    assert (
        set(mixed_counts) < set(deduped_counts) and 1 < max(mixed_counts.values()) <= 3
    )
    packed_counts = Counter(
        row.doc_id for row in outputs[3].filter("piece = 0").collect()
    )
    assert packed_counts == Counter(row.doc_id for row in outputs[2].collect())


def test_use_small_buffers_preserves_explicit_session_config(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(config_key, "9m")
    for session in (default_session, tuned_session):
        use_small_buffers(session)
    assert (
        default_session.conf.get(config_key),
        tuned_session.conf.get(config_key),
    ) == ("2m", "9m")


def test_pipeline_returns_no_rows_for_empty_input(spark, table, tmp_path):
    table([], DOCS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
