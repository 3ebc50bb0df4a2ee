import random

import pytest

from meterwatch.llm import quality, queries
from tests.llm.prose import junk, prose

DOCS_SCHEMA = "doc_id long, text string, features int"
GRADES_SCHEMA = "doc_id long, grade int"


@pytest.fixture
def corpus(table):
    """Rows and DataFrame for a corpus in which every fourth document is low quality."""
    rng = random.Random(2)
    rows = [
        (n, (prose if n % 4 else junk)(rng, rng.randint(40, 300)), n)
        for n in range(400)
    ]
    return rows, table(rows, DOCS_SCHEMA)


def test_rejects_unlabelled_low_quality_documents_and_scores_edge_cases(table, corpus):
    rows, _ = corpus
    long_text = prose(random.Random(0), 100_000)
    edge_cases = [
        (None, rows[1][1], -1),
        rows[5],
        (500, None, 0),
        (501, "", 0),
        (502, long_text, 0),
    ]
    docs = table(rows + edge_cases, DOCS_SCHEMA)
    grades = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (None, 0),
        (1, None),
        (2, 1),
        (999, 0),
    ]
    features = quality.extract_document_features(docs)
    model = quality.fit_to_grades(
        features, table(grades, GRADES_SCHEMA), max_labelled=150
    )

    accepted = sorted(
        row.features for row in model.accepted(docs).collect() if row.features
    )
    assert accepted == sorted([-1, 5, *(n for n in range(400) if n % 4)])
    scores = dict(features.select("doc_id", model.score("features")).collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[500] == scores[501] and scores[None] == scores[1]


def test_preference_model_rejects_documents_below_quantile(table, corpus):
    _, docs = corpus
    pairs = [(n + 1 + n % 3, n) for n in range(0, 240, 4)] + [(None, 1), (999, 2)]
    preferences = table(pairs, "winner_id long, loser_id long")
    model = quality.fit_to_preferences(
        quality.extract_document_features(docs), preferences, 0.25
    )
    accepted_ids = {row.doc_id for row in model.accepted(docs).collect()}
    assert accepted_ids == {n for n in range(400) if n % 4}


@pytest.mark.parametrize("documents", [0, 10])
def test_accepts_all_documents_without_training_signal(table, corpus, documents):
    docs = table(corpus[0][:documents], DOCS_SCHEMA)
    model = quality.fit_to_grades(
        quality.extract_document_features(docs), table([(1, 0), (2, 0)], GRADES_SCHEMA)
    )
    assert model.accepted(docs).count() == documents


def test_predicts_held_out_labels_without_leakage(spark, larger_dir, tmp_path):
    labels = spark.read.parquet(f"{larger_dir}/labels.parquet")
    scores = queries.quality_scores(spark, larger_dir)
    held_out = scores.filter("held_out").join(labels, "doc_id")
    assert held_out.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.97

    (tmp_path / "documents.parquet").symlink_to(f"{larger_dir}/documents.parquet")
    flipped_label = labels.quality.bitwiseXOR(queries.is_held_out().cast("int"))
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rescored = queries.quality_scores(spark, str(tmp_path))
    assert sorted(rescored.collect()) == sorted(scores.collect())
