"""Test held-out accuracy and edge cases for the toxicity and quality classifiers, using synthetic text."""

import random

import pytest

from pricepanel.llm.labelled import training_sample
from pricepanel.llm.quality import (
    Condition,
    QualityModel,
    fit_quality,
    text_statistics,
    parse_tree_rules,
)
from pricepanel.llm.toxicity import dense_features, fit_toxicity
from tests.comparing import assert_rows_equal
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text, table

EDGE_CASE_DOCS = [
    (1000, None),
    (1001, ""),
    (1002, " \n"),
    (None, "no id"),
    (1003, generate_text(40_000, 0)),
    *[(1004, "twice")] * 2,
]


def make_labels_df(spark, label_col, rows):
    return spark.createDataFrame(rows, f"doc_id long, {label_col} int").coalesce(1)


def collect_scores(model, docs):
    scored = model.score(docs).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    assert {row[name] for row in scored for name in CONFLICTING_COLUMNS} == {"kept"}
    scores = {row.doc_id: row.score for row in scored}
    assert scores[1000] == scores[1001]
    return scores


def test_toxicity_model_learns_from_labels_and_detects_obfuscated_terms(spark):
    def make_text(doc_id):
        words = generate_text(80, doc_id).split()
        rng = random.Random(doc_id)
        for _ in range(3 * (doc_id % 5 == 0)):
            words.insert(
                rng.randrange(80),
                rng.choice(["grobnik", "Snarfle,", "you wozzock", "idiot"]),
            )
        return " ".join(words)

    obfuscated_doc = (999, f"{generate_text(80, 'x')} gr0bn1k w0zz0ck sn@rfle")
    docs = table(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(500)),
            obfuscated_doc,
            *EDGE_CASE_DOCS,
        ],
    ).checkpoint()
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (1000, 0),
        (1001, None),
        (None, 1),
        (5, 1),
    ]
    model = fit_toxicity(docs, make_labels_df(spark, "toxic", labels), trees=4)
    scores = collect_scores(model, docs)
    assert model.calibration is not None and b"grobnik" in model.lexicons[0]
    assert (
        sum((scores[doc_id] >= 0.3) == (doc_id % 5 == 0) for doc_id in range(400, 500))
        >= 97
    )
    assert scores[999] > 0.9 and scores[1001] < 0.1


def test_dense_features_for_short_toxic_text():
    features = dense_features(b"YOU utter id10t!", ({b"utter": 0.5}, {}))
    assert features[:12] == [1 / 4, 1, 1, 1, 0.5 / 4, 0.5, 0.5, 0.5, 0, 0, 0, 0]
    assert features[12:19] == [1 / 4, 1, 1 / 2, 3 / 17, 1 / 17, 1 / 17, 1 / 4]


def test_quality_rules_reject_held_out_low_quality_docs(spark):
    def make_text(doc_id):
        words = generate_text(30 + doc_id % 200, doc_id).split()
        corrupted_texts = {
            0: " | ".join(words),
            1: "!! ".join(words).upper(),
            2: " ".join(words[:1] * len(words)),
        }
        return corrupted_texts.get(doc_id % 12, " ".join(words))

    docs = table(
        spark,
        [*((doc_id, make_text(doc_id)) for doc_id in range(400)), *EDGE_CASE_DOCS],
    ).checkpoint()
    labels = make_labels_df(
        spark, "quality", [(doc_id, int(doc_id % 12 > 2)) for doc_id in range(300)]
    )
    model = fit_quality(docs, labels, trees=10)
    scores = collect_scores(model, docs)
    assert (
        sum((scores[doc_id] >= 0.5) == (doc_id % 12 > 2) for doc_id in range(300, 400))
        >= 97
    )
    assert 0 < len(model.rules) < 30 and str(model).count(" if ") == len(model.rules)


def test_parses_each_tree_path_into_a_rule():
    tree = """  Tree 0 (weight 1.0):
    If (feature 0 <= 9.5)
     If (feature 0 <= 1.0E-4)
      Predict: 0.0
     Else (feature 0 > 1.0E-4)
      Predict: 1.0
    Else (feature 0 > 9.5)
     Predict: 0.0
"""
    rules = {" and ".join(map(str, rule)) for rule in parse_tree_rules(tree)}
    assert rules == {
        "words <= 9.5",
        "words <= 0.0001",
        "words <= 9.5 and words > 0.0001",
        "words > 9.5",
    }


def test_quality_score_is_sigmoid_of_matching_rule_weights(spark):
    short_uppercase_rule = (
        Condition("capitals", True, 0.5),
        Condition("words", False, 2.0),
    )
    scored = QualityModel(0.0, {short_uppercase_rule: -2.0}).score(
        table(spark, [(1, "AB CD"), (2, "AB CD EF"), (3, "ab")])
    )
    assert_rows_equal(
        scored.select("doc_id", "score"), [(1, 0.1192029220), (2, 0.5), (3, 0.5)]
    )


def test_text_statistics_for_short_text():
    assert text_statistics(b"Ab ab ab\n#1, long.\n\n#1, long.") == pytest.approx(
        (
            7,
            22 / 7,
            5 / 7,
            3 / 7,
            2 / 7,
            2 / 7,
            2 / 7,
            1 / 3,
            1 / 29,
            2 / 29,
            2 / 29,
            0,
            2 / 7,
            2 / 7,
        )
    )


@pytest.mark.parametrize(
    ("fit", "name", "labels", "score"),
    [
        (fit_toxicity, "toxic", [], 0.0),
        (fit_toxicity, "toxic", [(1004, 1)], 1.0),
        (fit_quality, "quality", [], 1.0),
        (fit_quality, "quality", [(1004, 0)], 0.0),
        (fit_quality, "quality", [(1000, 0), (1001, 1)], 0.5),
    ],
)
def test_uninformative_labels_produce_constant_score(spark, fit, name, labels, score):
    docs = table(spark, EDGE_CASE_DOCS).checkpoint()
    model = fit(docs, make_labels_df(spark, name, labels))
    assert set(collect_scores(model, docs).values()) == {score}
    assert model.score(docs.limit(0)).collect() == []


def test_training_sample_respects_max_rows(spark):
    docs = table(spark, [(i % 50, "text") for i in range(100)])
    labels = make_labels_df(spark, "toxic", [(i, i % 2) for i in range(50)])
    assert training_sample(docs, labels, "toxic", max_rows=20).count() == 20
