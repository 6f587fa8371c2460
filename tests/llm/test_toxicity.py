"""Toxicity classifier tests, using nonsense words as placeholder toxic terms."""

from __future__ import annotations

import random

import pytest

from framematch.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    collect_ids_and_texts,
    in_order,
    make_random_text,
)

INSULTS = ("grumblefop", "snarg", "blétcher", "mudwit", "zorkface")
LABEL_SCHEMA = "doc_id long, toxic int"


def make_text(seed):
    rng = random.Random(seed)
    words = make_random_text(seed, rng.randrange(30, 300), vocabulary=2000).split()
    for _ in range(2 + len(words) // 80 if seed % 5 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((n, int(n % 5 == 0)) for n in range(10, 400)),
        (None, 1),
        (11, None),
        (10, 0),
        (1, 0),
        (2, 0),
        (999, 1),
    ]
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *((n, make_text(n)) for n in range(10, 400))]
    )
    return fit_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_classifies_unseen_documents(spark, model):
    scores = score_toxicity(
        documents(spark, [(n, make_text(n)) for n in range(1000, 1300)]), model
    ).collect()
    assert {row.doc_id for row in scores if row.predicted} == set(range(1000, 1300, 5))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )


def test_detects_toxicity_at_end_of_long_text_and_keeps_edge_case_rows(spark, model):
    toxic_suffix_row = (
        8,
        f"{make_random_text(1, 20_000, vocabulary=2000)} SNARG! w1 w2 Mudwit, w3 zorkface",
    )
    docs_df = documents(spark, [*EDGE_CASE_ROWS, toxic_suffix_row, toxic_suffix_row])
    assert collect_ids_and_texts(drop_toxic(docs_df, model)) == in_order(EDGE_CASE_ROWS)
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and all(
        0 < row.score <= 1 for row in scores
    )
    assert len({row.score for row in scores if row.doc_id in (1, 2, 3)}) == 1


@pytest.mark.parametrize(
    "labels", [[], [(4, 0), (6, 0)], [(4, 1)]], ids=["none", "ordinary", "toxic"]
)
def test_predicts_non_toxic_when_a_label_class_is_missing(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scores_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    )
    assert {(row.score, row.predicted) for row in scores_df.collect()} == {(0, 0)}


@pytest.mark.parametrize(
    "labels", [[(2, 0), (3, 1)], [(4, 1), (6, 0)]], ids=["no words", "few words"]
)
def test_fits_model_on_two_training_examples(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scores_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    )
    assert all(0 < row.score < 1 for row in scores_df.collect())


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []
