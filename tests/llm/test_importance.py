from __future__ import annotations

import math

import numpy as np
import pytest

from framematch.llm.importance import fit_log_ratios, importance_sample
from tests.llm.support import EDGE_CASE_ROWS, documents, in_order, make_random_text


def test_unseen_documents_similar_to_target_are_sampled_first(spark):
    # The low-quality rows are synthesized by deliberately corrupting clean text.
    clean_rows = [(n, make_random_text(n, 100, vocabulary=40)) for n in range(200)]
    corrupted_rows = [
        (n, make_random_text(n, 100, vocabulary=40).replace(" ", "!! "))
        for n in range(200, 260)
    ]
    raw_df = documents(spark, clean_rows + corrupted_rows)
    ranked_df = importance_sample(
        raw_df,
        fit_log_ratios(documents(spark, clean_rows[:80]), raw_df, buckets=1024),
        size=200,
    )
    assert {row.doc_id for row in ranked_df.filter("kept").collect()} == set(range(200))


def test_sampling_follows_weights_regardless_of_partitioning(spark):
    docs = documents(spark, [(n, "word" if n % 2 else "") for n in range(20_000)])
    log_ratios = np.full(8, math.log(3))
    ranked_rows = importance_sample(docs, log_ratios, size=1000).collect()
    assert sorted(row.rank for row in ranked_rows) == list(range(1, 20_001))
    assert sum(row.doc_id % 2 for row in ranked_rows if row.kept) == pytest.approx(
        745, abs=45
    )

    uncoalesced_spark = spark.newSession()
    uncoalesced_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    uncoalesced_spark.conf.set("spark.sql.shuffle.partitions", "5")
    repartitioned_df = uncoalesced_spark.createDataFrame(
        [row[:2] for row in docs.collect()], "doc_id long, text string"
    ).repartition(3)
    assert in_order(
        importance_sample(repartitioned_df, log_ratios, size=1000).collect()
    ) == in_order(ranked_rows)
    assert in_order(
        importance_sample(docs, log_ratios, size=1000, seed=1).collect()
    ) != in_order(ranked_rows)


def test_weight_includes_all_unigrams_and_bigrams(spark):
    ranked_rows = importance_sample(
        documents(spark, EDGE_CASE_ROWS), np.ones(4), size=3
    ).collect()
    assert (
        len(ranked_rows) == len(EDGE_CASE_ROWS)
        and sum(row.kept for row in ranked_rows) == 3
    )
    log_weights = {row.doc_id: row.log_weight for row in ranked_rows}
    assert [log_weights[doc_id] for doc_id in (1, 2, 3, 4, 6, 2**63 - 1)] == [
        0,
        0,
        0,
        1,
        159,
        2 * 40_007 - 1,
    ]


def test_empty_input_returns_zero_log_ratios_and_no_rows(spark):
    empty_df = documents(spark, [])
    assert fit_log_ratios(
        empty_df, documents(spark, EDGE_CASE_ROWS), 16
    ) == pytest.approx(np.zeros(16))
    assert (
        importance_sample(
            empty_df, fit_log_ratios(empty_df, empty_df, 16), size=5
        ).collect()
        == []
    )
