from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from framematch.llm.quality_rules import fit_prior, evaluate_host_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    make_random_text,
    split_words,
)


def measures(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_quality_metrics_match_python_reference(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b\n \na b\n \na b \na b\r\n<#>",
        make_random_text(1, 25) * 2,
        f"{make_random_text(2, 49)} end",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *texts,
                *(
                    make_random_text(seed, 100, vocabulary=seed)
                    for seed in range(2, 12)
                ),
            ],
            10,
        ),
    ]
    actual = evaluate_host_quality(documents(spark, rows), F.lit(None)).collect()
    assert in_order(row[:7] for row in actual) == in_order(
        (doc_id, *measures(text)) for doc_id, text in rows
    )
    assert all(
        row.kept != row.base_failed and row.host_failure_rate is None for row in actual
    )


def test_drops_low_quality_host_only_with_enough_samples(any_spark):
    host_counts = {
        "spam": (10, 30),
        "tiny": (1, 2),
        None: (1, 9),
        **{f"good{n}": (18, n % 3) for n in range(12)},
    }
    rows = [
        (
            doc_id,
            make_random_text(doc_id, 60 if doc_id < num_passing else 5),
            host and f"https://{host}.example/{doc_id}",
        )
        for host, (num_passing, num_failing) in host_counts.items()
        for doc_id in range(num_passing + num_failing)
    ]
    docs_df = any_spark.createDataFrame(rows, "doc_id long, text string, url string")
    actual = evaluate_host_quality(
        docs_df, F.try_parse_url("url", F.lit("HOST"))
    ).collect()
    assert len(actual) == len(rows)
    retained_counts = Counter(row.host for row in actual if row.kept)
    assert [
        retained_counts[host]
        for host in ("spam.example", "tiny.example", None, "good2.example")
    ] == [0, 1, 1, 18]


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 3000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = spark.createDataFrame(
        zip(doc_counts.tolist(), failure_counts.tolist()),
        "documents long, failures long",
    )
    assert fit_prior(hosts_df) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize(
    "hosts",
    [[(5, 2)], [(1, 0), (1, 1)], [(4, 0), (9, 0)], [(4, 4), (9, 9)], [(8, 2), (8, 2)]],
)
def test_prior_has_max_strength_without_between_host_variance(spark, hosts):
    assert (
        fit_prior(
            spark.createDataFrame(hosts, "documents long, failures long")
        ).strength
        == 1000
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_host_quality(documents(spark, []), F.col("host")).collect() == []
