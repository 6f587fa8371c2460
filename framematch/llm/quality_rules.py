"""Document-level quality rules and host-level filtering, implemented entirely as Spark SQL expressions.

If most of a host's documents fail the rules, all of its documents are dropped. Each host's failure rate
is first shrunk toward the corpus rate using a beta prior fitted to all hosts, so a small host is not
dropped because of a few bad pages.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framematch.llm.corpus import select_texts
from framematch.operators.joins import join_lookup
from framematch.workspace import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


class BetaPrior(NamedTuple):
    """Beta prior over failure rates, parameterized by its mean and strength (alpha + beta)."""

    mean: float
    strength: float


def evaluate_host_quality(
    docs: DataFrame,
    host: Column,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, quality metrics, ``base_failed``, ``kept``, ``host`` and ``host_failure_rate`` for each row.

    ``host`` is an expression over ``docs``, such as a column or ``try_parse_url(url, 'HOST')``. The metrics are:

    - ``n_words`` and ``word_chars``: the word count and the total number of characters in those words;
    - ``n_symbols``: the number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by trigrams that occur more than once.

    A row fails if it has too few words (including null and empty texts) or too many repeated words. It is
    kept unless it fails or its host's smoothed failure rate exceeds ``max_failure_rate``. Duplicate rows are
    counted separately. A row with a null host has a null rate and is subject only to the document-level rules.
    """
    texts = select_texts(docs, host=host.cast("string"))
    metrics = _eval_once(
        F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0),
        lambda words: _quality_metrics(F.col("text"), words),
    )
    metrics_df = materialize(texts.select("doc_id", "host", metrics.alias("measures")))
    n_words = F.col("measures.n_words")
    n_repeated = F.col("measures.n_repeat_words")
    metrics_df = metrics_df.withColumn(
        "base_failed",
        (n_words < min_words) | (100 * n_repeated > max_repeat_percent * n_words),
    )

    aggregations = F.count("*").alias("documents"), F.count_if("base_failed").alias(
        "failures"
    )
    host_stats = materialize(
        metrics_df.filter("host IS NOT NULL").groupBy("host").agg(*aggregations)
    )
    prior = fit_prior(host_stats)
    smoothed_rate = (F.col("failures") + prior.mean * prior.strength) / (
        F.col("documents") + prior.strength
    )
    joined_df = join_lookup(
        metrics_df,
        host_stats.select("host", smoothed_rate.alias("host_failure_rate")),
        ["host"],
        "left",
    )
    is_kept = ~F.col("base_failed") & (
        F.coalesce("host_failure_rate", F.lit(0.0)) <= max_failure_rate
    )
    return joined_df.select(
        "doc_id",
        "measures.*",
        "base_failed",
        is_kept.alias("kept"),
        "host",
        "host_failure_rate",
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``documents`` and ``failures`` counts by the method of moments (Kleinman, 1973).

    Lower overdispersion across hosts gives a stronger prior.
    """
    size = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    sums = (
        F.sum(term)
        for term in (size, failures, size * size, failures * failures / size)
    )
    n_hosts, n_docs, n_failed, squared_sizes, squared_failures = host_stats.agg(
        F.count("*"), *sums
    ).first()
    mean = n_failed / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_docs == n_hosts or mean in (0.0, 1.0):
        return BetaPrior(mean, _STRONGEST_PRIOR)
    overdispersion = (squared_failures - n_failed * mean) / (mean * (1 - mean)) - (
        n_hosts - 1
    )
    correlation = overdispersion / (n_docs - squared_sizes / n_docs - (n_hosts - 1))
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def _eval_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once. Referencing it in a lambda would re-evaluate it per element."""
    return F.transform(F.array(expr), func)[0]


def _quality_metrics(text: Column, words: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": _eval_once(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _eval_once(
            F.sort_array(_word_windows(words)), _count_repeated_words
        ),
    }
    return F.struct(
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def _word_windows(words: Column) -> Column:
    def build_window(_: Column, position: Column) -> Column:
        content = F.concat_ws(
            " ", *(F.get(words, position + offset) for offset in range(_WINDOW_WORDS))
        )
        return F.struct(content.alias("content"), position.alias("place"))

    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))),
        build_window,
    )


def _count_repeated_words(sorted_windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_content, next_content = (
            F.get(sorted_windows, index + offset)["content"] for offset in (-1, 1)
        )
        return window["content"].eqNullSafe(prev_content) | window[
            "content"
        ].eqNullSafe(next_content)

    def get_positions(window: Column) -> Column:
        return F.sequence(window["place"], window["place"] + _WINDOW_WORDS - 1)

    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(F.filter(sorted_windows, is_duplicate), get_positions)
            )
        )
    )
