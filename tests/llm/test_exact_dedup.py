from __future__ import annotations

from pyspark.sql import functions as F

from framematch.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.support import EDGE_CASE_ROWS, documents, collect_ids_and_texts, in_order

COMMON_PREFIX = "s" * 300
ROWS = [
    *EDGE_CASE_ROWS,
    (10, f"{COMMON_PREFIX}a"),
    (11, f"{COMMON_PREFIX}b"),
    (12, f"{COMMON_PREFIX}a"),
    (13, f"t{COMMON_PREFIX}"),
    (14, "One"),
    *((doc_id, "a flood of copies") for doc_id in range(100, 400)),
]


def group_by_text(rows):
    """Group rows by text, placing the row that deduplication keeps last in each group."""
    groups = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        groups.setdefault(row[1] or "", []).append(row)
    return groups.values()


def test_duplicate_groups_match_python_reference(any_spark):
    expected = [
        (doc_id, group[-1][0], len(group), row_number == len(group))
        for group in group_by_text(ROWS)
        for row_number, (doc_id, _) in enumerate(group, 1)
    ]
    assert in_order(
        mark_exact_duplicates(documents(any_spark, ROWS)).drop("digest").collect()
    ) == in_order(expected)


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    marked_df = mark_exact_duplicates(
        documents(spark, ROWS), note=F.col("score")
    ).filter("doc_id BETWEEN 10 AND 14")
    assert in_order(
        marked_df.filter("digest IS NULL").select("doc_id", "note").collect()
    ) == [(13, "score"), (14, "score")]


def test_keeps_one_row_per_text(any_spark):
    deduplicated = collect_ids_and_texts(
        drop_exact_duplicates(documents(any_spark, ROWS))
    )
    assert deduplicated == in_order(group[-1] for group in group_by_text(ROWS))


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
