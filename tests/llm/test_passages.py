from __future__ import annotations

import random
from itertools import combinations

from framematch.llm.passages import drop_repeated_passages, find_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    label_connected_components,
    documents,
    replace_words,
    collect_ids_and_texts,
    in_order,
    jaccard,
    make_random_text,
    split_words,
)

PASSAGE = make_random_text(20, 50)
PARAGRAPH = make_random_text(21, 90)


def deduplicate_brute_force(rows, min_words):
    """Yield (doc_id, remaining words, removed word count) for each row after removing repeated passages."""
    rows_with_id = [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
    min_id_by_ngram = {}
    for doc_id, text in sorted(rows_with_id, reverse=True):
        words = split_words(text)
        min_id_by_ngram |= {
            tuple(words[start : start + min_words]): doc_id
            for start in range(len(words) - min_words + 1)
        }
    lines = [
        (doc_id, line)
        for doc_id, text in rows_with_id
        for line in text.split("\n")
        if len(split_words(line)) >= min_words
    ]
    pairs = combinations(range(len(lines)), 2)
    labels = label_connected_components(
        len(lines),
        [(a, b) for a, b in pairs if jaccard(lines[a][1], lines[b][1]) >= 0.8],
    )
    min_id_by_cluster = dict(
        sorted(
            ((label, doc_id) for label, (doc_id, _) in zip(labels, lines)), reverse=True
        )
    )
    duplicate_lines = {
        line for line, label in zip(lines, labels) if line[0] > min_id_by_cluster[label]
    }

    for doc_id, text in rows:
        words = split_words(text)
        removal_mask = [
            (doc_id, line) in duplicate_lines
            for line in (text or "").split("\n")
            for _ in split_words(line)
        ]
        for start in range(len(words) - min_words + 1 if doc_id is not None else 0):
            if min_id_by_ngram[tuple(words[start : start + min_words])] < doc_id:
                removal_mask[start : start + min_words] = [True] * min_words
        yield doc_id, [
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        ], sum(removal_mask)


def test_overlapping_passage_removal_matches_brute_force(any_spark):
    rng = random.Random(0)
    shared_words = make_random_text(22, 600).split()

    def make_overlapping_text(seed):
        words = []
        for segment in range(4):
            start = rng.randrange(len(shared_words))
            words += (
                shared_words[start : start + rng.randrange(30)]
                + make_random_text(1000 * seed + segment, rng.randrange(4)).split()
            )
        return "".join(word + rng.choice("       \n\t") for word in words)

    rows = [(rng.randrange(1000), make_overlapping_text(seed)) for seed in range(1, 80)]
    actual = find_repeated_passages(documents(any_spark, rows), min_words=11).collect()
    expected = in_order(deduplicate_brute_force(rows, 11))
    assert (
        in_order(
            (row.doc_id, split_words(row.text), row.removed_words) for row in actual
        )
        == expected
    )
    assert 20 < sum(row.removed_words > 0 for row in actual) < len(rows)


def test_passage_removal_preserves_surrounding_lines(spark):
    truncated_passage = PASSAGE.rpartition(" ")[0]
    cases = {
        1: (f"{make_random_text(24, 30)} {PASSAGE} holder\n{PARAGRAPH}",) * 2,
        2: (f"é🙂 {PASSAGE} b", "é🙂 b"),
        3: (f"c\n{replace_words(PARAGRAPH, 45)}\nd", "c\nd"),
        4: (
            f"{make_random_text(25, 30)} {PASSAGE}\nf",
            f"{make_random_text(25, 30)}\nf",
        ),
        5: (f"g\n{PASSAGE}", "g"),
        6: (PASSAGE.replace(" ", "\n") + " h", "h"),
        7: (f"i\n{truncated_passage}\nj",) * 2,
        8: (f"{make_random_text(23, 60)}\n{make_random_text(23, 60)}",) * 2,
        9: (PARAGRAPH, ""),
    }
    rows = [(doc_id, before, -1) for doc_id, (before, _) in cases.items()]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_chars long")
    for row in find_repeated_passages(docs).collect():
        text, after = cases[row.doc_id]
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert row.text == text == after

    deduplicated_df = drop_repeated_passages(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = (
        (doc_id, after, -1 if after == before else len(after))
        for doc_id, (before, after) in cases.items()
    )
    assert in_order(deduplicated_df.collect()) == in_order(
        row for row in expected if row[1]
    )


def test_removes_duplicate_at_end_of_long_text_and_preserves_edge_case_rows(any_spark):
    *other_rows, (last_id, long_text) = EDGE_CASE_ROWS
    rows = [*other_rows, (0, PASSAGE), (last_id, f"{long_text} {PASSAGE}")]
    assert collect_ids_and_texts(
        drop_repeated_passages(documents(any_spark, rows))
    ) == in_order([*EDGE_CASE_ROWS, (0, PASSAGE)])


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(documents(spark, [])).collect() == []
