"""Pipeline tests on a synthetic corpus with rows for each stage to filter. "snarg" is a placeholder toxic term."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from framematch.llm.tokens import ID_TYPE
from tests.llm.support import EDGE_CASE_ROWS, replace_words, in_order, make_random_text

SCHEMA = "doc_id long, text string, source string, score map<string, int>"


def write_corpus(spark, data_dir, rows, labels):
    spark.createDataFrame(
        [(*row, None, {"a": 1}) for row in rows], SCHEMA
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path, plain_ids):
    clean_rows = [
        (n, make_random_text(n, 120, vocabulary=3000)) for n in range(100, 250)
    ]
    toxic_rows = [
        (
            n,
            " snarg ".join(
                make_random_text(3 * n + part, 40, 3000) for part in range(3)
            ),
        )
        for n in range(300, 340)
    ]
    exact_duplicate = (400, clean_rows[0][1])
    near_duplicate = (401, replace_words(clean_rows[1][1], 60))
    substring_duplicate = (
        402,
        f"{make_random_text(402, 100)} {' '.join(clean_rows[2][1].split()[10:70])} end",
    )
    labels = [
        (doc_id, int(doc_id >= 300)) for doc_id, _ in clean_rows + toxic_rows[:30]
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *clean_rows,
        *toxic_rows,
        exact_duplicate,
        near_duplicate,
        substring_duplicate,
    ]
    segments = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, labels), f"{tmp_path}/out"
    ).collect()

    expected_changes = {
        "toxicity": (toxic_rows, []),
        "exact_dedup": (
            [
                clean_rows[0],
                (1, None),
                (None, None),
                (6, make_random_text(6, 80)),
                (None, make_random_text(6, 80)),
            ],
            [],
        ),
        "jaccard_join": ([near_duplicate, (3, " \n\t ")], []),
        "substring_dedup": (
            [substring_duplicate],
            [(402, f"{make_random_text(402, 100)} end")],
        ),
    }
    for stage, (removed, added) in expected_changes.items():
        for row in removed:
            rows.remove(row)
        rows += added
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage}")
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
        )
        assert in_order(stage_df.collect()) == in_order(
            (*row, None, {"a": 1}) for row in rows
        )

    ids_by_doc = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        ids_by_doc[segment.doc_id, segment.doc_tokens] += np.frombuffer(
            segment.ids, ID_TYPE
        ).tolist()
    expected = in_order((doc_id, [*plain_ids(text), 1]) for doc_id, text in rows)
    assert (
        in_order((doc_id, ids) for (doc_id, _), ids in ids_by_doc.items()) == expected
    )


def test_resume_reuses_completed_stages_and_ignores_partial_output(
    spark, tmp_path, monkeypatch, capsys
):
    corpus_dir = write_corpus(
        spark, tmp_path, [(1, "same"), (2, "same"), (3, "other")], []
    )
    output_dir = f"{tmp_path}/out"
    packing_stage = corpus_pipeline.STAGES[-1]

    def fail_after_partial_write(spark, docs, data_dir):
        (tmp_path / "out/packing").mkdir()
        (tmp_path / "out/packing/part-0.parquet").write_text(
            "half a file, made up for the test"
        )
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [corpus_pipeline.STAGES[1], ("packing", fail_after_partial_write)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus_dir, output_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("exact_dedup", None), packing_stage]
    )
    corpus_pipeline.main(["--data", corpus_dir, "--output", output_dir, "--resume"])
    assert "packed 1 sequences" in capsys.readouterr().out

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("exact_dedup", None), ("packing", None)]
    )
    assert sorted(
        segment.doc_id
        for segment in corpus_pipeline.run(
            spark, corpus_dir, output_dir, resume=True
        ).collect()
    ) == [2, 3]
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "exact_dedup",
        "packing",
        "packing-2",
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
