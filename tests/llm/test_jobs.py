"""End-to-end tests of the jobs against the sample tables."""

from __future__ import annotations

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from framematch.llm import jobs, jobs_sql
from framematch.llm.__main__ import main
from framematch.llm.tokens import ID_TYPE
from tests.llm.support import EDGE_CASE_ROWS
from tests.support import assert_same_rows


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def fold_of(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, ID_TYPE).tobytes())


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [(*row, (None, "a", "b")[i % 3]) for i, row in enumerate(EDGE_CASE_ROWS)]
    spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus"])
@pytest.mark.parametrize("job", [jobs.exact_copy_groups, jobs.source_quality])
def test_job_matches_reference_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as conn:
        conn.register("documents", jobs.load_documents(spark, data_dir).toArrow())
        assert_same_rows(
            job(spark, data_dir),
            pa.table(conn.sql(getattr(jobs_sql, job.__name__.upper()))),
        )


def test_toxicity_is_accurate_on_held_out_data_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = table(medium_dir, "labels")
    scores = jobs.toxicity_scores(spark, medium_dir).toArrow()
    labeled = scores.to_pandas().merge(labels)
    assert (labeled.held_out == (labeled.doc_id.map(fold_of) == 0)).all()
    assert (labeled.predicted == labeled.toxic)[labeled.held_out].mean() > 0.95

    labels.loc[labels.doc_id.map(fold_of) == 0, "toxic"] = 1
    labels.to_parquet(tmp_path / "labels.parquet")
    table(medium_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    assert_same_rows(jobs.toxicity_scores(spark, str(tmp_path)), scores)


def test_quality_sample_is_accurate_on_held_out_data(spark, medium_dir):
    labeled = (
        jobs.quality_sample(spark, medium_dir)
        .toPandas()
        .merge(table(medium_dir, "labels"))
    )
    assert (labeled.kept == (labeled.quality == 1))[
        labeled.doc_id.map(fold_of) == 0
    ].mean() > 0.93


def test_language_model_outperforms_unigram_baseline_on_held_out_data(
    spark, medium_dir
):
    scores = jobs.language_model_scores(spark, medium_dir).toPandas()
    assert (scores.held_out == (scores.doc_id.map(fold_of) == 1)).all()
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )


def test_checksums_match_reference_tokenizer(spark, small_dir, plain_ids):
    texts = table(small_dir, "documents").set_index("doc_id").text
    token_ids = texts.map(plain_ids)
    checksum_rows = jobs.token_file_checksums(spark, small_dir).collect()
    assert {row.doc_id: row.ids_crc32 for row in checksum_rows} == {
        n: checksum([*token_ids[n], 2]) for n in token_ids.index
    }

    chunks = jobs.packed_pieces(spark, small_dir).collect()
    assert all(
        row.ids_crc32
        == checksum([*token_ids[row.doc_id], 1][row.start :][: row.length])
        for row in chunks
    )
    assert sum(row.length for row in chunks) == sum(
        row.n_tokens for row in checksum_rows
    )

    decoded_hashes = {
        row.doc_id: row.decoded_sha256
        for row in jobs.bpe_round_trip(spark, small_dir).collect()
    }
    assert decoded_hashes == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in texts.items()
    }


def test_cli_runs_job_and_rejects_unsupported_options(spark, small_dir, tmp_path):
    main(
        [
            "token_file_checksums",
            "--data",
            small_dir,
            "--output",
            str(tmp_path),
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert sorted(pd.read_parquet(tmp_path / "result").doc_id) == sorted(
        table(small_dir, "documents").doc_id
    )
    assert list(tmp_path.glob("tokens/*.arrows"))
    with pytest.raises(SystemExit):
        main(["exact_copy_groups", "--data", small_dir, "--output", str(tmp_path)])
