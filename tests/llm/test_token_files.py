from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from framematch.llm.token_files import (
    TokenFile,
    read_documents,
    read_sequence,
    write_token_files,
)
from framematch.llm.tokens import ID_TYPE
from tests.llm.support import EDGE_CASE_ROWS, documents, in_order, make_random_text

ROWS = [*EDGE_CASE_ROWS, *((1000 - n, make_random_text(n, n)) for n in range(100))]
LENGTH = 100


@pytest.fixture(scope="module")
def folder(spark, tokenizer, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "50% of it"
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        documents(session, ROWS), str(path), tokenizer, LENGTH, file_bytes=4000
    )
    return path


def test_round_trip_returns_complete_documents_in_order(spark, folder, plain_ids):
    (folder / "tokens-left-by-a-failed-attempt").write_bytes(b"half")
    rows = read_documents(spark, str(folder)).orderBy("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in rows]
    assert in_order(actual) == in_order(
        (doc_id, [*plain_ids(text), 2]) for doc_id, text in ROWS
    )
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        doc_id for doc_id, _ in ROWS if doc_id is not None
    )
    assert [row.n_tokens for row in rows] == [len(ids) for _, ids in actual]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_sequences_are_fixed_length_and_zero_copy(spark, folder):
    paths = sorted(folder.glob("*.arrows"))
    assert len(paths) > 5
    assert pa.ipc.open_stream(paths[0]).schema.field("input_ids").type == pa.list_(
        pa.uint16(), LENGTH
    )

    allocated_before = pa.total_allocated_bytes()
    sequences = [
        file[index]
        for path in paths
        for file in [TokenFile(f"file:{path}")]
        for index in range(len(file))
    ]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask), ids.flags.owndata) for ids, mask in sequences} == {
        (LENGTH, LENGTH, False)
    }

    unmasked_ids = np.concatenate(
        [ids[mask.to_numpy(zero_copy_only=False)] for ids, mask in sequences]
    )
    rows = read_documents(spark, str(folder)).orderBy("start").collect()
    assert unmasked_ids.astype(ID_TYPE).tobytes() == b"".join(row.ids for row in rows)
    for index in (0, 77, len(sequences) - 1):
        assert (
            read_sequence(spark, str(folder), index)[0].tolist()
            == sequences[index][0].tolist()
        )
    with pytest.raises(IndexError):
        read_sequence(spark, str(folder), len(sequences))


def test_empty_input_writes_no_token_files(spark, tokenizer, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer)
    assert (
        read_documents(spark, str(tmp_path)).collect()
        == []
        == list(tmp_path.glob("*.arrows"))
    )
