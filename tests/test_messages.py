"""Tests for JSON requests and replies. All payloads are synthetic, and some are deliberately invalid."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest

from framematch.operators.requests import histogram_requests
from framematch.plans.search import decode_requests, reply_messages, search_cosine
from framematch.plans.uploads import (
    image_hashes,
    image_histograms,
    publish_upload_requests,
    validate_uploads,
)
from framematch.sources.channels import (
    parse_kafka_records,
    open_request_journal,
    open_text_journal,
)
from framematch.sources.store import load_table
from framematch.sources.tables import QUERY_KEY, read_table
from tests.archive import BLACK, append_rows, at, make_request
from tests.support import assert_same_rows, collect_sorted_tuples

VALID_PAYLOAD = '{"imgName": "a", "hash": "F"}'
STATUS_BY_PAYLOAD = {
    f" {VALID_PAYLOAD}\n": "hash_only",
    make_request("a", "f", [1] * 96, error="none", seal=1): "ok",
    make_request("a", "f", [True] * 96): "hash_only",
    make_request("a", "f", ["1"] * 96): "hash_only",
    make_request("a", "f", [[1]] * 96): "hash_only",
    make_request("a", "f", [1e39] * 96): "hash_only",
    make_request("a", "f", [1e-60] * 96): "hash_only",
    make_request("a", "f", json.dumps(BLACK)): "hash_only",
    make_request("a", 12): "bad_hash",
    make_request("a", "f\n"): "bad_hash",
    make_request(12, "f"): "bad_name",
    make_request({"a": 1}, "f"): "bad_name",
    '{"imgname": "a", "hash": "f"}': "bad_name",
    make_request("a", "f", [math.nan] * 96): "malformed",
    VALID_PAYLOAD + " and more": "malformed",
    VALID_PAYLOAD + VALID_PAYLOAD: "malformed",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}": "malformed",
    VALID_PAYLOAD + ',{"seal":0}]}': "malformed",
    f"[{VALID_PAYLOAD}]": "malformed",
    VALID_PAYLOAD.replace('"', "'"): "malformed",
    VALID_PAYLOAD.replace("}", ",}"): "malformed",
    VALID_PAYLOAD.replace('"a"', '"a\tb"'): "malformed",
    VALID_PAYLOAD[:-1]: "malformed",
    "null": "malformed",
    None: "malformed",
}


def test_requests_must_be_strict_json_objects(spark, tmp_path):
    data_dir = append_rows(
        tmp_path,
        search_requests=[
            (n, 0, at(0), payload) for n, payload in enumerate(STATUS_BY_PAYLOAD)
        ],
    )
    decoded = decode_requests(spark, data_dir, data_dir)
    assert (
        dict(
            zip(
                STATUS_BY_PAYLOAD,
                (
                    status
                    for _, status in collect_sorted_tuples(
                        decoded, "message_id", "status"
                    )
                ),
            )
        )
        == STATUS_BY_PAYLOAD
    )
    invalid = {
        payload: status
        for payload, status in STATUS_BY_PAYLOAD.items()
        if status not in ("ok", "hash_only")
    }
    assert (
        dict(
            collect_sorted_tuples(
                load_table(spark, f"{data_dir}/rejected_requests"), "payload", "status"
            )
        )
        == invalid
    )


def test_sent_time_is_null_unless_numeric(spark, tmp_path):
    times = [12, 1709267174.957079, -1e300, "12", True, None, [12]]
    data_dir = append_rows(
        tmp_path,
        search_requests=[
            (n, 0, at(0), make_request("a", "f", time=t)) for n, t in enumerate(times)
        ],
    )
    sent_times = [
        time
        for _, time in collect_sorted_tuples(
            decode_requests(spark, data_dir), "message_id", "sent_time"
        )
    ]
    assert sent_times == [*times[:3], None, None, None, None]


def test_replies_contain_search_matches(spark, odd_dir, tmp_path):
    replies = reply_messages(spark, odd_dir, str(tmp_path)).collect()
    matches = search_cosine(spark, odd_dir).orderBy("match_rank").collect()
    assert sum(len(row.videonames) for row in replies) == len(matches)
    for row in replies:
        query_matches = [match for match in matches if match[:2] == row[:2]]
        actual = list(zip(row.videonames, row.framenumbers, row.cosine_distances))
        assert actual == [
            (match.videoname, match.framenumber, match.cosine_distance)
            for match in query_matches
        ]
        for reply_entry, match in zip(
            json.loads(row.reply), query_matches, strict=True
        ):
            has_finite_time = match.frametime is not None and math.isfinite(
                match.frametime
            )
            assert reply_entry == {
                "cosinesimilarity": match.cosine_distance,
                "distance": match.hamming,
                "frametime": (
                    pytest.approx(match.frametime) if has_finite_time else None
                ),
                **{
                    name: match[name]
                    for name in (
                        *QUERY_KEY,
                        "videolink",
                        "framehash",
                        "videoname",
                        "framenumber",
                    )
                },
            }
    assert collect_sorted_tuples(
        open_text_journal(spark, f"{tmp_path}/replies").read()
    ) == sorted((row.reply,) for row in replies)


def test_published_requests_round_trip(any_spark, odd_dir, tmp_path):
    published = publish_upload_requests(any_spark, odd_dir, str(tmp_path))
    uncached = (
        validate_uploads(any_spark, odd_dir)
        .join(
            image_hashes(any_spark, odd_dir).withColumnRenamed(
                "hashvalue", "targetimagehash"
            ),
            "upload_id",
        )
        .join(image_histograms(any_spark, odd_dir), "upload_id")
        .join(
            read_table(any_spark, odd_dir, "prior_matches"),
            list(QUERY_KEY),
            "left_anti",
        )
    )
    columns = ("upload_id", *QUERY_KEY, "histogramvector")
    assert_same_rows(published.select(*columns), uncached.select(*columns))

    received = histogram_requests(
        open_request_journal(any_spark, f"{tmp_path}/requests").read()
    )
    round_tripped = received.select(
        "message_id", *QUERY_KEY, "arrived_at", "query_vector", "payload"
    )
    assert_same_rows(round_tripped.toDF(*published.columns), published)
    row = published.first()
    message = json.loads(row.payload)
    assert np.float32(message.pop("histogramvector")).tolist() == row.histogramvector
    assert message == {
        "imgName": row.imagename,
        "hash": row.targetimagehash,
        "time": row.sent_at.timestamp(),
    }
    assert load_table(any_spark, f"{tmp_path}/rejected_uploads").count() == 10


def test_kafka_records_become_messages_with_distinct_ids(spark):
    records = [
        (b"key", VALID_PAYLOAD.encode(), partition, offset, at(0))
        for offset in (0, 1)
        for partition in (0, 1)
    ]
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages = parse_kafka_records(spark.createDataFrame(records, schema))
    assert messages.columns == [
        "message_id",
        "topic_partition",
        "arrived_at",
        "payload",
    ]
    assert collect_sorted_tuples(messages, "message_id", "payload") == [
        (message_id, VALID_PAYLOAD) for message_id in (0, 1, 65536, 65537)
    ]
