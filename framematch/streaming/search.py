"""Streaming search service: run each request, publish a reply, and store its matches and distance curves."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framematch.operators.cache import AnswerCache
from framematch.operators.frames import hashed_frames, scannable_frames
from framematch.operators.joins import filter_by_keys
from framematch.operators.matrices import pack_vectors
from framematch.operators.ranking import latest_rows
from framematch.operators.requests import (
    ARRIVAL_ORDER,
    parse_requests,
    replies,
    with_histogram,
)
from framematch.operators.search import MATCH_COLUMNS, compute_distance_series, search
from framematch.operators.top_k import COSINE, HAMMING, Metric
from framematch.sources.channels import MESSAGE_SCHEMA, publish_text, stream_requests
from framematch.sources.folders import Folder
from framematch.sources.journal import Journal
from framematch.sources.store import TableLayout, Store
from framematch.sources.tables import (
    FRAME_KEY,
    FRAME_SCHEMA,
    QUERY_KEY,
    read_rows,
    get_table_location,
    get_table_version,
)
from framematch.streaming.batches import StageTimes, start_foreach_batch
from framematch.workspace import (
    materialize,
    materialize_with_aggregates,
    materialize_and_measure,
    resolve_output_folder,
    run_concurrently,
)

REJECTED_SCHEMA = f"{MESSAGE_SCHEMA}, status string"

_POINT_SCHEMA = (
    "imagename string, targetimagehash string, arrived_at timestamp, message_id bigint, "
    "videoname string, framenumber bigint, frametime float, framehash string, hamming int"
)


@dataclass(frozen=True)
class RankingStrategy:
    """Ranking configuration for a search service: distance metric, query key and frame eligibility filter."""

    metric: Metric
    key: tuple[str, ...]
    eligible_frames: Callable[[DataFrame], DataFrame]

    def parse(self, messages: DataFrame) -> DataFrame:
        """Parse messages into requests. ``problem`` is null only for requests that are valid for this strategy."""
        if self.metric is HAMMING:
            return parse_requests(messages)
        rejection_reason = F.expr(
            "coalesce(problem, IF(query_vector IS NULL, 'hash_only', NULL))"
        )
        return with_histogram(parse_requests(messages)).withColumn(
            "problem", rejection_reason
        )

    def match_store(self, spark: SparkSession, path: str) -> Store:
        return Store(
            spark,
            path,
            self._layout(
                "videolink string, match_rank int, basis bigint", "match_rank"
            ),
        )

    def curve_store(self, spark: SparkSession, path: str) -> Store:
        return Store(spark, path, self._layout("is_match boolean", *FRAME_KEY))

    def _layout(self, extra_schema: str, *order_cols: str) -> TableLayout:
        """Build a layout that keeps all rows of each query's latest request, regardless of delivery order."""
        cosine_field = "" if self.metric is HAMMING else ", cosine_distance double"
        schema = f"{_POINT_SCHEMA}{cosine_field}, {extra_schema}"
        return TableLayout(
            schema,
            self.key,
            many_per_key=True,
            order=(*self.key, *order_cols),
            version=ARRIVAL_ORDER,
        )


HISTOGRAM_RANKING = RankingStrategy(COSINE, QUERY_KEY, scannable_frames)
HASH_RANKING = RankingStrategy(HAMMING, ("targetimagehash",), hashed_frames)


@dataclass(frozen=True)
class SearchSinks:
    """Sinks of a search service: the ``replies`` channel, output folders and an optional lookup ``cache``."""

    matches: str
    distances: str
    replies: str
    rejected_requests: str
    stage_times: str
    cache: AnswerCache | None = None

    @classmethod
    def under(
        cls,
        folder: str,
        reply_channel: str | None = None,
        cache: AnswerCache | None = None,
    ) -> SearchSinks:
        """Create sinks that each default to a subfolder of ``folder`` named after the sink."""
        paths = {
            name: f"{folder}/{name}"
            for name in ("matches", "distances", "rejected_requests", "stage_times")
        }
        return cls(replies=reply_channel or f"{folder}/replies", cache=cache, **paths)


class FrameSnapshot:
    """Snapshot of the searchable frames, reloaded between batches when the table version changes.

    With ``cache``, frames are persisted to executor memory and disk. Disable it for a store that far
    exceeds the cluster's capacity; the Parquet files are then re-read for each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        ranking: RankingStrategy = HISTOGRAM_RANKING,
        cache: bool = False,
    ):
        self.spark = spark
        self.location = location
        self.ranking = ranking
        self.cache = cache
        self._frames: DataFrame | None = None
        self.version: str | None = None

    def current(self) -> DataFrame:
        version = get_table_version(self.spark, self.location)
        if self._frames is None or version != self.version:
            self.release()
            frames = self.ranking.eligible_frames(
                read_rows(self.spark, self.location, FRAME_SCHEMA)
            )
            if self.cache:
                frames = (
                    pack_vectors(frames) if "vector" in frames.columns else frames
                ).persist()
            self._frames, self.version = frames, version
        return self._frames

    def release(self) -> None:
        """Unpersist any cached frames and clear the snapshot."""
        if self._frames is not None and self.cache:
            self._frames.unpersist()
        self._frames = None


def answer_batch(
    messages: DataFrame, batch_label: str, snapshot: FrameSnapshot, sinks: SearchSinks
) -> None:
    """Process one micro-batch of raw messages, deduplicated to the latest request per query.

    A match's ``basis`` is a fingerprint of the request content and the frame table version. If neither
    has changed, a repeated request is served from the stored matches. Requests already superseded by
    a later one get no reply.
    """
    spark = messages.sparkSession
    ranking = snapshot.ranking
    stage_times = StageTimes(batch_label)
    count_exprs = {
        "rejected": F.count("problem"),
        "usable": F.count_if(F.col("problem").isNull()),
    }
    parsed, counts = stage_times.run(
        "decode",
        lambda: materialize_with_aggregates(ranking.parse(messages), **count_exprs),
    )

    def quarantine_rejected() -> None:
        rejected = parsed.filter("problem IS NOT NULL").selectExpr(
            *messages.columns, "problem AS status"
        )
        journal = Journal(spark, sinks.rejected_requests, REJECTED_SCHEMA)
        stage_times.run("quarantine", lambda: journal.append(rejected, batch_label))

    def process_valid_requests() -> None:
        frames = snapshot.current()
        match_store = ranking.match_store(spark, sinks.matches)
        requests = parsed.filter("problem IS NULL").drop(
            "payload", "topic_partition", "problem", "sent_time"
        )
        fingerprint = F.xxhash64(
            F.lit(snapshot.version), *requests.drop(*ARRIVAL_ORDER).columns
        )
        latest = latest_rows(requests, ranking.key, ARRIVAL_ORDER).withColumn(
            "basis", fingerprint
        )
        queries, reused_matches = stage_times.run(
            "select",
            lambda: _split_new_and_repeated_queries(materialize(latest), match_store),
        )
        new_matches = stage_times.run(
            "search",
            lambda: materialize_and_measure(
                search(frames, queries, ranking.metric, ranking.key)
            ),
        )
        matches = new_matches.rows.select(*reused_matches.columns).union(reused_matches)

        def write_results() -> None:
            # Write matches last so that readers never see a match without its curve, and a replay redoes partial writes.
            if new_matches.row_count:
                curve_points = compute_distance_series(
                    frames, queries, new_matches.rows, ranking.key
                )
                if sinks.cache:
                    curve_points = stage_times.run(
                        "curves", lambda: materialize(curve_points)
                    )
                    stage_times.run(
                        "store in cache",
                        lambda: sinks.cache.put(new_matches.rows, curve_points),
                    )
                stage_times.run(
                    "store curves",
                    lambda: ranking.curve_store(spark, sinks.distances).upsert(
                        curve_points
                    ),
                )
            stage_times.run("store matches", lambda: match_store.upsert(matches))

        def publish_replies() -> None:
            stage_times.run(
                "reply",
                lambda: publish_text(
                    replies(matches).select("reply"), sinks.replies, batch_label
                ),
            )

        run_concurrently(spark, publish_replies, write_results)

    steps = [
        step
        for step, count in (
            (quarantine_rejected, counts["rejected"]),
            (process_valid_requests, counts["usable"]),
        )
        if count
    ]
    if steps:
        run_concurrently(spark, *steps)
        stage_times.save(Folder(spark, sinks.stage_times))


def _split_new_and_repeated_queries(
    queries: DataFrame, match_store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the queries to search, and the stored matches of repeated queries reassigned to the new request."""
    if not match_store.writes():
        return queries, match_store.read()
    key_cols = list(match_store.layout.key)
    arrival = F.struct(*ARRIVAL_ORDER)
    stored_matches = materialize(
        filter_by_keys(
            match_store.read(), materialize_and_measure(queries.select(*key_cols))
        )
    )
    previous = stored_matches.filter("match_rank = 1").select(
        *key_cols, arrival.alias("answered"), F.col("basis").alias("known")
    )
    current = queries.join(previous, key_cols, "left").filter(
        F.isnull("answered") | (arrival >= F.col("answered"))
    )
    unchanged = current.filter("basis = known").select(*key_cols, *ARRIVAL_ORDER)
    changed = current.filter("NOT basis <=> known").select(*queries.columns)
    return materialize(changed), materialize(
        stored_matches.drop(*ARRIVAL_ORDER).join(unchanged, key_cols)
    )


def start_search(
    requests: DataFrame,
    snapshot: FrameSnapshot,
    sinks: SearchSinks,
    checkpoint_path: str,
    drain: bool = False,
) -> StreamingQuery:
    """Start a streaming query that runs search requests against the frames in ``snapshot``."""
    return start_foreach_batch(
        requests,
        lambda batch_df, batch_label: answer_batch(
            batch_df, batch_label, snapshot, sinks
        ),
        checkpoint_path,
        drain,
    )


def stream_search_cosine(
    spark: SparkSession, data_dir: str, output: str | None = None, drain: bool = True
) -> DataFrame:
    """Run the streaming search by histogram cosine distance and return the final stored matches.

    If ``output`` is given, results are also written to its answer cache for later lookups.
    """
    folder = f"{resolve_output_folder(spark, output)}/cosine_search"
    cache = AnswerCache(data_dir, output) if output else None
    matches = _run_search_service(
        spark, data_dir, "frame_features", HISTOGRAM_RANKING, folder, drain, cache
    )
    return matches.select(*QUERY_KEY, *MATCH_COLUMNS, "cosine_distance")


def stream_search_hamming(
    spark: SparkSession, data_dir: str, output: str | None = None, drain: bool = True
) -> DataFrame:
    """Run the streaming search by Hamming distance on the hash-only store and return the final stored matches."""
    folder = f"{resolve_output_folder(spark, output)}/hamming_search"
    matches = _run_search_service(
        spark, data_dir, "legacy_frames", HASH_RANKING, folder, drain
    )
    return matches.select(
        "targetimagehash", "match_rank", "imagename", *MATCH_COLUMNS[1:]
    )


def _run_search_service(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    ranking: RankingStrategy,
    folder: str,
    drain: bool,
    cache: AnswerCache | None = None,
) -> DataFrame:
    requests = stream_requests(
        spark, get_table_location(spark, data_dir, "search_requests")
    )
    # Frames without histograms are small enough to be worth caching.
    snapshot = FrameSnapshot(
        spark,
        get_table_location(spark, data_dir, table_name),
        ranking,
        cache=ranking is HASH_RANKING,
    )
    sinks = SearchSinks.under(folder, cache=cache)
    try:
        start_search(
            requests, snapshot, sinks, f"{folder}/checkpoint", drain
        ).awaitTermination()
    finally:
        snapshot.release()
    return ranking.match_store(spark, sinks.matches).read()
