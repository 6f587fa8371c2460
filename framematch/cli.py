"""The command line: ``python -m framematch COMMAND``, or the same through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.jobs import discover_jobs
from framematch.operators.cache import AnswerCache
from framematch.operators.image_model import ImageModel
from framematch.plans.answers import get_playlist
from framematch.plans.ingest import index_video_folder
from framematch.plans.series import get_series
from framematch.session import build_session
from framematch.sources.channels import stream_requests
from framematch.sources.store import Store, save_table
from framematch.sources.tables import FRAME_SCHEMA, read_rows, read_table
from framematch.streaming.frames import start_video_ingest
from framematch.streaming.search import (
    HASH_RANKING,
    HISTOGRAM_RANKING,
    FrameSnapshot,
    SearchSinks,
    start_search,
)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job over a data folder."""
    job = discover_jobs()[args.job]
    model = ImageModel.load(spark, args.model, side=args.side) if args.model else None
    given = {
        name: getattr(args, name)
        for name in ("output", "channel", "index", "decoder", "drain")
    }
    options = {
        name: value
        for name, value in (given | {"model": model}).items()
        if value is not None
    }
    try:
        inspect.signature(job).bind(spark, args.data, **options)
    except TypeError as error:
        raise SystemExit(f"{args.job}: {error}") from None
    result = job(spark, args.data, **options)
    if args.result:
        save_table(result, args.result)
    else:
        result.show()


def index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index a folder of videos into a frame store."""
    initial = read_rows(spark, args.initial, FRAME_SCHEMA) if args.initial else None
    options = {
        "initial": initial,
        "histograms": not args.hash_only,
        "decoder": args.decoder,
    }
    _, written = index_video_folder(
        spark, args.videos, args.store, args.pattern, **options
    )
    print(f"wrote {written.count()} frames to {args.store}")


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index the videos that appear in a folder, until stopped."""
    sinks = args.store, f"{args.store}/unreadable_arrivals"
    start_video_ingest(
        spark, args.videos, *sinks, args.checkpoint, args.drain, args.decoder
    ).awaitTermination()


def serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the search requests on a channel, until stopped. Answers by histogram go into the output's cache."""
    snapshot = FrameSnapshot(
        spark,
        args.frames,
        HASH_RANKING if args.hash_only else HISTOGRAM_RANKING,
        not args.no_cache,
    )
    cache = None if args.hash_only else AnswerCache(args.output, args.output)
    requests = stream_requests(spark, args.requests)
    sinks = SearchSinks.under(args.output, args.replies, cache)
    try:
        start_search(
            requests, snapshot, sinks, args.checkpoint, args.drain
        ).awaitTermination()
    finally:
        snapshot.release()


def playlist(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the cached answer for one image, a JSON object per match."""
    _print_json(
        get_playlist(
            read_table(spark, args.data, "prior_matches"), args.hash, args.image
        )
    )


def series(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one stored distance curve as a JSON object."""
    points = read_table(spark, args.data, "prior_distances")
    _print_json(get_series(points, args.video, args.hash, args.image, args.between))


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold a store's upserts into one folder, and print the folders and files that can then be expired."""
    store = Store.open(spark, args.store)
    if store is None:
        raise SystemExit(f"no store has been written at {args.store}")
    print(*store.compact().superseded(), sep="\n")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="framematch", description="Search by image in video archives."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the jobs that 'run' knows.")

    def command(action, **required: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for name, meaning in required.items():
            subparser.add_argument(f"--{name}", required=True, help=meaning)
        return subparser

    data = {"data": "the data folder"}
    image = {"hash": "the image's hash", "image": "the image's name"}
    ingest = {"videos": "the folder of video files", "store": "the frame store"}
    checkpoint = {"checkpoint": "the folder from which a stopped stream resumes"}

    running = command(run, **data)
    running.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="a name from 'list'"
    )
    running.add_argument(
        "--output", help="the folder for the stores and reports that the job writes"
    )
    running.add_argument(
        "--result",
        help="save the result as a table here, instead of showing its first rows",
    )
    running.add_argument(
        "--follow",
        dest="drain",
        action="store_const",
        const=False,
        help="keep a stream running",
    )
    running.add_argument("--channel", help="where the job sends its messages")
    running.add_argument("--index", help="a saved index or learned model to reuse")
    running.add_argument("--model", help="an ONNX image model")
    running.add_argument(
        "--side",
        type=int,
        default=ImageModel.side,
        help="the side of the model's input",
    )

    indexing = command(index, **ingest)
    indexing.add_argument(
        "--pattern", default="*", help="index only files whose name matches this glob"
    )
    indexing.add_argument(
        "--initial", help="a table of frames that a new store starts with"
    )

    watching = command(watch, **ingest, **checkpoint)

    service = {
        "requests": "the request channel",
        "frames": "the frame store",
        "output": "the folder for answers",
    }
    serving = command(serve, **service, **checkpoint)
    serving.add_argument(
        "--replies", help="the reply channel, by default a folder under the output"
    )
    serving.add_argument(
        "--no-cache", action="store_true", help="read the frames anew for each batch"
    )

    for subparser in (running, indexing, watching):
        subparser.add_argument(
            "--decoder",
            type=pkgutil.resolve_name,
            help="a file decoder, as module:function",
        )
    for subparser in (indexing, serving):
        subparser.add_argument(
            "--hash-only",
            action="store_true",
            help="use hashes only, without histograms",
        )
    for subparser in (watching, serving):
        subparser.add_argument(
            "--drain",
            action="store_true",
            help="stop when the present input is used up",
        )

    command(playlist, **data, **image)
    command(series, **data, video="the video's name", **image).add_argument(
        "--between",
        nargs=2,
        type=float,
        metavar="SECOND",
        help="only the points between two times",
    )
    command(compact, store="the store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:28}{job.__doc__.splitlines()[0]}")
    else:
        args.action(build_session(), args)


def _print_json(few_rows: DataFrame) -> None:
    for (text,) in few_rows.select(F.to_json(F.struct("*"))).collect():
        print(text)
