"""Command-line interface. Run with ``python -m framematch.llm JOB`` or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from framematch.llm import jobs
from framematch.session import build_session

JOBS = (
    jobs.toxicity_scores,
    jobs.source_quality,
    jobs.quality_sample,
    jobs.language_model_scores,
    jobs.exact_copy_groups,
    jobs.near_copy_classes,
    jobs.passage_cuts,
    jobs.bpe_round_trip,
    jobs.token_file_checksums,
    jobs.packed_pieces,
)

_OPTIONS = {
    "output": "the folder that gets the model or the token files",
    "tokenizer_dir": "the folder of the vocabulary files; by default the one that TOKENIZER_DIR names",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="framematch.llm", description="Run one corpus job over a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder with documents.parquet and labels.parquet",
        )
        subparser.add_argument(
            "--result",
            help="a new folder for the result as Parquet; without it, some rows are shown",
        )
        for name in filter(_OPTIONS.get, inspect.signature(job).parameters):
            subparser.add_argument(f"--{name.replace('_', '-')}", help=_OPTIONS[name])

    args = parser.parse_args(argv)
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    result_df = args.job(build_session(), args.data, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
