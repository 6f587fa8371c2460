"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one. Every stage except the last preserves its input
columns, including extra ones. Null text is treated as empty, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from framematch.llm import jobs
from framematch.llm.exact_dedup import drop_exact_duplicates
from framematch.llm.jaccard_join import drop_near_duplicates
from framematch.llm.passages import drop_repeated_passages
from framematch.llm.toxicity import drop_toxic
from framematch.session import build_session
from framematch.sources.folders import Folder
from framematch.workspace import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labels in ``sf_dir``. Only the text is scored."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, including fully duplicate rows, keeping the largest id. Null ids rank last."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates. Null ids rank last."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that also occur under a smaller id and drop rows left empty. Null ids pass through."""
    return drop_repeated_passages(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return each segment with its ids, sequence and offset."""
    return jobs.explode_segments(jobs.training_sequences(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, materializing each as Parquet under its stage name.

    With ``resume``, skip the stages that a previous run on the same documents completed in ``output``.
    Existing output is never overwritten: an interrupted stage is rerun and written to ``NAME-2``.
    """
    folder = Folder(spark, resolve_output_folder(spark, output))
    docs = jobs.load_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir, is_complete = (
            _resolve_stage_dir(folder, name) if resume else (name, False)
        )
        if not is_complete:
            stage(spark, docs, sf_dir).write.parquet(f"{folder.path}/{stage_dir}")
        docs = spark.read.parquet(f"{folder.path}/{stage_dir}")
    return docs


def _resolve_stage_dir(folder: Folder, name: str) -> tuple[str, bool]:
    """Return the stage's completed subdirectory, or else the first unused one, and whether it is complete."""
    for attempt in count(1):
        stage_dir = name if attempt == 1 else f"{name}-{attempt}"
        if (is_complete := folder.has(f"{stage_dir}/_SUCCESS")) or not folder.has(
            stage_dir
        ):
            return stage_dir, is_complete


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the folder that gets a table for each stage"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run finished",
    )
    args = parser.parse_args(argv)
    segments_df = run(build_session(), args.data, args.output, args.resume)
    print(
        f"packed {segments_df.filter('offset = 0').count()} sequences under {args.output}"
    )


if __name__ == "__main__":
    main()
