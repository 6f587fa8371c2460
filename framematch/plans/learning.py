"""Jobs that train similarity models on stored frames and manually labelled pairs."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.functions import is_finite
from framematch.functions.hashes import HASH_BITS, hamming, hash_to_hex
from framematch.functions.pixels import pack_bits
from framematch.functions.vectors import HISTOGRAM_SIZE, cosine_distance
from framematch.operators.matrices import Projection, map_vectors, principal_components
from framematch.plans.evaluation import with_pair_features
from framematch.plans.inputs import read_frames_for_scan
from framematch.sources.store import load_table, save_table
from framematch.sources.tables import FRAME_KEY, read_table
from framematch.workspace import (
    materialize,
    materialize_with_aggregates,
    resolve_output_folder,
)

# Hold out every fifth label from training for model evaluation.
HOLD_OUT_EVERY = 5

# Number of colour gap bins. Training pairs are aggregated by Hamming distance and bin.
_COLOUR_STEPS = 200


class PairModel(NamedTuple):
    """Logistic regression model that predicts whether two frames are visually similar.

    The features are the Hamming distance and the colour gap. The colour gap is the square root of the
    cosine distance, which is roughly proportional to the angle between the histograms.
    """

    intercept: float
    per_bit: float
    per_colour_gap: float

    @classmethod
    def fit(cls, pairs: DataFrame) -> PairModel:
        """Fit the model on ``hamming``, ``cosine_distance`` and a non-null ``looks_alike`` label.

        Pairs are binned into a fine, fixed-size grid in one pass, so the solver only iterates over the bin counts.
        """
        colour_gap = F.rint(F.sqrt("cosine_distance") * _COLOUR_STEPS) / _COLOUR_STEPS
        bin_counts, class_counts = materialize_with_aggregates(
            pairs.groupBy(
                "hamming", colour_gap.alias("colour_gap"), "looks_alike"
            ).count(),
            alike=F.sum(F.when(F.col("looks_alike"), F.col("count"))),
            unlike=F.sum(F.when(~F.col("looks_alike"), F.col("count"))),
        )
        num_positive = class_counts["alike"] or 0
        num_negative = class_counts["unlike"] or 0
        if not num_positive or not num_negative:
            return cls(math.log((num_positive + 1) / (num_negative + 1)), 0.0, 0.0)
        training_data = bin_counts.select(
            array_to_vector(F.array("hamming", "colour_gap")).alias("features"),
            F.col("looks_alike").cast("double").alias("label"),
            "count",
        )
        model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5).fit(
            training_data
        )
        return cls(model.intercept, *map(float, model.coefficients))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PairModel:
        return cls(*load_table(spark, path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        weights = (F.lit(value).alias(name) for name, value in self._asdict().items())
        save_table(spark.range(1, numPartitions=1).select(*weights), path)

    def probability(self) -> Column:
        """Return the match probability for rows with ``hamming`` and ``cosine_distance``, such as search results."""
        logit = (
            self.intercept
            + self.per_bit * F.col("hamming")
            + self.per_colour_gap * F.sqrt("cosine_distance")
        )
        return 1 / (1 + F.exp(-logit))


def learn_pair_similarity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a similarity model on Hamming and cosine distance, save it as ``pair_model`` and score the pairs."""
    labels = read_table(spark, data_dir, "pair_labels")
    pairs = materialize(
        with_pair_features(
            labels, read_frames_for_scan(spark, data_dir), "bits", "vector"
        ).select(
            "label_id",
            hamming("bits_a", "bits_b").alias("hamming"),
            cosine_distance("vector_a", "vector_b").alias("cosine_distance"),
            (F.col("label_id") % HOLD_OUT_EVERY == 0).alias("held_out"),
            "looks_alike",
        )
    )
    # Cosine distance is only defined when both histograms are valid.
    pairs = pairs.filter(is_finite("cosine_distance"))
    model = PairModel.fit(pairs.filter("looks_alike IS NOT NULL AND NOT held_out"))
    model.save(spark, f"{resolve_output_folder(spark, output)}/pair_model")
    return pairs.drop("looks_alike").withColumn("probability", model.probability())


def fit_colour_code(frames: DataFrame) -> Projection:
    """Fit the 64 colour code hyperplanes by randomly rotating the histograms' principal components.

    The rotation spreads variance evenly so that no bit is dominated by noise. The hyperplanes intersect
    halfway between the origin and the mean, which balances the bits without splitting the cluster of
    a colour that dominates the dataset.
    """
    mean, components = principal_components(frames, HISTOGRAM_SIZE, HASH_BITS)
    rotation, _ = np.linalg.qr(
        np.random.default_rng(0).standard_normal((HASH_BITS, HASH_BITS))
    )
    return Projection(mean / 2, rotation @ components)


def with_colour_code(rows: DataFrame, projection: Projection) -> DataFrame:
    """Replace the ``vector`` column of frames or queries with ``colour_bits``, one sign bit per hyperplane."""
    return map_vectors(
        rows,
        lambda unit_vectors: [pack_bits(projection.apply(unit_vectors) > 0)],
        keep_vector=False,
        colour_bits="bigint",
    )


def learn_colour_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode each frame as a 64-bit colour code for Hamming search and save the projection as ``colour_code``."""
    frames = read_frames_for_scan(spark, data_dir).select(*FRAME_KEY, "vector")
    projection = fit_colour_code(frames)
    projection.save(spark, f"{resolve_output_folder(spark, output)}/colour_code")
    return with_colour_code(frames, projection).select(
        *FRAME_KEY, hash_to_hex("colour_bits").alias("colour_code")
    )
