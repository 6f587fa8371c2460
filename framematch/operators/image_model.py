"""Compute image embeddings with a pretrained ONNX model."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from framematch.functions.pixels import downsample
from framematch.operators.pictures import Feature, extract_picture_features

# Per-channel RGB mean and standard deviation used to normalise the input of ImageNet models.
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_DEVIATION = (0.229, 0.224, 0.225)

# Limit the model size because it is broadcast and every Python worker holds a copy.
MOST_MODEL_BYTES = 1 << 30

_BATCH_IMAGES = 32


@dataclass(frozen=True)
class ImageModel:
    """A model that takes a batch of square RGB images in channels-first (NCHW) layout.

    Attributes:
        content: the bytes of the ONNX file.
        side: the input width and height in pixels; pictures are downsampled to it by averaging.
        output: the name of the output that holds the embedding; defaults to the first output.
    """

    content: bytes
    side: int = 224
    output: str | None = None
    mean: tuple[float, float, float] = IMAGENET_MEAN
    deviation: tuple[float, float, float] = IMAGENET_DEVIATION

    @classmethod
    def load(cls, spark: SparkSession, path: str, **options: Any) -> ImageModel:
        """Load the model from any file system that Spark can access."""
        return cls(
            bytes(spark.read.format("binaryFile").load(path).first()["content"]),
            **options,
        )


def embed_pictures(pictures: DataFrame, model: ImageModel) -> DataFrame:
    """Replace each row's picture with its ``embedding``.

    Python workers reuse broadcast values across tasks. The inference session is cached in the
    broadcast value, so each worker loads the model only once.
    """
    if len(model.content) > MOST_MODEL_BYTES:
        raise ValueError(
            f"the model has {len(model.content)} bytes; at most {MOST_MODEL_BYTES} can be broadcast"
        )
    broadcast = pictures.sparkSession.sparkContext.broadcast({"content": model.content})
    model_config = replace(model, content=b"")

    def embed(images: np.ndarray) -> np.ndarray:
        if "session" not in broadcast.value:
            broadcast.value["session"] = _start_session(broadcast.value["content"])
        batches = (
            images[start : start + _BATCH_IMAGES]
            for start in range(0, len(images), _BATCH_IMAGES)
        )
        return np.concatenate(
            [
                _run_inference(broadcast.value["session"], model_config, batch)
                for batch in batches
            ]
        )

    return extract_picture_features(
        pictures, embedding=Feature("array<float>", embed, _BATCH_IMAGES)
    )


def _start_session(content: bytes) -> Any:
    import onnxruntime

    # Use a single thread, since Spark already runs one task per core.
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(
        content, options, providers=["CPUExecutionProvider"]
    )


def _run_inference(session: Any, model: ImageModel, images: np.ndarray) -> np.ndarray:
    normalized = (
        downsample(images, model.side)[..., ::-1] / 255 - model.mean
    ) / model.deviation
    inputs = {
        session.get_inputs()[0].name: np.ascontiguousarray(
            normalized.transpose(0, 3, 1, 2), np.float32
        )
    }
    (features,) = session.run([model.output or session.get_outputs()[0].name], inputs)
    return features.reshape(len(images), -1).astype(np.float32)
