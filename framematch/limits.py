"""Size thresholds for choosing between small-data and large-data execution plans.

Each is a Spark configuration property that can be tuned per application. None affects exact results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark configuration property with a default."""

    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum measured table size, in bytes, for a broadcast join.
BROADCAST_BYTES = Limit("spark.framematch.broadcastBytes", 32 << 20)

# Maximum number of queries that a similarity scan broadcasts. Larger query sets are partitioned into tiles.
BROADCAST_QUERIES = Limit("spark.framematch.broadcastQueries", 20_000)

# Target rows per key in one task. Skewed keys are split into slices of roughly this size.
SLICE_ROWS = Limit("spark.framematch.sliceRows", 200_000)

# Equivalent of SLICE_ROWS for buckets whose rows are compared pairwise, at quadratic cost.
BUCKET_ROWS = Limit("spark.framematch.bucketRows", 2_000)

# Frame numbers per chunk. Order-dependent processing of a long video is parallelized across its chunks.
CHUNK_FRAMES = Limit("spark.framematch.stretchFrames", 50_000)

# When reading a folder, video files larger than this many bytes have their frames split across tasks.
LONG_FILE_BYTES = Limit("spark.framematch.longFileBytes", 8 << 20)

# Files larger than this many bytes are never fully loaded. Tasks read only the frames they need.
WHOLE_FILE_BYTES = Limit("spark.framematch.wholeFileBytes", 256 << 20)

# Approximate maximum bytes of files or frames per batch in a Python task during video indexing.
PIXEL_BATCH_BYTES = Limit("spark.framematch.pixelBatchBytes", 4 << 20)

# Maximum bytes of videos or frames per streaming micro-batch. A backlog is spread over several.
BATCH_BYTES = Limit("spark.framematch.batchBytes", 64 << 30)

# Approximate maximum number of requests per micro-batch.
BATCH_REQUESTS = Limit("spark.framematch.batchRequests", 400_000)
