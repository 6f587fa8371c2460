"""Column expressions for video and upload file names, URLs and playback positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from framematch.functions import as_column

# Video files are named "<title>-<id>.mp4". The playback URL is this prefix followed by the id.
LINK_PREFIX = "www.tube.example/watch?v="
VIDEO_SUFFIX = ".mp4"
VIDEO_ID_LENGTH = 11

# File extensions allowed for user uploads.
ALLOWED_EXTENSIONS = ("txt", "png", "jpg", "jpeg", "gif")

# Playback starts this many seconds before the matched frame.
LEAD_IN_SECONDS = 3


def video_name(path: Column | str) -> Column:
    """Return the basename of a path."""
    return F.substring_index(path, "/", -1)


def video_id(file_name: Column | str) -> Column:
    """Extract the id from a video file name. Uses a fixed length because ids can contain dashes."""
    return F.right(
        F.substring_index(file_name, VIDEO_SUFFIX, 1), F.lit(VIDEO_ID_LENGTH)
    )


def video_link(file_name: Column | str) -> Column:
    """Build the playback URL from a video file name."""
    return F.concat(F.lit(LINK_PREFIX), video_id(file_name))


def extract_video_id(url: Column | str) -> Column:
    """Extract the video id from the end of a URL."""
    return F.right(url, F.lit(VIDEO_ID_LENGTH))


def start_second(frame_time: Column | str, clamp: bool = False) -> Column:
    """Return the playback start of a match in seconds, or null if its time is not finite.

    A match in the first few seconds gives a negative start unless ``clamp`` is set.
    """
    start = F.try_subtract(
        as_column(frame_time).try_cast("long"), F.lit(LEAD_IN_SECONDS)
    )
    return F.when(start < 0, 0).otherwise(start) if clamp else start


def is_allowed_name(file_name: Column | str) -> Column:
    """Return true if the final file extension exactly matches an allowed one. Never returns null."""
    extension = F.substring_index(file_name, ".", -1)
    return F.coalesce(
        as_column(file_name).contains(".") & extension.isin(*ALLOWED_EXTENSIONS),
        F.lit(False),
    )


def sanitize_filename(file_name: Column | str) -> Column:
    """Replace each character that is unsafe in a path or URL with an underscore."""
    return F.regexp_replace(file_name, r"[^A-Za-z0-9_.\-]", "_")
