"""DuckDB reference queries for the jobs in `duplicates`."""

from framematch.plans.terms_sql import FRAMES, SAMPLES, hamming, build_query

_HASHES = f"""
hashes AS (SELECT framehash, bits, count(*) AS frames FROM hashed GROUP BY ALL),
near AS (
  SELECT a.framehash AS hash_a, b.framehash AS hash_b, {hamming("a.bits", "b.bits")} AS hamming,
         a.frames AS frames_a, b.frames AS frames_b
  FROM hashes a, hashes b WHERE a.bits < b.bits AND hamming <= 8),
held AS (SELECT DISTINCT videoname, bits FROM hashed),
footage AS (FROM hashed WHERE bits IN (SELECT bits FROM held GROUP BY bits HAVING count(*) <= 20))"""

# Label each of `nodes` with the smallest node reachable through `edges`.
_CONNECTED_COMPONENTS = """
steps AS MATERIALIZED (SELECT a, b FROM edges UNION ALL SELECT b, a FROM edges),
reached(node, root) AS (
  SELECT node, node FROM nodes UNION SELECT b, root FROM reached JOIN steps ON a = node WHERE root < b),
roots AS (SELECT node, min(root) AS root FROM reached GROUP BY node)"""

RECURRING_FRAMES = build_query(
    FRAMES,
    """SELECT framehash AS hashvalue, (sum(n) OVER (PARTITION BY framehash))::BIGINT AS frame_count,
       count(*) OVER (PARTITION BY framehash) AS video_count, videoname AS top_video, n AS top_video_frames, first_frame
FROM (SELECT framehash, videoname, count(*) AS n, min(framenumber) AS first_frame FROM hashed GROUP BY ALL)
QUALIFY video_count > 1 AND row_number() OVER (PARTITION BY framehash ORDER BY n DESC, videoname) = 1""",
)

NEAR_DUPLICATE_HASHES = build_query(FRAMES, _HASHES, "FROM near")

NEAR_DUPLICATE_GROUPS = build_query(
    FRAMES,
    _HASHES,
    "nodes AS (SELECT framehash AS node, frames FROM hashes), edges AS (SELECT hash_a AS a, hash_b AS b FROM near)",
    _CONNECTED_COMPONENTS,
    """SELECT node AS hashvalue, root AS group_hash, count(*) OVER (PARTITION BY root) AS group_hashes,
       (sum(nodes.frames) OVER (PARTITION BY root))::BIGINT AS group_frames
FROM nodes JOIN roots USING (node)""",
)

DUPLICATE_VIDEOS = build_query(
    FRAMES,
    _HASHES,
    "sized AS (SELECT *, count(*) OVER (PARTITION BY videoname) AS size FROM held)",
    """SELECT a.videoname AS video_a, b.videoname AS video_b, a.size AS hashes_a, b.size AS hashes_b,
       count(*) AS shared, shared / (hashes_a + hashes_b - shared) AS jaccard
FROM sized a JOIN sized b USING (bits) WHERE video_a < video_b GROUP BY 1, 2, 3, 4 HAVING jaccard >= 0.5""",
)

SHARED_SEGMENTS = build_query(
    FRAMES,
    _HASHES,
    """
matched AS (
  SELECT a.videoname AS video_a, b.videoname AS video_b, a.framenumber AS f, b.framenumber AS g, bits,
         f - 5 * row_number() OVER (PARTITION BY video_a, video_b, g - f, (f % 5 + 5) % 5 ORDER BY f) AS run
  FROM footage a JOIN footage b USING (bits) WHERE video_a < video_b)""",
    """SELECT video_a, video_b, min(f) AS start_a, min(g) AS start_b, max(f) AS end_a, max(g) AS end_b,
       count(*) AS frame_count
FROM matched GROUP BY video_a, video_b, g - f, run HAVING count(DISTINCT bits) >= 5""",
)

VIDEO_FAMILIES = build_query(
    FRAMES,
    _HASHES,
    """
nodes AS (SELECT DISTINCT videoname AS node FROM frames),
edges AS (
  SELECT x.videoname AS a, y.videoname AS b FROM footage x JOIN footage y USING (bits)
  WHERE a < b GROUP BY ALL HAVING count(DISTINCT bits) >= 5)""",
    _CONNECTED_COMPONENTS,
    """SELECT node AS videoname, root AS family_name, count(*) OVER (PARTITION BY root) AS family_size,
       (SELECT count(*) FROM steps WHERE a = node) AS links
FROM roots""",
)

LOCATE_CLIPS = build_query(
    FRAMES,
    _HASHES,
    SAMPLES,
    f"""
places AS (
  SELECT file_path, f.videoname, f.framenumber - s.framenumber AS frame_offset, count(*) AS votes,
         sum({hamming("h.bits", "f.bits")})::BIGINT AS total_hamming
  FROM samples s, samples_hashes h, footage f WHERE s.id = h.id AND {hamming("h.bits", "f.bits")} <= 8 GROUP BY ALL)""",
    """SELECT places.*, pictures // 5 AS samples FROM places JOIN files USING (file_path) WHERE votes >= 2
QUALIFY row_number()
  OVER (PARTITION BY file_path ORDER BY votes DESC, total_hamming, places.videoname, frame_offset) = 1""",
)
