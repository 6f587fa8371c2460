"""Small test corpora. All text is synthetic, and some of it deliberately covers edge cases."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Names that collide with the operators' internal or output columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "score kept digest suspect id row row_key marks cut length prefix size bands payload host "
    "filter_word filter_bits column_0 column_3 pool ids a.b Text"
).split()


def make_random_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "one"),
    (
        5,
        "Ünï çödé nbsp   em　 日本語 🙂🙂  it's   WE'LL\r\n\x0b\x0c\x00\x1c x\u0085 ▁ 12 345\n",
    ),
    (6, make_random_text(6, 80)),
    (6, make_random_text(6, 80)),
    (7, make_random_text(7, 70)),
    (7, make_random_text(8, 60)),
    (None, make_random_text(9, 90)),
    (None, make_random_text(6, 80)),
    (None, None),
    (-(2**63), "x" * 30_000),
    (2**63 - 1, "<unk> <|endoftext|> # " + make_random_text(10, 40_000)),
]


def documents(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Create a documents DataFrame with extra columns that expose column name collisions."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_ids_and_texts(docs: DataFrame) -> list[Row]:
    """Collect sorted (doc_id, text) pairs from a `documents` DataFrame, asserting its other columns are unchanged."""
    assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = docs.collect()
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in rows)
    return in_order(row[:2] for row in rows)


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def jaccard(left_text: str | None, right_text: str | None) -> float:
    def extract_ngrams(text):
        words = split_words((text or "").lower())
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    left = extract_ngrams(left_text)
    right = extract_ngrams(right_text)
    return len(left & right) / len(left | right)


def label_connected_components(num_nodes: int, edges) -> list[int]:
    """Return the connected component label of each of the ``num_nodes`` nodes."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        old_label, new_label = labels[src], labels[dst]
        labels = [new_label if label == old_label else label for label in labels]
    return labels
