"""Small test corpora. All texts are synthetic, including the toxic and malformed ones."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import make_frame

SYLLABLES = {
    "north": ["ka", "lo", "min", "tur", "es", "vå", "sk", "jo", "hel", "ni"],
    "south": ["ba", "que", "ri", "zo", "ña", "del", "pa", "gu", "cio", "fe"],
    "east": ["да", "ни", "ко", "ст", "ве", "жу", "ро", "ли", "мя", "по"],
}

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score ids digest copies start node bucket component signature targets language item size row n_tokens kept "
    "probabilities text_hash vector part rank"
).split()


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "12 345, 6!",
    "it's  we'll\n\n\nI'M o'  clock ",
    "no  break　   and\x1c \x85 \x00 more",
    "é ΟΔΟΣ İstanbul ẞ 😀👩‍👩‍👧 漢字、かな。",
    "<|endoftext|> a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|",
    "x" * 3000,
    "字" * 700 + " " * 900 + "!" * 800,
]
VERY_LONG_TEXT = generate_text(0, 30_000)

# The edge-case texts plus a very long text, a duplicate row, two texts sharing an id, and rows with null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (-5, VERY_LONG_TEXT),
    *[(2**62, generate_text(1, 200))] * 2,
    (70, generate_text(2, 150)),
    (70, generate_text(3, 150)),
    (None, generate_text(4, 150)),
    (None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (id, text, optional language) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        make_frame(spark, "doc_id long, text string, lang string", rows)
    )


def packed(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
