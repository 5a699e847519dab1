"""Small synthetic corpora and related test helpers."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.literals import create_literal_table

DOCUMENT_COLUMNS = "doc_id bigint, text string, lang string, source string"

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(num_words: int, seed: int, vocab_size: int = 3_000) -> list[str]:
    """Generate synthetic words with a Zipf-like frequency distribution, as in natural language."""
    rng = random.Random(seed)
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return [
        _SYLLABLES[rank % 60] + _SYLLABLES[rank // 60 % 60] + "ne" * (rank // 3600)
        for rank in ranks
    ]


def generate_prose(num_words: int, seed: int) -> str:
    """Generate text with ten words per sentence and four sentences per line."""
    words = generate_words(num_words, seed)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One\x0bTWO",
    "a a a a a a a",
    "nul\x00inside and\x1cno\x85break\xa0here",
    "ÉCOLE école ΣΟΦΟΣ İstanbul 漢字 😀😀",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    " ".join(
        f"{'x' * length}{suffix}"
        for length in (6, 7, 8, 15, 16, 31, 32, 33)
        for suffix in "aab"
    ),
    "y" * 70_000,
]
LONG_TEXT = generate_prose(250_000, seed=99)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows, padding omitted trailing fields with null."""
    return create_literal_table(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_COLUMNS
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with internal columns or contain special characters, plus ``extra_names``."""
    column_names = (
        "row",
        "measures",
        "count",
        "key",
        "_salt",
        "_slice",
        "_ways",
        "_computed",
        "a.b c",
        *extra_names,
    )
    return df.select("*", *(F.lit("mine").alias(name) for name in column_names))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
