"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ß".split()

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "ids fingerprint score spans shard slot key row row_no run rank piece start length offset "
    "sequence_id threshold n_tokens toxic words size curve_index component_id _range _bounds"
).split()


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    separators = [" "] * 9 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "One",
    "two  WORDS",
    "It's İstanbul, ΟΔΟΣ.\r\nNew\x0bline\x0c\x1c \x85 end.,",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}a \N{NO-BREAK SPACE} b\N{EM SPACE}c",
    "漢字かな 😀😀 ꙮ\0x <|endoftext|> <s> <0x41>",
    "a" + " " * 41 + "b\n\n\n c",
    "ha" * 3_000,
    generate_text(40_000, seed=1),
]


def documents(
    spark: SparkSession, texts: list, doc_ids: list | None = None
) -> DataFrame:
    rows = list(zip(range(len(texts)) if doc_ids is None else doc_ids, texts))
    return make_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_edge_case_documents(spark: SparkSession) -> tuple[DataFrame, list[tuple]]:
    """Return a DataFrame with conflicting column names, along with its source rows.

    The rows cover the edge-case texts, a duplicate row and a null ID.
    """
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (None, "no id at all"),
    ]
    return (
        with_conflicting_columns(make_df(spark, "doc_id long, text string", rows)),
        rows,
    )
