"""Small test corpora. All text is synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support import collect_dicts

_SYLLABLES = "an ble ción de é er ha in lich mo ñe or que ra ß sta th u vi wo".split()

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row_key",
    "fingerprint",
    "score",
    "copies",
    "whole",
    "key",
    "size",
    "count",
    "chunk",
    "body",
    "offset",
    "spans",
    "statistics",
    "quality",
    "item_id",
    "ids",
    "tokens",
    "start",
    "place",
    "content",
    "with.dot",
)


def generate_prose(seed: int, num_words: int) -> str:
    rng = Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )


LONG_TEXT = generate_prose(0, 90_000)

# Null, blank and long texts, duplicate rows, and IDs that are null or shared by different texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, generate_prose(5, 80)),
    (5, generate_prose(5, 80)),
    (6, generate_prose(6, 80)),
    (6, generate_prose(7, 80)),
    (None, generate_prose(8, 80)),
    (None, generate_prose(5, 80)),
    (None, None),
    (-9, "\0 \U0001f600 Ünï\u00a0cödé \u2028 <|endoftext|> 漢字"),
    (2**62, LONG_TEXT),
]


def documents(
    spark, rows: list[tuple], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Create a multi-partition DataFrame from ``(id, text)`` rows, adding all ``CLASHING_COLUMNS``."""
    columns = {
        id_column: pa.array([row[0] for row in rows], pa.int64()),
        text_column: pa.array([row[1] for row in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in CLASHING_COLUMNS
        if name not in columns
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def collect_filtered_rows(filtered_df: DataFrame) -> list[tuple]:
    """Collect a filter's output as sorted ``(doc_id, text)`` tuples, asserting that other columns are unchanged."""
    rows = collect_dicts(filtered_df)
    assert filtered_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    return to_sorted_tuples((row["doc_id"], row["text"]) for row in rows)
