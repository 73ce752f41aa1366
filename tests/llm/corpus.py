"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er on an ing ed st ly wh ou".split(),
    "de": "sch ung keit ein ver ü ch tz ge pf".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "ONE two",
    "İ É 🌮\u00a0joined\u2003words\x1cstay\x85whole",
    "nul\x00byte and\r\nline ends\n",
    "12 345 !!!",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) tuples, padded with nulls."""
    padded = [(*row, *[None] * (5 - len(row))) for row in rows]
    return spark.createDataFrame(
        spark.createDataFrame(padded, DOCUMENT_SCHEMA).toArrow()
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal string column for each name, plus one with a dot in its name."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def write_input_folder(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
