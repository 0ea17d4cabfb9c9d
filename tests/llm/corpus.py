"""Small test corpora. All texts, names, addresses, insults and credentials are synthetic."""

from __future__ import annotations

import random
import tracemalloc
from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.sources.tables import literal_table

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
BENCHMARK = {"item_id": "bigint", "text": "string"}
EMBEDDINGS = {"vec_id": "bigint", "embedding": "array<float>"}
TABLES = {
    "documents": DOCUMENTS,
    "labels": LABELS,
    "benchmark": BENCHMARK,
    "embeddings": EMBEDDINGS,
}

SYLLABLES = {
    "north": "ka to ri sten vik hal dor mun bre sko".split(),
    "south": "la que ción es pa ño mi bu ra gue".split(),
    "east": "ко ла ст ви пр на жи до ме лю".split(),
}
INSULTS = ("zorblat", "quimfle", "xyrngo")


def make_text(seed: object, word_count: int = 80, language: str = "north") -> str:
    """Generate a text of random words in a synthetic language."""
    rng = random.Random(f"{seed}")
    syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(word_count)
    )
    return " ".join(map("".join, syllables))


def make_toxic_text(seed: object, word_count: int = 80) -> str:
    """Generate a text containing three insults, each with an optional random suffix."""
    rng = random.Random(f"insults {seed}")
    words = make_text(seed, word_count).split()
    for position in rng.sample(range(word_count), 3):
        words[position] = rng.choice(INSULTS) + rng.choice(["", "s", "ish", "ery"])
    return " ".join(words)


# Over a megabyte, to force chunked processing.
LONG_TEXT = make_text("long", 150_000)
# Nulls in every column, empty and long texts, an id with two texts, and duplicate rows.
EDGE_CASE_ROWS = [
    (900, None, "north", "a"),
    (901, "", None, "a"),
    (902, " \t\r\n\x0b\x0c ", "north", None),
    (None, make_text("no id"), "north", "b"),
    (None, None, None, None),
    (903, make_text("first of two"), "north", "b"),
    (903, make_text("second of two"), "north", "b"),
    (904, make_text("repeated"), "north", "a"),
    (904, make_text("repeated"), "north", "a"),
    (904, make_text("repeated"), "north", "a"),
    (905, "İ ß 𝔘𝔫𝔦 😀 no break \x00 12345 …", "south", "ü"),
    (-906, "one", "north", ""),
    (907, LONG_TEXT, "north", "b"),
]


def table(
    spark: SparkSession, schema: dict[str, str], rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame with three partitions, filling missing trailing columns with nulls."""
    records = [dict(zip(schema, values)) for values in rows]
    return literal_table(spark, records, schema).repartition(3)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text, language, source) tuples."""
    return table(spark, DOCUMENTS, rows)


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_documents(spark, enumerate(texts))


def collect_sorted(df: DataFrame) -> list[dict]:
    """Collect rows as dicts sorted by ``doc_id``, with nulls last."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Return the peak memory allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns with the value "own" whose names collide with output and temporary columns."""
    names = """_work0 _WORK1 _metadata row plan size Score spans count shard fingerprint text_hash
        lot place tie cut rules bytes step stratum toxic quality item_id licence a.b `x`""".split()
    return docs.select("*", *(F.lit("own").alias(name) for name in names))


def write_tables(
    spark: SparkSession, folder: Path, **rows_by_table: Iterable[tuple]
) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema in TABLES.items():
        table(spark, schema, rows_by_table.get(name, ())).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)
