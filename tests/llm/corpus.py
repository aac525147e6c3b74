"""Synthetic documents for testing the text operators."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "_row_id _serial _shard _address count end epoch kept kind node offset position removed score"
    " secrets size sketch start stats taken token toxicity verdict votes"
).split()

_SYLLABLES = "ka lo mi ren su tor ve an di pel".split()
_STOP_WORDS = "a of to in it the and".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate synthetic text in which every third word is a stop word."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(_STOP_WORDS) if i % 3 == 1 else "".join(rng.choices(_SYLLABLES, k=3))
        for i in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, and duplicate rows and IDs."""
    return [
        (1001, None, "web"),
        (1002, "", None),
        (1003, " \t\n\r\x0b", "web"),
        (None, generate_text(40, 1004), "books"),
        (None, None, None),
        (1005, generate_text(90, 1005), "books"),
        (1005, generate_text(90, 1005), "books"),
        (1006, generate_text(30, 1006), "web"),
        (1006, generate_text(35, 1007), "web"),
        (1008, "\ufeffÄß\u00a0漢字 🙂\x00 e\u0301\u2003x\n\nÄß", ""),
        (-1009, generate_text(60_000, 1009), None),
    ]


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, source])`` tuples.

    Adds ``CONFLICTING_COLUMNS`` to expose column name collisions.
    """
    docs = make_df(spark, DOCUMENTS_SCHEMA, records).repartition(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def load_table_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    """Load a shared test table as a list of dicts."""
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()
