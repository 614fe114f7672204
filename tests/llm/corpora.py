"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gantryflow import plain_sql

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
_DOCUMENT_TYPES = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
_SYLLABLES = [
    "an",
    "ble",
    "ción",
    "de",
    "er",
    "ing",
    "ké",
    "lo",
    "mü",
    "on",
    "ra",
    "st",
    "th",
    "ul",
    "ve",
    "zo",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (index % 11 == 10) for index, word in enumerate(words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, delete or duplicate words in ``text``."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"x{rng.randrange(10**6)}"], [], [words[index]] * 2]
        )
    return " ".join(words)


def make_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, lang[, source]])`` rows."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    columns = [
        pa.array([row[index] for row in full_rows], data_type)
        for index, data_type in enumerate(_DOCUMENT_TYPES)
    ]
    return pa.table(columns, names=DOCUMENT_COLUMNS)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Build a three-partition DataFrame from :func:`make_document_table`, with extra columns to test name collisions."""
    df = spark.createDataFrame(make_document_table(rows)).repartition(3)
    return df.withColumns({name: lit("extra") for name in extra_columns})


def write_corpus(
    corpus_dir: Path, rows: Iterable[Sequence], labels: Iterable[Sequence] = ()
) -> str:
    """Write documents and ``(doc_id, quality)`` labels as Parquet and return the corpus directory."""
    pq.write_table(make_document_table(rows), corpus_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, label)) for label in labels], schema
    )
    pq.write_table(labels_table, corpus_dir / "labels.parquet")
    return str(corpus_dir)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_corpus_reference_sql(
    data_dir: str, query_name: str, table_name: str = "documents"
) -> pa.Table:
    """Run one of the library's ``.sql`` files in DuckDB against a corpus table."""
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE TABLE {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
        return conn.sql(plain_sql.load_statement(query_name)).to_arrow_table()
