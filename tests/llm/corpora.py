"""Synthetic documents and corpus helpers for the tests."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import ledgersift.llm

# Names that collide with the operators' output and helper columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "text_hash",
    "key",
    "length",
    "size",
    "count",
    "copies",
    "shard",
    "slot",
    "score",
    "rank",
    "lines",
    "word",
    "fingerprint",
    "block",
    "quality",
    "turn",
    "n_lines",
    "kept",
    "weight",
    "ids",
    "_slice",
    "a.b",
    "odd `name`",
)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Create a DataFrame from ``(id, text[, source])`` tuples, adding ``CONFLICTING_COLUMNS`` if ``clashing``."""
    ids, texts, sources = list(zip(*((*row, None)[:3] for row in rows))) or ((), (), ())
    columns = [
        pa.array(ids, pa.int64()),
        pa.array(texts, pa.string()),
        pa.array(sources, pa.string()),
    ]
    docs_df = spark.createDataFrame(
        pa.table(columns, names=["doc_id", "text", "source"])
    )
    return (
        docs_df.select(
            "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
        )
        if clashing
        else docs_df
    )


def generate_random_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank, short and very long texts, ties, extreme IDs, and duplicate rows and IDs."""
    rng = random.Random(5)
    text = generate_random_text(rng, 40)
    long_text = "\n".join(generate_random_text(rng, 20) for _ in range(6000))
    return [
        (1, None, None),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c", "a"),
        (4, "One", None),
        (5, "ÉÉ two THREE \x00", "b"),
        (6, text, "a"),
        (6, text, "a"),
        (7, text, "b"),
        (7, generate_random_text(rng, 30), "b"),
        (None, text, "a"),
        (None, None, None),
        (8, long_text, "c"),
        (9, long_text + " more", "c"),
        (-(2**63), "x" * 5000, "c"),
        (2**63 - 1, "x" * 300, ""),
    ]


def get_eligible_rows(rows: Iterable[tuple]) -> list[tuple[int, str]]:
    """Return ``(id, text)`` for rows with a non-null ID, replacing null text with an empty string."""
    return [(row[0], row[1] or "") for row in rows if row[0] is not None]


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def read_document_rows(source_dir: str) -> list[tuple]:
    """Read the documents in ``source_dir`` as ``(id, text, source)`` tuples."""
    table = pq.read_table(
        f"{source_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def run_reference_sql(job_name: str, source_dir: str) -> pa.Table:
    """Run a job's reference query in DuckDB and return the expected result."""
    sql_path = Path(ledgersift.llm.__file__).parent / "sql" / f"{job_name}.sql"
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql_path.read_text()).to_arrow_table()
