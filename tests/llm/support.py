"""Small synthetic corpora for testing the corpus operators."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_FOUND",
    "_fields",
    "_bytes",
    "_piece",
    "count",
    "start",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words. Texts with different seeds have no phrases in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from ``(id, text)`` pairs or from plain texts, which are numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    null_string = lit(None).cast("string")
    metadata = {
        "lang": null_string,
        "source": null_string,
        "n_chars": length("text").cast("long"),
    }
    return (
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
        .repartition(num_partitions)
        .withColumns(metadata)
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with internal names (must pass through) and output names (must be overwritten)."""
    return df.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMNS, *output_columns), lit("mine"))
    )


def collect_and_check_passthrough(df: DataFrame) -> list:
    """Collect the result for a ``with_conflicting_columns`` input and assert that the extra columns are unchanged."""
    rows = df.collect()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def read_texts_by_id(folder: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in table_rows(folder, "documents")}
