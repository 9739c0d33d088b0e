"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sequence,
)

from hazeline.sources.folders import ScratchSpace, checkpoint_rows

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_REPEAT_CHUNK_SIZE = 1 << 14


def as_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def as_utf8_bytes(col_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(col_name).cast("binary"), lit(b""))


def get_unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it differs from every lowercased column name of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing columns of the same names."""
    struct_col = get_unique_column_name(df, "_fields")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return (
        df.drop(*fields)
        .withColumns({field: col(struct_col)[field] for field in fields})
        .drop(struct_col)
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (must be positive), adding a zero-based index in ``index_col``.

    The indices are exploded in two steps, since a single array of all of them might not fit in a row.
    """
    chunk_start = col(index_col)
    last_index = col(count_col) - 1
    chunks = df.withColumn(
        index_col, explode(sequence(lit(0), last_index, lit(_REPEAT_CHUNK_SIZE)))
    )
    return chunks.withColumn(
        index_col,
        explode(
            sequence(
                chunk_start, least(chunk_start + (_REPEAT_CHUNK_SIZE - 1), last_index)
            )
        ),
    )


def with_row_keys(df: DataFrame, id_col: str) -> tuple[DataFrame, str]:
    """Add a unique row key of type long, and return the DataFrame and the key column's name.

    ``id_col`` is reused if it holds unique, non-null integers. Otherwise surrogate keys are generated and
    checkpointed to shared storage so that they stay stable across task retries.
    """
    key_col = get_unique_column_name(df, "_key")
    numeric_id = col(id_col).try_cast("long")
    id_counts = df.groupBy(numeric_id.alias("id")).count()
    if id_counts.filter("count > 1 OR id IS NULL").isEmpty():
        return df.withColumn(key_col, numeric_id), key_col
    return (
        checkpoint_rows(df.withColumn(key_col, monotonically_increasing_id())),
        key_col,
    )


def left_join_as_struct(
    df: DataFrame, key_col: str, right_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``right_df``, which must be unique on its ``key`` column, as one struct; also return its name."""
    struct_col = get_unique_column_name(df, "_found")
    return (
        df.join(
            right_df.select(col("key").alias(key_col), F.struct("*").alias(struct_col)),
            key_col,
            "left",
        ),
        struct_col,
    )


def checkpoint_and_clean_shuffle(scratch: ScratchSpace, df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark delete its shuffle files immediately, since they are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch.save(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
