"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

ROWS_PER_SALT = 256
# More salts than this would not balance a key any better across tasks, and would only replicate more lookup rows.
SALTS_PER_TASK = 32
# Caps the broadcast list of hot keys. A key cut from the list accounts for under 1 / 10,000 of the rows.
MAX_SALTED_KEYS = 10_000
# Approximate size of a key of a few numeric columns in a broadcast hash table.
BYTES_PER_KEY = 100

SaltColumns = Sequence[Column | str]


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: SaltColumns,
    how: str = "left",
    outline: DataFrame | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup_df, key, how)`` without sending all rows of a hot key to one task.

    ``how`` must be an inner, left, semi or anti join. If Spark will broadcast a side, this is a plain join.
    Otherwise the rows of each hot key are salted by the hash of ``salt_by``, which should distinguish
    them, and the lookup rows for that key are replicated once per salt. Rows with a null key match
    nothing and are salted too. Finding the hot keys takes an extra scan of the key column of ``df``. Pass
    ``outline`` to scan instead if it has about the same keys and is cheaper to compute.
    """
    if fits_broadcast(lookup_df) or (how == "inner" and fits_broadcast(df)):
        return df.join(lookup_df, key, how)
    max_salts = SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = _compute_salt_counts(df if outline is None else outline, key)
    salt_counts = salt_counts.withColumn("_pieces", least("_pieces", lit(max_salts)))
    all_salts = explode(sequence(lit(0), coalesce("_pieces", lit(1)) - 1))
    replicated_df = (
        lookup_df.join(broadcast(salt_counts), key, "left")
        .withColumn("_piece", all_salts)
        .drop("_pieces")
    )
    return (
        _assign_salt(df, salt_counts, key, salt_by, "_piece")
        .join(replicated_df, [key, "_piece"], how)
        .drop("_piece")
    )


def with_salt(
    df: DataFrame, key: str, salt_by: SaltColumns, output_col: str
) -> DataFrame:
    """Add a salt column that is 0 for rare keys and splits hot keys into groups of about ``ROWS_PER_SALT`` rows."""
    return _assign_salt(df, _compute_salt_counts(df, key), key, salt_by, output_col)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    return int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= _get_broadcast_threshold(df)


def fits_broadcast_by_count(keys_df: DataFrame) -> bool:
    """Return whether the keys fit within the session's broadcast threshold by row count. Triggers a count.

    Spark estimates from file size. Sorted keys compress extremely well, so millions of them can look small.
    """
    return keys_df.count() * BYTES_PER_KEY <= _get_broadcast_threshold(keys_df)


def with_join_hint(keys_df: DataFrame) -> DataFrame:
    """Add a sort-merge hint to the right side of a semi or anti join, unless it passes ``fits_broadcast_by_count``."""
    return keys_df if fits_broadcast_by_count(keys_df) else keys_df.hint("merge")


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _compute_salt_counts(df: DataFrame, key: str) -> DataFrame:
    salt_counts = df.groupBy(key).agg(ceil(count("*") / ROWS_PER_SALT).alias("_pieces"))
    return (
        salt_counts.filter("_pieces > 1")
        .orderBy(desc("_pieces"), key)
        .limit(MAX_SALTED_KEYS)
    )


def _assign_salt(
    df: DataFrame,
    salt_counts: DataFrame,
    key: str,
    salt_by: SaltColumns,
    output_col: str,
) -> DataFrame:
    row_hash = xxhash64(*salt_by)
    salt = when(col(key).isNull(), row_hash).otherwise(
        pmod(row_hash, coalesce("_pieces", lit(1)))
    )
    return (
        df.join(broadcast(salt_counts), key, "left")
        .withColumn(output_col, salt)
        .drop("_pieces")
    )
