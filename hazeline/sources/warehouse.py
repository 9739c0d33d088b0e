"""A directory of plain Parquet tables, with large tables partitioned by calendar week or by a hash of their key.

Writes are atomic: after an interrupted write, readers see either the old or the new table (see ``swaps``). Write
cost scales with the affected partitions, not with the length of history. Each table supports one writer at a time.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    pmod,
    raise_error,
    trunc,
    when,
    xxhash64,
)

from hazeline.sources.folders import new_temp_path, list_names
from hazeline.sources.swaps import TableFolder
from hazeline.sources.tables import TIMESTAMP_TYPE, Table, to_ddl

#: Partition values as strings: week start dates (Mondays) or bucket numbers.
Partitions = Collection[str]

# Partition for rows with a null timestamp. It is not a Monday, so it cannot collide with a real week.
_NULL_WEEK_PARTITION = "1970-01-01"
# A task writes one file per table partition. Writes that span more partitions than this are rebalanced first.
_MAX_FILES_PER_TASK = 3
# Data is skewed toward the current week, so each week is salted into parts, which Spark splits further if large.
_PARTS_PER_WEEK = 8
# A task partitioned by city still writes reasonably sized weekly files for up to this many weeks (one quarter).
_MAX_WEEKS_PER_TASK = 13


def get_table_folder(spark: SparkSession, folder: str, table: Table) -> TableFolder:
    """Return the table's location under ``folder``, which may be a single file or a directory."""
    return TableFolder(spark, f"{folder}/{table.name}.parquet")


def read_table(
    spark: SparkSession, folder: str, table: Table, lineage: bool = False
) -> DataFrame:
    """Read a table from ``folder`` with its declared schema. Fails if the table does not exist."""
    return _scan(
        spark, table, lineage, *get_table_folder(spark, folder, table).locations()
    )


def week_start(time: Column) -> Column:
    """Return the weekly partition value for a timestamp: the date of that week's Monday."""
    return coalesce(
        trunc(time.cast("date"), "week"), lit(_NULL_WEEK_PARTITION).cast("date")
    )


def weeks_of(rows: DataFrame, time: str) -> set[str]:
    """Collect the distinct weeks in ``rows``. The result size is bounded by the date range, not the row count."""
    return _collect_distinct_strings(rows, week_start(F.col(time)))


def collect_partitions(rows: DataFrame, table: Table) -> set[str]:
    """Collect the distinct partition values of ``rows`` under the table's partitioning."""
    return _collect_distinct_strings(rows, _partition_expr(table))


def should_repartition_by_week(weeks: Partitions) -> bool:
    """Return whether data partitioned by city must be repartitioned by week to avoid too many small files."""
    return len(weeks) > _MAX_WEEKS_PER_TASK


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the tables under ``root``.

    A warehouse can branch from an ``origin``, a read-only directory of exported tables. Tables are
    copy-on-write: each is read from the origin until its first write, which copies its rows over.
    """

    spark: SparkSession
    root: str
    origin: str | None = None

    @classmethod
    def branch(cls, spark: SparkSession, origin: str) -> "Warehouse":
        """Create a copy-on-write warehouse in the shared directory. ``origin`` is never modified."""
        if not list_names(spark, origin):
            raise FileNotFoundError(f"there are no tables in {origin}")
        return cls(spark, new_temp_path(spark, "warehouse"), origin)

    def folder(self, table: Table) -> TableFolder:
        return get_table_folder(self.spark, self.root, table)

    def holds(self, table: Table) -> bool:
        """Return whether the table has been written under ``root``."""
        return self.folder(table).is_written()

    def partitions(self, table: Table) -> dict[str, str]:
        """Map each partition value written under ``root`` to its directory."""
        folder = self.folder(table)
        prefix = f"{table.partition_column}="
        entries = folder.content()
        if not all(name.startswith(prefix) for name in entries):
            hint = "make its folder the origin of a new warehouse"
            raise ValueError(
                f"{folder.path} is not partitioned by {table.partition_column}; {hint}"
            )
        return {
            name.removeprefix(prefix): location
            for name, location in sorted(entries.items())
        }

    def read(
        self, table: Table, partitions: Partitions | None = None, lineage: bool = False
    ) -> DataFrame:
        """Read the whole table or the given partitions. A table that was never written reads as empty."""
        if self.holds(table):
            if partitions is None:
                return read_table(self.spark, self.root, table, lineage)
            paths = [
                location
                for value, location in self.partitions(table).items()
                if value in partitions
            ]
            return _scan(self.spark, table, lineage, *paths)
        if self._inherits(table):
            df = read_table(self.spark, self.origin, table, lineage)
            return (
                df
                if partitions is None
                else df.filter(_partition_filter(table, partitions))
            )
        return _scan(self.spark, table, lineage)

    def read_between(
        self, table: Table, since: datetime | None, until: datetime | None
    ) -> DataFrame:
        """Read the range ``[since, until)`` from a table partitioned by week, pruning all other weeks."""
        if not (since or until):
            return self.read(table)
        start = since or datetime.min
        end = until or datetime.max
        week_starts = {
            week: datetime.fromisoformat(week) for week in self.partitions(table)
        }
        weeks = [
            week
            for week, monday in week_starts.items()
            if start - monday < timedelta(weeks=1) and monday < end
        ]
        df = self.read(table, weeks if self.holds(table) else None)
        time_col = F.col(table.partitioned_on)
        if since:
            df = df.filter(time_col >= lit(since.isoformat()).cast(TIMESTAMP_TYPE))
        if until:
            df = df.filter(time_col < lit(until.isoformat()).cast(TIMESTAMP_TYPE))
        return df

    def create(self, table: Table) -> None:
        """Create the table under ``root`` if it does not already exist."""
        if not self.holds(table):
            self.replace(table, self.read(table, lineage=True))

    def replace(self, table: Table, rows: DataFrame, gather: bool = True) -> DataFrame:
        """Overwrite the whole table with ``rows`` and return a fresh read of it.

        ``gather`` rebalances before writing. Rows straight from a partitioned table or from lanes are already
        clustered by week and do not need it.
        """
        if table.partitioned_on:
            self._overwrite(table, rows, gather=gather)
        else:
            self.folder(table).overwrite(_conform_to_schema(table, rows))
        return read_table(self.spark, self.root, table)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Partitions | None = None,
        gather: bool = True,
    ) -> None:
        """Append rows without modifying existing ones. Passing their ``partitions`` can avoid a shuffle."""
        self.finish_swaps(table)
        if self.holds(table):
            _build_writer(table, rows, partitions, gather).parquet(
                self.folder(table).path, mode="append"
            )
        else:
            gather = self._inherits(table) or (
                gather and _exceeds_max_files_per_task(partitions)
            )
            self.replace(
                table,
                self.read(table, lineage=True).unionByName(
                    _conform_to_schema(table, rows)
                ),
                gather,
            )

    def rewrite(
        self,
        table: Table,
        get_partitions: Callable[[], Partitions],
        transform: Callable[[DataFrame], DataFrame],
        gather: bool = True,
    ) -> None:
        """Overwrite selected partitions with the result of applying ``transform`` to their rows.

        ``get_partitions`` must return every partition where ``transform`` inserts, updates or deletes a row. It is
        not called on the first write, which covers the whole table. See ``replace`` for ``gather``.
        """
        self.finish_swaps(table)
        if not self.holds(table):
            self._overwrite(
                table, transform(self.read(table, lineage=True)), gather=gather
            )
        elif affected := get_partitions():
            self._overwrite(
                table,
                transform(self.read(table, affected, lineage=True)),
                affected,
                gather,
            )

    def finish_swaps(self, table: Table) -> None:
        """Complete any interrupted overwrite of the table."""
        self.folder(table).finish_swaps(_scan(self.spark, table, True))

    def _inherits(self, table: Table) -> bool:
        return (
            bool(self.origin)
            and get_table_folder(self.spark, self.origin, table).is_written()
        )

    def _overwrite(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Partitions | None = None,
        gather: bool = True,
    ) -> None:
        folder = self.folder(table)
        prefix = f"{table.partition_column}="
        empty_df = _scan(self.spark, table, True)
        if any(
            not name.startswith((prefix, ".", "_"))
            for name in list_names(self.spark, folder.path)
        ):
            raise ValueError(
                f"{folder.path} is not partitioned by {table.partition_column}"
            )
        partition_dirs = (
            None if partitions is None else [prefix + value for value in partitions]
        )
        folder.overwrite_partitions(
            _build_writer(table, rows, partitions, gather), partition_dirs, empty_df
        )
        if not folder.is_written():
            # Write one empty file so that any Parquet reader can still infer the schema.
            empty_df.write.parquet(
                f"{folder.path}/{prefix}{0 if table.buckets else _NULL_WEEK_PARTITION}"
            )


def _exceeds_max_files_per_task(partitions: Partitions | None) -> bool:
    return partitions is None or len(partitions) > _MAX_FILES_PER_TASK


def _partition_expr(table: Table) -> Column:
    source_col = F.col(table.partitioned_on)
    return (
        pmod(xxhash64(source_col), lit(table.buckets))
        if table.buckets
        else week_start(source_col)
    )


def _partition_filter(table: Table, partitions: Partitions) -> Column:
    dtype = "bigint" if table.buckets else "date"
    return _partition_expr(table).isin([lit(value).cast(dtype) for value in partitions])


def _collect_distinct_strings(rows: DataFrame, column: Column) -> set[str]:
    distinct_df = rows.select(column).distinct()
    return {
        value
        for (value,) in distinct_df.select(distinct_df[0].cast("string")).collect()
    }


def _scan(spark: SparkSession, table: Table, lineage: bool, *paths: str) -> DataFrame:
    types = table.stored_types if lineage else table.types
    if not paths:
        return (
            spark.range(1)
            .limit(0)
            .selectExpr(
                [f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items()]
            )
        )
    return spark.read.schema(to_ddl(types)).parquet(*paths).drop(table.partition_column)


def _conform_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    """Select and cast the table's stored columns in schema order, filling missing lineage columns with null."""
    missing = table.lineage.keys() - rows.columns
    types = table.stored_types.items()
    return rows.selectExpr(
        [
            f"CAST({'NULL' if col in missing else col} AS {dtype}) AS {col}"
            for col, dtype in types
        ]
    )


def _build_writer(
    table: Table,
    rows: DataFrame,
    partitions: Partitions | None = None,
    gather: bool = True,
) -> DataFrameWriter:
    """Build a writer that produces reasonably sized files, sorted by key for data skipping on lookups."""
    rows = _conform_to_schema(table, rows)
    if not table.partitioned_on:
        return rows.write
    col_name = table.partition_column
    partition_expr = _partition_expr(table)
    if partitions:
        partition_error = raise_error(
            f"a row of {table.name} falls outside the {col_name}s being rewritten"
        )
        partition_expr = when(
            _partition_filter(table, partitions), partition_expr
        ).otherwise(partition_error)
    rows = rows.withColumn(col_name, partition_expr)
    if gather and _exceeds_max_files_per_task(partitions):
        salt = pmod(
            xxhash64(table.key[0]), lit(1 if table.buckets else _PARTS_PER_WEEK)
        )
        rows = (
            rows.withColumn("_part", salt)
            .hint("rebalance", col_name, "_part")
            .drop("_part")
        )
    return (
        rows.sortWithinPartitions(col_name, *table.key)
        .write.option("compression", "zstd")
        .partitionBy(col_name)
    )
