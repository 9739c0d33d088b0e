"""Compaction of the small files left by appends, so that scan cost depends on a table's size and not its age."""

from pyspark.sql import DataFrame

from hazeline.sources.folders import get_folder_usage
from hazeline.sources.tables import Table
from hazeline.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 << 20
SMALL_FILE_BYTES = 8 << 20
# Extra files allowed in a folder, beyond one per SMALL_FILE_BYTES of data, before it is compacted.
SPARE_FILES = 64


def compact(warehouse: Warehouse, table: Table) -> None:
    """Compact each partition, or the whole table if unpartitioned, that has too many files for its size.

    Rows are unchanged. Like any overwrite, this is safe to interrupt and invalidates earlier reads of the table.
    """
    warehouse.finish_swaps(table)
    if not warehouse.holds(table):
        return
    if table.partitioned_on:
        for partition, folder in warehouse.partitions(table).items():
            _compact_files(warehouse, table, folder, partition)
    else:
        _compact_files(warehouse, table, warehouse.folder(table).path)


def _compact_files(
    warehouse: Warehouse, table: Table, folder: str, partition: str | None = None
) -> None:
    file_count, total_bytes = get_folder_usage(warehouse.spark, folder)
    if file_count <= total_bytes // SMALL_FILE_BYTES + SPARE_FILES:
        return

    def repartition_to_target_size(df: DataFrame) -> DataFrame:
        num_partitions = total_bytes // TARGET_FILE_BYTES + 1
        return (
            df.repartitionByRange(num_partitions, *table.key)
            if table.key
            else df.repartition(num_partitions)
        )

    if partition is None:
        warehouse.replace(
            table, repartition_to_target_size(warehouse.read(table, lineage=True))
        )
    else:
        warehouse.rewrite(table, lambda: [partition], repartition_to_target_size)
