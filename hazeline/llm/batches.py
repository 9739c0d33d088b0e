"""Run NumPy and Arrow code inside Spark tasks on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.llm.arrays import mark_group_starts, slice_by_size
from hazeline.llm.frames import with_struct_fields
from hazeline.sources.folders import new_temp_path, write_file

BATCH_BYTES = 1 << 20

# Return type of a batch function: a mapping of column names to values, or a list of row dicts.
BatchOutput = Mapping[str, Any] | list[dict]

_contexts_with_package = WeakSet()


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[BatchOutput]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` on batches of roughly ``batch_bytes`` and convert the output to ``schema``."""
    arrow_schema = _prepare_arrow_udf(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output in function(_split_batches(batches, batch_bytes)):
            yield _to_record_batch(output, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], BatchOutput],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``function`` to each batch independently using ``map_partitions``."""
    return map_partitions(
        df, lambda batches: map(function, batches), schema, batch_bytes
    )


def map_groups(
    df: DataFrame, key: str, function: Callable[[pa.Table], BatchOutput], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` on each group and convert the output to ``schema``. Group sizes must be bounded."""
    arrow_schema = _prepare_arrow_udf(df, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(_to_record_batch(function(group), arrow_schema)), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], BatchOutput],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``function`` to each pair of groups, as in ``map_groups``."""
    arrow_schema = _prepare_arrow_udf(left_df, schema)
    cogrouped = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left, right: pa.table(
            _to_record_batch(function(left, right), arrow_schema)
        ),
        schema,
    )


def with_computed_columns(
    df: DataFrame,
    inputs: Mapping[str, Column],
    function: Callable[[pa.RecordBatch], BatchOutput],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF that returns one value per row. Only ``inputs`` leave the JVM."""
    arrow_schema = _prepare_arrow_udf(df, schema)

    @arrow_udf(schema)
    def compute(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _split_batches(
            map(pa.RecordBatch.from_struct_array, structs), batch_bytes
        ):
            yield _to_record_batch(function(batch), arrow_schema).to_struct_array()

    return with_struct_fields(
        df, compute(struct(*(column.alias(name) for name, column in inputs.items())))
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer ``keys`` so that no group spans two batches. Group sizes must be bounded."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        last_group_start = np.flatnonzero(
            mark_group_starts(*(batch[key].to_numpy() for key in keys))
        )[-1]
        if last_group_start:
            yield batch[:last_group_start]
        buffered = [batch[last_group_start:]]
    yield from buffered


def _prepare_arrow_udf(df: DataFrame, schema: str) -> pa.Schema:
    _distribute_package(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(output: BatchOutput, arrow_schema: pa.Schema) -> pa.RecordBatch:
    if isinstance(output, list):
        return pa.RecordBatch.from_pylist(output, arrow_schema)
    return pa.RecordBatch.from_pydict(output, arrow_schema)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this library to the executors so they can import it even if it is not installed."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = f"{new_temp_path(spark, 'package')}.zip"
    write_file(spark, zip_path, zip_buffer.getvalue())
    context.addPyFile(zip_path)
    _contexts_with_package.add(context)


def _split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_sizes = np.full(batch.num_rows, 8 * batch.num_columns)
        for column in batch.columns:
            if pa.types.is_list(column.type):
                row_sizes += 8 * pc.list_value_length(column).fill_null(
                    0
                ).to_numpy().astype(np.int64)
            elif column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for row_slice in slice_by_size(row_sizes, batch_bytes):
            yield batch[row_slice]
