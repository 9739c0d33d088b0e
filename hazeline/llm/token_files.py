"""On-disk storage for a tokenized corpus: one sequence of token ids, split into random-access shards.

A folder contains the shard files (see ``dac``) and the Parquet index ``shards``, which records each file's offset
in the sequence. The index is written last, so a folder without it is incomplete.
"""

import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    explode,
    expr,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from hazeline.llm.arrays import lengths_to_offsets, slice_by_size, to_lists
from hazeline.llm.batches import map_partitions
from hazeline.llm.dac import ShardReader, write_shard
from hazeline.llm.files import new_file, open_file, require_empty_folder
from hazeline.llm.frames import checkpoint_and_clean_shuffle, as_text
from hazeline.llm.tokenizing import TextEncoder
from hazeline.operators.lookup import skew_safe_join
from hazeline.sources.folders import scratch_space

SHARD_TOKENS = 1 << 22

_TEXT_BATCH_BYTES = 1 << 22
_TOKENS_PER_BATCH = 1 << 20
_SHARD_SCHEMA = "file string, start long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``folder`` must be new or empty. Shards contain whole documents and are closed on reaching ``shard_tokens``.
    Tasks write document ranges independently; only one token count per task is collected to compute their offsets.

    Null or empty text produces only ``end_id``. Rows with a null id sort last, rows with the same id are ordered by
    a hash of their text, and duplicate rows are all written. Other columns are ignored.
    """
    spark = docs.sparkSession
    require_empty_folder(spark, folder)
    with open_file(tokenizer_path) as file:
        encoder = spark.sparkContext.broadcast(TextEncoder(file.read().decode()))
    # The last sort key only breaks ties between identical rows, so heavily duplicated rows do not skew one partition.
    sort_keys = asc_nulls_last("doc_id"), "tie", "origin"
    texts = docs.select(col("doc_id").cast("long"), as_text().alias("text"))
    texts = texts.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
    sorted_df = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for shard_id, (doc_ids, lengths, ids) in enumerate(
            _iter_shards(batches, encoder.value, end_id, shard_tokens)
        ):
            filename = f"tokens-{partition_id:06d}-{shard_id:04d}.dac"
            with new_file(f"{folder}/{filename}") as stream:
                write_shard(stream, doc_ids, lengths, ids)
            yield [
                {
                    "task": partition_id,
                    "file": filename,
                    "start": start,
                    "n_tokens": len(ids),
                }
            ]
            start += len(ids)

    with scratch_space(spark) as scratch:
        shards = checkpoint_and_clean_shuffle(
            scratch,
            map_partitions(
                sorted_df,
                write_partition,
                f"task int, {_SHARD_SCHEMA}",
                _TEXT_BATCH_BYTES,
            ),
        )
        totals = (
            shards.groupBy("task")
            .agg(F.sum("n_tokens").alias("total"))
            .toArrow()
            .sort_by("task")
        )
        task_offsets = pa.table(
            {
                "task": totals["task"],
                "before": lengths_to_offsets(totals["total"].to_numpy())[:-1],
            }
        )
        index_df = shards.join(spark.createDataFrame(task_offsets), "task")
        index_df.selectExpr(
            "file", "before + start AS start", "n_tokens"
        ).write.parquet(f"{folder}/shards")


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    doc_ids, doc_tokens, num_tokens = [], [], 0
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = (offsets + np.arange(len(offsets))).tolist()
        for doc_id, start, stop in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            doc_ids.append(doc_id)
            doc_tokens.append(ids[start:stop])
            num_tokens += stop - start
            if num_tokens >= shard_tokens:
                yield doc_ids, np.array(list(map(len, doc_tokens))), np.concatenate(
                    doc_tokens
                )
                doc_ids, doc_tokens, num_tokens = [], [], 0
    if doc_tokens:
        yield doc_ids, np.array(list(map(len, doc_tokens))), np.concatenate(doc_tokens)


def read_token_files(spark: SparkSession, folder: str, ids: bool = True) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (its global offset), ``n_tokens`` and ``token_ids``.

    ``ids_crc32`` is the CRC-32 of the decoded ids as little-endian 32-bit integers. If ``ids`` is false, they are
    still decoded for the checksum but not returned.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(f"{folder}/{entry['file']}") as file:
                reader = ShardReader(file)
                doc_ids, offsets = reader.documents()
                for batch_slice in slice_by_size(np.diff(offsets), _TOKENS_PER_BATCH):
                    bounds = offsets[batch_slice.start : batch_slice.stop + 1]
                    tokens, local_offsets = (
                        reader.tokens(int(bounds[0]), int(bounds[-1])),
                        bounds - bounds[0],
                    )
                    yield {
                        "doc_id": doc_ids[batch_slice],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids_crc32": [
                            zlib.crc32(tokens[start:stop])
                            for start, stop in zip(local_offsets, local_offsets[1:])
                        ],
                        "token_ids": to_lists(tokens.view(np.int32), local_offsets),
                    }

    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", token_ids array<int>" * ids
    )
    shards = _read_shard_index(spark, folder)
    num_partitions = max(
        min(shards.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))), 1
    )
    return map_partitions(
        shards.repartitionByRange(num_partitions, "start"), read_partition, schema
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token_id`` at each global ``position``, returning null for out-of-range positions."""
    first_bin, last_bin = (
        expr(f"({bound}) div {SHARD_TOKENS}")
        for bound in ("start", "start + n_tokens - 1")
    )
    shard_bins = _read_shard_index(positions.sparkSession, folder).withColumn(
        "cell", explode(sequence(first_bin, last_bin))
    )
    shards_by_bin = shard_bins.groupBy("cell").agg(
        collect_list(struct("file", "start", "n_tokens")).alias("shards")
    )
    binned_positions = positions.selectExpr(
        "bigint(position) AS position", f"bigint(position) div {SHARD_TOKENS} AS cell"
    )
    matching_shard = expr(
        "get(filter(shards, s -> position >= s.start AND position < s.start + s.n_tokens), 0)"
    )
    joined_df = skew_safe_join(
        binned_positions, shards_by_bin, "cell", ["position"]
    ).select("position", matching_shard.alias("shard"))

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        for filename, group in (
            group
            for batch in batches
            for group in groupby(batch.to_pylist(), itemgetter("file"))
        ):
            rows = list(group)
            if filename:
                with open_file(f"{folder}/{filename}") as file:
                    reader = ShardReader(file)
                    for row in rows:
                        offset = row["position"] - row["start"]
                        row["token_id"] = int(reader.tokens(offset, offset + 1)[0])
            yield rows

    sorted_df = joined_df.select(
        "position", "shard.file", "shard.start"
    ).sortWithinPartitions("position")
    return map_partitions(sorted_df, fetch_tokens, "position long, token_id int")


def _read_shard_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
