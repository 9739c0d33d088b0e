"""Exact substring deduplication using a fixed-depth radix sort of the corpus's suffixes.

Two suffixes that are still equal at that depth begin with a duplicate window. The sort's leading digit is
the suffix's bucket (see ``suffixes``), which lets adjacent suffixes be shuffled as a single run of bytes:

1. Bucket the runs without shuffling their bytes. A run in a singleton bucket is unique.
2. Load the bytes of the remaining runs. Split oversized buckets by longer cores until they are small enough.
3. Finish sorting each bucket within one task, using most-significant-digit passes over the actual bytes.

Hashes are only used for partitioning, so a collision costs time but never changes the result. Each step
reports the *unique* windows. These have exactly one position, so duplicate runs can be aggregated into a count
at any point, and results never have to be joined back to the many occurrences of a common passage.

The same sort finds word-level duplicates. Its symbols are then 64-bit word hashes instead of bytes,
so two words with the same hash are treated as equal.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from hazeline.llm.arrays import (
    mark_group_starts,
    from_blobs,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_blobs,
)
from hazeline.llm.batches import map_batches, map_partitions, align_batches_to_groups
from hazeline.llm.frames import (
    left_join_as_struct,
    as_utf8_bytes,
    get_unique_column_name,
    checkpoint_and_clean_shuffle,
    as_text,
    with_struct_fields,
    with_row_keys,
)
from hazeline.llm.suffixes import Runs, split_into_runs, lead_count, radix_sort
from hazeline.llm.words import TextBatch
from hazeline.operators.lookup import skew_safe_join
from hazeline.sources.folders import ScratchSpace, scratch_space

MIN_REPEAT_BYTES = 400
MAX_BUCKET_RUNS = 512

_WINDOWS_PER_CHUNK = 1 << 17
_BAND_NARROWING_FACTOR = 6
_BYTE = np.dtype(np.uint8)
_WORD = np.dtype(np.uint64)
_RANGE_SCHEMA = "key long, start long, stop long"
_RUN_SCHEMA = "bucket long, bytes binary, lead long, copies long, key long, start long"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_bucket_runs: int = MAX_BUCKET_RUNS,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those in the same document. Matches never span
    documents. Adds ``removed_spans`` (the maximal removed byte ranges, ``end`` exclusive), ``kept_bytes`` and
    ``kept_text``, in which partially removed characters become U+FFFD. ``max_bucket_runs`` limits how much a task
    sorts at once and does not affect the result.

    A passage of many short words can be shorter than ``min_bytes``. If ``passage_words`` is set,
    ``repeated_passages`` lists the maximal word ranges (zero-based, ``end`` exclusive) covered by duplicate
    sequences of that many words, ignoring case and whitespace between words. This does not affect what is removed.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Duplicate rows match each
    other, and every row counts regardless of its ``doc_id``. Long texts are processed in overlapping chunks.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be positive")
    keyed_df, key_col = with_row_keys(docs, "doc_id")
    texts = keyed_df.select(col(key_col).alias("key"), as_utf8_bytes().alias("bytes"))
    unique_ranges = _find_unique_ranges(texts, _BYTE, min_bytes, max_bucket_runs)
    if passage_words is not None:
        keyed_df = _with_repeated_passages(
            keyed_df, key_col, passage_words, max_bucket_runs
        )

    bytes_col = get_unique_column_name(keyed_df, "_bytes")
    df, ranges_col = left_join_as_struct(keyed_df, key_col, unique_ranges)
    df = df.withColumn(bytes_col, as_utf8_bytes())
    num_windows = greatest(length(bytes_col).cast("long") - min_bytes + 1, lit(0))
    df = df.withColumn(
        ranges_col, _complement_ranges(col(ranges_col)["unique"], num_windows)
    )
    df = df.withColumn(ranges_col, _covered_ranges(col(ranges_col), min_bytes))
    kept_bytes = _remove_spans(col(bytes_col), col(ranges_col))
    df = with_struct_fields(
        df,
        struct(col(ranges_col).alias("removed_spans"), kept_bytes.alias("kept_bytes")),
    )
    return df.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    ).drop(key_col, bytes_col, ranges_col)


def _with_repeated_passages(
    keyed_df: DataFrame, key_col: str, window_size: int, max_bucket_runs: int
) -> DataFrame:
    """Add ``repeated_passages``.

    The row key is appended to each text as a sentinel, so the last window is unique and marks the end of the text.
    """

    def hash_words(batch: pa.RecordBatch) -> dict:
        words = TextBatch(batch["text"]).words("unspaced")
        symbols = np.insert(
            words.hashes, words.offsets[1:], batch["key"].to_numpy().view(_WORD)
        )
        return {
            "key": batch["key"],
            "bytes": to_blobs(symbols, lengths_to_offsets(words.counts + 1)),
        }

    texts = keyed_df.select(col(key_col).alias("key"), as_text().alias("text"))
    hashed_df = map_batches(
        texts, hash_words, "key long, bytes binary", _WINDOWS_PER_CHUNK
    )
    df, ranges_col = left_join_as_struct(
        keyed_df,
        key_col,
        _find_unique_ranges(hashed_df, _WORD, window_size, max_bucket_runs),
    )
    unique_ranges = col(ranges_col)["unique"]
    df = df.withColumn(
        ranges_col,
        _complement_ranges(
            unique_ranges, coalesce(array_max(unique_ranges["stop"]), lit(0))
        ),
    )
    return with_struct_fields(
        df,
        struct(
            _covered_ranges(col(ranges_col), window_size).alias("repeated_passages")
        ),
    ).drop(ranges_col)


def _find_unique_ranges(
    texts: DataFrame, dtype: np.dtype, window_size: int, max_bucket_runs: int
) -> DataFrame:
    """Return each text's ranges of windows that occur only once in the corpus, omitting texts that have none."""
    num_symbols = (length("bytes") / dtype.itemsize).cast("long")
    texts = texts.withColumn("windows", num_symbols - window_size + 1).filter(
        "windows > 0"
    )
    band_width = -(-lead_count(window_size) // 2)

    with scratch_space(texts.sparkSession) as scratch:
        full_texts = texts.selectExpr(
            "key", "bytes", "array(named_struct('start', 0L, 'stop', windows)) AS open"
        )
        singletons = checkpoint_and_clean_shuffle(
            scratch,
            _merge_ranges_by_key(
                _find_singleton_runs(
                    _split_into_chunks(full_texts, dtype, window_size),
                    dtype,
                    window_size,
                    band_width,
                )
            ),
        )
        candidates = texts.join(singletons, "key", "left").withColumn(
            "open", _complement_ranges(col("unique"), col("windows"))
        )
        runs = _build_bounded_buckets(
            _split_into_chunks(candidates, dtype, window_size),
            dtype,
            window_size,
            band_width,
            max_bucket_runs,
            scratch,
        )
        unique_ranges = _find_unique_windows(runs, dtype, window_size).unionByName(
            singletons.select("key", inline("unique"))
        )
        return checkpoint_and_clean_shuffle(
            ScratchSpace(texts.sparkSession), _merge_ranges_by_key(unique_ranges)
        )


def _split_into_chunks(
    texts: DataFrame, dtype: np.dtype, window_size: int
) -> DataFrame:
    """Split the bytes covered by each text's ``open`` window ranges into rows of bounded size."""
    itemsize = dtype.itemsize

    def split_span(span: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            size = (
                least(span["stop"] - start, lit(_WINDOWS_PER_CHUNK)) + window_size - 1
            )
            content = substring(
                "bytes",
                (start * itemsize + 1).cast("int"),
                (size * itemsize).cast("int"),
            )
            return struct(start.alias("start"), content.alias("bytes"))

        return transform(
            sequence(span["start"], span["stop"] - 1, lit(_WINDOWS_PER_CHUNK)),
            build_chunk,
        )

    return texts.select(
        "key", inline(flatten(transform("open", split_span))), lit(1).alias("copies")
    )


def _split_chunks_into_runs(
    chunks: pa.RecordBatch, dtype: np.dtype, window_size: int, band_width: int
) -> tuple[np.ndarray, Runs, dict]:
    """Return the symbols and runs of a batch of chunks, plus each run's bucket and position in its document."""
    data, offsets = from_blobs(chunks["bytes"], dtype)
    runs = split_into_runs(data, offsets, window_size, band_width)
    chunk_indices = np.searchsorted(offsets, runs.starts, "right") - 1
    columns = {
        name: chunks[name].to_numpy()[chunk_indices]
        for name in ("key", "start", "copies")
    }
    columns["start"] += runs.starts - offsets[chunk_indices]
    return (
        data,
        runs,
        {
            **columns,
            "bucket": runs.buckets,
            "lead": runs.leads,
            "stop": columns["start"] + runs.counts,
        },
    )


def _find_singleton_runs(
    chunks: DataFrame, dtype: np.dtype, window_size: int, band_width: int
) -> DataFrame:
    """Return the window range of every run that is the only one in its bucket."""
    schema = f"bucket long, {_RANGE_SCHEMA}"
    runs = map_batches(
        chunks,
        lambda batch: _split_chunks_into_runs(batch, dtype, window_size, band_width)[2],
        schema,
        _WINDOWS_PER_CHUNK,
    )
    buckets = runs.groupBy("bucket").agg(
        count("*").alias("runs"), *_singleton_aggregates("key", "start", "stop")
    )
    return buckets.filter("runs = 1")


def _build_runs_with_bytes(
    chunks: DataFrame, dtype: np.dtype, window_size: int, band_width: int
) -> DataFrame:
    """Return runs with their bytes, deduplicated within each batch and counted in ``copies``."""

    def extract_distinct_runs(batch: pa.RecordBatch) -> dict:
        data, runs, columns = _split_chunks_into_runs(
            batch, dtype, window_size, band_width
        )
        content, first_seen = data.tobytes(), {}
        stops = runs.starts + runs.counts + window_size - 1
        bounds = enumerate(
            zip(
                (runs.starts * dtype.itemsize).tolist(),
                (stops * dtype.itemsize).tolist(),
            )
        )
        canonical_ids = np.array(
            [
                first_seen.setdefault(content[start:stop], run_id)
                for run_id, (start, stop) in bounds
            ],
            int,
        )
        columns["copies"] = np.bincount(
            canonical_ids, columns["copies"], len(canonical_ids)
        ).astype(np.int64)
        distinct_ids = np.fromiter(first_seen.values(), int)
        return {
            "bytes": list(first_seen),
            **{name: values[distinct_ids] for name, values in columns.items()},
        }

    return map_batches(
        chunks.select("key", "start", "bytes", "copies"),
        extract_distinct_runs,
        _RUN_SCHEMA,
        _WINDOWS_PER_CHUNK,
    )


def _build_bounded_buckets(
    chunks: DataFrame,
    dtype: np.dtype,
    window_size: int,
    band_width: int,
    max_bucket_runs: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign runs to buckets, splitting any bucket that exceeds ``max_bucket_runs``.

    Splitting stops at a band width of 1, where the core is the entire window.
    """
    runs = checkpoint_and_clean_shuffle(
        scratch, _build_runs_with_bytes(chunks, dtype, window_size, band_width)
    )
    bounded_dfs = []
    while band_width > 1:
        oversized_buckets = checkpoint_and_clean_shuffle(
            scratch,
            runs.groupBy("bucket")
            .count()
            .filter(col("count") > max_bucket_runs)
            .select("bucket"),
        )
        if oversized_buckets.isEmpty():
            break
        bounded_dfs.append(
            skew_safe_join(
                runs, oversized_buckets, "bucket", ["key", "start"], "left_anti"
            )
        )
        band_width = -(-band_width // _BAND_NARROWING_FACTOR)
        runs_to_split = skew_safe_join(
            runs, oversized_buckets, "bucket", ["key", "start"], "left_semi"
        )
        rebucketed_runs = _build_runs_with_bytes(
            runs_to_split, dtype, window_size, band_width
        )
        grouped = rebucketed_runs.groupBy("bucket", "bytes", "lead")
        runs = checkpoint_and_clean_shuffle(
            scratch,
            grouped.agg(
                F.sum("copies").alias("copies"), *_singleton_aggregates("key", "start")
            ),
        )
    return reduce(DataFrame.unionByName, bounded_dfs, runs)


def _find_unique_windows(
    runs: DataFrame, dtype: np.dtype, window_size: int
) -> DataFrame:
    """Sort each bucket's suffixes and return the ranges of windows that have no duplicate."""

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in align_batches_to_groups(batches, "bucket"):
            grouped = pa.table(batch).group_by(
                ["bucket", "bytes", "lead"], use_threads=False
            )
            distinct_runs = grouped.aggregate(
                [("copies", "sum"), ("key", "min"), ("start", "min")]
            )
            data, offsets = from_blobs(distinct_runs["bytes"], dtype)
            counts = np.diff(offsets) - window_size + 1
            suffixes = concat_ranges(offsets[:-1], counts)
            run_ids = offsets_to_row_indices(lengths_to_offsets(counts))
            offsets_in_run = suffixes - offsets[run_ids]
            buckets = np.unique(
                distinct_runs["bucket"].to_numpy(), return_inverse=True
            )[1]
            group_ids = (buckets * window_size + distinct_runs["lead"].to_numpy())[
                run_ids
            ] - offsets_in_run

            is_duplicate = np.zeros(len(data), bool)
            is_duplicate[radix_sort(data, suffixes, group_ids, window_size)] = True
            is_unique = (
                ~is_duplicate[suffixes]
                & (distinct_runs["copies_sum"].to_numpy() == 1)[run_ids]
            )
            boundaries = np.flatnonzero(mark_group_starts(is_unique, run_ids))
            boundaries, sizes = (
                boundaries[is_unique[boundaries]],
                np.diff(boundaries, append=len(run_ids))[is_unique[boundaries]],
            )
            starts = (
                distinct_runs["start_min"].to_numpy()[run_ids[boundaries]]
                + offsets_in_run[boundaries]
            )
            yield {
                "key": distinct_runs["key_min"].to_numpy()[run_ids[boundaries]],
                "start": starts,
                "stop": starts + sizes,
            }

    return map_partitions(
        runs.repartition("bucket").sortWithinPartitions("bucket"),
        sort_buckets,
        _RANGE_SCHEMA,
        1 << 19,
    )


def _singleton_aggregates(*names: str) -> list[Column]:
    """Return aggregates that pass column values through. Only meaningful for single-row groups."""
    return [F.min(name).alias(name) for name in names]


def _merge_adjacent_ranges(starts: Column, stops: Column) -> Column:
    """Merge adjacent ranges, given their bounds in any order. The ranges must not overlap."""
    merged_starts = sort_array(array_except(starts, stops))
    merged_stops = sort_array(array_except(stops, starts))
    return zip_with(
        merged_starts,
        merged_stops,
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )


def _merge_ranges_by_key(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("key").agg(
        _merge_adjacent_ranges(collect_list("start"), collect_list("stop")).alias(
            "unique"
        )
    )


def _complement_ranges(spans: Column, size: Column) -> Column:
    """Return the ranges of ``[0, size)`` not covered by ``spans``, which may be null."""
    starts, stops = (coalesce(spans[bound], array()) for bound in ("start", "stop"))
    return _merge_adjacent_ranges(
        array_append(stops, lit(0).cast("long")), array_append(starts, size)
    )


def _covered_ranges(window_ranges: Column, window_size: int) -> Column:
    """Convert sorted window ranges to the maximal symbol ranges they cover."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["stop"] + (window_size - 1) < right["start"], lit(True))

    first_spans = F.filter(
        window_ranges, lambda span, index: has_gap(get(window_ranges, index - 1), span)
    )
    last_spans = F.filter(
        window_ranges, lambda span, index: has_gap(span, get(window_ranges, index + 1))
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda a, b: struct(
            a["start"].alias("start"), (b["stop"] + (window_size - 1)).alias("end")
        ),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes of ``content`` that are not covered by any span."""

    def slice_content(start: Column, stop: Column) -> Column:
        return substring(
            content, (start + 1).cast("int"), (stop - start).cast("int")
        ).cast("string")

    starts = concat(array(lit(0).cast("long")), spans["end"])
    stops = concat(spans["start"], array(length(content).cast("long")))
    return array_join(zip_with(starts, stops, slice_content), "").cast("binary")
