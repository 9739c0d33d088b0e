"""Near-duplicate clustering with weighted MinHash over TF-IDF shingles, LSH banding and exact verification.

1. Exact duplicates are reduced to one representative. Documents with too much weight in unique shingles
   cannot reach the threshold and are filtered out as well.
2. Signatures are split into bands, and documents with the same band hash share a bucket. The bucket's most
   representative document is its *pivot*. All buckets with the same pivot form a *candidate group*, which
   lists each document once rather than once per pair. When a common passage produces an oversized bucket of
   dissimilar documents, an exact prefix filter splits it.
3. Each candidate group is split into blocks of bounded size, with the pivot replicated to every block. A task
   computes exact similarities within a block, skips documents that are already connected, and emits one edge
   per document.
4. Documents not connected to the pivot within their block are compared against the other blocks, so blocking
   loses no connections. A large cluster of near duplicates has few such unmatched documents.
5. The clusters are the connected components of the resulting graph.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from hazeline.llm.arrays import (
    mark_group_starts,
    from_blobs,
    mix64,
    row_sums,
    to_blobs,
    to_lists,
)
from hazeline.llm.batches import map_cogroups, map_partitions, align_batches_to_groups
from hazeline.llm.frames import (
    left_join_as_struct,
    repeat_rows,
    checkpoint_and_clean_shuffle,
    as_text,
    with_struct_fields,
    with_row_keys,
)
from hazeline.llm.shingle_weights import (
    repartition_evenly,
    compute_document_frequencies,
    lookup_document_frequencies,
    compute_idf,
    extract_shingles,
)
from hazeline.llm.weighted_sets import (
    WeightedSets,
    compute_weighted_minhash,
    required_overlap,
    find_rare_prefixes,
    can_reach_threshold,
)
from hazeline.operators.components import find_connected_components
from hazeline.operators.lookup import skew_safe_join
from hazeline.sources.folders import ScratchSpace, scratch_space

_VECTOR_SCHEMA = """key long, total double, shared double, size long, bands array<long>, rare array<long>,
    distinctive boolean, shingles binary, weights binary"""
# Fixed per-document overhead, measured in shingles, so that blocks of tiny documents are also bounded.
_SHINGLES_PER_SLOT = 50


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for near-duplicate detection.

    With 25 bands of 5 samples, the false negative rate at a similarity of 0.8 is 1 in 20,000.

    ``chunk_bytes`` sets how much text is vectorized at a time, and ``block_shingles`` sets the size of a
    comparison block. Both bound task memory and do not affect the result. A bucket with more than ``crowd``
    documents is oversized, and a shingle in at most ``crowd`` documents is rare; no value of it reduces recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    samples_per_band: int = 5
    chunk_bytes: int = 8 << 20
    block_shingles: int = 100_000
    crowd: int = 256


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Cluster documents connected by a weighted Jaccard similarity of at least the threshold.

    Adds ``class_id`` (the cluster's minimum ``doc_id``), ``class_size``, and ``kept``, which is true for exactly
    one row per cluster, a row with that id. A shingle's weight is its term frequency times
    ``shingle_weights.compute_idf``, computed over the full text of all documents.

    Identical texts, including duplicate rows, always share a cluster; null and empty texts form one cluster too.
    Rows are included regardless of ``doc_id``. Null ids sort last, so ``class_id`` is null only if every id in
    the cluster is null.
    """
    keyed_df, key = with_row_keys(docs, "doc_id")
    joined_df, struct_name = left_join_as_struct(
        keyed_df,
        key,
        _find_cluster_members(keyed_df, key, settings, ScratchSpace(docs.sparkSession)),
    )
    membership = col(struct_name)
    cluster_fields = struct(
        coalesce(membership["class_id"], col("doc_id").cast("long")).alias("class_id"),
        coalesce(membership["class_size"], lit(1)).alias("class_size"),
        coalesce(membership["kept"], lit(True)).alias("kept"),
    )
    return with_struct_fields(joined_df, cluster_fields).drop(key, struct_name)


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows ``find_near_duplicates`` keeps, unchanged, by anti-joining only the duplicates' keys."""
    keyed_df, key = with_row_keys(docs, "doc_id")
    with scratch_space(docs.sparkSession) as scratch:
        duplicate_keys = (
            _find_cluster_members(keyed_df, key, settings, scratch)
            .filter("NOT kept")
            .select(col("key").alias(key))
        )
        return keyed_df.join(
            checkpoint_and_clean_shuffle(
                ScratchSpace(docs.sparkSession), duplicate_keys
            ),
            key,
            "left_anti",
        ).drop(key)


def _find_cluster_members(
    keyed_df: DataFrame,
    key: str,
    settings: NearDuplicateConfig,
    output_scratch: ScratchSpace,
) -> DataFrame:
    """Return the members of clusters with more than one row, checkpointed in ``output_scratch``."""
    texts = keyed_df.select(
        col(key).alias("key"), col("doc_id").cast("long"), as_text().alias("text")
    )
    with scratch_space(keyed_df.sparkSession) as scratch:
        rank = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key").alias(
            "rank"
        )
        digest = unhex(sha2("text", 256)).alias("digest")
        num_bytes = octet_length("text").alias("bytes")
        rows = checkpoint_and_clean_shuffle(
            scratch, texts.select("key", rank, digest, num_bytes)
        )
        digest_groups = rows.groupBy("digest").agg(
            F.min("key").alias("original"), count("*").alias("copies")
        )
        representatives = checkpoint_and_clean_shuffle(
            scratch, digest_groups.filter("copies > 1").drop("copies")
        )
        duplicated_rows = skew_safe_join(
            rows, representatives, "digest", ["key"], "inner"
        )
        exact_duplicates = checkpoint_and_clean_shuffle(
            scratch, duplicated_rows.filter("key != original").select("key", "original")
        )

        vectors = checkpoint_and_clean_shuffle(
            scratch, _build_vectors(texts, rows, exact_duplicates, settings)
        )
        edges = _verified_links(
            _find_candidate_groups(vectors, settings, scratch),
            vectors,
            settings,
            scratch,
        )
        roots = find_connected_components(edges.union(exact_duplicates)).toDF(
            "key", "root"
        )
        members = roots.union(roots.select("root", "root").distinct()).join(rows, "key")
        members = checkpoint_and_clean_shuffle(
            scratch, members.select("key", "root", "rank")
        )
        cluster_stats = members.groupBy("root").agg(
            F.min("rank").alias("first"), count("*").alias("class_size")
        )
        members_with_stats = skew_safe_join(members, cluster_stats, "root", ["key"])
        columns = (
            "key",
            "first.doc_id AS class_id",
            "class_size",
            "first.key = key AS kept",
        )
        return checkpoint_and_clean_shuffle(
            output_scratch, members_with_stats.selectExpr(*columns)
        )


def _build_vectors(
    texts: DataFrame,
    rows: DataFrame,
    exact_duplicates: DataFrame,
    settings: NearDuplicateConfig,
) -> DataFrame:
    """Compute TF-IDF weights and LSH band hashes for the eligible documents.

    A vector stores only shingles that also occur in other documents. Unique shingles still count towards
    ``total``, which keeps similarities exact, and omitting them from the signature only makes a true pair more
    likely to collide. ``rare`` lists the rare shingles in a document's prefix, and a document is ``distinctive``
    if its prefix contains only rare shingles.
    """
    num_docs, total_bytes = rows.agg(count("*"), F.sum(col("bytes") + 64)).first()
    num_chunks = (
        total_bytes or 0
    ) // settings.chunk_bytes + texts.sparkSession.sparkContext.defaultParallelism
    chunk_id = pmod(xxhash64("key"), lit(num_chunks)).cast("int").alias("chunk")

    def vectorize_chunk(docs: pa.Table, lookup: pa.Table) -> dict:
        shingles = extract_shingles(docs["text"], settings.shingle_words)
        keys = docs["key"].to_numpy()
        frequencies = lookup_document_frequencies(
            shingles, lookup.filter(lookup["lane"].is_valid())
        )
        weights = (shingles.repeats * compute_idf(frequencies, num_docs)).astype(
            np.float32
        )
        total = row_sums(weights, shingles.offsets)
        shared = row_sums(weights * (frequencies > 1), shingles.offsets)
        is_eligible = (shared > 0) & can_reach_threshold(
            shared, total, settings.threshold
        )
        is_eligible &= ~np.isin(keys, lookup["copy"].drop_null().to_numpy())

        shared_indices = np.flatnonzero(
            (frequencies > 1) & np.repeat(is_eligible, np.diff(shingles.offsets))
        )
        offsets = np.append(
            np.searchsorted(shared_indices, shingles.offsets[:-1][is_eligible]),
            len(shared_indices),
        )
        hashes = shingles.hashes[shared_indices]
        weights = weights[shared_indices]
        total = total[is_eligible]
        frequencies = frequencies[shared_indices]
        rare_indices, is_distinctive = find_rare_prefixes(
            frequencies, weights, offsets, total, settings.crowd, settings.threshold
        )
        return {
            "key": keys[is_eligible],
            "total": total,
            "shared": shared[is_eligible],
            "size": np.diff(offsets),
            "bands": _compute_band_hashes(hashes, weights, offsets, settings),
            "rare": to_lists(
                hashes[rare_indices].view(np.int64),
                np.searchsorted(rare_indices, offsets),
            ),
            "distinctive": is_distinctive,
            "shingles": to_blobs(hashes, offsets),
            "weights": to_blobs(weights, offsets),
        }

    chunks = repartition_evenly(
        texts.select(chunk_id, "key", "text"), "chunk", num_chunks
    )
    doc_frequencies = compute_document_frequencies(
        chunks, settings.shingle_words, num_chunks
    )
    lookup_df = doc_frequencies.unionByName(
        exact_duplicates.select(chunk_id, col("key").alias("copy")),
        allowMissingColumns=True,
    )
    return map_cogroups(
        chunks,
        repartition_evenly(lookup_df, "chunk", num_chunks),
        "chunk",
        vectorize_chunk,
        _VECTOR_SCHEMA,
    )


def _compute_band_hashes(
    hashes: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    settings: NearDuplicateConfig,
) -> pa.ListArray:
    signatures = np.zeros(
        (len(offsets) - 1, settings.bands * settings.samples_per_band), np.uint64
    )
    for row, (start, stop) in enumerate(zip(offsets, offsets[1:])):
        signatures[row] = compute_weighted_minhash(
            hashes[start:stop], weights[start:stop], signatures.shape[1]
        )
    band_hashes = mix64(signatures.reshape(-1, settings.samples_per_band).sum(axis=1))
    return to_lists(
        band_hashes.view(np.int64), np.arange(len(offsets)) * settings.bands
    )


def _find_candidate_groups(
    vectors: DataFrame, settings: NearDuplicateConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return ``pivot, key, size`` rows for documents that share a bucket with a pivot other than themselves.

    Distinctive documents are removed from oversized buckets, and every document in such a bucket is also
    assigned to one small bucket per ``rare`` shingle. A distinctive document shares at least one rare shingle
    with every document similar to it.
    """
    band_candidates = _find_bucket_pivots(
        vectors, "bands", "texts > 1", settings, scratch
    )
    candidates = band_candidates.filter("NOT (crowded AND distinctive)")
    if not band_candidates.filter("crowded").isEmpty():
        oversized_bucket_vectors = vectors.join(
            band_candidates.filter("crowded"), "key", "left_semi"
        )
        candidates = candidates.union(
            _find_bucket_pivots(
                oversized_bucket_vectors,
                "rare",
                "texts > 1 AND any_distinctive",
                settings,
                scratch,
            )
        )
    return checkpoint_and_clean_shuffle(
        scratch,
        candidates.filter("key != pivot").select("pivot", "key", "size").distinct(),
    )


def _find_bucket_pivots(
    vectors: DataFrame,
    bucket_column: str,
    bucket_filter: str,
    settings: NearDuplicateConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each document's pivots from the buckets matching ``bucket_filter``, flagging oversized buckets.

    A document is pruned from a bucket if its shared weight is too low to match even the bucket's lowest-weight
    document. An oversized bucket is flagged as ``crowded`` only if it contains a distinctive document.
    """
    entries = vectors.select(
        "key",
        "total",
        "shared",
        "size",
        "distinctive",
        explode(bucket_column).alias("bucket"),
    )
    pivot_key = F.min(
        struct("distinctive", (-col("shared") / col("total")).alias("oddness"), "key")
    )["key"]
    buckets = entries.groupBy("bucket").agg(
        pivot_key.alias("pivot"),
        F.min("total").alias("lightest"),
        count("*").alias("texts"),
        F.max("distinctive").alias("any_distinctive"),
    )
    is_oversized = (col("any_distinctive") & (col("texts") > settings.crowd)).alias(
        "crowded"
    )
    buckets = checkpoint_and_clean_shuffle(
        scratch,
        buckets.filter(bucket_filter).select(
            "bucket", "pivot", "lightest", is_oversized
        ),
    )
    candidates = skew_safe_join(entries, buckets, "bucket", ["key"], "inner")
    can_match = col("shared") >= required_overlap(
        col("total"), col("lightest"), settings.threshold
    )
    return checkpoint_and_clean_shuffle(
        scratch,
        candidates.filter(can_match)
        .select("pivot", "key", "size", "crowded", "distinctive")
        .distinct(),
    )


def _verified_links(
    neighbours: DataFrame,
    vectors: DataFrame,
    settings: NearDuplicateConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges with the same connected components as the similar pairs within the candidate groups."""

    def count_blocks(df: DataFrame, count_column: str) -> DataFrame:
        num_blocks = least(
            ceil(F.sum(col("size") + _SHINGLES_PER_SLOT) / settings.block_shingles),
            count("*"),
        )
        return checkpoint_and_clean_shuffle(
            scratch, df.groupBy("pivot").agg(num_blocks.alias(count_column))
        )

    def hash_partition(count_column: str) -> Column:
        return pmod(xxhash64("key"), col(count_column))

    def assign_to_blocks(
        df: DataFrame, role: Column | str, **columns: Column
    ) -> DataFrame:
        for name, column in columns.items():
            df = df.withColumn(name, column)
        return df.select("pivot", "block", "party", "key", lit(role).alias("role"))

    block_counts = count_blocks(neighbours, "blocks")
    default_probe_block = lit(0).cast("long")
    members = assign_to_blocks(
        skew_safe_join(neighbours, block_counts, "pivot", ["key"]),
        "member",
        block=hash_partition("blocks"),
        party=default_probe_block,
    )
    pivots = assign_to_blocks(
        repeat_rows(block_counts, "blocks", "block"),
        "member",
        key=col("pivot"),
        party=default_probe_block,
    )
    block_results = checkpoint_and_clean_shuffle(
        scratch,
        _compare_within_blocks(members.union(pivots), vectors, settings.threshold),
    )
    edges = block_results.select("key", "root")

    multi_block_results = checkpoint_and_clean_shuffle(
        scratch,
        skew_safe_join(
            block_results, block_counts.filter("blocks > 1"), "pivot", ["key"], "inner"
        ),
    )
    unmatched = multi_block_results.filter("root != pivot")
    if not unmatched.isEmpty():
        candidates = skew_safe_join(
            multi_block_results.filter("key != pivot"),
            count_blocks(unmatched, "parties"),
            "pivot",
            ["key"],
            "inner",
        )
        probes = assign_to_blocks(
            repeat_rows(candidates.filter("root != pivot"), "blocks", "block"),
            "visitor",
            party=hash_partition("parties"),
        )
        targets = assign_to_blocks(
            repeat_rows(candidates, "parties", "party"),
            expr("if(root = pivot, 'connected host', 'host')"),
        )
        cross_block_results = _compare_within_blocks(
            checkpoint_and_clean_shuffle(scratch, probes.union(targets)),
            vectors,
            settings.threshold,
        )
        edges = edges.union(cross_block_results.select("key", "root"))
    return edges.filter("key != root")


def _compare_within_blocks(
    assignments: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Compare the documents in each ``pivot, block, party`` group and label each with its component's ``root``.

    Rows with the role ``member`` are compared with each other, and probes (``visitor``) with targets (``host``
    or ``connected host``). A ``connected host`` is already known to be connected to the pivot. The pivot is
    always the root of its component.
    """
    group_columns = ("pivot", "block", "party")

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in align_batches_to_groups(batches, *group_columns):
            elements, offsets = from_blobs(batch["shingles"], np.uint64)
            weights, _ = from_blobs(batch["weights"], np.float32)
            keys, pivots, totals = (
                batch[name].to_numpy() for name in ("key", "pivot", "total")
            )
            all_roles = batch["role"].to_numpy(zero_copy_only=False)
            roots = keys.copy()
            bounds = np.append(
                np.flatnonzero(
                    mark_group_starts(
                        *(batch[name].to_numpy() for name in group_columns)
                    )
                ),
                len(keys),
            )
            for start, stop in zip(bounds, bounds[1:]):
                entries = slice(offsets[start], offsets[stop])
                roles = all_roles[start:stop]
                group_offsets = offsets[start : stop + 1] - offsets[start]
                sets = WeightedSets(
                    elements[entries],
                    weights[entries],
                    group_offsets,
                    totals[start:stop],
                )
                label_keys = np.append(pivots[start], keys[start:stop])
                labels = np.where(
                    (roles == "connected host") | (label_keys[1:] == label_keys[0]),
                    0,
                    np.arange(1, len(label_keys)),
                )
                probes = np.flatnonzero((roles == "member") | (roles == "visitor"))
                sets.connect(
                    labels, probes, np.flatnonzero(roles != "visitor"), threshold
                )
                roots[start:stop] = label_keys[labels]
            yield {
                "pivot": pivots,
                "block": batch["block"],
                "key": keys,
                "size": np.diff(offsets),
                "root": roots,
            }

    assigned_vectors = skew_safe_join(
        assignments,
        vectors.select("key", "total", "shingles", "weights"),
        "key",
        group_columns,
        "inner",
    )
    sorted_vectors = assigned_vectors.repartition(*group_columns).sortWithinPartitions(
        *group_columns, col("key") != col("pivot"), "key"
    )
    return map_partitions(
        sorted_vectors,
        compare_partition,
        "pivot long, block long, key long, size long, root long",
    )
