"""Detect benchmark contamination in a corpus by greedy string tiling, which also catches reordered passages.

Tokens are case-insensitive runs of letters and digits. A *seed* is a token n-gram of the minimum tile
length, so every tile consists of seeds that occur in both texts.

1. Each document's seeds are prefiltered against a bitmap of the benchmark's seeds.
2. A join on seeds finds the candidate (document, item) pairs with enough overlap to reach the threshold.
3. Each candidate item is tiled against only the document tokens covered by shared seeds, so a page that lists a
   whole benchmark is never copied per item. The item's coverage is the fraction of its tokens that lie in tiles.

Both pruning steps are exact: they never introduce false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    floor,
    inline,
    lit,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hazeline.llm.arrays import to_lists
from hazeline.llm.batches import map_batches
from hazeline.llm.frames import (
    left_join_as_struct,
    checkpoint_and_clean_shuffle,
    as_text,
    with_struct_fields,
    with_row_keys,
)
from hazeline.llm.tiling import find_greedy_tiles
from hazeline.llm.words import TextBatch
from hazeline.operators.lookup import skew_safe_join
from hazeline.sources.folders import ScratchSpace, scratch_space

MIN_TILE_TOKENS = 4
MIN_COVERAGE = 0.5

# The filter is a fixed 16 MB. A larger benchmark only lets more false positives through to the join.
_FILTER_BITS = 27
# A seed that occurs in more items than this is treated as template boilerplate.
_TEMPLATE_ITEMS = 8
# Sentinel that separates non-adjacent tokens of a document.
_GAP_TOKEN = 0

_HIT_SCHEMA = "key long, seed long, first long, start long, end long"
_MATCH_SCHEMA = "key long, item_id long, coverage double, tiles array<struct<start: long, end: long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile: int = MIN_TILE_TOKENS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Flag the documents whose tiles of at least ``min_tile`` tokens cover ``min_coverage`` of a benchmark item.

    Adds ``contaminated`` and ``n_items``, the number of distinct items matched. ``item_id``, ``coverage`` and
    ``tiles`` (code-point ranges in the document) describe the item with the highest coverage (ties broken by lowest
    id), and are null for a clean document. ``benchmark`` must have ``item_id`` and ``text`` columns.

    Null text is treated as empty, and an item or document of fewer than ``min_tile`` tokens matches nothing. Items are
    deduplicated by token sequence. Every row of ``docs`` is checked on its full text, regardless of its ``doc_id``.
    """
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError("min_tile must be positive and min_coverage in (0, 1]")
    keyed_docs, key_col = with_row_keys(docs, "doc_id")
    with scratch_space(docs.sparkSession) as scratch:
        items = checkpoint_and_clean_shuffle(
            scratch, _prepare_benchmark_items(benchmark, min_tile)
        )
        seed_index = checkpoint_and_clean_shuffle(
            scratch, _build_seed_index(items, min_tile, min_coverage, scratch)
        )
        texts = keyed_docs.select(col(key_col).alias("key"), as_text().alias("text"))
        hits = checkpoint_and_clean_shuffle(
            scratch, _find_seed_hits(texts, _build_seed_bitmap(items), min_tile)
        )

        hit_counts = (
            skew_safe_join(hits, seed_index, "seed", ["key", "first"], "inner")
            .groupBy("key", "item", "needed")
            .count()
        )
        pairs = checkpoint_and_clean_shuffle(
            scratch,
            hit_counts.filter(col("count") * min_tile >= col("needed")).select(
                "key", "item"
            ),
        )
        matches = _verify_pairs_by_tiling(pairs, hits, items, min_tile, min_coverage)

        best_match = F.min(
            struct((-col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
        )
        summary = matches.groupBy("key").agg(
            count("*").alias("n_items"), best_match.alias("best")
        )
        results = checkpoint_and_clean_shuffle(
            ScratchSpace(docs.sparkSession), summary.select("key", "n_items", "best.*")
        )

    joined, result_col = left_join_as_struct(keyed_docs, key_col, results)
    result = col(result_col)
    flags = result.isNotNull().alias("contaminated"), coalesce(
        result["n_items"], lit(0)
    ).alias("n_items")
    details = (result[field].alias(field) for field in ("item_id", "coverage", "tiles"))
    return with_struct_fields(joined, struct(*flags, *details)).drop(
        key_col, result_col
    )


def _prepare_benchmark_items(benchmark: DataFrame, min_tile: int) -> DataFrame:
    """Tokenize and deduplicate the benchmark items, returning their tokens and seeds keyed by ``item``."""

    def tokenize(batch: pa.RecordBatch) -> dict:
        words = TextBatch(batch["text"]).words("alphanumeric")
        seeds, _, offsets = words.ngrams(min_tile)
        tokens = to_lists(words.hashes.view(np.int64), words.offsets)
        return {
            "item_id": batch["item_id"],
            "tokens": tokens,
            "seeds": to_lists(seeds.view(np.int64), offsets),
        }

    texts = benchmark.select(col("item_id").cast("long"), as_text().alias("text"))
    items = map_batches(
        texts, tokenize, "item_id long, tokens array<long>, seeds array<long>"
    )
    distinct_items = items.groupBy("tokens", "seeds").agg(
        F.min("item_id").alias("item_id")
    )
    return distinct_items.withColumn("item", xxhash64("tokens"))


def _build_seed_index(
    items: DataFrame, min_tile: int, min_coverage: float, scratch: ScratchSpace
) -> DataFrame:
    """Build an inverted index from seed to item, with the number of document tokens the item's seeds must cover.

    Template seeds would pair every document that contains the template with every item. If they alone cannot reach
    an item's threshold, only its other seeds are indexed, and the template tokens are subtracted from the requirement.
    """
    seeds = items.select(
        "item", size("tokens").alias("size"), posexplode("seeds").alias("first", "seed")
    )
    seed_counts = (
        items.select(explode(array_distinct("seeds")).alias("seed"))
        .groupBy("seed")
        .count()
    )
    template_seeds = checkpoint_and_clean_shuffle(
        scratch,
        seed_counts.filter(col("count") > _TEMPLATE_ITEMS).select(
            "seed", lit(True).alias("common")
        ),
    )
    flagged_seeds = skew_safe_join(seeds, template_seeds, "seed", ["item"])

    template_positions = collect_list(
        when(col("common"), sequence("first", col("first") + (min_tile - 1)))
    )
    per_item = flagged_seeds.groupBy("item", "size").agg(
        size(array_distinct(flatten(template_positions))).alias("granted"),
        collect_set(struct("seed", "common")).alias("seeds"),
    )
    n_required = floor(col("size") * min_coverage)
    n_excluded = when(col("granted") < n_required, col("granted")).otherwise(0)
    postings = per_item.select(
        "item",
        (n_required - n_excluded).alias("needed"),
        n_excluded.alias("granted"),
        inline("seeds"),
    )
    return postings.filter("granted = 0 OR common IS NULL").select(
        "seed", "item", "needed"
    )


def _build_seed_bitmap(items: DataFrame) -> np.ndarray:
    """Build a bitmap, stored as 64-bit words, indexed by the leading bits of each seed hash."""
    slots = items.select(explode("seeds").alias("seed")).select(
        shiftrightunsigned("seed", 64 - _FILTER_BITS).alias("slot")
    )
    slots_by_word = slots.groupBy(shiftright("slot", 6).alias("cell"))
    nonzero_words = slots_by_word.agg(
        expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
    ).toArrow()
    bitmap = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    bitmap[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _find_seed_hits(texts: DataFrame, bitmap: np.ndarray, min_tile: int) -> DataFrame:
    """Return each seed that passes the bitmap filter, with its first token's index and its code-point range."""
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def scan_batch(batch: pa.RecordBatch) -> dict:
        words = TextBatch(batch["text"]).words("alphanumeric")
        seeds, first_token_idx, offsets = words.ngrams(min_tile)
        slots = (seeds >> (64 - _FILTER_BITS)).view(np.int64)
        hit_idx = np.flatnonzero(
            broadcast_bitmap.value.take(slots >> 6) >> (slots & 63) & 1
        )
        first_token_idx = first_token_idx[hit_idx]
        row_idx = np.searchsorted(offsets, hit_idx, "right") - 1
        return {
            "key": batch["key"].take(row_idx),
            "seed": seeds.view(np.int64)[hit_idx],
            "first": first_token_idx - words.offsets[row_idx],
            "start": words.starts[first_token_idx] - words.text_starts[row_idx],
            "end": words.ends[first_token_idx + (min_tile - 1)]
            - words.text_starts[row_idx],
        }

    return map_batches(texts, scan_batch, _HIT_SCHEMA, 1 << 18)


def _verify_pairs_by_tiling(
    pairs: DataFrame,
    hits: DataFrame,
    items: DataFrame,
    min_tile: int,
    min_coverage: float,
) -> DataFrame:
    """Return the (document, item) pairs whose tile coverage is at least ``min_coverage``."""

    def verify_batch(batch: pa.RecordBatch) -> list[dict]:
        matches = []
        for pair in batch.to_pylist():
            excerpt, hit_by_pos = _build_excerpt(
                pair["hits"], pair["tokens"], pair["seeds"], min_tile
            )
            tiles = find_greedy_tiles(pair["tokens"], excerpt, min_tile)
            coverage = sum(tile.length for tile in tiles) / len(pair["tokens"])
            if coverage >= min_coverage:
                spans = sorted(
                    (
                        hit_by_pos[pos]["start"],
                        hit_by_pos[pos + length - min_tile]["end"],
                    )
                    for _, pos, length in tiles
                )
                matches.append(
                    {
                        "key": pair["key"],
                        "item_id": pair["item_id"],
                        "coverage": coverage,
                        "tiles": spans,
                    }
                )
        return matches

    pair_seeds = skew_safe_join(
        pairs, items.select("item", "seeds"), "item", ["key"], "inner"
    )
    pair_hits = pair_seeds.withColumn("seed", explode(array_distinct("seeds"))).join(
        hits, ["key", "seed"]
    )
    sorted_hits = sort_array(collect_list(struct("first", "seed", "start", "end")))
    candidates = pair_hits.groupBy("key", "item").agg(sorted_hits.alias("hits"))
    return map_batches(
        skew_safe_join(candidates, items, "item", ["key"], "inner", outline=pairs),
        verify_batch,
        _MATCH_SCHEMA,
    )


def _build_excerpt(
    hits: list[dict], item_tokens: list[int], item_seeds: list[int], min_tile: int
) -> tuple[list[int], dict]:
    """Return the document tokens covered by ``hits``, and the hits keyed by their start position in that excerpt."""
    item_pos_by_seed = {seed: item_pos for item_pos, seed in enumerate(item_seeds)}
    excerpt, hit_by_pos, prev_end = [], {}, 0
    for hit in hits:
        if hit["first"] > prev_end:
            excerpt.append(_GAP_TOKEN)
        item_pos = item_pos_by_seed[hit["seed"]]
        excerpt += item_tokens[
            item_pos + max(prev_end - hit["first"], 0) : item_pos + min_tile
        ]
        hit_by_pos[len(excerpt) - min_tile], prev_end = hit, hit["first"] + min_tile
    return excerpt, hit_by_pos
