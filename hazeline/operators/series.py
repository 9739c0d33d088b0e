"""Ordered window operations over heavily skewed series.

A window partitioned by key sends a whole series to one task. :class:`Series` first profiles the
series and splits any long ones into consecutive chunks that run in separate tasks. The state a chunk
needs from earlier chunks, a few trailing rows or a running aggregate, is supplied separately, so
results do not depend on the chunk boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    explode,
    floor,
    get,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hazeline.operators.lookup import skew_safe_join
from hazeline.operators.ranking import last_n_per_key
from hazeline.sources.folders import ScratchSpace

CHUNK_COLUMN = "_series_piece"

# A series is long if it exceeds this fraction of all rows, with the threshold clamped to the bounds below.
LONG_SERIES_FRACTION = 0.01
MIN_LONG_ROWS, MAX_LONG_ROWS = 20_000, 1_000_000

# Long series are split into chunks of about a third of that threshold, each spanning this many sampled positions.
_POSITIONS_PER_CHUNK = 10

# Chunk length for range windows, as a multiple of the lookback. One row in this many is duplicated.
_LOOKBACKS_PER_CHUNK = 7


@dataclass(frozen=True, eq=False)
class Series:
    """Rows grouped by ``keys`` and ordered by ``order``, none of which may be null."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    #: One row per split series: its key hash (``_series``) and ascending chunk start boundaries (``_cuts``).
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Series":
        """Compute chunk boundaries, reading only the key and order columns.

        Only long series are sampled, each in proportion to its length, so chunks keep their size as the table
        grows. The result can be reused for other data with a similar distribution of key and order values.
        """
        unsplit = cls(tuple(keys), tuple(order))
        row_counts = rows.groupBy(unsplit._hash()).count()
        max_rows, total_rows = row_counts.agg(F.max("count"), F.sum("count")).first()
        threshold = min(
            max(int((total_rows or 0) * LONG_SERIES_FRACTION), MIN_LONG_ROWS),
            MAX_LONG_ROWS,
        )
        if not total_rows or max_rows <= threshold:
            return unsplit
        sampled = rows.select(*keys, *order, unsplit._hash()).sample(
            min(3 * _POSITIONS_PER_CHUNK / threshold, 1.0), seed=1
        )
        long_series = row_counts.filter(col("count") > threshold)
        return unsplit.cut_at(
            sampled.join(long_series, "_series", "left_semi"), _POSITIONS_PER_CHUNK
        )

    def cut_at(self, positions: DataFrame, every: int = 1) -> "Series":
        """Split each series at each ``every``-th of its ``positions``, saving the boundaries to scratch space."""
        sorted_positions = sort_array(collect_set(struct(*self.order)))
        boundaries = F.filter(sorted_positions, lambda _, index: index % every == 0)
        cuts = ScratchSpace(positions.sparkSession).save(
            positions.groupBy(self._hash()).agg(boundaries.alias("_cuts"))
        )
        return replace(
            self, cuts=cuts, most_cuts=cuts.agg(F.max(size("_cuts"))).first()[0] or 0
        )

    @property
    def is_cut(self) -> bool:
        return self.cuts is not None

    @property
    def piece_keys(self) -> list[str]:
        """The columns that identify a chunk after :meth:`in_pieces`."""
        return [*self.keys, CHUNK_COLUMN] if self.is_cut else list(self.keys)

    def earlier_pieces(self, *extra_keys: str) -> WindowSpec:
        """Return a window over a series' earlier chunks. Expects one summary row per chunk and ``extra_keys`` value."""
        window = Window.partitionBy(*self.keys, *extra_keys).orderBy(CHUNK_COLUMN)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def in_pieces(self, rows: DataFrame) -> DataFrame:
        """If any series is split, add each row's chunk ID: the number of its series' boundaries at or before it."""
        return self._labelled(rows, "left") if self.is_cut else rows

    def look_back(
        self,
        rows: DataFrame,
        depth: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add ``build_columns(window)``, whose values may depend on up to ``depth`` preceding rows."""
        window_columns = dict(build_columns(self._window()))
        if not self.is_cut:
            return rows.withColumns(window_columns)
        return _evaluate_with_overlap(
            self.in_pieces(rows), self._lead_ins(rows, depth), window_columns
        )

    def accumulate(
        self,
        rows: DataFrame,
        agg_func: Callable[[str], Column],
        value_col: str,
        output_col: str,
    ) -> DataFrame:
        """Add ``output_col``: ``agg_func`` (e.g. sum or max) of ``value_col`` over all preceding rows of the series."""
        window_columns = {
            output_col: agg_func(value_col).over(
                self._window().rowsBetween(Window.unboundedPreceding, -1)
            )
        }
        if not self.is_cut:
            return rows.withColumns(window_columns)
        chunk_totals = (
            self._labelled(rows, "inner")
            .groupBy(*self.piece_keys)
            .agg(agg_func(value_col).alias(value_col))
        )
        # One row per chunk carries the aggregate of all earlier chunks. Its order columns are null, so it sorts first.
        carry_rows = chunk_totals.withColumn(
            value_col, agg_func(value_col).over(self.earlier_pieces())
        )
        return _evaluate_with_overlap(self.in_pieces(rows), carry_rows, window_columns)

    def _lead_ins(self, rows: DataFrame, depth: int) -> DataFrame:
        """Return copies of the ``depth`` rows before each chunk, tagged with that chunk's ID.

        A row is copied to every chunk that starts within ``depth`` rows after it, so the overlap
        can span several short chunks.
        """
        tails = last_n_per_key(
            self._labelled(rows, "inner"), self.piece_keys, self.order, depth
        )
        lookahead = (
            Window.partitionBy(*self.keys).orderBy(*self.order).rowsBetween(1, depth)
        )
        with_targets = tails.withColumn(
            "_takers",
            array_remove(collect_set(CHUNK_COLUMN).over(lookahead), col(CHUNK_COLUMN)),
        )
        return with_targets.withColumn(CHUNK_COLUMN, explode("_takers")).drop("_takers")

    def _labelled(self, rows: DataFrame, how: str) -> DataFrame:
        """Assign a chunk ID to each row. An inner join keeps only the rows of split series.

        The binary search is unrolled into projections, so generated code reads the boundaries without copying them.
        """
        hashed = rows.select("*", self._hash())
        position = struct(*self.order)
        chunk_id = col(CHUNK_COLUMN)
        chunked = skew_safe_join(
            hashed, self.cuts, "_series", self.order, how
        ).withColumn(CHUNK_COLUMN, lit(0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            reached_boundary = get("_cuts", chunk_id + ((1 << bit) - 1)) <= position
            chunked = chunked.withColumn(
                CHUNK_COLUMN, chunk_id + when(reached_boundary, 1 << bit).otherwise(0)
            )
        return chunked.drop("_series", "_cuts")

    def _hash(self) -> Column:
        """Hash the series keys. Collisions are harmless: colliding series just share chunk boundaries."""
        return xxhash64(*self.keys).alias("_series")

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.piece_keys).orderBy(*self.order)


def profile_city_series(hours: DataFrame) -> Series:
    """Profile the rows as one series per city, ordered by observation time."""
    return Series.measure(hours, ["city_id"], ["observation_time"])


def with_range_window(
    rows: DataFrame,
    keys: Sequence[str],
    clock: Column,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add ``build_columns(window)``, whose values may depend on rows up to ``lookback`` earlier on ``clock``.

    ``clock`` is an integer column. Series are split at fixed intervals of it, and a row within ``lookback``
    of the next boundary is also copied into the chunk that starts there.
    """
    chunk_length = _LOOKBACKS_PER_CHUNK * lookback
    row_chunk, last_chunk = (
        floor((col("_clock") + offset) / chunk_length) for offset in (0, lookback)
    )
    padded = rows.withColumn("_clock", clock).withColumn(
        CHUNK_COLUMN, explode(sequence(row_chunk, last_chunk))
    )
    window = Window.partitionBy(*keys, CHUNK_COLUMN).orderBy("_clock")
    return (
        padded.withColumns(dict(build_columns(window)))
        .filter(col(CHUNK_COLUMN) == row_chunk)
        .drop("_clock", CHUNK_COLUMN)
    )


def _evaluate_with_overlap(
    chunks: DataFrame, overlap: DataFrame, window_columns: dict[str, Column]
) -> DataFrame:
    """Evaluate window columns with overlap rows added to each chunk, then drop the overlap rows."""
    padded = chunks.unionByName(
        overlap.withColumn("_borrowed", lit(True)), allowMissingColumns=True
    )
    return (
        padded.withColumns(window_columns)
        .filter(isnull("_borrowed"))
        .drop("_borrowed", CHUNK_COLUMN)
    )
