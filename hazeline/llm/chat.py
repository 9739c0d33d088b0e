r"""ChatML formatting with round-trip validation against the following grammar.

    conversation := turn*
    turn         := "<|im_start|>" role "\n" text "<|im_end|>\n"

Roles and text cannot contain control tokens, and roles cannot contain newlines. A control token in text is
escaped by adding a backslash after its ``<``; roles are percent-encoded. Content is escaped only when
needed for the parser to recover the original, so nearly all of it is left unchanged.
"""

import hashlib
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, xxhash64

from hazeline.llm.batches import map_batches, map_partitions
from hazeline.llm.frames import checkpoint_and_clean_shuffle, as_text
from hazeline.operators.lookup import skew_safe_join
from hazeline.sources.folders import ScratchSpace

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_SEGMENT = 256

_CONTROL_TOKEN_SUFFIX = r"\|(?:im_start|im_end|endoftext)\|>"
_CONTROL_TOKEN_RE = re.compile(f"<{_CONTROL_TOKEN_SUFFIX}")
_CONTROL_OR_ESCAPED_TOKEN_RE = re.compile(rf"<(?=\\*+{_CONTROL_TOKEN_SUFFIX})")
_ESCAPED_TOKEN_RE = re.compile(rf"<\\(?=\\*+{_CONTROL_TOKEN_SUFFIX})")

_ROWS_PER_BATCH = 256
_SEGMENT_SCHEMA = """conv_id long, segment long, n_turns long, n_escaped long, text string,
    loss_spans array<struct<start: long, end: long>>"""
_TURN_SCHEMA = "conv_id long, segment long, position int, role string, text string"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class Turn(NamedTuple):
    role: str
    text: str


class RenderResult(NamedTuple):
    text: str
    loss_spans: list[tuple[int, int]]
    n_escaped: int


def escape(text: str) -> str:
    return _CONTROL_OR_ESCAPED_TOKEN_RE.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED_TOKEN_RE.sub("<", text)


def parse_turns(formatted: str) -> list[Turn] | None:
    """Parse formatted text into turns, or return None if it does not match the grammar."""
    turns, position = [], 0
    while position < len(formatted):
        role_start = position + len(TURN_START)
        token_match = (
            _CONTROL_TOKEN_RE.search(formatted, role_start)
            if formatted.startswith(TURN_START, position)
            else None
        )
        if not token_match or not formatted.startswith(
            f"{TURN_END}\n", token_match.start()
        ):
            return None
        role, line_break, text = formatted[role_start : token_match.start()].partition(
            "\n"
        )
        if not line_break:
            return None
        turns.append(Turn(unquote(role), unescape(text)))
        position = token_match.end() + 1
    return turns


def render_turns(
    turns: Sequence[Turn], loss_roles: Collection[str] = ("assistant",)
) -> RenderResult:
    """Format each turn with the minimal escaping that round-trips, then validate the full output."""
    parts = []
    loss_spans = []
    length = 0
    n_escaped = 0
    for turn in turns:
        encoded_turn = next(
            variant
            for variant in _iter_escape_variants(turn)
            if parse_turns(_format_turn(variant)) == [turn]
        )
        parts.append(_format_turn(encoded_turn))
        if turn.role in loss_roles:
            start = length + len(TURN_START) + len(encoded_turn.role) + 1
            loss_spans.append((start, start + len(encoded_turn.text)))
        length += len(parts[-1])
        n_escaped += encoded_turn != turn
    formatted = "".join(parts)
    if parse_turns(formatted) != list(turns):
        raise ValueError("the formatted conversation does not parse back to its turns")
    return RenderResult(formatted, loss_spans, n_escaped)


def _iter_escape_variants(turn: Turn) -> Iterator[Turn]:
    yield turn
    yield Turn(turn.role, escape(turn.text))
    yield Turn(quote(turn.role, safe=""), escape(turn.text))


def _format_turn(turn: Turn) -> str:
    return f"{TURN_START}{turn.role}\n{turn.text}{TURN_END}\n"


def format_conversations(
    turns_df: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as training text with a loss mask.

    Each output row is a segment of at most ``turns_per_segment`` turns. A conversation within that limit is one
    segment, flagged ``whole``. Longer conversations are range-partitioned across tasks, even if rows tie or are
    duplicates, and can be reassembled by concatenating ``text`` in ``segment`` order; only the segment boundaries
    can vary between runs. ``loss_spans`` holds the code-point ranges of the text from ``loss_roles``, and
    ``n_escaped`` counts the turns that needed escaping.

    A null role or text is treated as an empty string. Null turn numbers sort last, ties are broken by role and
    then text, and duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input produces no rows.
    """
    df = turns_df.select(
        col("conv_id").cast("long"),
        "turn",
        as_text("role").alias("role"),
        as_text().alias("text"),
    )
    # Hash the id to get a non-null join key. At worst, a collision treats a short conversation as a long one.
    df = df.withColumn("key", xxhash64("conv_id"))
    turn_counts_df = df.groupBy("key").count()
    long_keys_df = checkpoint_and_clean_shuffle(
        ScratchSpace(turns_df.sparkSession),
        turn_counts_df.filter(col("count") > turns_per_segment).select("key"),
    )
    # The last sort key only breaks ties between identical rows, so heavy duplication does not skew one task.
    sort_keys = "conv_id", asc_nulls_last("turn"), "role", "text", "origin"
    df = df.withColumn("origin", spark_partition_id())
    short_df, long_df = (
        skew_safe_join(df, long_keys_df, "key", ["turn", "origin"], how).drop("key")
        for how in ("left_anti", "left_semi")
    )

    def render_segments(sorted_rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, conv_rows in groupby(sorted_rows, itemgetter("conv_id")):
            for segment, chunk in enumerate(
                _iter_chunks(conv_rows, turns_per_segment),
                TaskContext.get().partitionId() << 32,
            ):
                rendered = render_turns(
                    [Turn(row["role"], row["text"]) for row in chunk], loss_roles
                )
                yield dict(
                    conv_id=conv_id,
                    segment=segment,
                    n_turns=len(chunk),
                    **rendered._asdict(),
                )

    def format_partitions(partitioned_df: DataFrame) -> DataFrame:
        return _map_rows(
            partitioned_df.sortWithinPartitions(*sort_keys).select(
                "conv_id", "role", "text"
            ),
            render_segments,
            _SEGMENT_SCHEMA,
        )

    whole_df = format_partitions(short_df.repartition("conv_id")).withColumns(
        {"segment": lit(0), "whole": lit(True)}
    )
    return whole_df.union(
        format_partitions(long_df.repartitionByRange(*sort_keys)).withColumn(
            "whole", lit(False)
        )
    )


def parse_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted segments into one row per turn; ``position`` is the turn's index within its segment."""

    def parse_batch(batch: pa.RecordBatch) -> list[dict]:
        return [
            {**row, "position": position, **turn._asdict()}
            for row in batch.to_pylist()
            for position, turn in enumerate(_parse_segment(row))
        ]

    return map_batches(
        formatted_df.select("conv_id", "segment", "text"), parse_batch, _TURN_SCHEMA
    )


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute SHA-256 digests for each conversation using only its formatted segments.

    ``turns_sha256`` covers the role and text of each parsed turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. A ``whole`` conversation is not shuffled. SHA-256
    cannot be parallelized, so the segments of a long conversation are streamed sequentially through one task.
    """
    sorted_segments_df = (
        formatted_df.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )

    def compute_digests(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, segments in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
            for segment in segments:
                counts["formatted_chars"] += len(segment["text"])
                for turn in _parse_segment(segment):
                    turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                    counts["n_turns"] += 1
                for span in segment["loss_spans"]:
                    loss_text = unescape(segment["text"][span["start"] : span["end"]])
                    loss_hash.update(loss_text.encode())
                    counts["loss_chars"] += len(loss_text)
            yield dict(
                conv_id=conv_id,
                turns_sha256=turns_hash.hexdigest(),
                loss_sha256=loss_hash.hexdigest(),
                **counts,
            )

    return _map_rows(
        formatted_df.filter("whole"), compute_digests, _DIGEST_SCHEMA
    ).union(_map_rows(sorted_segments_df, compute_digests, _DIGEST_SCHEMA))


def _parse_segment(segment: dict) -> list[Turn]:
    turns = parse_turns(segment["text"] or "")
    if turns is None:
        raise ValueError(f"conversation {segment['conv_id']} breaks the chat grammar")
    return turns


def _map_rows(
    df: DataFrame, function: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        return _iter_chunks(
            function(row for batch in batches for row in batch.to_pylist()),
            _ROWS_PER_BATCH,
        )

    return map_partitions(df, process_partition, schema)


def _iter_chunks(items: Iterator[dict], size: int) -> Iterator[list[dict]]:
    while chunk := list(islice(items, size)):
        yield chunk
