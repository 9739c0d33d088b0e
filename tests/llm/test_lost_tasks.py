"""Tests that retries are idempotent when a task fails after finishing its work, including file writes."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from hazeline.llm import chat, queries, warc
from hazeline.llm.near_duplicates import find_near_duplicates
from hazeline.llm.token_files import read_token_files, write_token_files
from tests.llm.support import documents, generate_text


@pytest.fixture
def lose_tasks(spark, monkeypatch, tmp_path_factory):
    """Yield a callable that makes the first attempt of every mapInArrow task fail after its last batch."""
    if (
        spark.sparkContext.master.startswith("local")
        and "," not in spark.sparkContext.master
    ):
        pytest.skip("this master does not try a task again")
    dataframe_class = type(spark.range(1))
    failure_marker_dir = tmp_path_factory.mktemp("losses")
    original_map_in_arrow = dataframe_class.mapInArrow

    def map_in_arrow_with_failure(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                Path(failure_marker_dir, str(TaskContext.get().taskAttemptId())).touch()
                raise RuntimeError("task lost")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    yield lambda: monkeypatch.setattr(
        dataframe_class, "mapInArrow", map_in_arrow_with_failure
    )
    assert any(failure_marker_dir.iterdir())


def test_retry_produces_same_token_files(spark, tmp_path, lose_tasks):
    def write_and_read_back(output_dir: str) -> list:
        docs_df = documents(spark, [generate_text(seed, 30) for seed in range(20)])
        write_token_files(
            docs_df,
            output_dir,
            queries.resolve_tokenizer_path(queries.WORD_TOKENIZER),
            2,
            shard_tokens=500,
        )
        return sorted(read_token_files(spark, output_dir).collect())

    baseline = write_and_read_back(f"{tmp_path}/undisturbed")
    lose_tasks()
    assert (
        write_and_read_back(f"{tmp_path}/disturbed") == baseline and len(baseline) == 20
    )


def test_retry_archives_each_page_exactly_once(spark, tmp_path, lose_tasks):
    pages_df = spark.range(6, numPartitions=2).selectExpr(
        "id AS page_id", "NULL AS url", "repeat(id % 2, 1000) AS html"
    )
    lose_tasks()
    assert warc.write_archives(pages_df, str(tmp_path)) == 6
    captures = (
        warc.read_archives(spark, str(tmp_path)).filter("page_id IS NOT NULL").collect()
    )
    expected = [
        (page_id, "response" if page_id >= 4 else "revisit") for page_id in range(6)
    ]
    assert sorted((row.page_id, row.record_type) for row in captures) == expected


def test_retry_preserves_turn_order_in_long_conversation(spark, lose_tasks):
    turns_df = spark.range(50, numPartitions=2).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "id AS text"
    )
    lose_tasks()
    segments = sorted(
        chat.format_conversations(turns_df, turns_per_segment=4).collect(),
        key=lambda row: row.segment,
    )
    assert [
        turn.text for turn in chat.parse_turns("".join(row.text for row in segments))
    ] == list(map(str, range(50)))


def test_retry_preserves_near_duplicate_clusters(spark, lose_tasks):
    texts = [
        generate_text(1, 100),
        generate_text(1, 99),
        generate_text(2, 100),
        generate_text(1, 100),
    ]
    lose_tasks()
    actual = find_near_duplicates(documents(spark, texts)).collect()
    assert {row.doc_id: row.class_id for row in actual} == {0: 0, 1: 0, 2: 2, 3: 0}
