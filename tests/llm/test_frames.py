"""Tests for the DataFrame helpers used by the corpus operators."""

from pyspark.sql.functions import collect_list, sort_array

from hazeline.llm.frames import repeat_rows


def test_repeat_rows_assigns_each_copy_index_once(spark):
    counts = [1, 2, 1 << 14, (1 << 14) + 1, 50_000]
    repeated_df = repeat_rows(
        spark.createDataFrame([(count, -1) for count in counts], "n long, copy long"),
        "n",
        "copy",
    )
    actual = repeated_df.groupBy("n").agg(sort_array(collect_list("copy"))).collect()
    assert dict(actual) == {count: list(range(count)) for count in counts}
