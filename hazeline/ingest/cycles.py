"""Unattended incremental ingestion: each cycle loads runs with new responses and reports each failure once.

All progress is stored in the warehouse. A cycle is committed by its rows in ``ingest_cycles``, which is
written last, so an interrupted cycle is simply rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, zeroifnull

from hazeline.ingest.answers import compute_feed_outcomes
from hazeline.ingest.arrivals import apply_responses, deduplicate_responses
from hazeline.ingest.load import (
    LAST_LOAD_OUTCOMES,
    LAST_LOAD_REJECTIONS,
    LoadReport,
    record_rejections,
)
from hazeline.operators.lookup import with_join_hint
from hazeline.operators.ranking import get_max_id, last_n_per_key
from hazeline.session import run_concurrently
from hazeline.sources.compaction import compact
from hazeline.sources.feeds import FEEDS
from hazeline.sources.folders import ScratchSpace, scratch_space
from hazeline.sources.merge import upsert
from hazeline.sources.tables import TIMESTAMP_TYPE, Table
from hazeline.sources.warehouse import Warehouse

CYCLES = Table(
    "ingest_cycles",
    {
        "cycle": "int",
        "source": "string",
        "runs_taken": "bigint",
        "rows_processed": "bigint",
        "new_failures": "bigint",
    },
)
CYCLE_OUTCOMES = Table(
    "ingest_outcomes",
    {
        "cycle": "int",
        **LAST_LOAD_OUTCOMES.types,
        "run_at": TIMESTAMP_TYPE,
        "is_new_failure": "boolean",
    },
    key=("run_id", "source", "cycle"),
    partitioned_on="run_at",
)
_PROCESSED_RESPONSES = Table(
    "ingest_taken_responses",
    {"response_id": "bigint", "run_at": TIMESTAMP_TYPE, "cycle": "int"},
    ("response_id",),
    "run_at",
)


def load_new_runs(warehouse: Warehouse, landed: DataFrame) -> LoadReport:
    """Run one ingestion cycle over all ``landed`` responses. The resulting tables match a full load.

    Any run with a new response is processed, regardless of age, and validated against all its responses so far.
    The report's ``failed_runs`` counts only failures that are new since the previous cycle. Change detection
    scans all response IDs but parses no old bodies, and no raw table is written if there are no new responses.
    """
    for table in (CYCLES, _PROCESSED_RESPONSES):
        compact(warehouse, table)
    cycle = get_max_id(warehouse.read(CYCLES), "cycle") + 1
    processed = with_join_hint(
        warehouse.read(_PROCESSED_RESPONSES).filter(col("cycle") < cycle)
    )
    rejected = warehouse.read(LAST_LOAD_REJECTIONS).limit(0)
    with scratch_space(warehouse.spark) as scratch:
        unprocessed = scratch.save(
            landed.select("response_id", "run_at")
            .distinct()
            .join(processed, "response_id", "left_anti")
        )
        min_id, max_id = unprocessed.agg(
            F.min("response_id"), F.max("response_id")
        ).first()
        if min_id is not None:
            responses_in_range = deduplicate_responses(
                landed.filter(col("response_id").between(min_id, max_id))
            )
            calls = apply_responses(
                warehouse,
                responses_in_range.join(
                    with_join_hint(unprocessed), "response_id", "left_semi"
                ),
                scratch,
            )
            rejected, *_ = run_concurrently(
                warehouse.spark,
                lambda: record_rejections(
                    warehouse, calls, compute_feed_outcomes(calls)
                ),
                lambda: _record_outcomes(warehouse, calls, cycle, scratch),
                lambda: warehouse.append(
                    _PROCESSED_RESPONSES, unprocessed.withColumn("cycle", lit(cycle))
                ),
            )

    outcomes = warehouse.read(CYCLE_OUTCOMES).filter(col("cycle") == cycle)
    all_feeds = warehouse.spark.range(1).select(
        explode(lit([feed.source for feed in FEEDS])).alias("source")
    )
    totals = (
        outcomes.unionByName(all_feeds, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            count("run_id").alias("runs_taken"),
            zeroifnull(F.sum("rows_processed")).alias("rows_processed"),
            count_if("is_new_failure").alias("new_failures"),
        )
    )
    warehouse.append(CYCLES, totals.withColumn("cycle", lit(cycle)).coalesce(1))
    return LoadReport(outcomes, rejected, outcomes.filter("is_new_failure").count())


def _record_outcomes(
    warehouse: Warehouse, calls: DataFrame, cycle: int, scratch: ScratchSpace
) -> None:
    runs = calls.groupBy("run_id").agg(F.min("run_at").alias("run_at"))
    in_range = col("run_id").between(
        *calls.agg(F.min("run_id"), F.max("run_id")).first()
    )
    history = warehouse.read(CYCLE_OUTCOMES).filter(in_range & (col("cycle") < cycle))
    previous = last_n_per_key(history, ["run_id", "source"], ["cycle"]).selectExpr(
        "run_id", "source", "outcome AS before"
    )
    outcomes = (
        compute_feed_outcomes(calls)
        .join(runs, "run_id")
        .join(previous, ["run_id", "source"], "left")
    )
    is_new_failure = expr("outcome = 'failed' AND before IS DISTINCT FROM 'failed'")
    cycle_outcomes = outcomes.withColumns(
        {"cycle": lit(cycle), "is_new_failure": is_new_failure}
    )
    upsert(warehouse, CYCLE_OUTCOMES, scratch.save(cycle_outcomes))
