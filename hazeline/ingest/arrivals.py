"""Load feed responses incrementally, producing the same final state as a single full load.

A run's responses can span any number of batches, and there is no completion marker. A run is therefore
loaded as soon as it passes validation and revalidated whenever more of its responses arrive: a late failure
rolls back its rows, and a late successful retry loads them. This requires three kinds of state table:

* the received responses, with their validation results;
* the responses currently marked as loaded;
* per raw table, the *candidates*: every row from a valid response, plus any pre-existing row that was
  stored before a batch first wrote its key.

A batch reads only the state partitions it can affect, and replaying a batch adds no rows to them.
State is never evicted, since any run can still fail, but small files are compacted.
Keys go through ``with_join_hint`` before a join, which bounds how many pass through the driver.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from hazeline.ingest.answers import (
    select_final_responses,
    compute_feed_outcomes,
    inspect_responses,
    filter_loaded_responses,
    filter_valid_responses,
    join_cities,
)
from hazeline.ingest.load import (
    extract_feed_rows,
    get_covered_weeks,
    join_response_bodies,
    get_write_order,
)
from hazeline.ingest.request_log import append_to_log
from hazeline.operators.lookup import fits_broadcast_by_count, with_join_hint
from hazeline.operators.ranking import first_n_per_key, last_n_per_key
from hazeline.session import run_concurrently
from hazeline.sources.compaction import compact
from hazeline.sources.feeds import FEEDS, Feed
from hazeline.sources.folders import ScratchSpace
from hazeline.sources.merge import replace_by_key
from hazeline.sources.tables import API_REQUESTS, CITIES, FEED_RESPONSES, Table
from hazeline.sources.warehouse import (
    Warehouse,
    should_repartition_by_week,
    collect_partitions,
    weeks_of,
)

# Alert IDs carry no time information, so alert candidates are bucketed by a hash of the ID.
_ALERT_BUCKETS = 32

_RECEIVED_RESPONSES = Table(
    "stream_received_responses",
    {
        **FEED_RESPONSES.types,
        "city_name": "string",
        "is_served": "boolean",
        "is_good": "boolean",
        "problem": "string",
        "row_count": "int",
        "days": "array<date>",
    },
    key=("run_id", "response_id"),
    partitioned_on="run_at",
)
_LOADED_RESPONSES = Table(
    "stream_loaded_answers",
    FEED_RESPONSES.types_of("run_id", "response_id", "run_at"),
    key=("run_id", "response_id"),
    partitioned_on="run_at",
)


def apply_responses(
    warehouse: Warehouse, batch: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Apply a batch so that the warehouse matches a full load of all responses received so far.

    Returns the current calls of the batch's runs, without bodies, materialized in ``scratch``.
    """
    spark = warehouse.spark
    tables_to_compact = (
        _RECEIVED_RESPONSES,
        API_REQUESTS,
        *map(_get_candidate_table, FEEDS),
    )
    run_concurrently(
        spark, *(partial(compact, warehouse, table) for table in tables_to_compact)
    )
    arrived = scratch.save(
        join_cities(
            inspect_responses(deduplicate_responses(batch)),
            batch,
            warehouse.read(CITIES),
        )
    )
    runs = arrived.select("run_id").distinct()
    candidate_tasks = [
        partial(
            _add_candidates, warehouse, feed, filter_valid_responses(arrived), scratch
        )
        for feed in FEEDS
    ]
    (responses, calls), *_ = run_concurrently(
        spark,
        partial(_revalidate_runs, warehouse, arrived, runs, scratch),
        *candidate_tasks,
    )

    reconcile_tasks = [
        partial(_reconcile_table, warehouse, feed, responses, runs, scratch)
        for feed in FEEDS
    ]
    run_concurrently(
        spark, partial(_reconcile_request_log, warehouse, responses), *reconcile_tasks
    )
    return calls


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    return first_n_per_key(responses, FEED_RESPONSES.key, FEED_RESPONSES.key)


def _get_candidate_table(feed: Feed) -> Table:
    """Return a feed's candidate table. Pre-existing rows have no response ID; only pre-existing alerts have a body."""
    lineage_types = {
        "response_id": "bigint",
        "run_id": "bigint",
        "city_name": "string",
        "position": "int",
    }
    name = f"stream_candidate_{feed.table.name}"
    types = {**feed.table.types, **lineage_types}
    key = feed.table.key
    if feed.is_hourly:
        return Table(name, types, key, feed.table.partitioned_on)
    return Table(name, types, key, "alert_id", buckets=_ALERT_BUCKETS)


def _revalidate_runs(
    warehouse: Warehouse, arrived: DataFrame, runs: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Record new responses and update the load state of their runs. Returns the valid responses and the calls."""
    # Unlike the join, a range filter on run_id lets the scan skip files from earlier runs.
    in_range = col("run_id").between(
        *runs.agg(F.min("run_id"), F.max("run_id")).first()
    )
    new_responses = arrived.join(
        warehouse.read(_RECEIVED_RESPONSES).filter(in_range), "response_id", "left_anti"
    )
    warehouse.append(_RECEIVED_RESPONSES, new_responses, weeks_of(arrived, "run_at"))
    responses = (
        warehouse.read(_RECEIVED_RESPONSES)
        .filter(in_range)
        .join(runs, "run_id", "left_semi")
    )
    calls = scratch.save(
        select_final_responses(responses.drop("request_url", "response_json", "days"))
    )
    loaded = filter_loaded_responses(calls, compute_feed_outcomes(calls)).select(
        _LOADED_RESPONSES.columns
    )
    replace_by_key(
        warehouse,
        _LOADED_RESPONSES,
        runs,
        loaded,
        partial(weeks_of, responses, "run_at"),
    )
    return filter_valid_responses(responses), calls


def _add_candidates(
    warehouse: Warehouse, feed: Feed, responses: DataFrame, scratch: ScratchSpace
) -> None:
    """Append candidate rows from new responses, plus the pre-existing rows for keys seen for the first time."""
    table = feed.table
    candidate_table = _get_candidate_table(feed)
    key = list(feed.table.key)
    rows = scratch.save(extract_feed_rows(responses, feed))
    if not (partitions := collect_partitions(rows, candidate_table)):
        return
    existing_candidates = with_join_hint(warehouse.read(candidate_table, partitions))
    new_keys = with_join_hint(
        scratch.save(
            rows.select(key).distinct().join(existing_candidates, key, "left_anti")
        )
    )

    def read_preexisting_rows(weeks: set[str] | None) -> DataFrame:
        return warehouse.read(table, weeks).join(new_keys, key, "left_semi")

    preexisting_rows = read_preexisting_rows(
        partitions
        if feed.is_hourly
        else collect_partitions(read_preexisting_rows(None), table)
    )
    new_candidates = rows.join(
        existing_candidates, [*key, "response_id", "position"], "left_anti"
    )
    should_repartition = not feed.is_hourly or should_repartition_by_week(partitions)
    warehouse.append(
        candidate_table,
        new_candidates.unionByName(preexisting_rows, allowMissingColumns=True),
        partitions,
        should_repartition,
    )


def _reconcile_table(
    warehouse: Warehouse,
    feed: Feed,
    responses: DataFrame,
    runs: DataFrame,
    scratch: ScratchSpace,
) -> None:
    """Write the latest loaded candidate for each key affected by ``runs``, falling back to its pre-existing row."""
    table = feed.table
    candidate_table = _get_candidate_table(feed)
    key = list(feed.table.key)
    partitions = (
        get_covered_weeks(responses, feed)
        if feed.is_hourly
        else collect_partitions(extract_feed_rows(responses, feed), candidate_table)
    )
    if not partitions:
        return
    candidates = warehouse.read(candidate_table, partitions)
    affected_keys = scratch.save(
        candidates.join(runs, "run_id", "left_semi").select(key).distinct()
    )
    # If the keys are too large to broadcast, defer the join until after deduplication to reuse its shuffle.
    can_broadcast = fits_broadcast_by_count(affected_keys)
    scoped_candidates = (
        candidates.join(affected_keys, key, "left_semi")
        if can_broadcast
        else candidates
    )

    run_weeks = weeks_of(
        scoped_candidates.filter("response_id IS NOT NULL"), "ingested_at"
    )
    loaded = scoped_candidates.join(
        with_join_hint(warehouse.read(_LOADED_RESPONSES, run_weeks)),
        "response_id",
        "left_semi",
    )
    eligible_rows = loaded.unionByName(scoped_candidates.filter("response_id IS NULL"))
    latest_rows = last_n_per_key(
        eligible_rows, key, [isnotnull("response_id"), *get_write_order(feed)]
    )
    if not can_broadcast:
        latest_rows = latest_rows.join(affected_keys.hint("merge"), key)
    if feed.is_hourly:
        replace_by_key(warehouse, table, affected_keys, latest_rows, lambda: partitions)
        return
    latest_rows = scratch.save(latest_rows)
    received = warehouse.read(_RECEIVED_RESPONSES, run_weeks).filter(
        col("source") == feed.source
    )
    rows_with_bodies = join_response_bodies(
        latest_rows.filter("response_id IS NOT NULL").drop("response_json"), received
    )
    replace_by_key(
        warehouse,
        table,
        affected_keys,
        rows_with_bodies.unionByName(latest_rows.filter("response_id IS NULL")),
    )


def _reconcile_request_log(warehouse: Warehouse, responses: DataFrame) -> None:
    """Delete the log rows of responses that are no longer loaded, then log the newly loaded ones."""
    weeks = weeks_of(responses, "run_at")
    loaded = with_join_hint(warehouse.read(_LOADED_RESPONSES, weeks))
    if warehouse.holds(API_REQUESTS):
        retracted_ids = responses.join(loaded, "response_id", "left_anti").select(
            "response_id"
        )
        stale_rows = warehouse.read(API_REQUESTS, weeks, lineage=True).join(
            retracted_ids, "response_id", "left_semi"
        )
        warehouse.rewrite(
            API_REQUESTS,
            partial(weeks_of, stale_rows, "requested_at"),
            lambda existing_rows: existing_rows.join(
                retracted_ids, "response_id", "left_anti"
            ),
        )
    append_to_log(warehouse, responses.join(loaded, "response_id", "left_semi"))
