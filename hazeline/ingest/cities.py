"""Initialize a warehouse and register cities."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, isnull, lit, size, when

from hazeline.functions.times import at
from hazeline.operators.ranking import (
    first_n_per_key,
    get_max_id,
    with_global_row_number,
)
from hazeline.session import run_concurrently
from hazeline.sources.tables import BASE_TABLES, CITIES
from hazeline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Natural key of a city, and the required fields of a city list entry.
CITY_NATURAL_KEY = ("city_name", "state_region", "country")
REQUIRED_FIELDS = ("city_name", "country", "latitude", "longitude", "timezone")


def find_incomplete_entries(entries: DataFrame) -> DataFrame:
    """Return the entries with null required fields, listing the field names in ``missing_fields``."""
    missing_fields = array_compact(
        array(*[when(isnull(name), name) for name in REQUIRED_FIELDS])
    )
    return entries.withColumn("missing_fields", missing_fields).filter(
        size("missing_fields") > 0
    )


def build_new_cities(
    cities: DataFrame, entries: DataFrame, run_at: datetime
) -> DataFrame:
    """Build the rows to insert for complete entries that do not match an existing city.

    Duplicates keep the first entry. New cities are active and are assigned sequential IDs in list order.
    """
    deduplicated = first_n_per_key(
        entries.dropna(subset=list(REQUIRED_FIELDS)), CITY_NATURAL_KEY, ["entry_id"]
    )
    join_condition = [
        col(f"listed.{name}").eqNullSafe(col(f"stored.{name}"))
        for name in CITY_NATURAL_KEY
    ]
    new_entries = deduplicated.alias("listed").join(
        cities.alias("stored"), join_condition, "left_anti"
    )
    city_id = col("position") + get_max_id(cities, "city_id")
    defaults = {"city_id": city_id, "is_active": lit(True), "created_at": at(run_at)}
    return (
        with_global_row_number(new_entries, ["entry_id"])
        .withColumns(defaults)
        .select(CITIES.columns)
    )


def setup_warehouse(
    warehouse: Warehouse, entries: DataFrame, run_at: datetime
) -> DataFrame:
    """Create any missing base tables and register new cities. Returns the rejected entries."""
    run_concurrently(
        warehouse.spark,
        *[lambda table=table: warehouse.create(table) for table in BASE_TABLES],
    )
    warehouse.append(CITIES, build_new_cities(warehouse.read(CITIES), entries, run_at))
    rejected = find_incomplete_entries(entries)
    if rejected_count := rejected.count():
        log.warning(
            "%d listed cities lack a required field and were not registered",
            rejected_count,
        )
    return rejected
