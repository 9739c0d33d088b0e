"""Ordinal scales for AQI categories, risk labels and alert severities."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, get, lit, when

# Inclusive upper bound of each band; the last band is unbounded.
AQI_CATEGORIES = {
    "Good": 50,
    "Moderate": 100,
    "Unhealthy for Sensitive Groups": 150,
    "Unhealthy": 200,
    "Very Unhealthy": 300,
    "Hazardous": None,
}
RISK_LABELS = {"Low": 25, "Moderate": 50, "High": 75, "Severe": None}

# Air counts as unhealthy strictly above this AQI.
UNHEALTHY_ABOVE = AQI_CATEGORIES["Moderate"]

# Alert severities from least to most severe, and the fallback label when none applies.
SEVERITIES = ("Unknown", "Minor", "Moderate", "Severe", "Extreme")
NO_SEVERITY = "None"


def aqi_category(aqi: Column) -> Column:
    """Map an unrounded AQI to its health category, preserving nulls."""
    return _band(aqi, AQI_CATEGORIES)


def risk_label(score: Column) -> Column:
    """Map a risk score to its label, preserving nulls."""
    return _band(score, RISK_LABELS)


def risk_label_order(label: Column) -> Column:
    """Return the sort order of a risk label, from 1 for ``Low`` to 4 for ``Severe``."""
    return _label_rank(label, list(RISK_LABELS))


def severity_rank(severity: Column) -> Column:
    """Rank a severity from 1 for ``Unknown`` to 5 for ``Extreme``, or 0 if there is no exact match."""
    return _label_rank(severity, SEVERITIES)


def severity_label(rank: Column) -> Column:
    """Map a :func:`severity_rank` value back to its label; 0 and null map to the string ``None``."""
    return get(lit([NO_SEVERITY, *SEVERITIES]), coalesce(rank, lit(0)))


def _band(value: Column, bands: Mapping[str, int | None]) -> Column:
    label = when(value.isNull(), None)
    for name, upper_bound in bands.items():
        label = (
            label.otherwise(name)
            if upper_bound is None
            else label.when(value <= upper_bound, name)
        )
    return label


def _label_rank(label: Column, labels: Sequence[str]) -> Column:
    return coalesce(array_position(lit(list(labels)), label), lit(0)).cast("int")
