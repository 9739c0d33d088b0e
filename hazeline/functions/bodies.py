"""Parse the feeds' JSON response bodies with strict syntax validation and a permissive schema."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    map_keys,
    regexp_replace,
    transform,
    when,
    zip_with,
)

from hazeline.functions.times import is_invalid_timestamp

# String properties of an alert feature.
ALERT_PROPERTIES = (
    "id",
    "event",
    "headline",
    "severity",
    "urgency",
    "certainty",
    "status",
    "effective",
    "expires",
    "areaDesc",
    "instruction",
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Sentinel key, randomized per process so that it cannot collide with a key in a response body.
_END_MARKER = f"end_{uuid.uuid4().hex}"


def is_json_object(text: Column | str) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object.

    ``from_json`` ignores trailing text and skips syntax errors inside requested fields. To work around this,
    the schema requests none of the input's fields, and the input is wrapped in an array followed by a sentinel
    that the parser only reaches after a complete object.
    """
    wrapped_json = concat(lit("["), text, lit(f',{{"{_END_MARKER}":true}}]'))
    markers = from_json(
        wrapped_json, f"array<struct<{_END_MARKER}: boolean>>", _STRICT_JSON_OPTIONS
    )
    return markers.eqNullSafe(
        expr(
            f"array(struct(boolean(NULL) AS {_END_MARKER}), struct(true AS {_END_MARKER}))"
        )
    )


def valid_json_or_null(text: Column) -> Column:
    """Return ``text`` if it is one well-formed JSON object, else null. The parsers below require such input."""
    return when(is_json_object(text), text)


def parse_hourly_arrays(body: Column, measures: Iterable[str] = ()) -> Column:
    """Parse the ``time`` and measure arrays of an hourly body. Missing or non-array fields are null.

    Elements are parsed as strings so that one element of an unexpected type cannot invalidate the others.
    """
    fields = ", ".join(f"{name}: array<string>" for name in ("time", *measures))
    return _parse_json(body, f"hourly: struct<{fields}>")["hourly"]


def parse_hourly_keys(body: Column) -> Column:
    """Return the keys of a body's ``hourly`` object."""
    return map_keys(_parse_json(body, "hourly: map<string, string>")["hourly"])


def parse_alert_properties(body: Column) -> Column:
    """Parse the properties of each element in an alert body's ``features``. Non-object elements are null.

    When features are parsed as strings, a JSON-encoded string looks like an object. Its quotes are escaped,
    though, so masking escape sequences removes them all. Only bodies with escapes need this second parse.
    """
    fields = ", ".join(f"{name}: string" for name in ALERT_PROPERTIES)

    def parse_features(text: Column) -> Column:
        return _parse_json(text, "features: array<string>")["features"]

    def parse_properties(feature: Column, masked_feature: Column) -> Column:
        is_object = coalesce(masked_feature.contains('"'), lit(True))
        return when(
            is_object,
            _parse_json(feature, f"properties: struct<{fields}>")["properties"],
        )

    def parse_body(text: Column) -> Column:
        masked_features = when(
            text.contains("\\"), parse_features(regexp_replace(text, r"\\.", "_"))
        )
        return zip_with(
            parse_features(text), coalesce(masked_features, array()), parse_properties
        )

    # Bind the body to a lambda argument so that it is evaluated only once.
    return transform(array(body), parse_body)[0]


def has_unreadable_time(properties: Column) -> Column:
    """Check whether an alert has an unparseable ``effective`` or ``expires`` timestamp."""
    return is_invalid_timestamp(properties["effective"]) | is_invalid_timestamp(
        properties["expires"]
    )


def _parse_json(text: Column, fields: str) -> Column:
    return from_json(text, f"struct<{fields}>", _STRICT_JSON_OPTIONS)
