"""Expressions for parsing the JSON envelope that wraps every feed response.

``parse_document`` creates the ``document`` column that the subsequent functions read.
"""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    contains,
    expr,
    isnotnull,
    isnull,
    json_array_length,
    json_object_keys,
    lit,
    regexp_like,
    sha2,
    to_json,
    try_variant_get,
    unhex,
    when,
)

from pitchledger.functions.quoting import quote_literal

DOCUMENT_COLUMN = "document"

ACCEPTED = "accepted"
API_ERROR = "api_error"
UNREADABLE = "unreadable"

# Values of "errors" that indicate success, serialized as compact JSON.
_EMPTY_ERROR_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

_END_SENTINEL = "pitchledger:end-of-document"


def may_contain_any(json_col: Column | str, values: Collection[str]) -> Column:
    """Return false only if the raw JSON cannot contain any of ``values`` as a string or number.

    Use this as a prefilter, since text search is much cheaper than parsing. A JSON value appears
    either literally or with at least one character escaped, so both forms are checked.
    """
    code_units = "".join(values).encode("utf-16-be").hex(" ", 2).split()
    escapes = {f"u{code_unit}" for code_unit in code_units}
    if any(char in '"\\/' or char < " " for char in "".join(values)):
        escapes.add("[^u]")
    may_be_escaped = contains(json_col, lit("\\")) & regexp_like(
        json_col, lit(rf"(?i)\\({'|'.join(sorted(escapes))})")
    )
    return reduce(
        or_, [*(contains(json_col, lit(value)) for value in values), may_be_escaped]
    )


def parse_document_sql(json_col: str) -> str:
    """Build SQL to parse ``json_col`` as ``document``; null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is parsed as the first element of an array whose second element must be a sentinel.

    The expression is a single-row generator because Catalyst inlines a plain projection into
    every filter that references it, which would parse each document several times.
    """
    parse_sql = f"""try_parse_json(concat('[', {json_col}, ',"{_END_SENTINEL}"]'))"""
    is_single_object = (
        "parsed -> try_variant_get(parsed, '$[0]', 'struct<get: string>') is not null"
        f" and try_variant_get(parsed, '$[1]', 'string') = '{_END_SENTINEL}'"
    )
    return f"explode_outer(filter(array({parse_sql}), {is_single_object})) as {DOCUMENT_COLUMN}"


def parse_document(json_col: str) -> Column:
    """Return ``parse_document_sql`` as a Column."""
    return expr(parse_document_sql(json_col))


def is_json_object() -> Column:
    """Check whether the input was parsed as a JSON object."""
    return isnotnull(DOCUMENT_COLUMN)


def cast(schema: str) -> Column:
    """Cast the document to a struct. Fields that are missing or do not match ``schema`` are null."""
    return try_variant_get(DOCUMENT_COLUMN, "$[0]", schema)


def value_sql(path: str, data_type: str = "string") -> str:
    """Build SQL to extract a case-sensitive path such as ``response[0].league.name``, or null."""
    return f"try_variant_get({DOCUMENT_COLUMN}, {quote_literal(f'$[0].{path}')}, {quote_literal(data_type)})"


def value(path: str, data_type: str = "string") -> Column:
    """Return ``value_sql`` as a Column."""
    return expr(value_sql(path, data_type))


def league_season_sql() -> list[str]:
    """Build SQL to extract ``league_id`` and ``season`` from the request parameters as strings."""
    return [
        f"{value_sql('parameters.league')} as league_id",
        f"{value_sql('parameters.season')} as season",
    ]


def league_season() -> list[Column]:
    """Return ``league_season_sql`` as Columns."""
    return list(map(expr, league_season_sql()))


def response_count() -> Column:
    """Return the size of ``response`` without decoding its elements, or null if not an array."""
    return array_size(value("response", "array<boolean>")).cast("bigint")


def document_fingerprint() -> Column:
    """Return a SHA-256 hash of the document that ignores JSON formatting and key order."""
    return unhex(sha2(to_json(DOCUMENT_COLUMN), 256))


def _errors_json() -> Column:
    return coalesce(to_json(value("errors", "variant")), lit("null"))


def verdict() -> Column:
    """Classify the document as ``unreadable``, ``api_error`` (reports errors) or ``accepted``."""
    return (
        when(isnull(DOCUMENT_COLUMN), UNREADABLE)
        .when(_errors_json().isin(*_EMPTY_ERROR_VALUES), ACCEPTED)
        .otherwise(API_ERROR)
    )


def error_count(status: Column) -> Column:
    """Count the reported errors, given the ``status`` from ``verdict``. Null if unreadable."""
    errors = _errors_json()
    num_errors = coalesce(
        json_array_length(errors), array_size(json_object_keys(errors)), lit(1)
    )
    return (
        when(status == ACCEPTED, 0).when(status == API_ERROR, num_errors).cast("bigint")
    )
