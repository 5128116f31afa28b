"""Extract typed columns from loosely typed JSON.

Each array element is cast once to a struct of raw leaf values, which are then cast individually.
A malformed value therefore becomes null without invalidating its row or document.

Expressions are built as SQL strings so that jobs and published views share one definition.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from pitchledger.functions.quoting import quote_literal

_DIGITS_PATTERN = r"^-?\d+\z"
_NUMBER_PATTERN = r"^-?\d+(\.\d+(E-?\d{1,3})?)?\z"
_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def _if_matches_sql(text: str, pattern: str, value_sql: str) -> str:
    return f"if({text} rlike {quote_literal(pattern)}, {value_sql}, null)"


def to_integer(text: str) -> str:
    """Build SQL to parse digits with an optional minus sign as bigint; otherwise null."""
    return _if_matches_sql(text, _DIGITS_PATTERN, f"try_cast({text} as bigint)")


def to_nearest_integer(text: str) -> str:
    """Like ``to_integer``, but also accept fractions, rounding half away from zero."""
    rounded_sql = f"try_cast(try_cast({text} as decimal(38,0)) as bigint)"
    return _if_matches_sql(text, _NUMBER_PATTERN, rounded_sql)


def to_instant(text: str) -> str:
    """Build SQL to parse an ISO 8601 timestamp; null if it is invalid or has no UTC offset."""
    with_seconds = (
        f"overlay({text} placing ':00' from {len('2024-10-01T05:07') + 1} for 0)"
    )
    timestamp_sql = f"coalesce(try_cast({text} as timestamp), try_cast({with_seconds} as timestamp))"
    return _if_matches_sql(text, _TIMESTAMP_PATTERN, timestamp_sql)


@dataclass(frozen=True)
class Field:
    """Mapping from a dotted JSON path to a typed output column."""

    name: str
    path: str
    type: Literal["string", "bigint", "timestamp"]

    @property
    def leaf_type(self) -> str:
        """The raw value's type. Integers use variant to distinguish JSON numbers from strings."""
        return "variant" if self.type == "bigint" else "string"

    def leaf(self, struct_col: str) -> str:
        """Return the SQL reference to this field's raw value in ``struct_col``."""
        return ".".join([struct_col, *(f"`{key}`" for key in self.path.split("."))])

    def typed(self, leaf_sql: str) -> str:
        """Build SQL to cast to this field's type, or null. Only JSON numbers may be fractional."""
        if self.type == "bigint":
            integer_sql = to_integer(f"cast({leaf_sql} as string)")
            return (
                f"coalesce({integer_sql}, {to_nearest_integer(f'to_json({leaf_sql})')})"
            )
        return to_instant(leaf_sql) if self.type == "timestamp" else leaf_sql

    def read(self, struct_col: str) -> Column:
        """Extract this field from ``struct_col`` as a typed, aliased Column."""
        return expr(self.typed(self.leaf(struct_col))).alias(self.name)

    def unreadable(self, leaf_sql: str) -> str:
        """Build SQL returning the raw value as a string if its cast fails, otherwise null."""
        return f"if({self.typed(leaf_sql)} is null, cast({leaf_sql} as string), null)"


def build_struct_ddl(fields: Iterable[Field]) -> str:
    """Build the DDL for the minimal nested struct containing the raw values of ``fields``."""
    tree: dict = {}
    for field in fields:
        *parent_keys, leaf_key = field.path.split(".")
        node = tree
        for key in parent_keys:
            node = node.setdefault(key, {})
        node[leaf_key] = field.leaf_type

    def render(node: dict | str) -> str:
        if isinstance(node, str):
            return node
        return f"struct<{', '.join(f'`{key}`: {render(child)}' for key, child in node.items())}>"

    return render(tree)
