"""Typed accessors for JSON stored in a `VARIANT` column.

These functions never raise on bad data: missing paths, JSON nulls and type mismatches all
return SQL null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import map_keys, sort_array, try_variant_get, when

_ISO_DATE = r"\A\d{4}-\d{2}-\d{2}\z"


def text(column: str, path: str = "$") -> Column:
    """Extract the scalar at `path` as a string (2019 gives '2019'), or null for a non-scalar."""
    return F.expr(string_sql(column, path))


def get_string_array(column: str, path: str = "$") -> Column:
    """Extract the non-null scalars of the array at `path` as strings, preserving order."""
    return F.expr(_string_array_sql(column, path))


def get_string_array_map(column: str, path: str) -> Column:
    """Extract the object at `path` as a map, converting each value as in `get_string_array`."""
    map_expr = f"try_variant_get({column}, '{path}', 'map<string, variant>')"
    return F.expr(
        f"transform_values({map_expr}, (_, member) -> {_string_array_sql('member')})"
    )


def keys(column: str) -> Column:
    """Return the sorted keys of a JSON object."""
    return sort_array(map_keys(try_variant_get(column, "$", "map<string, variant>")))


def get_integer(column: str, path: str) -> Column:
    """Extract the integer at `path`, even if quoted. Booleans and fractional values return null."""
    return F.expr(number_sql(column, "bigint", path))


def get_date(column: str, path: str) -> Column:
    """Extract the date at `path`, or null unless it is a valid YYYY-MM-DD date."""
    date_string = try_variant_get(column, path, "string")
    return when(date_string.rlike(_ISO_DATE), date_string.try_cast("date"))


def string_sql(expr: str, path: str = "$") -> str:
    """Build the SQL equivalent of `text`, for use within a larger expression."""

    def read_as(sql_type: str) -> str:
        return f"try_variant_get({expr}, '{path}', '{sql_type}')"

    # Only strings cast to binary; of the remaining types, only numbers and booleans cast to double.
    number_or_boolean = f"if({read_as('double')} IS NULL, NULL, {read_as('string')})"
    return f"coalesce(string({read_as('binary')}), {number_or_boolean})"


def number_sql(expr: str, sql_type: str, path: str = "$") -> str:
    """Build SQL that parses the number at `path` as `sql_type`, yielding null if invalid."""
    # Cast via string because a direct cast would convert `true` to 1 and truncate 2.7 to 2.
    return f"try_cast(try_variant_get({expr}, '{path}', 'string') AS {sql_type})"


def _string_array_sql(expr: str, path: str = "$") -> str:
    elements = f"try_variant_get({expr}, '{path}', 'array<variant>')"
    return f"array_compact(transform({elements}, element -> {string_sql('element')}))"
