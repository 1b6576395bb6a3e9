"""Parse selected fields from JSON strings in one pass, without raising on malformed input.

The expressions are built as SQL strings because they mirror the nesting of a schema.
"""

from collections.abc import Iterator

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from scorebox.functions.variant import number_sql, string_sql

# Accept standard JSON only. Syntax errors and schema mismatches populate the `_error` field.
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '_error'
)"""


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure `spark` to keep the last value of a duplicate key when parsing JSON as a variant.

    This matches struct parsing. By default, variant parsing rejects the entire document.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_strict_object(column: str, fields: str) -> Column:
    """Parse the top-level `fields` into a struct, or null unless `column` is exactly one object.

    Spark's parser stops after the first value, so it accepts `{...} junk` and concatenated JSON
    documents. To detect trailing content, the text is wrapped in an array and followed by its
    checksum. If the second element holds that checksum, the object spans the entire input.
    """
    checksum = f"string(xxhash64({column}))"
    envelope = (
        f"""concat('{{"pair":[', {column}, ',{{"_checksum":"', {checksum}, '"}}]}}')"""
    )
    parsed = _from_json_sql(
        envelope, f"pair array<struct<{fields}, _checksum: string>>"
    )
    is_single_object = f"it._error IS NULL AND get(it.pair, 1)._checksum = {checksum}"
    return F.expr(_bind_sql(parsed, f"if({is_single_object}, get(it.pair, 0), NULL)"))


def parse_typed_field(column: str, field_name: str, data_type: DataType) -> Column:
    """Parse the top-level `field_name` as `data_type`, setting mismatched values to null.

    Parsing directly into `data_type` is fast, but one type mismatch corrupts subsequent values,
    and an array or object in a string field is returned as raw JSON. The few documents that show
    signs of either are reparsed as a variant and cast value by value, which requires
    `allow_duplicate_keys`. Documents too large for a variant keep the initial parse result.
    """
    parsed = _from_json_sql(column, f"{field_name} {data_type.simpleString()}")
    string_arrays = ", ".join(
        ["array('')", *_string_arrays_sql(f"array(it.{field_name})", data_type)]
    )
    looks_nested = f"exists(concat({string_arrays}), s -> startswith(s, '[') OR startswith(s, '{{'))"
    converted = _cast_variant_sql(
        f"try_variant_get(whole, '$.{field_name}')", data_type
    )
    fallback = f"if(whole IS NULL, it.{field_name}, {converted})"
    fallback = f"transform(array(try_parse_json({column})), whole -> {fallback})[0]"
    result = f"if(it._error IS NOT NULL OR {looks_nested}, {fallback}, it.{field_name})"
    return F.expr(_bind_sql(parsed, result))


def _from_json_sql(json_expr: str, fields: str) -> str:
    return f"from_json({json_expr}, '{fields}, _error string', {_STRICT_JSON_OPTIONS})"


def _bind_sql(expr: str, body: str) -> str:
    """Build SQL that evaluates `expr` once and binds it to `it` in `body`."""
    return f"transform(array({expr}), it -> {body})[0]"


def _string_arrays_sql(array_expr: str, data_type: DataType) -> Iterator[str]:
    """Yield SQL arrays that together hold every string in `array_expr`, an array of `data_type`."""
    match data_type:
        case StringType():
            yield array_expr
        case ArrayType():
            yield from _string_arrays_sql(
                f"flatten(array_compact({array_expr}))", data_type.elementType
            )
        case StructType():
            for field in data_type:
                yield from _string_arrays_sql(
                    f"{array_expr}.`{field.name}`", field.dataType
                )


def _cast_variant_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that recursively casts the variant `expr` to `data_type`."""
    match data_type:
        case StringType():
            return string_sql(expr)
        case ArrayType():
            elements = f"try_variant_get({expr}, '$', 'array<variant>')"
            element = _cast_variant_sql(
                f"item{depth}", data_type.elementType, depth + 1
            )
            return f"transform({elements}, item{depth} -> {element})"
        case StructType():
            members = (
                f"'{field.name}', "
                + _cast_variant_sql(
                    f"try_variant_get({expr}, '$.{field.name}')", field.dataType, depth
                )
                for field in data_type
            )
            return f"named_struct({', '.join(members)})"
        case MapType():
            members = f"try_variant_get({expr}, '$', 'map<string, variant>')"
            member = _cast_variant_sql(f"item{depth}", data_type.valueType, depth + 1)
            return f"transform_values({members}, (_, item{depth}) -> {member})"
        case _:
            return number_sql(expr, data_type.simpleString())
