"""Line-by-line CSV parsing, so that malformed lines can be quarantined unchanged.

Spark's CSV reader is too permissive for a bulk load: it skips blank lines, accepts partial dates,
and validates only the columns that a query selects. Lines are therefore read as text and cast with
column expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart import schema
from paymart.storage.spec import Field

EVENT_LAYOUT = schema.STAGED_EVENTS.fields
# Rate files order their fields differently from the table.
QUOTE_LAYOUT = tuple(
    schema.STAGED_QUOTES.field(name)
    for name in (
        "currency_code",
        "currency_code_with",
        "date_update",
        "currency_with_div",
    )
)

FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?)?"
# The validation regex for each type, and the description used in rejection reasons.
FORMATS = {
    schema.INTEGER: (r"[+-]?\d+", "a 64-bit integer"),
    schema.RATE: (r"[+-]?\d+(\.\d+)?", "a decimal between -100 and 100"),
    schema.TIME: (TIME_PATTERN, "a real date or time"),
}


def parse_lines(lines: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Parse `raw_line` into typed columns and add a rejection `reason`, null for valid lines.

    Fields may be double-quoted, with embedded quotes escaped by doubling. Whitespace is not
    trimmed, and empty fields become null.
    """
    line, parts = F.col("raw_line"), F.col("parts")
    has_valid_quoting = line.rlike(
        rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"
    )
    quoted_parts = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
    )
    split_expr = F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, quoted_parts
    )
    text_cols = {
        f"{field.name}_text": _unquote_field(F.get(parts, i))
        for i, field in enumerate(layout)
    }
    field_count_error = F.format_string(
        f"expected {len(layout)} fields but found %d", F.size(parts)
    )
    reason = F.coalesce(
        F.when(line == "", "the line is blank"),
        F.when(parts.isNull(), "a double quote is misplaced"),
        F.when(F.size(parts) != len(layout), field_count_error),
        *map(_field_error, layout),
    )
    # Exploding a single-element array stops the optimizer from inlining the split expression at
    # every reference in a downstream filter.
    return (
        lines.withColumn("parts", F.explode(F.array(split_expr)))
        .withColumns(text_cols)
        .withColumns({field.name: _cast_field(field) for field in layout})
        .withColumn("reason", F.explode(F.array(reason)))
        .drop("parts", *text_cols)
    )


def mended(line: Column) -> Column:
    """Normalize the CSV dialect differences that can be repaired unambiguously.

    Strips a trailing carriage return and, if the line has no commas, converts semicolon
    delimiters to commas.
    """
    stripped = F.regexp_replace(line, r"\r\z", "")
    comma_delimited = F.regexp_replace(stripped, r'\G((?:[^;"]++|"[^"]*+")*+);', "$1,")
    return F.when(stripped.contains(","), stripped).otherwise(comma_delimited)


def _unquote_field(raw_field: Column) -> Column:
    unquoted = F.replace(
        F.substring(raw_field, 2, F.length(raw_field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(raw_field.isin("", '""'), None)
        .when(raw_field.startswith('"'), unquoted)
        .otherwise(raw_field)
    )


def _cast_field(field: Field) -> Column:
    text = F.col(f"{field.name}_text")
    if field.type == schema.TEXT:
        return text
    pattern, _ = FORMATS[field.type]
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(field.type))


def _field_error(field: Field) -> Column:
    if field.type == schema.TEXT:
        return field.too_wide()
    _, expected = FORMATS[field.type]
    cast_failed = F.col(f"{field.name}_text").isNotNull() & F.col(field.name).isNull()
    return F.when(cast_failed, f"{field.name} is not {expected}")
