"""Strict line-by-line CSV parsing of uploaded event files.

Spark's CSV reader repairs stray quotes, trims numbers and parses dates leniently, so it would load malformed lines
as plausible events. This module validates every line against the declared schema, using only built-in functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampType,
)

from arenamart.sources.schemas import EVENT_SCHEMA

HEADER_LINE_NO = 1

# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas. Possessive
# quantifiers prevent backtracking on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The required format for each type. The cast then rejects invalid dates and out-of-range values.
_TYPE_PATTERNS = {
    TimestampType(): _DATE_PATTERN
    + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?: UTC)?",
    DateType(): _DATE_PATTERN,
    LongType(): r"-?[0-9]+",
    DecimalType(18, 2): r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into typed event columns and add a rejection reason for malformed lines.

    `reason` is the first applicable of 'quoting', 'field_count' and 'bad_value', or null for a valid
    line. For a 'bad_value' line, `bad_column` names the leftmost field that does not match its type.
    """
    text = col("line_text")
    fields = col("_fields")
    raw_values = {
        field.name: get(fields, index) for index, field in enumerate(EVENT_SCHEMA)
    }
    split_df = lines.withColumn("_fields", _split_fields(text))
    typed_df = split_df.withColumns(
        {
            field.name: _cast_field(raw_values[field.name], field.dataType)
            for field in EVENT_SCHEMA
        }
    )

    cast_failures = [
        when((raw_values[field.name] != "") & col(field.name).isNull(), field.name)
        for field in EVENT_SCHEMA
        if field.dataType in _TYPE_PATTERNS
    ]
    validated_df = typed_df.withColumn(
        "bad_column", when(size(fields) == len(EVENT_SCHEMA), coalesce(*cast_failures))
    )
    reason = (
        when(fields.isNull(), "quoting")
        .when(size(fields) != len(EVENT_SCHEMA), "field_count")
        .when(col("bad_column").isNotNull(), "bad_value")
    )
    return validated_df.select(
        *lines.columns, *EVENT_SCHEMA.names, reason.alias("reason"), "bad_column"
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with their line number and reason. Headers and empty lines are skipped, not rejected."""
    parsed_df = parse_lines(
        lines.filter((col("line_no") != HEADER_LINE_NO) & (col("line_text") != ""))
    )
    # Avoid a filter here: predicate pushdown would repeat the parsing for every field that the predicate tests.
    rejection = when(col("reason").isNotNull(), array(struct("reason", "bad_column")))
    return parsed_df.select("file_name", "line_no", "line_text", inline(rejection))


def _split_fields(text: Column) -> Column:
    """Split a line into unquoted fields, or return null if a quote is unclosed or misplaced."""
    has_valid_quoting = text.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )
    quoted_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~text.contains('"'), split(text, ",")).when(
        has_valid_quoting, transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _cast_field(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null if it is empty or invalid."""
    if data_type == StringType():
        return when(text != "", text)
    has_valid_format = (text != "") & text.rlike(
        rf"\A(?:{_TYPE_PATTERNS[data_type]})\z"
    )
    if data_type == TimestampType():
        text = concat(replace(text, lit(" UTC")), lit("Z"))
    return when(has_valid_format, text.try_cast(data_type))
