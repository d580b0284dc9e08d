"""Column expressions for parsing and validating individual CSV lines.

Spark's CSV reader is permissive: it drops extra fields, converts non-numeric amounts to null and
replaces invalid UTF-8 bytes. These expressions inspect the raw lines instead, and they support
a different header for each row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, StringType

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

ENCODING = "encoding"
EXTRA_FIELDS = "extra_fields"
NOT_NUMERIC = "not_numeric"

# Possessive quantifiers keep matching linear and avoid recursion on very long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_AFTER_COMMA = rf",({_QUOTED}(?=,|\z)|[^,]*+)"
_OPEN_QUOTE_AT_END = rf'\A(?:(?:{_QUOTED}|(?!")[^,]*+),)*+"(?:[^"]++|"")*+\z'
_AMOUNT = r"\A(?:NaN|[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?)?\z"
_INTEGER = r"\A[+-]?\d++\z"
_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into untrimmed fields. Commas inside double quotes are not delimiters."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(
        line.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(line, ","))


def _unquote_field(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def continues_on_next_line(line: Column) -> Column:
    """Return true if the line ends inside a quoted field."""
    return line.contains('"') & line.rlike(_OPEN_QUOTE_AT_END)


def without_return(line: Column) -> Column:
    """Strip a trailing carriage return, if any, preserving all other bytes."""
    stripped = F.substring(line.cast("binary"), 1, F.octet_length(line) - 1).cast(
        "string"
    )
    return F.when(line.endswith("\r"), stripped).otherwise(line)


def is_not_numeric(text: Column) -> Column:
    """Return true unless the text is empty, NaN or a decimal number; null for null input."""
    return ~text.rlike(_AMOUNT)


def get_line_error(line: Column, header_width: Column, amount_index: Column) -> Column:
    """Return a data line's first validation error, or null. Missing trailing fields are allowed.

    A null `header_width` or an out-of-range `amount_index` disables the corresponding check.
    """

    def get_field_error(fields: Column) -> Column:
        return F.when(F.size(fields) > header_width, EXTRA_FIELDS).when(
            is_not_numeric(F.get(fields, amount_index)), NOT_NUMERIC
        )

    # Wrap the fields in a single-element array so the line is split only once for both checks.
    field_error = F.transform(F.array(split_fields(line)), get_field_error)[0]
    return F.when(F.is_valid_utf8(line), field_error).otherwise(ENCODING)


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`; null if it is empty, a numeric NaN or invalid for that type."""
    if isinstance(data_type, StringType):
        return F.nullif(text, F.lit(""))
    value = text.try_cast(data_type.simpleString())
    if isinstance(data_type, DoubleType):
        return F.when(~text.isin("", "NaN"), value)
    return F.when(
        text.rlike(_DATE if isinstance(data_type, DateType) else _INTEGER), value
    )
