"""Derive the header, lines and line errors from an upload's bytes using row-level expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.functions import csv_text
from tillsift.schema import ORDER_COLUMNS

HAS_BOM = "substring(file_bytes, 1, 3) = X'EFBBBF'"

# This encoding round-trips every byte, so invalid UTF-8 can be split without altering it.
_SINGLE_BYTE_ENCODING = "ISO-8859-1"


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator so that each is evaluated only once.

    Spark inlines a regular column's expression into the filters and lambdas that use it, which
    would re-split a file for each of its lines. It doesn't inline through a generator.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(columns_struct)))


def with_header(files: DataFrame) -> DataFrame:
    """Add `text` (the content without a BOM), `header` and the header's column `names`.

    The header is the first non-empty line. `names` is null if the header isn't valid UTF-8.
    """
    text = F.expr(f"string(if({HAS_BOM}, substring(file_bytes, 4), file_bytes))")
    first_line = csv_text.without_return(F.substring_index("text", "\n", 1))
    header = F.when(first_line != "", first_line).otherwise(
        F.get(F.array_remove(_lines(), ""), 0)
    )
    names = F.when(F.is_valid_utf8("header"), csv_text.split_fields(F.col("header")))
    files_with_header = with_columns_evaluated_once(
        with_columns_evaluated_once(files, text=text), header=header
    )
    return with_columns_evaluated_once(files_with_header, names=names)


def with_lines(files: DataFrame) -> DataFrame:
    """Add the header, its line number, field indices (`places`) and `lines`, including empty ones.

    `lines_before` is the line offset: 0 for a whole file, or the chunk's offset after `cut`.
    """
    field_indices = (
        f"transform(array{ORDER_COLUMNS}, name -> int(array_position(names, name) - 1))"
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(with_header(files), lines=_lines()),
        header_no=F.array_position("lines", F.col("header")),
        places=F.expr(field_indices),
        lines_before=F.lit(0),
    )


def cut(files: DataFrame, chunk_size: int) -> DataFrame:
    """Split each file's lines into chunks and repartition the chunks across the cluster."""
    offsets = f"sequence(0, size(lines) - 1, {chunk_size})"
    chunks_expr = f"transform({offsets}, start -> struct(start, slice(lines, start + 1, {chunk_size})))"
    file_columns = (
        "file_id",
        "file_name",
        "arrived_at",
        "header",
        "names",
        "header_no",
        "places",
    )
    chunks = files.selectExpr(
        *file_columns, f"inline({chunks_expr}) AS (lines_before, lines)"
    )
    return chunks.repartition("file_id", "lines_before")


def with_faults(pieces: DataFrame) -> DataFrame:
    """Add `faults`, an array with each line's first error code, or null for a valid line."""

    def validate_line(line: Column, index: Column) -> Column:
        is_data_line = F.col("lines_before") + index >= F.col("header_no")
        return csv_text.get_line_error(
            line, F.array_size("names"), F.when(is_data_line, get_field_index("amount"))
        )

    return with_columns_evaluated_once(
        pieces, faults=F.transform("lines", validate_line)
    )


def get_field_index(column_name: str) -> Column:
    """Return an order column's index among the file's fields, or -1 if it is missing."""
    return F.expr(f"places[{ORDER_COLUMNS.index(column_name)}]")


def _lines() -> Column:
    """Split `text` into lines, stripping line endings and preserving all other bytes."""
    bytewise_lines = F.expr(
        rf"""transform(split(decode(binary(text), '{_SINGLE_BYTE_ENCODING}'), '\n'),
                       line -> string(encode(line, '{_SINGLE_BYTE_ENCODING}')))"""
    )
    lines = F.when(F.is_valid_utf8("text"), F.split("text", "\n")).otherwise(
        bytewise_lines
    )
    return F.transform(lines, csv_text.without_return)
