"""Validation of a sales export before it is loaded.

Spark's CSV reader silently accepts input that must be rejected, so exports are validated as plain
text lines. The scan remains splittable and reports the file and line number of the first error.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsift.errors import InputError
from tillsift.functions import csv_text
from tillsift.schema import REQUIRED_COLUMNS
from tillsift.sources import faults, storage
from tillsift.sources.export_records import with_line_positions, read_records

# Quotes inside a field are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

HEADER_MISMATCH = "odd_header"
_ERROR_MESSAGES = {
    **faults.ERROR_MESSAGES,
    HEADER_MISMATCH: "Each part must have the same header, once and at its top",
}

# Root causes come first. For example, an empty file should not report non-numeric amounts.
_ERROR_PRECEDENCE = (
    faults.ENCODING,
    HEADER_MISMATCH,
    faults.MALFORMED,
    faults.MISSING_COLUMNS,
    faults.EMPTY,
    faults.NOT_NUMERIC,
)


@dataclass(frozen=True)
class ExportLayout:
    """An export's column names and, only if it has multiline fields, its raw record text."""

    names: list[str]
    records: DataFrame | None


def validate_export(spark: SparkSession, path: str) -> ExportLayout:
    """Validate every line and raise `InputError` for the highest-precedence error, if any."""
    storage.require_path_exists(spark, path)
    lines_df = spark.read.text(path)
    utf8_text = F.make_valid_utf8("value")
    header_row = (
        lines_df.where("trim(value) != ''")
        .select(utf8_text, csv_text.split_fields(utf8_text))
        .first()
    )
    if header_row is None:
        raise _build_input_error(faults.EMPTY, path)
    header, column_names = header_row

    cumulative_line_count = F.sum(F.count("*")).over(
        Window.partitionBy("file").orderBy("split")
    )
    classified_df = _classify_lines(with_line_positions(lines_df), header, column_names)
    records_df = None
    occurrences = _find_first_occurrences(
        classified_df, cumulative_line_count - F.max("position")
    )
    if occurrences["open_quote"]:
        multiline_df = read_records(spark, path).selectExpr(
            "*", "0L AS split", "line_no AS position"
        )
        classified_df = _classify_lines(multiline_df, header, column_names)
        occurrences = _find_first_occurrences(classified_df, F.lit(0))
        records_df = classified_df.where("is_record").select("value")
        occurrences[faults.MALFORMED] = (
            occurrences["open_quote"] or occurrences[faults.MALFORMED]
        )
    if not set(REQUIRED_COLUMNS) <= set(column_names):
        occurrences[faults.MISSING_COLUMNS] = f"found: {', '.join(column_names)}"
    if occurrences["record"] is None:
        occurrences[faults.EMPTY] = path
    for error_code in _ERROR_PRECEDENCE:
        if occurrences.get(error_code):
            raise _build_input_error(error_code, occurrences[error_code])
    return ExportLayout(column_names, records_df)


def _build_input_error(error_code: str, detail: str) -> InputError:
    return InputError(error_code, f"{_ERROR_MESSAGES[error_code]} ({detail})")


def _classify_lines(
    lines_df: DataFrame, header: str, column_names: list[str]
) -> DataFrame:
    """Add header, record and continuation flags and an error code to each line or record."""
    line = F.col("value")
    amount_index = column_names.index("amount") if "amount" in column_names else -1
    return lines_df.select(
        "*",
        (line == header).alias("is_header"),
        ((line != header) & (F.trim(line) != "")).alias("is_record"),
        csv_text.continues_on_next_line(line).alias("continues"),
        csv_text.get_line_error(
            line, F.lit(len(column_names)), F.lit(amount_index)
        ).alias("fault"),
    )


def _find_first_occurrences(
    classified_df: DataFrame, line_offset: Column
) -> dict[str, str | None]:
    """Return the file and line number of each line type's first occurrence, or None if absent.

    Positions are computed per file split. The aggregate expression `line_offset` converts them
    to line numbers within the file.
    """

    def first_position_sql(condition: str) -> str:
        return f"min(position) FILTER (WHERE {condition})"

    position_exprs = {
        error_code: first_position_sql(f"is_record AND fault = '{line_error_code}'")
        for error_code, line_error_code in faults.LINE_ERROR_CODES.items()
    }
    position_exprs["record"] = first_position_sql("is_record")
    position_exprs["open_quote"] = first_position_sql("continues")
    position_exprs[
        HEADER_MISMATCH
    ] = f"""CASE
        WHEN split = 0 AND {first_position_sql("is_record")} = {first_position_sql("is_record OR is_header")}
            THEN {first_position_sql("is_record")}
        WHEN count_if(is_header) > int(split = 0) THEN max(position) FILTER (WHERE is_header) END"""

    split_positions_df = classified_df.groupBy("file", "split").agg(
        line_offset.alias("shift"),
        *(F.expr(expr).alias(line_type) for line_type, expr in position_exprs.items()),
    )
    locations = split_positions_df.selectExpr(
        *(
            f"min(struct(file, {line_type} + shift)) FILTER (WHERE {line_type} >= 0)"
            for line_type in position_exprs
        )
    ).first()
    return {
        line_type: loc and f"{loc[0]}, line {loc[1]}"
        for line_type, loc in zip(position_exprs, locations)
    }
