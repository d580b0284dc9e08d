"""Validate and parse raw CSV files uploaded by shops, represented as one row per file.

Each file has its own header and is accepted or rejected as a whole. A regular-sized file is
validated and parsed in the task that reads it. A large file would make that task a straggler, so
it is split into chunks that are validated in parallel, and the results are aggregated per file.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.functions import csv_text
from tillsift.limits import UPLOAD_BYTES
from tillsift.operators.joins import lookup_join
from tillsift.operators.staging import Sized, checkpoint_eagerly, spread, stage
from tillsift.schema import ORDERS_SCHEMA, REQUIRED_COLUMNS
from tillsift.sources import faults
from tillsift.sources.upload_lines import (
    with_columns_evaluated_once,
    cut,
    get_field_index,
    with_faults,
    with_lines,
)

PIECE_LINES = 5_000


class UploadBatch:
    """A batch of uploaded files. `verdicts` and `records` share one validation pass per file."""

    def __init__(self, files: DataFrame):
        self._files = files
        self._is_large = F.octet_length("file_bytes") > UPLOAD_BYTES.of(
            files.sparkSession
        )

    def verdicts(self) -> DataFrame:
        """Return each file's status, with its record count or its first bad line and error message."""
        regular_results = self._ordinary_verdicts
        if not regular_results.figures["n_large"]:
            return regular_results.frame
        return regular_results.frame.union(
            _build_validation_results(self._judged_large)
        )

    def records(self) -> DataFrame:
        """Return the typed orders from accepted files, with file_id, arrived_at and line_no."""
        regular_results = self._ordinary_verdicts
        rejected_ids = stage(
            regular_results.frame.where("status != 'ok'").select("file_id")
        ).join_side
        regular_records = _parse_records(
            with_lines(self._ordinary().join(rejected_ids, "file_id", "left_anti"))
        )
        return (
            regular_records.union(self._large_records())
            if regular_results.figures["n_large"]
            else regular_records
        )

    def accepted_ordinary(self) -> DataFrame:
        """Return the regular-sized files that pass validation, with their lines and `n_records`."""
        return _with_status(_with_validation_stats(with_lines(self._ordinary()))).where(
            "status = 'ok'"
        )

    def records_of_large(self) -> DataFrame | None:
        """Return the `records` from large files, or None if the batch has no large files."""
        return self._large_records() if self._has_large() else None

    def faulty_lines(self) -> DataFrame:
        """Return every invalid line with its error reason and, if it is valid UTF-8, its text."""
        regular_errors = _extract_invalid_lines(with_lines(self._ordinary()))
        return (
            regular_errors.union(_extract_invalid_lines(self._pieces))
            if self._has_large()
            else regular_errors
        )

    def _ordinary(self) -> DataFrame:
        return spread(self._files.where(~self._is_large))

    def _has_large(self) -> bool:
        return not self._files.where(self._is_large).isEmpty()

    @cached_property
    def _ordinary_verdicts(self) -> Sized:
        """Validation results for regular-sized files. Large files are emptied and only counted."""
        content = F.when(self._is_large, F.lit(b"")).otherwise(F.col("file_bytes"))
        files = self._files.withColumns(
            {"is_large": self._is_large, "file_bytes": content}
        )
        validated = _with_status(_with_validation_stats(with_lines(spread(files))))
        staged = stage(
            _build_validation_results(validated, "is_large"),
            n_large=F.count_if("is_large"),
        )
        return staged.bounding(staged.frame.where("NOT is_large").drop("is_large"))

    @cached_property
    def _pieces(self) -> DataFrame:
        return checkpoint_eagerly(
            cut(with_lines(self._files.where(self._is_large)), PIECE_LINES)
        )

    @cached_property
    def _judged_large(self) -> DataFrame:
        file_columns = ("file_id", "file_name", "arrived_at", "header", "names")
        first_error_lines = [
            F.min(f"first_{code}").alias(f"first_{code}")
            for code in faults.LINE_ERROR_CODES
        ]
        by_file = _with_validation_stats(self._pieces).groupBy(*file_columns)
        return checkpoint_eagerly(
            _with_status(
                by_file.agg(F.sum("filled").alias("filled"), *first_error_lines)
            )
        )

    def _large_records(self) -> DataFrame:
        accepted_ids = stage(
            self._judged_large.where("status = 'ok'").select("file_id")
        )
        return _parse_records(
            lookup_join(self._pieces, accepted_ids, ["file_id"], "left_semi")
        )


def _with_validation_stats(chunks: DataFrame) -> DataFrame:
    """Add the non-empty line count (`filled`) and the first line number for each error code."""
    first_error_lines = {
        f"first_{code}": F.expr(
            f"lines_before + nullif(array_position(faults, '{line_code}'), 0)"
        )
        for code, line_code in faults.LINE_ERROR_CODES.items()
    }
    n_non_empty = F.expr("bigint(size(array_remove(lines, '')))")
    return with_columns_evaluated_once(
        with_faults(chunks), filled=n_non_empty, **first_error_lines
    )


def _with_status(file_stats: DataFrame) -> DataFrame:
    """Add each file's `status` (the first failed check or 'ok') and, if accepted, `n_records`."""
    status = f"""CASE
        WHEN header IS NULL THEN '{faults.EMPTY}'
        WHEN first_{faults.ENCODING} > 0 THEN '{faults.ENCODING}'
        WHEN first_{faults.MALFORMED} > 0 THEN '{faults.MALFORMED}'
        WHEN size(array_except(array{REQUIRED_COLUMNS}, names)) > 0 THEN '{faults.MISSING_COLUMNS}'
        WHEN filled = 1 THEN '{faults.EMPTY}'
        WHEN first_{faults.NOT_NUMERIC} > 0 THEN '{faults.NOT_NUMERIC}'
        ELSE 'ok' END AS status"""
    n_records = "if(status = 'ok', filled - 1, NULL) AS n_records"
    return file_stats.selectExpr("*", status).selectExpr("*", n_records)


def _build_validation_results(validated: DataFrame, *extra_columns: str) -> DataFrame:
    status = F.col("status")

    def map_status(mapping: dict[str, Column | str]) -> Column:
        return F.coalesce(
            *(F.when(status == code, value) for code, value in mapping.items())
        )

    first_bad_line = map_status(
        {code: F.col(f"first_{code}") for code in faults.LINE_ERROR_CODES}
    )
    detail = F.when(
        first_bad_line > 0, F.format_string(" (first in line %d)", first_bad_line)
    ).when(
        status == faults.MISSING_COLUMNS,
        F.expr("' (found: ' || array_join(names, ', ') || ')'"),
    )
    return validated.select(
        "file_id",
        "file_name",
        "arrived_at",
        "status",
        "n_records",
        first_bad_line.alias("first_bad_line"),
        F.concat(map_status(faults.ERROR_MESSAGES), detail.otherwise("")).alias(
            "message"
        ),
        *extra_columns,
    )


def _parse_records(chunks: DataFrame) -> DataFrame:
    lines = (
        chunks.selectExpr("*", "posexplode(lines) AS (index, line)")
        .withColumn("line_no", F.expr("lines_before + index + 1L"))
        .where("line_no > header_no AND line != ''")
        .withColumn("fields", csv_text.split_fields(F.col("line")))
    )
    typed_columns = [
        csv_text.cast_field(
            F.get("fields", get_field_index(field.name)), field.dataType
        ).alias(field.name)
        for field in ORDERS_SCHEMA
    ]
    return lines.select("file_id", "arrived_at", "line_no", *typed_columns)


def _extract_invalid_lines(chunks: DataFrame) -> DataFrame:
    lines = (
        with_faults(chunks)
        .selectExpr("*", "posexplode(arrays_zip(lines, faults)) AS (index, own)")
        .where("own.faults IS NOT NULL")
    )
    text = F.when(F.col("own.faults") != csv_text.ENCODING, F.col("own.lines"))
    return lines.select(
        "file_id",
        F.expr("lines_before + index + 1L AS line_no"),
        F.expr("own.faults AS reason"),
        F.array_size(csv_text.split_fields(text)).alias("n_fields"),
        text.alias("line_text"),
    )
