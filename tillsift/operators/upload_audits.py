"""Data quality audits of shop uploads: encodings, header layouts and outliers."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillsift.functions import csv_text
from tillsift.functions.numbers import quantile_of_sorted
from tillsift.operators.fences import (
    FENCE_QUARTILES,
    summarize_fences_by_group,
    with_fence_ends,
)
from tillsift.operators.staging import checkpoint_eagerly
from tillsift.schema import ORDER_COLUMNS, REQUIRED_COLUMNS
from tillsift.sources.upload_lines import (
    HAS_BOM,
    with_columns_evaluated_once,
    get_field_index,
    with_header,
    with_lines,
)
from tillsift.sources.uploads import UploadBatch


def audit_encodings(files: DataFrame) -> DataFrame:
    """Report each file's size, whether it has a BOM, and its number of invalid UTF-8 lines."""
    return (
        with_lines(files)
        .selectExpr(
            "file_id",
            "file_name",
            "bigint(octet_length(file_bytes)) AS n_bytes",
            f"{HAS_BOM} AS has_bom",
            "bigint(size(array_remove(lines, ''))) AS n_lines",
            "bigint(size(filter(lines, line -> NOT is_valid_utf8(line)))) AS n_bad_lines",
        )
        .selectExpr("*", "n_bad_lines = 0 AS is_utf8")
    )


def summarize_header_layouts(files: DataFrame) -> DataFrame:
    """List distinct readable headers with missing and unknown columns and first/last seen times."""
    layouts = (
        with_header(files)
        .where("names IS NOT NULL")
        .groupBy("header", "names")
        .agg(
            F.count("*").alias("n_files"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    return layouts.selectExpr(
        "header",
        "names AS column_names",
        f"array_except(array{REQUIRED_COLUMNS}, names) AS missing_required",
        f"filter(names, name -> name NOT IN {ORDER_COLUMNS}) AS unknown_columns",
        "n_files",
        "first_seen",
        "last_seen",
    )


def summarize_cleaning_per_file(uploads: UploadBatch) -> DataFrame:
    """Summarize what cleaning would remove from each accepted file, using its exact IQR fence."""
    summary = _summarize_cleaning_in_row(uploads.accepted_ordinary())
    large_file_records = uploads.records_of_large()
    if large_file_records is None:
        return summary
    parsed = checkpoint_eagerly(
        large_file_records.select(
            "file_id", _clamp_to_finite_double(F.col("amount")).alias("amount")
        )
    )
    large_file_summary = summarize_fences_by_group(parsed, ["file_id"])
    return summary.union(
        large_file_summary.withColumnRenamed("count", "rows_after").select(
            summary.columns
        )
    )


def _clamp_to_finite_double(amount: Column) -> Column:
    """Clamp to the finite double range, so an amount such as 1e999 isn't treated as infinity."""
    return F.signum(amount) * F.least(F.abs(amount), F.lit(sys.float_info.max))


def _summarize_cleaning_in_row(files: DataFrame) -> DataFrame:
    """Summarize cleaning with array functions, since each regular-sized file is a single row."""

    def parse_amount(line: Column) -> Column:
        return csv_text.cast_field(
            F.get(csv_text.split_fields(line), get_field_index("amount")), DoubleType()
        )

    data_lines = F.expr("slice(lines, int(header_no) + 1, size(lines))")
    amounts = F.array_compact(F.transform(data_lines, parse_amount))
    amounts = F.sort_array(F.transform(amounts, _clamp_to_finite_double))
    files = files.withColumn("n_records", F.expr("size(array_remove(lines, '')) - 1L"))
    quartiles = {
        name: quantile_of_sorted("amounts", p) for name, p in FENCE_QUARTILES.items()
    }
    files_with_bounds = with_fence_ends(
        with_columns_evaluated_once(
            with_columns_evaluated_once(files, amounts=amounts), **quartiles
        )
    )
    inliers = F.expr("filter(amounts, amount -> amount >= lower AND amount <= upper)")
    return with_columns_evaluated_once(files_with_bounds, kept=inliers).selectExpr(
        "file_id",
        "n_records AS rows_before",
        "n_records - size(amounts) AS missing_removed",
        "bigint(size(amounts) - size(kept)) AS outlier_removed",
        "bigint(size(kept)) AS rows_after",
        "q1",
        "q3",
        "lower",
        "upper",
        "if(size(kept) > 0, aggregate(kept, 0D, (sum, amount) -> sum + amount), NULL) AS total",
    )
