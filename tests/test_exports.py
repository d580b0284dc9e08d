"""Tests for validating and reading the sales export. The malformed files are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import BOM, HEADER
from tests.support import (
    INF,
    NAN,
    assert_rows,
    frame,
    make_order,
    get_physical_plan,
    settings,
    to_tuples,
)
from tillsift.errors import InputError
from tillsift.operators.cleaning import clean
from tillsift.operators.fences import Bounds
from tillsift.operators.totals import group_totals
from tillsift.sources import storage
from tillsift.sources.exports import SalesExport, write_export

INVALID_EXPORT_CASES = {
    "zero_bytes": (b"", "empty", "no data lines"),
    "only_bom": (BOM, "empty", "no data lines"),
    "only_header": (BOM + HEADER, "empty", "no data lines"),
    "cp949": (HEADER + "1,가온,b,5\n".encode("cp949"), "encoding", "line 2"),
    "cp949_header": ("지역,분류,금액\na,b,5\n".encode("cp949"), "encoding", "line 1"),
    "extra_field": (HEADER + b"1,a,b,x\n\n2,a,b,5,\n", "malformed", "line 4"),
    "absent_column": (
        b"order_id,region,sum\n1,a,5\n",
        "missing_columns",
        "order_id, region, sum",
    ),
    "text_amount": (HEADER + "1,a,b,5\n2,a,b,오천\n".encode(), "not_numeric", "line 3"),
    "extra_field_after_break": (
        HEADER + b'1,a,"b\nc",5,6\n',
        "malformed",
        "sales.csv, line 2",
    ),
    "text_amount_after_break": (
        HEADER + b'1,a,"b\nc",x\n',
        "not_numeric",
        "sales.csv, line 2",
    ),
    "quote_never_closed": (HEADER + b'1,a,b,5\n2,a,"b\n', "malformed", "csv, line 3"),
    "quote_swallows_lines": (
        HEADER + b'1,a,b,5\n2,a,"b,6\n3,a,b,7\n',
        "malformed",
        "csv, line 3",
    ),
    "header_twice": (HEADER + b"1,a,b,5\n" + HEADER, "odd_header", "line 3"),
}


@pytest.fixture
def export_of(spark, tmp_path):
    def make_export(content):
        (tmp_path / "sales.csv").write_bytes(content)
        return SalesExport(spark, str(tmp_path / "sales.csv"))

    return make_export


@pytest.mark.parametrize("case", INVALID_EXPORT_CASES)
def test_rejects_invalid_export_with_expected_cause(export_of, case):
    content, cause, detail = INVALID_EXPORT_CASES[case]
    with pytest.raises(InputError, match=detail) as exc_info:
        export_of(content).scan()
    assert exc_info.value.cause == cause


def test_rejects_missing_export(spark, tmp_path):
    with pytest.raises(InputError, match="absent"):
        SalesExport(spark, str(tmp_path / "none.csv")).scan()


def test_error_line_number_is_correct_across_input_splits(spark, export_of):
    export = export_of(HEADER + b"1,a,b,5\n" * 2_500 + b"2,a,b,x\n" * 500)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2001"}):
        with pytest.raises(InputError, match=r"line 2502\b"):
            export.check()


def test_multiline_csv_is_splittable_and_reports_error_line_numbers(spark, export_of):
    names = [
        "plain",
        "a,b",
        'two\n""lines',
        "\n",
        '7,"looks,like\n8,a,record,9\n"',
        "long\r\n" * 700,
    ]
    rows = [
        (n, names[n % 5 if n != 150 else 5], 'say "hi', float(n)) for n in range(300)
    ]
    lines = [
        '{},"{}",{},{}\r\n'.format(n, x.replace('"', '""'), *rest)
        for n, x, *rest in rows
    ]
    content = BOM + HEADER + "".join(lines).encode()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1501"}):
        orders = export_of(content).scan()
        assert orders.select(F.spark_partition_id()).distinct().count() > 5
        assert_rows(orders.select("order_id", "region", "category", "amount"), rows)
        error_line = content.count(b"\n") + 1
        with pytest.raises(InputError, match=rf"not_numeric.*line {error_line}\b"):
            export_of(content + b'1,"a\nb",c,x\n').check()


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"region,category,amount\na,b,1\n")
    (tmp_path / "b.csv").write_bytes(b"category,region,amount\nb,a,1\n")
    with pytest.raises(InputError, match="the same header"):
        SalesExport(spark, str(tmp_path)).check()


def test_resolves_columns_by_name_when_header_has_bom(export_of):
    export = export_of(
        BOM + b'amount,note,category,region\r\n1e3,x,"a,b", c\r\n\r\n7\r\n,,"",\r\n'
    )
    assert_rows(
        export.scan().select("order_id", "region", "category", "amount"),
        [
            (None, " c", "a,b", 1_000.0),
            (None, None, None, 7.0),
            (None, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "odd_name", ["plain", 'two\nlines, "quoted"', "one\ralone\r\nand both"]
)
def test_export_round_trip_preserves_values(spark, tmp_path, odd_name):
    names = [
        odd_name,
        " padded ",
        'say "hi", twice',
        "back\\slash\\",
        "#1",
        "🎻",
        "긴" * 30_000,
    ]
    amounts = [0.1 + 0.2, 1.25e15, -1e-7, INF, -INF, NAN, None]
    rows = [make_order(1, amount, region=name) for name, amount in zip(names, amounts)]
    orders = frame(spark, [*rows, {"order_id": 2}], "order_rows")
    assert_rows(
        write_export(orders, str(tmp_path / "sales")).scan(),
        to_tuples(orders),
        tolerance=0,
    )
    assert all(
        x.read_bytes().startswith(BOM + b"order_id,")
        for x in tmp_path.glob("sales/*.csv")
    )


def test_lazy_scan_prunes_columns_and_pushes_down_filters(spark, export_of):
    export = export_of(HEADER + b"1,a,b,5\n")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_physical_plan(group_totals(clean(export.scan(), Bounds(0, 9))))
    assert "ReadSchema: struct<region:string,category:string,amount:double>" in plan
    assert "LessThanOrEqual(amount,9.0)" in plan


def test_cleanup_deletes_staged_copy_and_preserves_source(spark, export_of):
    with export_of(HEADER + b"1,a,b,5\n") as export:
        (staged_path,) = export.loaded.inputFiles()
        assert storage.exists(spark, staged_path)
    assert not storage.exists(spark, staged_path)
    assert storage.exists(spark, export.path)
