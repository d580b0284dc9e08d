"""Synthetic edge-case rows for the test tables, including deliberately malformed files."""

import datetime
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN, message, make_order, make_upload, utc_datetime

BOM = b"\xef\xbb\xbf"
HEADER = b"order_id,region,category,amount\n"
RESULT_COLUMNS = ["region", "category", "total", "mean", "count"]

# EMOJI sorts before WIDE_LETTER in UTF-16, but after it by code point.
WIDE_LETTER = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
EMOJI = "\N{VIOLIN}"

ORDERS = [
    *(
        make_order(-n, x)
        for n, x in enumerate([None, NAN, INF, -INF, 0.0, -0.4, 1e-300, -3e14])
    ),
    *(make_order(900_001, 250_000.0, quantity=250) for _ in range(1_800)),
    *(
        make_order(900_002, 77.0, region=name, product_name=name)
        for name in (WIDE_LETTER, EMOJI)
    ),
    *(
        make_order(900_003, 5.0, region=name, category=name)
        for name in ("", " ", None, "미상", "미분류")
    ),
    *(
        make_order(900_004, 9.0, region="한결", category='쉼표, "따옴표"')
        for _ in range(2)
    ),
    *(make_order(900_006, 8.0, region="한값", category="줄\n바꿈") for _ in range(3)),
    make_order(
        900_005,
        400_000.0,
        region="새곳",
        category="새것",
        payment_method="새돈",
        quantity=400,
    ),
    make_order(
        900_007, 8_000.0, order_date=None, product_name=None, payment_method=None
    ),
    make_order(
        900_008, 7_999.0, order_date=datetime.date(2019, 2, 28), product_name=""
    ),
    make_order(900_009, -9_000.0, quantity=-1, payment_method="", customer_gender=""),
    make_order(900_011, 1.0, quantity=0, customer_age=None),
    make_order(900_012, 2.0, quantity=None, unit_price=None, customer_gender=None),
    make_order(900_013, 1e30, quantity=2**40, unit_price=2**40),
    make_order(900_014, None, quantity=None),
    make_order(2**63 - 1, 3.0, order_date=datetime.date(2031, 12, 31)),
]

FEED = [
    *(
        message(800_001, 900_001, 10.0, order_date=datetime.date(2025, 9, 1))
        for _ in range(250)
    ),
    message(800_002, 900_008, None),
    message(800_003, 700_001, 1.0, sent_at=utc_datetime(2025, 7, 2, 23, 59, 59)),
    message(
        800_004, 700_001, 2.0, sent_at=utc_datetime(2025, 7, 2, 23, 59, 59), region=None
    ),
    message(800_005, 700_001, 3.0, sent_at=utc_datetime(2025, 7, 1)),
    message(800_006, 700_002, NAN, category=""),
    message(800_007, 700_003, INF, quantity=None),
    message(
        800_008, 700_004, 4.0, order_date=None, region="처음", payment_method="처음"
    ),
]

FILES = [
    b"",
    BOM,
    b"\n\r\n\n",
    HEADER,
    b"region,amount\n",
    b"Region,category, amount\n1,2,3\n",
    b"\r\n\n" + HEADER + b"\n1,a,b,5\r\n\r\n2,a,b,7\r",
    BOM
    + b'"amount","category","region",note\n"1.5e3","x, y","say ""hi""",\n,"",\nNaN\n',
    HEADER + b"1,a,b,5,\n2,a,b,five\n",
    HEADER + b"1,a,b, 5\n2,a,b,Infinity\n3,a,b,1d\n4,a,b,0x10\n5,a,b,nan\n6,a,b,1e\n",
    HEADER + b"1,a,b,+.5\n2,a,b,5.\n3,a,b,-2E-2\n" + "4,�,b,1\n".encode(),
    HEADER + "1,가온,b,5\r\n".encode("cp949") + b"2,a,b,5,6\r\n3,a,b,x\r\n",
    HEADER + "1,a,가".encode()[:-1],
    "지역,amount\n".encode("cp949") + b"1,x,3\n\xff\n",
    HEADER + b"1,a,b,\n2,a,b\n",
    HEADER + b"1,a,b,1\n" + HEADER,
    HEADER + b" \n",
    b"order_date,quantity,customer_age,region,category,amount,amount\n"
    b"2024-02-30,1.0,2147483648,a,b,1,x\n2024-2-3, 1,+7,a,b,2,x\n"
    b"2024-02-29,9223372036854775808,-0,a,b,3,x\n2024-02-29T00,-5,07,a,b,4,x\n",
]


def _make_run(run_id: int, export_id: int, tool: str, **overrides) -> dict:
    defaults = {
        "lower_fence": 0.0,
        "upper_fence": 9.0,
        "kept_rows": 2,
        "column_names": RESULT_COLUMNS,
    }
    return (
        {"run_id": run_id, "export_id": export_id, "tool": tool} | defaults | overrides
    )


def _make_result_row(run_id: int, row_no: int, **overrides) -> dict:
    defaults = {
        "region": None,
        "category": "",
        "total": 6.0,
        "mean": 3.0,
        "order_count": 2,
    }
    return {"run_id": run_id, "row_no": row_no} | defaults | overrides


RUNS = [
    _make_run(-1, -1, "eager", kept_rows=None),
    _make_run(-2, -1, "eager"),
    _make_run(-3, -1, "lazy", column_names=[*reversed(RESULT_COLUMNS), "total"]),
    _make_run(-4, -1, "sql", lower_fence=NAN),
    _make_run(-5, -1, "sql", column_names=None, upper_fence=0.0),
    _make_run(-6, -2, "lazy"),
    _make_run(-7, -3, "eager", kept_rows=0),
    _make_run(-8, -3, "sql", kept_rows=0),
    _make_run(-9, -1, "lazy"),
    *(_make_run(-100 - n, -1, "lazy") for n in range(300)),
]

LINES = [
    _make_result_row(-1, 1, total=7.0),
    _make_result_row(-2, 1),
    _make_result_row(-3, 1, total=6.000000001),
    _make_result_row(-4, 1, total=NAN, order_count=None),
    *(_make_result_row(-5, row_no) for row_no in (1, 2)),
    *(
        _make_result_row(-9, 40_000 * n + 1, region=str(n), total=t)
        for n, t in enumerate([5.0, 9, 4, 4.5, 3])
    ),
    _make_result_row(-99, 1),
]

EDGE_CASE_ROWS = {
    "order_rows": ORDERS,
    "order_feed": FEED,
    "order_files": [
        make_upload(-n, content) for n, content in enumerate(FILES, start=1)
    ],
    "order_ledger": [
        *ORDERS[:-1_000],
        *ORDERS[-22:-10],
        make_order(900_011, 1.5),
        make_order(900_012, None),
    ],
    "submitted_runs": RUNS,
    "submitted_totals": LINES,
    "events": [
        {"event_type": event_type, "value": value}
        for event_type, value in [
            (None, 1.0),
            ("", 9.0),
            ("void", NAN),
            ("void", INF),
            ("view", None),
        ]
    ],
    "lineitem": [
        *(
            {"l_orderkey": 1, "l_partkey": 1, "l_extendedprice": 5e4}
            for _ in range(3_000)
        ),
        *({"l_orderkey": -key, "l_extendedprice": 4e4} for key in (1, 2, 3)),
        *(
            {"l_orderkey": 1, "l_partkey": -1, "l_extendedprice": x}
            for x in (6e4, NAN, None, 1e9)
        ),
    ],
    "orders": [{"o_orderkey": -1}, {"o_orderkey": -2, "o_custkey": -1}],
    "customer": [{"c_custkey": -1}],
    "part": [{"p_partkey": -1, "p_type": ""}],
}


def write_edge_case_tables(base_dir: str, output_dir: Path) -> str:
    """Write the base tables to the output directory with their edge-case rows appended."""
    for name in ("nation", "region"):
        shutil.copyfile(f"{base_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    for name, rows in EDGE_CASE_ROWS.items():
        base_table = pq.read_table(f"{base_dir}/{name}.parquet")
        combined = pa.concat_tables(
            [base_table, pa.Table.from_pylist(rows, base_table.schema)]
        )
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            partition = combined.take(list(range(part, len(combined), 3)))
            pq.write_table(
                partition, output_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(output_dir)
