"""End-to-end tests of the jobs through the CLI, with fault injection."""

import logging
from pathlib import Path

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests import by_hand
from tests.odd_tables import BOM, HEADER
from tests.support import (
    assert_rows,
    make_order,
    read_table_rows,
    to_tuples,
    write_table,
)
from tillsift import cli
from tillsift.errors import VerificationError
from tillsift.jobs import reports, routes, summary
from tillsift.jobs.evidence import OrderCube
from tillsift.jobs.runs import Run
from tillsift.operators import density, leakage, monthly
from tillsift.operators.fences import Fence
from tillsift.operators.mean_tests import COMPARED_REGIONS
from tillsift.operators.totals import group_totals
from tillsift.plans import reports as report_plans
from tillsift.plans import whole_jobs
from tillsift.plans.catalogue import QUERIES
from tillsift.plans.inputs import load_cleaned_orders
from tillsift.sources import storage
from tillsift.sources.exports import write_export
from tillsift.sources.tables import read_orders
from tillsift.sources.uploads import UploadBatch
from tillsift.sources.versions import VersionedTable, Versions

# Of the nine valid amounts, sorted, the third (2,000) and seventh (6,000) are Q1 and Q3, so the IQR
# bounds are [-4,000, 12,000]. One amount lies on each bound, one just outside, and two totals tie.
SALES_CSV = """31,다솔,캠핑,12000
32,다솔,캠핑,12000.5
33,라온,조명,-4000
34,라온,조명,NaN
35,라온,주방,2000
35,라온,주방,2000
36,,원예,4000
37,다솔,"",3250.25
38,다솔,캠핑,6e3
39,다솔,캠핑,5000
40,라온
"""

EXPECTED_TOTALS = [
    (1, "다솔", "캠핑", 23_000.0, 23_000 / 3, 3),
    (2, "라온", "주방", 4_000.0, 2_000.0, 2),
    (3, "미상", "원예", 4_000.0, 4_000.0, 1),
    (4, "다솔", "미분류", 3_250.25, 3_250.25, 1),
    (5, "라온", "조명", -4_000.0, -4_000.0, 1),
]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def sales(tmp_path):
    path = tmp_path / "input" / "sales.csv"
    path.parent.mkdir()
    path.write_bytes(BOM + HEADER + SALES_CSV.encode())
    return path


@pytest.fixture(scope="module")
def full_export(spark, odd_dir, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("export") / "sales"
    return write_export(read_orders(spark, odd_dir), str(export_dir)).path


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def run(*args):
    return cli.main([str(arg) for arg in args])


def current(spark, output):
    current_dir = Versions(spark, str(output)).current()
    return current_dir and Path(current_dir)


def fail_table_writes(monkeypatch, *table_names):
    original_write_table = Run.write_table

    def write_or_fail(self, name, df):
        if name in table_names:
            raise OSError("disk full")
        return original_write_table(self, name, df)

    monkeypatch.setattr(Run, "write_table", write_or_fail)


def test_summary_writes_expected_totals_and_overwrites_on_rerun(spark, sales, output):
    assert [run("summary", sales, output) for _ in range(2)] == [0, 0]
    current_dir = current(spark, output)
    assert (current_dir, Versions(spark, str(output)).newest()) == (
        output / "current",
        2,
    )
    assert_rows(spark.read.parquet(str(current_dir / "group_totals")), EXPECTED_TOTALS)
    report = (current_dir / "report.md").read_text("utf-8")
    assert "| 1 | 다솔 | 캠핑 | 23,000.00 | 7,666.67 | 3 |" in report
    assert "| 하한 | -4,000.00 |\n| 상한 | 12,000.00 |" in report
    assert "| 금액 결측으로 제외 | 2 |\n| IQR 범위 밖으로 제외 | 1 |" in report
    assert "2 without an amount and 1 outliers" in (current_dir / "run.log").read_text(
        "utf-8"
    )


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (b"", "no data lines"),
        (b"1,a,b,\n2,a,b,NaN\n", "no valid value"),
        (b"1,a,b,5\n2,a,b,5\n", "must be below the upper"),
    ],
)
def test_summary_fails_on_unusable_input_and_logs_cause(
    sales, output, caplog, lines, complaint
):
    sales.write_bytes(HEADER + lines)
    assert run("summary", sales, output) == 1
    assert complaint in caplog.text
    assert not list(output.rglob("report.md"))


def test_strategy_mismatch_is_reported_and_fails_summary(
    spark, sales, output, monkeypatch, caplog
):
    sql_strategy = routes.EXECUTION_STRATEGIES["sql"]
    wrong_total = F.expr("if(total < 0, 0, total)")
    monkeypatch.setitem(
        routes.EXECUTION_STRATEGIES,
        "sql",
        lambda *args: sql_strategy(*args).withColumn("total", wrong_total),
    )
    assert run("summary", sales, output) == 1
    (report,) = output.rglob("report.md")
    cause = "total of region '라온', category '조명' is 0.0 instead of -4000.0"
    assert cause in report.read_text("utf-8") and cause in caplog.text
    assert current(spark, output) is None


def test_strategy_comparison_fails_on_missing_group(spark, odd_dir, monkeypatch):
    lazy_strategy = routes.EXECUTION_STRATEGIES["lazy"]
    monkeypatch.setitem(
        routes.EXECUTION_STRATEGIES,
        "lazy",
        lambda *args: lazy_strategy(*args).where("region != '새곳'"),
    )
    with pytest.raises(VerificationError, match="lazy: rows of region '새곳'"):
        whole_jobs.aggregate_route_agreement(spark, odd_dir)


def test_invariant_violation_fails_without_writing_report(
    sales, output, monkeypatch, caplog
):
    original_ranked = summary.ranked
    monkeypatch.setattr(
        summary, "ranked", lambda *args: original_ranked(*args).where("rank < 5")
    )
    assert run("summary", sales, output) == 1
    assert "counts add up to 7, kept rows: 8" in caplog.text
    assert not list(output.rglob("report.md"))


def test_report_write_failure_only_warns(spark, sales, output, monkeypatch, caplog):
    original_write_text = storage.write_text

    def write_or_fail(spark, path, text):
        if path.endswith(".md"):
            raise OSError("disk full")
        original_write_text(spark, path, text)

    monkeypatch.setattr(storage, "write_text", write_or_fail)
    assert run("summary", sales, output) == 0
    assert "report.md could not be written" in caplog.text
    assert (current(spark, output) / "group_totals").exists()


def test_report_lines_are_returned_when_output_dir_is_unwritable(
    spark, odd_dir, sales, caplog
):
    assert (
        report_plans.summary_report_lines(spark, odd_dir, f"{sales}/report").count()
        == 19
    )
    assert "could not be written" in caplog.text


def test_study_matches_reference_and_tolerates_chart_write_failures(
    spark, data_dir, output, monkeypatch
):
    fail_table_writes(monkeypatch, "monthly_trend", "amount_density")
    actual = whole_jobs.sales_study_job(spark, data_dir, str(output)).first()

    orders = read_table_rows(data_dir, "order_rows")
    cleaned_rows = by_hand.clean(orders)
    rows_by_region = by_hand.group_rows(cleaned_rows, lambda row: row["region"])
    t_test = by_hand.welch_t_test(
        *(by_hand.finite_amounts(rows_by_region[name]) for name in COMPARED_REGIONS)
    )
    chi_square = by_hand.chi_square(
        [(row["region"], row["category"]) for row in cleaned_rows]
    )
    expected = (
        len(orders),
        len(cleaned_rows),
        t_test[4],
        t_test[6],
        chi_square[1],
        chi_square[3],
    )
    assert actual[:6] == pytest.approx(expected, rel=1e-6)
    assert actual.linear_r2 < 0.9 < actual.boosted_r2
    assert (actual.best_model, actual.reload_ok) == ("boosted", True)
    assert (current(spark, output) / "run.log").read_text("utf-8").count("WARNING") == 2


def test_study_fails_if_totals_cannot_be_written(
    spark, full_export, output, monkeypatch
):
    fail_table_writes(monkeypatch, "group_totals")
    assert run("study", full_export, output) == 1
    assert current(spark, output) is None


def test_study_runs_after_summary_failure(
    spark, full_export, output, monkeypatch, caplog
):
    def fail_verification(*args):
        raise VerificationError("made to fail")

    monkeypatch.setattr(summary, "follow_routes", fail_verification)
    with caplog.at_level(logging.INFO, "tillsift"):
        assert run("all", full_export, output) == 1
    assert "all failed: summary: made to fail" in caplog.text
    assert f"bytes at {current(spark, output / 'study')}/model" in caplog.text
    assert len(list(output.rglob("run.log"))) == 2


def test_missing_input_fails_before_any_job_starts(tmp_path, output, caplog):
    assert run("all", tmp_path / "none.csv", output) == 1
    assert "absent" in caplog.text and not output.exists()


def test_keyboard_interrupt_exits_with_code_130(sales, output, monkeypatch):
    def interrupt(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(cli, "summarize_export", interrupt)
    assert run("summary", sales, output) == 130


@pytest.fixture
def inbox(sales):
    """Return a directory of synthetic invalid files plus the sales CSV under a name Spark skips."""
    sales.rename(sales.with_name("_shop.csv"))
    sales.with_name("broken é 100%.csv").write_bytes(HEADER + b"1,\xff,b,5\n")
    sales.with_name("zero.csv").touch()
    sales.with_name(".late").mkdir()
    (sales.with_name(".late") / "bare.csv").write_bytes(HEADER)
    return sales.parent


REJECTED_FILES = [
    ("broken é 100%.csv", "encoding"),
    ("zero.csv", "empty"),
    (".late/bare.csv", "empty"),
]


def test_upload_summary_excludes_rejected_files(spark, inbox, output):
    assert run("uploads", inbox, output) == 0
    current_dir = current(spark, output)
    assert_rows(spark.read.parquet(str(current_dir / "group_totals")), EXPECTED_TOTALS)
    rejected_df = spark.read.parquet(str(current_dir / "rejected_files"))
    assert_rows(rejected_df.select("file_name", "status"), REJECTED_FILES)


def test_load_audits_every_file_and_overwrites_on_rerun(spark, inbox, output, capsys):
    assert [run("load", inbox, output) for _ in range(2)] == [0, 0]
    report = f"Loaded 1 files and rejected 3\nThe outputs are in {output}/current\n"
    assert capsys.readouterr().out == report * 2
    audit_df = spark.read.parquet(f"{output}/current/account").drop("n_bytes")
    assert_rows(
        audit_df, [("_shop.csv", "ok", 11), *((*file, 0) for file in REJECTED_FILES)]
    )
    assert spark.read.parquet(f"{output}/current/orders").count() == 11


def test_load_fails_on_partially_loaded_file(spark, inbox, output, monkeypatch, caplog):
    original_records = UploadBatch.records
    monkeypatch.setattr(
        UploadBatch,
        "records",
        lambda self: original_records(self).where("line_no != 3"),
    )
    assert run("load", inbox, output) == 1
    assert "_shop.csv was neither loaded whole nor rejected" in caplog.text
    assert current(spark, output) is None


def test_study_prints_conclusions_first(full_export, output, capsys):
    assert run("study", full_export, output) == 0
    _, conclusions, *_, last_section = capsys.readouterr().out.split("## ")
    assert all(
        metric in conclusions for metric in ("Cohen's d", "Cramér's V", "R²", "MAE")
    )
    assert last_section.endswith(f"{output}/current\n")


def test_run_all_jobs_query_fails_if_any_job_fails(tmp_path, caplog):
    input_dir = write_table(
        tmp_path, "order_rows", [make_order(n, float(n)) for n in range(9)]
    )
    assert run("query", "run_all_jobs", input_dir) == 1
    assert "study: model is missing" in caplog.text and "summary: " not in caplog.text


def test_summary_fails_if_iqr_bounds_exclude_all_rows(
    sales, output, monkeypatch, caplog
):
    monkeypatch.setattr(summary, "fence_of", lambda orders: Fence.around(9, 1.0, 2.0))
    assert run("summary", sales, output) == 1
    assert "no amount lies within the fence" in caplog.text


@pytest.mark.parametrize("name", ["dataset_profile", "removed_rows_quarantine"])
def test_query_result_is_published_to_output_path(spark, odd_dir, output, capsys, name):
    assert run("query", name, odd_dir, "--output", output, "--show", 1) == 0
    assert "only showing top 1 row" in capsys.readouterr().out
    assert VersionedTable(spark, str(output)).read().count() > 1


def test_findings_report_lists_conclusions_first(spark, odd_dir, output):
    findings = sorted(
        report_plans.study_findings_report(spark, odd_dir, str(output)).collect()
    )
    assert (findings[0].section, findings[-1].section) == ("핵심 결과", "한계")
    document = (current(spark, output) / "findings.md").read_text("utf-8")
    offsets = [document.index(row.finding) for row in findings]
    assert offsets == sorted(offsets)


def test_interpretation_depends_on_significance_effect_size_and_sample_size():
    cases = [
        (True, True, 9_000),
        (True, False, 9_000),
        (False, True, 9_000),
        (False, True, 90),
    ]
    assert (
        len(
            {
                reports.describe_significance("차이", *case).partition(":")[2]
                for case in cases
            }
        )
        == 4
    )


@pytest.mark.parametrize(("n_a", "is_undecided"), [(2, True), (5_000, False)])
def test_sample_size_check_uses_smaller_group(n_a, is_undecided):
    interpretation = reports.describe_t_test(
        Row(n_a=n_a, n_b=5_000, cohens_d=0.01, significant=False)
    )
    assert ("판단을 보류" in interpretation) == is_undecided


def test_order_cube_matches_individual_operators(spark, odd_dir):
    cleaned_df = load_cleaned_orders(spark, odd_dir)
    cube = OrderCube(cleaned_df)
    assert_rows(cube.group_totals(), to_tuples(group_totals(cleaned_df)))
    assert_rows(cube.trend(), to_tuples(monthly.trend(cleaned_df)))
    assert cube.extent() == pytest.approx(density.compute_extent(cleaned_df))
    linear_ceiling = leakage.interaction_variance(cleaned_df).first().linear_ceiling
    assert cube.evidence(COMPARED_REGIONS).linear_ceiling == pytest.approx(
        linear_ceiling
    )


def test_list_prints_every_query_with_description(capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
