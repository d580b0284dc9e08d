"""Markdown reports for the jobs, written in Korean with the conclusions first.

Reports are built from metrics that Spark has already aggregated to a few rows.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Row

from tillsift.functions.verdicts import COHENS_D_THRESHOLDS, CRAMERS_V_THRESHOLDS
from tillsift.jobs.evidence import StudyStatistics
from tillsift.models.evaluation import ModelComparison
from tillsift.operators.comparison import Comparison

_METRIC_LABELS = {
    "q1": "1사분위수 (Q1)",
    "q3": "3사분위수 (Q3)",
    "iqr": "IQR",
    "lower": "하한",
    "upper": "상한",
    "rows_before": "정제 전 행 수",
    "missing_removed": "금액 결측으로 제외",
    "outlier_removed": "IQR 범위 밖으로 제외",
    "rows_after": "정제 후 행 수",
}
_RANKING_HEADERS = ("순위", "지역", "카테고리", "총매출", "평균", "건수")

# With this many rows in its smaller group, a test has high power to detect any meaningful effect.
LARGE_SAMPLE = 1_000


class Finding(NamedTuple):
    """A study finding with its report section and a stable topic key."""

    section: str
    topic: str
    text: str


def shown(value: float | int | str | None, decimals: int = 2) -> str:
    """Format a value for a report, using thousands separators and no scientific notation."""
    if isinstance(value, float):
        return f"{value:,.{decimals}f}"
    if isinstance(value, int):
        return f"{value:,}"
    return "-" if value is None else value


def _format_table_row(values: Iterable) -> str:
    return f"| {' | '.join(map(shown, values))} |"


def _table(headers: Sequence[str], rows: Iterable[Iterable]) -> str:
    return "\n".join(map(_format_table_row, [headers, ["---"] * len(headers), *rows]))


def _describe_removed_rows(record: Row) -> str:
    return (
        f"{record.rows_before:,}행 중 {record.rows_after:,}행을 사용했습니다. "
        f"금액을 알 수 없는 {record.missing_removed:,}행과 "
        f"IQR 범위 밖의 이상치 {record.outlier_removed:,}행은 성격이 달라 따로 셉니다."
    )


def summary_items(record: Row, top_groups: Sequence[Row]) -> dict[str, str]:
    """Return the formatted summary metrics and ranked table rows, keyed by name."""
    items = {name: shown(record[name]) for name in _METRIC_LABELS}
    return items | {
        f"top_{group.rank}": _format_table_row(group) for group in top_groups
    }


def summary_report(
    record: Row,
    top_groups: Sequence[Row],
    comparisons: Mapping[str, Comparison] | None = None,
    column_profiles: Sequence[Row] = (),
    numeric_stats: Sequence[Row] = (),
) -> str:
    """Render the summary report from a cleaning record, the top groups and any optional details."""
    comparisons = comparisons or {}
    parts = ["# 매출 요약 보고서", "## 핵심 결과", _describe_removed_rows(record)]
    if comparisons:
        all_match = all(comparison.matches for comparison in comparisons.values())
        parts.append(
            "모든 집계 경로의 결과가 일치합니다."
            if all_match
            else "**집계 경로의 결과가 서로 다릅니다. 원인을 찾기 전에는 아래 수치를 쓰지 마십시오.**"
        )
    metrics = [(title, record[name]) for name, title in _METRIC_LABELS.items()]
    parts += ["## 매출 상위 그룹", _table(_RANKING_HEADERS, top_groups)]
    parts += ["## 정제 내역", _table(("항목", "값"), metrics)]
    if comparisons:
        results = [
            (x, "일치" if c.matches else "불일치", c.reason)
            for x, c in comparisons.items()
        ]
        parts += ["## 집계 경로 비교", _table(("경로", "판정", "원인"), results)]
    for title, rows in (
        ("## 열과 결측", column_profiles),
        ("## 수치 열 요약", numeric_stats),
    ):
        if rows:
            parts += [title, _table(list(rows[0].asDict()), rows)]
    return "\n\n".join(parts) + "\n"


def describe_significance(
    subject: str, significant: bool, negligible: bool, n: int
) -> str:
    """Interpret a test result from its significance, effect size and sample size."""
    if significant and negligible:
        interpretation = (
            "통계적으로 유의하지만, 표본이 커서 드러난 것일 뿐 크기는 무시할 만합니다"
        )
    elif significant:
        interpretation = "통계적으로 유의하고 크기도 실무에서 고려할 만합니다"
    elif negligible and n >= LARGE_SAMPLE:
        interpretation = "큰 표본에서도 증거가 없고 효과 크기도 미미해, 있더라도 실무적 의미는 작습니다"
    else:
        interpretation = "증거를 찾지 못했으나 표본이 충분하지 않아 판단을 보류합니다"
    return f"{subject} ({n:,}건): {interpretation}."


def describe_t_test(test: Row) -> str:
    """Interpret a t-test using the smaller group's size, which limits the test's power."""
    subject = f"두 지역의 평균 금액 차이, Cohen's d = {test.cohens_d:.3f}, 적은 쪽 기준"
    is_negligible = abs(test.cohens_d) < COHENS_D_THRESHOLDS[0]
    return describe_significance(
        subject, test.significant, is_negligible, min(test.n_a, test.n_b)
    )


def study_findings(
    record: Row, stats: StudyStatistics, comparison: ModelComparison
) -> list[Finding]:
    """Return the study's findings in report order."""
    t_test, chi_square, months, linear_ceiling = stats
    association_subject = (
        f"지역과 카테고리의 연관, Cramér's V = {chi_square.cramers_v:.4f}"
    )
    best_score = comparison.scores[comparison.best]
    weak_association = chi_square.cramers_v < CRAMERS_V_THRESHOLDS[0]
    sections = {
        "핵심 결과": {
            "region_means": describe_t_test(t_test),
            "region_mix": describe_significance(
                association_subject,
                chi_square.associated,
                weak_association,
                chi_square.n,
            ),
            "best_model": f"검증 R²가 더 높은 모델은 {comparison.best}입니다 "
            f"(R² = {shown(best_score.r2, 4)}, MAE = {best_score.mae:,.0f}원).",
        },
        "검정": {
            "t_test": f"Welch t = {t_test.statistic:.3f}. {t_test.interpretation}",
            "chi_square": f"χ² = {chi_square.statistic:,.2f}, 자유도 {chi_square.dof:,}. {chi_square.interpretation}",
        },
        "모델": {
            name: f"{name}: R² = {shown(score.r2, 4)}, MAE = {score.mae:,.0f}원 "
            f"(훈련 {comparison.train_rows:,}행, 검증 {score.n_rows:,}행)."
            for name, score in comparison.scores.items()
        },
        "자료": {
            "cleaning": _describe_removed_rows(record),
            "months": f"{months.n_months}개월의 변동계수는 총매출 {shown(months.cv_total, 4)}, "
            f"일평균 {shown(months.cv_daily, 4)}입니다. 일평균에서 사라지는 변동은 달의 길이 탓입니다.",
        },
        "한계": {
            "leakage": "금액은 입력인 수량과 단가의 곱으로 거의 정해집니다. R²는 그 곱을 "
            "얼마나 배웠는지를 보일 뿐, 앞날을 맞히는 힘이 아닙니다.",
            "linear_ceiling": "선형 모델은 두 입력의 교호작용을 표현하지 못해, R²가 약 "
            f"{shown(linear_ceiling)}에서 막힙니다.",
        },
    }
    return [
        Finding(section, topic, text)
        for section, topics in sections.items()
        for topic, text in topics.items()
    ]


def render_findings_report(findings: Sequence[Finding]) -> str:
    """Render the findings as a Markdown report."""
    parts = ["# 매출 분석 보고서"]
    for section, section_findings in groupby(
        findings, key=lambda finding: finding.section
    ):
        parts += [
            f"## {section}",
            "\n".join(f"- {finding.text}" for finding in section_findings),
        ]
    return "\n\n".join(parts) + "\n"
