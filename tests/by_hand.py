"""Simple, unoptimized Python reference implementations of the library's computations."""

import csv
import datetime
import math
import re
import statistics
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import Any

import numpy as np

from tillsift.schema import ORDERS_SCHEMA


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], Any]
) -> dict[Any, list[dict]]:
    """Group rows by the given key function."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def finite_amounts(rows: Iterable[dict]) -> list[float]:
    """Return the non-null, finite amounts."""
    return [
        r["amount"]
        for r in rows
        if r["amount"] is not None and math.isfinite(r["amount"])
    ]


def quantile(values: Iterable[float], probability: float) -> float:
    """Compute a quantile by linear interpolation at position (n-1)p of the sorted values."""
    sorted_values = sorted(values)
    position = (len(sorted_values) - 1) * probability
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower if lower == upper else lower + position % 1 * (upper - lower)


def fence(values: Sequence[float]) -> tuple[float, float]:
    """Return the lower and upper outlier bounds using the 1.5 * IQR rule (Tukey's fences)."""
    q1 = quantile(values, 0.25)
    q3 = quantile(values, 0.75)
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def clean(orders: Iterable[dict]) -> list[dict]:
    """Drop orders with null, NaN or outlier amounts, and fill missing regions and categories."""
    valid_orders = [
        row
        for row in orders
        if row["amount"] is not None and not math.isnan(row["amount"])
    ]
    lower, upper = fence([row["amount"] for row in valid_orders])
    return [
        row
        | {"region": row["region"] or "미상", "category": row["category"] or "미분류"}
        for row in valid_orders
        if lower <= row["amount"] <= upper
    ]


def _tail_probability(
    log_density: Callable, start: float, cutoff: float, end: float
) -> float:
    """Compute the upper-tail probability of an unnormalized density by Gaussian quadrature."""
    nodes, weights = np.polynomial.legendre.leggauss(20)

    def log_integral(low: float, high: float) -> float:
        edges = np.linspace(low, high, 400)
        half_width = (edges[1] - edges[0]) / 2
        points = edges[:-1, None] + half_width * (nodes + 1)
        return np.logaddexp.reduce(
            (log_density(points) + np.log(weights * half_width)).ravel()
        )

    if not start < cutoff < end:
        return float(cutoff <= start)
    log_lower_tail = log_integral(start, cutoff)
    log_upper_tail = log_integral(cutoff, end)
    return math.exp(log_upper_tail - np.logaddexp(log_lower_tail, log_upper_tail))


def student_t_pvalue(statistic: float, dof: float) -> float:
    """Compute the two-sided p-value of a Student's t statistic.

    Substitutes t = sqrt(dof) * tan(angle), so the angle's density is proportional to cos^(dof - 1).
    """
    cutoff = math.atan(abs(statistic) / math.sqrt(dof))
    end = min(math.pi / 2, 40 / math.sqrt(dof))

    def log_density(angle: np.ndarray) -> np.ndarray:
        return (1 - dof) / 2 * np.log1p(np.tan(angle) ** 2)

    return _tail_probability(log_density, 0, cutoff, end)


def chi_square_pvalue(statistic: float, dof: float) -> float:
    """Compute the p-value of a chi-square statistic.

    The density of its square root r is proportional to r^(dof - 1) * exp(-r^2 / 2).
    """
    centre = math.sqrt(dof)

    def log_density(root: np.ndarray) -> np.ndarray:
        return (dof - 1) * np.log(root / centre) - (root - centre) * (root + centre) / 2

    return _tail_probability(
        log_density, max(centre - 40, 0), math.sqrt(statistic), centre + 40
    )


def welch_t_test(a: Sequence[float], b: Sequence[float]) -> tuple:
    """Return sample sizes, means, t, degrees of freedom, p-value, Cohen's d and significance."""
    means = [statistics.fmean(sample) if sample else None for sample in (a, b)]
    if min(len(a), len(b)) < 2 or len(set(a)) == len(set(b)) == 1:
        return (len(a), len(b), *means, *[None] * 5)
    var_a = statistics.variance(a)
    var_b = statistics.variance(b)
    se_sq_a, se_sq_b = var_a / len(a), var_b / len(b)
    t = (means[0] - means[1]) / math.sqrt(se_sq_a + se_sq_b)
    dof = (se_sq_a + se_sq_b) ** 2 / (
        se_sq_a**2 / (len(a) - 1) + se_sq_b**2 / (len(b) - 1)
    )
    pooled_std = math.sqrt(
        ((len(a) - 1) * var_a + (len(b) - 1) * var_b) / (len(a) + len(b) - 2)
    )
    p = student_t_pvalue(t, dof)
    return (
        len(a),
        len(b),
        *means,
        t,
        dof,
        p,
        (means[0] - means[1]) / pooled_std,
        p < 0.05,
    )


def chi_square(pairs: Sequence[tuple]) -> tuple:
    """Run a chi-square test of independence over all cells of the contingency table.

    Returns n, the statistic, degrees of freedom, p-value, Cramér's V and significance.
    """
    n, observed = len(pairs), Counter(pairs)
    row_totals = Counter(a for a, _ in pairs)
    col_totals = Counter(b for _, b in pairs)
    min_dim = min(len(row_totals), len(col_totals))
    if min_dim < 2:
        return n, None, 0, None, None, None
    expected = {
        (a, b): row_totals[a] * col_totals[b] / n
        for a in row_totals
        for b in col_totals
    }
    statistic = sum(
        (observed[cell] - count) ** 2 / count for cell, count in expected.items()
    )
    dof = (len(row_totals) - 1) * (len(col_totals) - 1)
    p = chi_square_pvalue(statistic, dof)
    return n, statistic, dof, p, math.sqrt(statistic / n / (min_dim - 1)), p < 0.05


def r_squared(predictions: Sequence[float], amounts: Sequence[float]) -> float:
    """Compute the coefficient of determination as 1 - MSE / variance."""
    return float(1 - np.mean(np.subtract(predictions, amounts) ** 2) / np.var(amounts))


class CsvFile:
    """An uploaded CSV file, decoded and parsed line by line with the standard library."""

    def __init__(self, content: bytes):
        raw_lines = content.removeprefix(b"\xef\xbb\xbf").split(b"\n")
        numbered_lines = enumerate(
            (raw_line.removesuffix(b"\r") for raw_line in raw_lines), start=1
        )
        self.lines = {line_no: line for line_no, line in numbered_lines if line}
        self.fields = {
            line_no: self._fields(line) for line_no, line in self.lines.items()
        }
        self.header_no, *self.record_numbers = list(self.lines) or [None]
        self.names = self.fields.get(self.header_no)
        self.faults = {n: error for n in self.lines if (error := self._fault(n))}

    @staticmethod
    def _fields(line: bytes) -> list[str] | None:
        try:
            return next(csv.reader([line.decode()]))
        except UnicodeDecodeError:
            return None

    def _text(self, line_no: int, name: str) -> str:
        return next(
            (
                x
                for column, x in zip(self.names, self.fields[line_no])
                if column == name
            ),
            "",
        )

    def _fault(self, line_no: int) -> str | None:
        if self.fields[line_no] is None:
            return "encoding"
        if self.names is None or line_no == self.header_no:
            return None
        if len(self.fields[line_no]) > len(self.names):
            return "extra_fields"
        amount = self._text(line_no, "amount")
        numeric_match = re.fullmatch(
            r"|NaN|[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", amount
        )
        return None if numeric_match else "not_numeric"

    def verdict(self) -> tuple[str, int | None, int | None]:
        """Return the validation status, record count (if 'ok') and first offending line number."""
        first_line_by_error = {
            error: line_no for line_no, error in reversed(self.faults.items())
        }
        if not self.lines:
            return "empty", None, None
        if "encoding" in first_line_by_error:
            return "encoding", None, first_line_by_error["encoding"]
        if "extra_fields" in first_line_by_error:
            return "malformed", None, first_line_by_error["extra_fields"]
        if not {"region", "category", "amount"} <= set(self.names):
            return "missing_columns", None, None
        if not self.record_numbers:
            return "empty", None, None
        if "not_numeric" in first_line_by_error:
            return "not_numeric", None, first_line_by_error["not_numeric"]
        return "ok", len(self.record_numbers), None

    def orders(self) -> dict[int, dict]:
        """Return typed orders keyed by line number, or an empty dict if validation fails."""
        column_types = {
            column.name: column.dataType.typeName() for column in ORDERS_SCHEMA
        }
        return {
            line_no: {
                name: _cast_field(self._text(line_no, name), dtype)
                for name, dtype in column_types.items()
            }
            for line_no in (self.record_numbers if self.verdict()[0] == "ok" else [])
        }


def _cast_field(text: str, dtype: str) -> Any:
    if dtype == "string" or not text:
        return text or None
    if dtype == "double":
        return None if text == "NaN" else float(text)
    if dtype == "date":
        try:
            parsed_date = datetime.date.fromisoformat(text)
        except ValueError:
            return None
        return parsed_date if parsed_date.isoformat() == text else None
    limit = 2**63 if dtype == "long" else 2**31
    return (
        int(text)
        if re.fullmatch(r"[-+]?[0-9]+", text) and -limit <= int(text) < limit
        else None
    )
