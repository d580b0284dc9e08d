"""Tail probabilities of the t and chi-square distributions, computed from named columns.

Spark SQL has neither distribution, but it bundles Commons Math and can call static methods, so
p-values for millions of tests are computed in the JVM without a Python worker.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"

# Above these degrees of freedom the exact formulas lose precision to rounding, while corrected
# normal approximations (Wilson-Hilferty for chi-square) are accurate to nine digits.
_T_NORMAL_APPROX_DOF = 1e6
_CHI_SQUARE_NORMAL_APPROX_DOF = 1e7


def _special_function_sql(function: str, *args: str) -> str:
    class_name, method = function.split(".")
    args_sql = ", ".join(f"double({arg})" for arg in args)
    return f"double(java_method('{_SPECIAL_FUNCTIONS}.{class_name}', '{method}', {args_sql}))"


def _normal_pvalue_sql(z: str) -> str:
    return _special_function_sql("Erf.erfc", f"{z} / sqrt(2)")


def chi_square_tail(statistic: str, dof: str) -> Column:
    """Return the upper-tail p-value of a chi-square statistic, or null if undefined."""
    x, k = f"`{statistic}`", f"double(`{dof}`)"
    z = f"(cbrt({x} / {k}) - 1 + 2 / (9 * {k})) / sqrt(2 / (9 * {k}))"
    return F.expr(
        f"""CASE WHEN {x} IS NULL OR {k} IS NULL OR {x} < 0 OR {k} <= 0 THEN NULL
                 WHEN {k} > {_CHI_SQUARE_NORMAL_APPROX_DOF} THEN {_normal_pvalue_sql(z)} / 2
                 ELSE {_special_function_sql("Gamma.regularizedGammaQ", f"{k} / 2", f"{x} / 2")} END"""
    )


def student_two_tails(statistic: str, dof: str) -> Column:
    """Return the two-tailed p-value of a Student's t statistic, or null if undefined."""
    t, k = f"`{statistic}`", f"double(`{dof}`)"
    z = f"abs({t}) * (1 - 1 / (4 * {k})) / sqrt(1 + {t} * {t} / (2 * {k}))"
    central_prob = _special_function_sql(
        "Beta.regularizedBeta", f"{t} * {t} / ({k} + {t} * {t})", "0.5", f"{k} / 2"
    )
    tail_prob = _special_function_sql(
        "Beta.regularizedBeta", f"{k} / ({k} + {t} * {t})", f"{k} / 2", "0.5"
    )
    return F.expr(f"""CASE WHEN {t} IS NULL OR {k} IS NULL OR {k} <= 0 THEN NULL
                 WHEN {k} > {_T_NORMAL_APPROX_DOF} THEN {_normal_pvalue_sql(z)}
                 WHEN abs({t}) < 1 THEN 1 - {central_prob}
                 ELSE {tail_prob} END""")
