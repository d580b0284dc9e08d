"""Korean-language interpretations of statistical test results.

A test can find evidence of a difference but cannot prove its absence, and the message for a
non-significant result says so explicitly. The effect size is always reported, because even a
negligible difference is statistically significant in a large enough sample.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsift.functions.money import won_label

ALPHA = 0.05

# Cohen's conventional thresholds between negligible, small, medium and large effects.
COHENS_D_THRESHOLDS = (0.2, 0.5, 0.8)
CRAMERS_V_THRESHOLDS = (0.1, 0.3, 0.5)
EFFECT_SIZE_LABELS = ("무시할 만한", "작은", "중간", "큰")


def effect_size_label(effect_size: Column, thresholds: tuple[float, ...]) -> Column:
    """Map an effect size to its conventional label."""
    label_index = sum(
        (F.abs(effect_size) >= threshold).cast("int") for threshold in thresholds
    )
    return F.get(F.lit(list(EFFECT_SIZE_LABELS)), label_index)


def _format_pvalue(pvalue: Column) -> Column:
    return F.when(pvalue < 0.0001, "p < 0.0001").otherwise(
        F.format_string("p = %.4f", pvalue)
    )


def interpret_mean_difference(
    group_a: str, group_b: str, alpha: float = ALPHA
) -> Column:
    """Return a text interpretation of a `welch_test` result row."""
    conclusion = F.when(
        F.col("significant"), f"유의수준 {alpha}에서 평균에 차이가 있다고 판단합니다."
    ).otherwise(
        f"유의수준 {alpha}에서 평균이 다르다는 증거를 찾지 못했습니다. "
        "동일함이 증명된 것이 아니라 이 자료로는 구별되지 않는다는 뜻입니다."
    )
    return F.format_string(
        "%s 평균 %s, %s 평균 %s (%s건, %s). %s 효과 크기는 %s 수준입니다 (Cohen's d = %.3f).",
        F.lit(group_a),
        won_label("mean_a"),
        F.lit(group_b),
        won_label("mean_b"),
        F.format_number(F.col("n_a") + F.col("n_b"), 0),
        _format_pvalue(F.col("pvalue")),
        conclusion,
        effect_size_label(F.col("cohens_d"), COHENS_D_THRESHOLDS),
        F.col("cohens_d"),
    )


def interpret_association(column_a: str, column_b: str, alpha: float = ALPHA) -> Column:
    """Return a text interpretation of a `chi_square_test` result row."""
    conclusion = F.when(
        F.col("associated"), f"유의수준 {alpha}에서 두 열이 연관되어 있다고 판단합니다."
    ).otherwise(
        f"유의수준 {alpha}에서 연관의 증거를 찾지 못했습니다. "
        "무관함이 증명된 것이 아니라 이 자료로는 드러나지 않는다는 뜻입니다."
    )
    return F.format_string(
        "%s × %s (%s건, %s). %s 효과 크기는 %s 수준입니다 (Cramér's V = %.4f).",
        F.lit(column_a),
        F.lit(column_b),
        F.format_number("n", 0),
        _format_pvalue(F.col("pvalue")),
        conclusion,
        effect_size_label(F.col("cramers_v"), CRAMERS_V_THRESHOLDS),
        F.col("cramers_v"),
    )
