"""Amount formatting with thousands separators and Korean won units, without scientific notation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsift.functions.numbers import sql_double

# Korean currency units, largest first: (value in won, decimal places, suffix).
WON_UNITS = ((1e12, 2, "조원"), (1e8, 1, "억원"), (1e4, 1, "만원"))
WON = "원"

# format_number prints only enough digits to round-trip a double. From 2**43 that is too few
# for two decimal places, and from 2**62 the integer part is also close to overflowing a BIGINT.
_SHORT_DIGITS_BITS = 43
_BIGINT_BITS = 62

# The largest double has 309 digits.
_MAX_THOUSANDS_GROUPS = 103


def plain_label(column: str, decimals: int = 2) -> Column:
    """Format a number with commas, rounding its exact value half to even: 7300 -> 7,300.00."""
    return F.expr(_format_exact_number_sql(f"double(`{column}`)", decimals))


def won_label(column: str) -> Column:
    """Format an amount in its largest won unit, chosen before rounding: 31240000000 -> 312.4억원."""
    value, cases = f"double(`{column}`)", []
    for unit, decimals, suffix in WON_UNITS:
        # The quotient can exceed the precision of format_number only for the largest unit.
        formatter = _format_small_number_sql if cases else _format_exact_number_sql
        formatted = formatter(f"({value} / {sql_double(unit)})", decimals)
        cases.append(
            f"WHEN abs({value}) >= {sql_double(unit)} THEN {formatted} || '{suffix}'"
        )
    return F.expr(
        f"CASE {' '.join(cases)} ELSE {_format_small_number_sql(value, 0)} || '{WON}' END"
    )


def _format_small_number_sql(value: str, decimals: int) -> str:
    return f"format_number({value}, {decimals})"


def _format_exact_number_sql(value: str, decimals: int) -> str:
    as_decimal = f"bigint({value}) + CAST({value} - bigint({value}) AS DECIMAL(9, 9))"
    zero_fraction = f"{0:.{decimals}f}"[1:]
    return f"""CASE
        WHEN abs({value}) < pow(2, {_SHORT_DIGITS_BITS}) OR abs({value}) >= double('Infinity')
            THEN {_format_small_number_sql(value, decimals)}
        WHEN abs({value}) < pow(2, {_BIGINT_BITS}) THEN {_format_small_number_sql(as_decimal, decimals)}
        ELSE if({value} < 0, '-', '') || {_format_large_number_sql(f"abs({value})")} || '{zero_fraction}' END"""


def _format_large_number_sql(magnitude: str) -> str:
    """Build SQL that formats a very large double exactly.

    The value is decomposed into a BIGINT mantissa times a power of two. The mantissa's base-1000
    digits are then doubled, with carry, once per factor of two.
    """
    exponent = f"(floor(log2({magnitude})) - {_BIGINT_BITS - 2})"
    mantissa_groups = (
        f"split(format_number(bigint({magnitude} / pow(2, {exponent})), 0), ',')"
    )
    digit_groups = f"""aggregate(
        sequence(1, {exponent}),
        array_repeat(0, {_MAX_THOUSANDS_GROUPS}) || CAST({mantissa_groups} AS ARRAY<INT>),
        (parts, step) -> transform(
            parts, (part, place) -> part * 2 % 1000 + if(get(parts, place + 1) >= 500, 1, 0)))"""
    padded = f"array_join(transform({digit_groups}, part -> lpad(part, 3, '0')), ',')"
    return f"trim(LEADING '0,' FROM {padded})"
