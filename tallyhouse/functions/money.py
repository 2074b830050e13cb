"""Exact decimal arithmetic on amounts that are stored as doubles.

Floating-point sums depend on the order of their terms, so a rounded metric could change by a cent
between runs. Reported values are therefore summed as decimals and rounded once, half away from
zero.

No decimal type covers the full double range, so an exact amount is a struct whose fields are summed
separately: ``millionths`` holds integer units of 1e-6, ``dust`` holds the residual in units of
1e-21, and ``beyond`` is a double holding the overflow that fits neither, including any value of
1e16 or more. ``beyond`` is null only if the amount is null.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    pmod,
    rint,
    struct,
)

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
FIELDS = ("millionths", "dust", "beyond")
_RESIDUAL_UNITS_PER_MILLIONTH = 10**15


def amount(expr: str) -> Column:
    """Convert a numeric column or SQL expression to an exact amount struct."""
    return struct(
        *(F.expr(sql).alias(name) for name, sql in _build_amount_fields(expr).items())
    )


def exact_sum(expr: str) -> Column:
    """Sum a numeric column into an exact amount, which is null if the column has no values."""
    fields = _build_amount_fields(expr).items()
    return struct(*(F.expr(f"sum({sql})").alias(name) for name, sql in fields))


def sum_amounts(amounts: Column, window: WindowSpec | None = None) -> Column:
    """Sum exact amounts, as an aggregate or over ``window``."""
    sums = {name: F.sum(amounts[name]) for name in FIELDS}
    return struct(
        *(
            (sums[name].over(window) if window else sums[name]).alias(name)
            for name in sums
        )
    )


def sum_integers(column: str) -> Column:
    """Sum 64-bit integers as decimals to avoid overflow."""
    return F.sum(col(column).cast(_INTEGER_DECIMAL_TYPE))


def times(total: Column, factor: Column) -> Column:
    """Multiply an exact amount by an integer."""
    return struct(*((total[name] * factor).alias(name) for name in FIELDS))


def add_as_decimals(left: str, right: str) -> Column:
    """Add two doubles as decimals and return the nearest double, so 0.1 + 0.2 gives 0.3."""
    return F.expr(
        f"""CASE WHEN {_fits_in_millionths(left)} AND {_fits_in_millionths(right)}
            THEN (rint({left} * 1e6) + rint({right} * 1e6)) / 1e6
            ELSE coalesce(double({_to_decimal_sql(left)} + {_to_decimal_sql(right)}), {left} + {right}) END"""
    )


def amount_to_double(total: Column) -> Column:
    """Convert an exact amount to a double."""
    millionths, residual = _carry_residual(total)
    return (millionths / 1_000_000).cast("double") + residual / 1e21 + total["beyond"]


def round_amount(total: Column, scale: int = 2) -> Column:
    """Round an exact amount to ``scale`` decimal places and return it as a double."""
    return F.round(_truncate_to_millionths(total) / 1_000_000, scale).cast(
        "double"
    ) + _get_overflow(total)


def rounded_ratio(total: Column, count: Column, scale: int = 2) -> Column:
    """Divide an exact amount by an integer ``count`` and round; return null if the count is 0.

    Decimal division rounds its result, and double rounding can be off by a cent, so the quotient
    is first truncated to integer millionths.
    """
    millionths = _truncate_to_millionths(total)
    divisor = nullif(count, lit(0))
    quotient = (millionths - millionths % divisor) / divisor
    return (
        F.round(quotient / 1_000_000, scale).cast("double")
        + _get_overflow(total) / divisor
    )


def rounded_volume(length: str, height: str, width: str) -> Column:
    """Return the exact decimal product of three dimensions, rounded to 2 decimal places.

    Spark multiplies three low-precision decimals losslessly. For other inputs, the 17 significant
    digits are multiplied as integers, in two parts. The product is truncated to its first 32 or
    more digits, which is enough to round to 2 decimal places at double precision.
    """
    dimensions = (length, height, width)
    decimal_casts = {dim: f"try_cast({dim} AS decimal(12,4))" for dim in dimensions}
    decimal_product = " * ".join(
        f"if({cast} = {dim}, {cast}, NULL)" for dim, cast in decimal_casts.items()
    )

    scientific_exprs = [
        f"if({dim} IS NULL, NULL, format_string('%.16e', {dim}))" for dim in dimensions
    ]
    a, b, c = (
        f"cast(replace(split_part({expr}, 'e', 1), '.') AS {_INTEGER_DECIMAL_TYPE})"
        for expr in scientific_exprs
    )
    exponent = " + ".join(
        f"int(split_part({expr}, 'e', 2)) - 16" for expr in scientific_exprs
    )
    base = 10**17
    mantissa = f"({a} * {b} div {base}) * {c} + ({a} * {b} % {base}) * {c} div {base}"
    product = f"concat({mantissa}, 'E', {exponent} + 17)"
    return F.expr(
        f"""coalesce(double(round({decimal_product}, 2)), double(try_cast({product} AS decimal(38,2))),
            double({product}))"""
    )


def _fits_in_millionths(expr: str) -> str:
    """Build a SQL predicate for the common case: integer millionths with magnitude below 1e9."""
    return f"abs({expr}) < 1e9 AND rint({expr} * 1e6) / 1e6 = {expr}"


def _to_decimal_sql(expr: str) -> str:
    return f"try_cast({expr} AS decimal(37,21))"


def _build_amount_fields(expr: str) -> dict[str, str]:
    expr = f"double({expr})"
    use_fast_path = _fits_in_millionths(expr)
    rounded = f"try_cast({expr} AS decimal(22,6))"
    residual = f"cast({_to_decimal_sql(expr)} - {rounded} AS decimal(21,21)) * {10**21}"
    millionths = f"if({use_fast_path}, bigint(rint({expr} * 1e6)), cast({rounded} * 1000000 AS {_INTEGER_DECIMAL_TYPE}))"
    return {
        "millionths": millionths,
        "dust": f"if({use_fast_path}, NULL, cast({residual} AS {_INTEGER_DECIMAL_TYPE}))",
        "beyond": f"if({use_fast_path}, 0, {expr} - coalesce(double({_to_decimal_sql(expr)}), 0))",
    }


def _carry_residual(total: Column) -> tuple[Column, Column]:
    """Carry the residual and return the floored millionths and the non-negative remainder."""
    residual = coalesce(total["dust"], lit(0))
    remainder = pmod(residual, lit(_RESIDUAL_UNITS_PER_MILLIONTH))
    carry = call_function(
        "div", residual - remainder, lit(_RESIDUAL_UNITS_PER_MILLIONTH)
    )
    return coalesce(total["millionths"], lit(0)) + carry, remainder


def _truncate_to_millionths(total: Column) -> Column:
    """Truncate toward zero to integer millionths, which never crosses a half-cent boundary."""
    millionths, residual = _carry_residual(total)
    return millionths + ((residual > 0) & (millionths < 0)).cast("int")


def _get_overflow(total: Column) -> Column:
    """Return the overflow component, discarding fractions too small for the decimal fields."""
    return rint(total["beyond"])
