"""Decimal-accurate arithmetic on prices stored as doubles.

A price is interpreted as its shortest round-trip decimal: 0.1 is exactly one tenth. Floating-point
error matters at rounding and threshold boundaries, since means often end in exactly half a cent and
evenly spaced prices give a z-score of exactly 2. Prices are therefore summed as scaled integers.
Values derived from those exact sums are accurate to 15 digits, and a value within the relative
``TIE_TOLERANCE`` of a boundary is treated as equal to it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FRACTION_SCALE = 10**18
TIE_TOLERANCE = 2e-15


def split_price_sql(column: str) -> tuple[str, str]:
    """Return SQL for a price's integer part and its fractional part scaled by ``FRACTION_SCALE``.

    The fraction is null if the price has over 18 decimal places or reaches 9e15, where doubles lose integer
    precision. Typical prices fit in a double's 15 digits, so only the others need a slow decimal cast.
    """
    scaled = f"rint({column} * 1e8)"
    decimal = f"try_cast({column} AS DECIMAL(34, 18))"
    fraction = f"""
        CASE
          WHEN abs({column}) < 1e7 AND {scaled} / 1e8 = {column}
            THEN bigint({scaled}) % {10**8} * {FRACTION_SCALE // 10**8}
          WHEN abs({column}) < 9e15 AND double({decimal}) = {column}
            THEN bigint(CAST({decimal} % 1 AS DECIMAL(18, 18)) * {FRACTION_SCALE})
        END"""
    return f"try_cast({column} AS BIGINT)", fraction


def abs_exceeds(column: str, threshold: float) -> Column:
    """Check whether a derived value's magnitude strictly exceeds ``threshold``, allowing for ``TIE_TOLERANCE``."""
    return F.expr(f"abs({column}) > {threshold * (1 + TIE_TOLERANCE)!r}D")


def round_derived(column: str, scale: int) -> Column:
    """Round a derived value to ``scale`` decimal places, with ties away from zero."""
    return F.expr(
        f"rint({column} * {10**scale * (1 + TIE_TOLERANCE)!r}D) / {10**scale} + 0D"
    )


def rounded_quotient(total: str, count: str) -> Column:
    """Divide an exact total by a count and round to the nearest integer, with ties away from zero."""
    return F.expr(
        f"IF({count} > 0, {total} div {count} + {total} % {count} * 2 div {count}, NULL)"
    )


def rounded_percent_change(start: str, end: str) -> Column:
    """Return the percent change between two prices, rounded to 2 decimal places with ties away from zero.

    Uses doubles, falling back to decimal arithmetic when the result is too close to a tie to round reliably.
    """
    basis_points = f"(try_divide({end} - {start}, {start}) * 10000)"
    is_near_tie = f"abs(abs({basis_points} - rint({basis_points})) - 0.5D) <= 1e-9 + abs({basis_points}) * 1e-15"
    start_decimal, end_decimal = (
        f"try_cast({price} AS DECIMAL(30, 18))" for price in (start, end)
    )
    exact = f"(abs({end_decimal} - {start_decimal}) * 20000 + abs({start_decimal})) div nullif(2 * abs({start_decimal}), 0)"
    return F.expr(f"""
        coalesce(
          IF({is_near_tie} AND abs({basis_points}) < 1e15, sign({basis_points}) * ({exact}), NULL),
          rint({basis_points})
        ) / 100 + 0D
        """)


def parse_error_sign(text: str, parsed: str) -> Column:
    """Return -1, 0 or 1 when a decimal string is less than, equal to or greater than its parsed price.

    Only a string with over 15 significant digits can differ from its double. The two are then close enough
    to compare their digits lexicographically, unless parsing rounded 99.9... up to a power of ten.
    """
    raw_digits, parsed_digits = (
        f"trim(BOTH '0' FROM regexp_replace({expr}, 'E.*|[^0-9]', ''))"
        for expr in (text, f"string({parsed})")
    )
    return F.expr(f"""
        IF(contains({text}, '-'), -1, 1) * CASE
          WHEN length({raw_digits}) <= 15 OR {raw_digits} = {parsed_digits} THEN 0
          WHEN {raw_digits} < {parsed_digits} OR (startswith({raw_digits}, '9') AND {parsed_digits} = '1') THEN -1
          ELSE 1
        END
        """)
