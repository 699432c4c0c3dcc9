"""Exact decimal parsing and rounding.

Means and ratios are rounded half away from zero from their exact value: the
sum and count are kept as exact decimals and the final division is done in
integer arithmetic, so no intermediate rounding can move a result across a
half-way point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide decimal used for parsing text before rounding to a column's scale.
WIDE = "decimal(38,18)"
INTEGER = "decimal(38,0)"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c, precision: int, scale: int) -> Column:
    """Text to decimal(precision, scale), rounded half away from zero.

    Returns NULL for text that is not a number or that overflows the target;
    callers detect the latter by comparing with the input (see ``checks``).
    """
    return _round_to(F.trim(_col(c)).try_cast(WIDE), precision, scale)


def _round_to(c: Column, precision: int, scale: int) -> Column:
    return F.round(c, scale).try_cast(f"decimal({precision},{scale})")


def round_decimal(c, precision: int, scale: int) -> Column:
    """Round an exact decimal half away from zero into decimal(precision, scale)."""
    return _round_to(_col(c), precision, scale)


def strict_number(c, dtype: str, what: str) -> Column:
    """Text to a number of type ``dtype``. Blank text is NULL; other text that is no such
    number fails the job, whatever the session's ANSI setting."""
    text = F.trim(_col(c))
    number = text.try_cast(dtype)
    bad = (text != "") & number.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"{what}: not a number: "), text))).otherwise(number)


def is_integer_text(c) -> Column:
    return F.trim(_col(c)).rlike(r"^[+-]?[0-9]+$")


def masked_number(c, int_digits: int, frac_digits: int) -> Column:
    """Read text under a digit mask: optional sign, up to ``int_digits``
    digits, and, when ``frac_digits`` > 0, an optional point with up to
    ``frac_digits`` digits. Anything else (exponents, spaces, longer numbers)
    gives NULL.
    """
    if frac_digits > 0:
        pattern = (rf"^[+-]?(?=\.?[0-9])[0-9]{{0,{int_digits}}}"
                   rf"(\.[0-9]{{0,{frac_digits}}})?$")
    else:
        pattern = rf"^[+-]?[0-9]{{1,{int_digits}}}$"
    text = _col(c)
    return F.when(text.rlike(pattern), text.try_cast(WIDE))


def round_rational(num: Column, den: Column, digits: int) -> Column:
    """Exact ``num / den`` rounded half away from zero to ``digits`` places.

    ``num`` and ``den`` are integers (decimal(38,0) or long). The quotient is
    computed as floor((2|num|·10^d + |den|) / (2|den|)) with an exact modulo,
    so the result is exact whatever the magnitudes. NULL when ``den`` is 0 or
    either side is NULL.
    """
    n = num.cast(INTEGER)
    d = den.cast(INTEGER)
    scale = F.lit(10 ** digits).cast(INTEGER)
    top = F.abs(n) * 2 * scale + F.abs(d)
    bottom = F.abs(d) * 2
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast(INTEGER)
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    value = (signed.cast(f"decimal(38,{digits})") / scale).cast(f"decimal(38,{digits})")
    return F.when(d != 0, value)


def scaled_units(c, scale: int) -> Column:
    """A decimal of scale ≤ ``scale`` as an integer count of 10^-scale units."""
    return (_col(c) * F.lit(10 ** scale)).cast(INTEGER)


def exact_mean(c, scale: int, digits: int) -> Column:
    """Aggregate: mean of non-NULL decimals of scale ≤ ``scale``, rounded half
    away from zero to ``digits`` places from its exact value. NULL when no
    value is present.
    """
    total = F.sum(scaled_units(c, scale))
    count = F.count(_col(c))
    return round_rational(total, count * F.lit(10 ** scale).cast(INTEGER), digits)
