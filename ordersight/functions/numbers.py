"""Number parsing and the two rounding rules used by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What a plain decimal number doesn't hold: it has an optional sign, digits with an
# optional point, no exponent, no thousands separator, nothing else.
NOT_DECIMAL = "[^0-9.+-]"

# Numbers of fewer characters than this are never too large for a double.
SAFE_DIGITS = 300


def parse_decimal(c: Column | str) -> Column:
    """Read text as a double; anything but a plain decimal number gives null.

    Junk such as `2O` or `4,7`, empty text, `NaN`, infinities and values too
    large for a double become null instead of failing the job. Text that
    consists of a number's characters only is cast, and the cast refuses what
    has them in another order. Only very long text is also checked for infinity.
    """
    col = F.col(c) if isinstance(c, str) else c
    plain, value = ~col.rlike(NOT_DECIMAL), col.try_cast("double")
    short = F.octet_length(col) < F.lit(SAFE_DIGITS)
    return F.when(plain & short, value).when(plain & (F.abs(value) < F.lit(float("inf"))), value)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round a double to `digits` decimals as rint(x * 10^d) / 10^d.

    Scaling the double and rounding half to even is what array libraries do;
    Spark's `round` and `bround` work on the decimal text instead and give
    other answers on values such as 76.60665.
    """
    col = F.col(c) if isinstance(c, str) else c
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def round_half_up(c: Column | str, digits: int = 1) -> Column:
    """Round half away from zero, as SQL ROUND does for reported figures."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, digits)


def truncate_to_int(c: Column | str) -> Column:
    """Drop the fraction toward zero: 29.5 gives 29, -1.5 gives -1; what no int can hold gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("int")


def order_key(c: Column | str) -> Column:
    """A whole number that orders finite doubles as they are: their exponent and fraction bits, with their sign.

    Different values have different keys, and 0.0 and -0.0 have the key 0.
    """
    col = F.col(c) if isinstance(c, str) else c
    size, two = F.abs(col), F.lit(2.0)
    near = F.floor(F.log2(size)).cast("int")
    near = near - (size < F.pow(two, near)).cast("int")
    exponent = F.greatest(near + (size / 2 >= F.pow(two, near)).cast("int"), F.lit(-1022))
    fraction = (size / F.pow(two, exponent) * F.lit(2.0**52)).cast("long")
    key = F.coalesce((exponent + 1022).cast("long") * F.lit(2**52) + fraction, F.lit(0))
    return F.when(col.isNotNull(), F.when(col < 0, -key).otherwise(key))


def shortest_text(c: Column | str, digits: int) -> Column:
    """Decimal text of a value rounded half to even to `digits` decimals.

    Trailing zeros are dropped but one digit after the point is kept, and no
    exponent is used: 80.25, 0.0, -12.9, 0.0001; negative zero keeps its sign,
    as does a negative value that rounds to zero (-0.0). For a value rounded to at most `digits`
    decimals this is the shortest text that reads back as the double. The
    digits come from integer arithmetic on the scaled value, not from string
    formatting, unless the value is too large for that; its shortest digits are
    then written out with zeros. Null stays null.
    """
    col = F.col(c) if isinstance(c, str) else c
    scale = 10**digits
    scaled = F.rint(col * F.lit(float(scale)))
    units = scaled.try_cast("long")
    # Only the text of a zero tells whether it is negative.
    negative = (scaled < 0) | ((scaled == 0) & scaled.cast("string").startswith("-"))
    sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
    magnitude = F.abs(units)
    remainder = magnitude % F.lit(scale)
    whole = ((magnitude - remainder) / F.lit(scale)).cast("long").cast("string")
    if digits == 0:
        return F.concat(sign, F.coalesce(F.concat(whole, F.lit(".0")), _large_text(col, digits)))
    # The leading 1 of the sum keeps the zeros after the point; the first digit stays even if it is one.
    decimals = (remainder + F.lit(scale)).cast("string")
    fraction = F.concat(F.substring(decimals, 2, 1), F.rtrim(F.substring(decimals, 3, digits), F.lit("0")))
    return F.concat(sign, F.coalesce(F.concat(whole, F.lit("."), fraction), _large_text(col, digits)))


def _large_text(col: Column, digits: int) -> Column:
    """Plain decimal text of a number too large to be scaled, without its sign; it has fewer than `digits` decimals."""
    text = F.when(col.isNotNull(), F.format_string(f"%.{max(digits, 1)}f", F.abs(col)))
    return F.regexp_replace(text, f"(?<=\\.[0-9]{{1,{max(digits, 1)}}})0+$", "")
