"""Text rendering of numbers for report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_null_text(value: Column) -> Column:
    """The value as text, or the word ``null`` when it is missing."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def fixed_decimals(value: Column, places: int) -> Column:
    """A double written with exactly ``places`` decimals, rounded half up."""
    return F.format_string(f"%.{places}f", value)


def plain_decimal(value: Column, scale: int = 12) -> Column:
    """A double rounded to ``scale`` decimals, in plain notation without trailing zeros.

    At least one digit follows the point: 1.0 stays ``1.0``, 0.98120 becomes ``0.9812``.
    """
    text = F.round(value, scale).cast(f"decimal(38,{scale})").cast("string")
    trimmed = F.regexp_replace(text, F.lit(r"0+\z"), F.lit(""))
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def half_up_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` for non-negative integers, rounded half up exactly.

    Integer arithmetic avoids binary floating point, so a mean of exactly 0.25 prints 0.3.
    """
    scale = 10 ** places
    top = numerator.cast("long") * (2 * scale) + denominator.cast("long")
    bottom = denominator.cast("long") * 2
    scaled = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    whole = ((scaled - F.pmod(scaled, F.lit(scale))) / scale).cast("long")
    frac = F.pmod(scaled, F.lit(scale))
    if places == 0:
        return whole.cast("string")
    return F.concat(whole.cast("string"), F.lit("."), F.lpad(frac.cast("string"), places, "0"))
