"""Result flagging and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def abnormal_flag(value: Column, low: Column, high: Column, crit_low: Column, crit_high: Column,
                  has_range: Column | None = None, mode: str = "report") -> Column:
    """HL7-style flag with strict comparisons: LL, HH, L, H, N, or NULL.

    Critical bounds are checked first. With no range or no value the flag is NULL.
    When a range has neither low nor high bound, ``mode="report"`` gives NULL and
    ``mode="entry"`` (the result-entry screen's rule) gives 'N'.
    """
    no_range = F.lit(False) if has_range is None else ~has_range
    both_null = low.isNull() & high.isNull()
    return (
        F.when(no_range | value.isNull(), F.lit(None).cast("string"))
        .when(crit_low.isNotNull() & (value < crit_low), "LL")
        .when(crit_high.isNotNull() & (value > crit_high), "HH")
        .when(low.isNotNull() & (value < low), "L")
        .when(high.isNotNull() & (value > high), "H")
        .when(both_null, F.lit(None).cast("string") if mode == "report" else F.lit("N"))
        .otherwise("N")
    )


def format_3dp(x: Column) -> Column:
    """A decimal with at most 3 decimals, half away from zero, trailing zeros and dot dropped."""
    s = F.round(x.cast("decimal(38,10)"), 3).cast("decimal(38,3)").cast("string")
    return F.regexp_replace(F.regexp_replace(s, "0+$", ""), "[.]$", "")


def range_text(display_text: Column, low: Column, high: Column) -> Column:
    """The range's display text, else 'low - high' when both bounds are set."""
    return F.coalesce(
        display_text,
        F.when(low.isNotNull() & high.isNotNull(), F.concat(format_3dp(low), F.lit(" - "), format_3dp(high))),
    )
