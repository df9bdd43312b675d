"""Column functions that clean legacy values on their way into the warehouse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Answers that mean "no answer" once trimmed.
NO_ANSWER_MARKERS = ["", "-", "_", "."]

# Turnaround bands: (order, label, lowest day count of the band); null days -> order 9.
TAT_BANDS = [
    (1, "Same day", 0),
    (2, "1 day", 1),
    (3, "2-3 days", 2),
    (4, "4-7 days", 4),
    (5, "8+ days", 8),
]
TAT_NO_DATE = (9, "No answer date")


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def decode_cp1256(raw: Column | str) -> Column:
    """Windows code page 1256 bytes -> Unicode text (NULL stays NULL, empty stays empty)."""
    return F.decode(_c(raw), "windows-1256")


def clean_answer(answer: Column | str) -> Column:
    """Trim spaces; the no-answer markers become NULL."""
    t = F.trim(_c(answer))
    return F.when(~t.isin(NO_ANSWER_MARKERS), t)


def plain_decimal(text: Column | str) -> Column:
    """decimal(18,6) when the text is digits with at most one dot and at least one digit.

    '5.' and '.5' are numbers; signs, exponents, commas and comparison marks are not.
    More than 12 integer digits do not fit decimal(18,6) and give NULL.
    """
    t = _c(text)
    shaped = t.rlike(r"^[0-9.]*[0-9][0-9.]*$") & ~t.rlike(r"[.].*[.]")
    # Round half-up to 6 places first, then refuse values with more than 12 integer digits.
    # Other texts aren't cast at all: each failing cast costs an exception.
    rounded = F.round(F.when(shaped, t).try_cast("decimal(38,18)"), 6)
    return F.when(rounded < F.lit(10**12), rounded.cast("decimal(18,6)"))


def age_years(age: Column | str, kind: Column | str) -> Column:
    """Age in years when the age is given in years (kind 0); months, days or unknown kind give 0."""
    return F.when(_c(kind) == 0, _c(age)).otherwise(F.lit(0)).cast("short")


def age_band(years: Column | str) -> Column:
    y = _c(years)
    return (
        F.when(y.isNull(), "Unknown")
        .when(y < 18, "0-17")
        .when(y < 40, "18-39")
        .when(y < 65, "40-64")
        .otherwise("65+")
    )


def decode_sex(code: Column | str) -> Column:
    """Legacy sex code: 0 -> F, 1 -> M, anything else -> U."""
    c = _c(code)
    return F.when(c == 0, "F").when(c == 1, "M").otherwise("U")


def source_key(*cols: Column | str) -> Column:
    """Natural key of a legacy row as text parts joined by '/' (NULL parts as empty)."""
    return F.concat_ws("/", *[F.coalesce(_c(c).cast("string"), F.lit("")) for c in cols])


def turnaround_days(visit_date: Column | str, answer_date: Column | str) -> Column:
    v, a = _c(visit_date), _c(answer_date)
    return F.when(a >= v, F.datediff(a, v)).cast("short")


def flag_positive(x: Column | str) -> Column:
    """Legacy flag column > 0, NULL counting as 0."""
    return F.coalesce(_c(x), F.lit(0)) > 0


def tat_band_order(days: Column | str) -> Column:
    d = _c(days)
    expr = F.when(d.isNull(), F.lit(TAT_NO_DATE[0]))
    for order, _label, low in reversed(TAT_BANDS):
        expr = expr.when(d >= low, F.lit(order))
    return expr.cast("int")


def tat_band_label(order: Column | str) -> Column:
    o = _c(order)
    expr = F.when(o == TAT_NO_DATE[0], F.lit(TAT_NO_DATE[1]))
    for band, label, _low in TAT_BANDS:
        expr = expr.when(o == band, F.lit(label))
    return expr


def blank_to_null(x: Column | str) -> Column:
    t = F.trim(_c(x))
    return F.when(t != "", t)
