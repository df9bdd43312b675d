"""Golden vectors for the column functions (calendar, answers, cards, flags, formatting)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from labwise.functions.calendar import jalali_to_date
from labwise.functions.cleaning import age_band, age_years, clean_answer, plain_decimal, tat_band_order
from labwise.functions.flags import abnormal_flag, format_3dp
from labwise.functions.identity import hcn_normalize, hcn_valid, hcn_version_valid, mask_email, pseudonymize


def _one_col(spark, values, fn, ddl="x string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_jalali(spark):
    cases = {
        "1400/01/01": dt.date(2021, 3, 21), "1399/12/30": dt.date(2021, 3, 20), "1402/12/29": dt.date(2024, 3, 19),
        "1402/12/30": dt.date(2024, 3, 20), "1403/12/30": dt.date(2025, 3, 20), "1404/01/01": dt.date(2025, 3, 21),
        "1357/11/22": dt.date(1979, 2, 11), "1300/01/01": dt.date(1921, 3, 21),
        "1400/13/01": None, "1400/07/31": None, "1400/00/10": None, "1400/1/1": None, "": None, None: None,
    }
    got = _one_col(spark, list(cases), jalali_to_date)
    assert got == list(cases.values())


def test_answers(spark):
    raw = ["", "-", " _ ", ".", None, " 12.5 ", "5.", ".5", "5.1234565", "1e5", "-1", "1.2.3", "POS",
           "123456789012345", "<0.5", "12,5"]
    cleaned = _one_col(spark, raw, clean_answer)
    assert cleaned[:5] == [None] * 5 and cleaned[5] == "12.5" and cleaned[9] == "1e5"
    nums = _one_col(spark, raw, lambda c: plain_decimal(clean_answer(c)))
    assert nums[5:9] == [Decimal("12.5"), Decimal("5"), Decimal("0.5"), Decimal("5.123457")]
    assert nums[9:] == [None] * 7


def test_age(spark):
    df = spark.createDataFrame([(30, 0), (5, 1), (None, 0), (40, None), (120, 0)], "age short, kind short")
    rows = df.select(age_years("age", "kind").alias("y")).select("y", age_band("y").alias("b")).collect()
    assert [(r.y, r.b) for r in rows] == [(30, "18-39"), (0, "0-17"), (None, "Unknown"), (0, "0-17"), (120, "65+")]


def test_health_cards(spark):
    valid = ["9876543217", "1234567897", "1111111116"]
    invalid = ["9876543210", "1234567898", "123456789", "12345678901", "12345678A7", "", None]
    got = _one_col(spark, valid + invalid, lambda c: hcn_valid(hcn_normalize(c)))
    assert got == [True] * 3 + [False] * 7
    versions = _one_col(spark, [None, "", "A", "AB", "ab", "ABC", "A1"], hcn_version_valid)
    assert versions == [True, True, True, True, False, False, False]


def test_mask_email(spark):
    got = _one_col(spark, ["john@x.org", "j@x.org", "@x.org", "plain", "ab@c.d"], mask_email)
    assert got == ["j***@x.org", "j@x.org", "@x.org", "plain", "a***@c.d"]


def test_pseudonym_shape(spark):
    got = _one_col(spark, ["123", "123", None, ""], lambda c: pseudonymize(c, "s"))
    assert got[0] == got[1] and got[2] == got[3] and len(got[0]) == 16
    assert all(set(h) <= set("0123456789ABCDEF") for h in got)


def test_flags(spark):
    rows = [(6.3, 3.5, 5.1, 2.8, 6.2), (6.2, 3.5, 5.1, 2.8, 6.2), (2.7, 3.5, 5.1, 2.8, 6.2), (2.8, 3.5, 5.1, 2.8, 6.2),
            (4.0, 3.5, 5.1, None, None), (4.0, None, None, None, None)]
    df = spark.createDataFrame(rows, "v double, lo double, hi double, clo double, chi double")
    got = [r[0] for r in df.select(abnormal_flag(F.col("v"), F.col("lo"), F.col("hi"), F.col("clo"),
                                                 F.col("chi"))).collect()]
    assert got == ["HH", "H", "LL", "L", "N", None]


def test_format_and_bands(spark):
    assert _one_col(spark, [100.0, 6.25, 0.0005, 1.23456], format_3dp, "x double") == ["100", "6.25", "0.001", "1.235"]
    assert _one_col(spark, [None, 0, 1, 3, 7, 8], tat_band_order, "x int") == [9, 1, 2, 3, 4, 5]
