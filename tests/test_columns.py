"""Column helpers on odd text: numbers, dates, title case and trimming."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freightline.functions.columns import date_of, key_upper, num, title, trim_space


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text,expected", [
    ("12", Decimal("12")), ("-3.25", Decimal("-3.25")), ("+4.5", Decimal("4.5")), ("0", Decimal("0")),
    ("tbc", None), ("-", None), ("1,204.50", None), ("£400.00", None), (" 12", None), ("1e3", None),
    ("", None), (None, None), ("12.", None), ("1234567890123456", None),
])
def test_num(spark, text, expected):
    assert one(spark, num, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2025-04-01 00:00:00", date(2025, 4, 1)), ("2025-04-01", date(2025, 4, 1)),
    ("2025-04-01T10:30:00", date(2025, 4, 1)), ("TBC", None), ("45748", None), ("01/04/2025", None),
    ("01.04.2025 10:00", None), ("2025-04", None), ("2025-02-30 00:00:00", None), (None, None),
])
def test_date_of(spark, text, expected):
    assert one(spark, date_of, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("stoke-on-trent", "Stoke-On-Trent"), ("  BRAMMOUTH\t", "Brammouth"), ("\xa0upper  selholm ", "Upper  Selholm"),
    ("o'neil", "O'neil"), ("x=y", "X=y"), ("sp. z o.o.", "Sp. Z O.O."), ("3rd ave", "3rd Ave"),
    ("über straße", "Über Straße"), ("a/b(c)d_e", "A/B(C)D_E"), (None, None), ("", ""),
])
def test_title(spark, text, expected):
    assert one(spark, title, text) == expected


def test_title_without_trim_keeps_outer_space(spark):
    assert one(spark, lambda c: title(c, trim=False), "coil ") == "Coil "


def test_trim_and_key(spark):
    assert one(spark, trim_space, "\t a b \xa0") == "a b"
    assert one(spark, key_upper, " flat bed\t") == "FLAT BED"
