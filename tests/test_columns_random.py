"""Column helpers against plain-Python statements of the same rules, on random text."""

import random
import re
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.sql import functions as F

from freightline.functions.columns import WHITE_SPACE_CHARS, date_of, num, title

# Random text made up for the test from letters, digits, punctuation and white space
# (letters whose title case differs from their upper case, such as ß, are left out).
ALPHABET = ("abcxyzABCXYZ0129éÉüÜø" + "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" + " \t\xa0 " + "\x01")
BREAKS = set(WHITE_SPACE_CHARS) | {ch for ch in map(chr, range(33, 127)) if not ch.isalnum() and ch not in "'=`"}


def py_title(text, trim=True):
    if text is None:
        return None
    if trim:
        text = text.strip(WHITE_SPACE_CHARS)
    out, start = [], True
    for ch in text.lower():
        out.append(ch.upper() if start else ch)
        start = ch in BREAKS
    return "".join(out)


def py_num(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    try:
        value = Decimal(text).quantize(Decimal("1e-9"))
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 15 else None


def py_date(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})([ T].*)?", text or "", re.S)
    if not m:
        return None
    try:
        return date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def test_title_matches_python(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 14))) for _ in range(3000)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", title(F.col("t")).alias("a"), title(F.col("t"), trim=False).alias("b")).collect()
    for r in got:
        assert (r.a, r.b) == (py_title(r.t), py_title(r.t, trim=False)), repr(r.t)


def test_num_and_date_match_python(spark):
    rng = random.Random(2)
    pieces = ["", "-", "+", "0", "7", "12", ".", "5", "00", "1e3", ",", "£", " ", "2025", "-04-", "30", "02",
              "29", "13", " 10:00", "T", "x"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 5))) for _ in range(3000)]
    texts += ["2024-02-29", "2025-02-29 00:00:00", "9999999999999999", "123456789012345.5", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", num(F.col("t")).alias("n"), date_of(F.col("t")).alias("d")).collect():
        assert r.n == py_num(r.t), repr(r.t)
        assert r.d == py_date(r.t), repr(r.t)
