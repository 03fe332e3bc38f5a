"""Column expressions shared by every feed.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money, weights, distances and ratios. Twenty-four digits with nine decimals
# keeps fourteen decimals through a division, where decimal(38, 9) keeps six.
NUM = DecimalType(24, 9)
# Sums of NUM values.
SUM_NUM = DecimalType(38, 9)
# Operand type for products that must keep fifteen decimals before rounding.
PRODUCT_OPERAND = DecimalType(20, 9)

# A plain decimal: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A calendar date, alone or followed by a time of day and perhaps a zone.
LEADING_DATE = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?"
                r" ?(Z|UTC|[+-][0-9]{1,2}(:[0-9]{2})?)?)?\z")
# White space: the Unicode White_Space characters (tabs, no-break spaces and
# the other space separators included), as a regex class body.
WHITE_SPACE = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# The same characters as a plain string, for trimming.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")
# Characters that end a word for title-casing: white space and ASCII
# punctuation except the apostrophe, the equals sign and the backtick.
WORD_BREAKS = WHITE_SPACE + r"""!"#$%&()*+,\-./:;<>?@\[\\\]^_{|}~"""


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def num(c: Column | str) -> Column:
    """Text as NUM when it is a plain decimal, else NULL ('tbc', '1,204.50', '£4')."""
    c = col_of(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(NUM))


def date_of(c: Column | str) -> Column:
    """Calendar date of text starting with a valid yyyy-mm-dd, else NULL."""
    c = col_of(c)
    head = F.regexp_extract(c, LEADING_DATE, 1)
    return F.when(c.rlike(LEADING_DATE), F.try_to_timestamp(head, F.lit("yyyy-MM-dd")).cast("date"))


def trim_space(c: Column | str) -> Column:
    """Remove outer white space of every kind."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE_CHARS))


def title(c: Column | str, trim: bool = True) -> Column:
    """Lower-case, then upper-case the first letter of each word.

    Words break after white space and ASCII punctuation except ' = and `.
    Spark's ``initcap`` breaks at spaces only, so a marker and a space are
    inserted after every break character, ``initcap`` capitalises after the
    spaces, and the inserted pairs are removed again; all of it stays in
    generated code. Text that already holds the marker character takes a
    slower exact path that splits after each break and re-joins the pieces.
    """
    c = trim_space(c) if trim else col_of(c)
    # Text whose only word breaks are plain spaces is title-cased by initcap alone.
    spaces_only = F.translate(c, _OTHER_BREAKS, " " * len(_OTHER_BREAKS)) == c
    marked = F.regexp_replace(c, f"([{WORD_BREAKS}])", "$1" + _MARK + " ")
    fast = F.replace(F.initcap(marked), F.lit(_MARK + " "), F.lit(""))
    pieces = F.split(F.lower(c), f"(?<=[{WORD_BREAKS}])", -1)
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    exact = F.array_join(capped, "")
    return F.when(spaces_only, F.initcap(c)).when(c.contains(_MARK), exact).otherwise(fast)


# Marker inserted before the helper spaces of ``title``; a control character
# that spreadsheet text does not hold.
_MARK = "\u0001"
# Word breaks other than the plain space, as a plain string.
_OTHER_BREAKS = WHITE_SPACE_CHARS.replace(" ", "") + "".join(
    ch for ch in map(chr, range(33, 127)) if not ch.isalnum() and ch not in "'=`")


def key_upper(c: Column | str) -> Column:
    """Trimmed, upper-cased text: the form equipment keys are compared in."""
    return F.upper(trim_space(c))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Decimal quotient rounded half away from zero to nine places, as NUM.

    NULL on a zero or NULL divisor.
    """
    return F.round(F.try_divide(numerator, F.nullif(denominator, F.lit(0))), 9).try_cast(NUM)


def rounded(c: Column, scale: int, precision: int = 38) -> Column:
    """Decimal rounded half away from zero to ``scale`` places."""
    return F.round(c, scale).cast(DecimalType(precision, scale))


def double_ratio(numerator: Column, denominator: Column) -> Column:
    """Quotient as a double, computed in double precision; NULL on a zero or NULL divisor."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))


def decimal_ratio(numerator: Column, denominator: Column) -> Column:
    """Quotient of two decimal sums keeping fourteen decimals, for results rounded later.

    Both sides are narrowed to NUM, whose division keeps fourteen places;
    sums too large for NUM fall back to the wide type, which keeps six.
    """
    narrow = F.try_divide(numerator.try_cast(NUM), F.nullif(denominator.try_cast(NUM), F.lit(0)))
    wide = F.try_divide(numerator, F.nullif(denominator, F.lit(0)))
    return F.coalesce(narrow, wide)


def product(a: Column, b: Column) -> Column:
    """Product of two NUM values rounded to nine decimals."""
    narrow = a.try_cast(PRODUCT_OPERAND) * b.try_cast(PRODUCT_OPERAND)
    return F.round(F.coalesce(narrow, a * b), 9).try_cast(NUM)


def with_payload(df, keys: list[str], payload: str = "payload_json", prefix: str = ""):
    """Add one string column per payload key, parsing each payload once.

    A frame that already carries the columns is returned as it is. A missing
    key gives NULL. ``json_tuple`` parses the text a single time for
    all keys, and Catalyst prunes the keys no later step reads.
    """
    names = [prefix + k for k in keys]
    if all(n in df.columns for n in names):
        return df
    return df.select("*", F.json_tuple(F.col(payload), *keys).alias(*names))
