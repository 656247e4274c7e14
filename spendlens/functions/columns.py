"""Scalar column expressions: time parsing, money, text and JSON helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# year-month-day hour:minute:second with optional zero padding, nothing around it
EVENT_TIME_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:[0-5]?\d\z"

# Characters that Python's str.strip() treats as white space.
WHITESPACE_CLASS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

MONEY = "decimal(20,2)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: str | Column) -> Column:
    """Parse payment-time text to a zone-less timestamp; anything else gives NULL.

    The guarded text has one reading, which doesn't depend on the session time
    zone; a date or time that doesn't exist gives NULL and never raises.
    """
    s = col_(text)
    return F.when(s.rlike(EVENT_TIME_PATTERN), s.try_cast("timestamp_ntz"))


def clean_amount(c: str | Column) -> Column:
    """NaN becomes NULL so that no comparison or sum sees it."""
    x = col_(c)
    return F.when(~F.isnan(x), x)


def cents(c: str | Column) -> Column:
    """Money as an exact decimal of cents (NaN and NULL give NULL)."""
    return clean_amount(c).cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Exact sum in cents, rounded to cents, returned as double."""
    return F.round(F.sum(cents(c)), 2).cast("double")


def money_avg(c: str | Column) -> Column:
    return F.round(F.avg(cents(c)), 2).cast("double")


def money_text(c: str | Column) -> Column:
    """`1,234.50` style text with thousands commas and two decimals."""
    return F.format_number(col_(c), 2)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (including tabs and NBSP)."""
    return F.regexp_replace(col_(c), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def float_text(c: str | Column) -> Column:
    """Shortest decimal text of a double with at least one fractional digit.

    18500 gives ``18500.0``; NULL gives ``None``.  Values are read through a
    decimal so large amounts are never written in exponent form.
    """
    x = col_(c)
    plain = F.regexp_replace(x.cast("decimal(38,10)").cast("string"), r"0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    return (
        F.when(x.isNull(), F.lit("None"))
        .when(F.isnan(x), F.lit("nan"))
        .when((F.abs(x) >= 1e16) | ((x != 0) & (F.abs(x) < 1e-4)), x.cast("string"))
        .otherwise(plain)
    )


def quoted_text(c: str | Column) -> Column:
    """Render a string the way a Python list prints it (repr of str)."""
    s = col_(c)
    esc = F.regexp_replace(s, r"\\", r"\\\\")
    esc = F.regexp_replace(esc, "\n", r"\\n")
    esc = F.regexp_replace(esc, "\r", r"\\r")
    esc = F.regexp_replace(esc, "\t", r"\\t")
    use_double = s.contains("'") & ~s.contains('"')
    return F.when(use_double, F.concat(F.lit('"'), esc, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.regexp_replace(esc, "'", r"\\'"), F.lit("'"))
    )


def null_false(c: Column) -> Column:
    """A predicate whose NULL outcome counts as false."""
    return F.coalesce(c, F.lit(False))


def restricted_match(name: Column, patterns: tuple[str, ...] | list[str]) -> Column:
    """Whether some pattern is a substring of the vendor name, ignoring case.

    The list is one array value in the plan, however long it is; an empty
    pattern is part of every name.
    """
    needles = sorted({p.lower() for p in patterns})
    if not needles:
        return F.lit(False)
    lowered = F.lower(F.coalesce(name, F.lit("")))
    return F.exists(F.split(F.lit("\0".join(needles)), r"\x00"), lambda n: F.contains(lowered, n))


def with_json(df: DataFrame, text: Column, out: str) -> DataFrame:
    """``df`` with ``out``: the text as a variant if it is one JSON value and
    nothing else, otherwise NULL.

    The parser ignores what follows a value, so the text is parsed as the first
    of two elements, and the second has to arrive: a digest of the text, which
    the text cannot hold.  Each text is parsed once, since the optimizer does not
    repeat what is exploded, as it does with columns that are used several times.
    """

    def parsed(t: Column) -> Column:
        pair = F.concat(F.lit("["), t, F.lit(',"'), F.md5(t), F.lit('"]'))
        return F.struct(F.try_parse_json(pair).alias("pair"), F.md5(t).alias("end"))

    found = df.select("*", F.explode(F.transform(F.array(text), parsed)).alias("_json"))
    pair = F.col("_json.pair")
    whole = (F.try_variant_get(pair, "$[1]", "string") == F.col("_json.end")) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return found.withColumn(out, F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))).drop("_json")
