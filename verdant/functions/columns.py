"""Column expressions used across the operators.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors; none is a Python UDF.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdant.schema import CLASS_NAMES, LINE_PREFIX, LINE_SEPARATOR

# A finite decimal: optional sign, digits with an optional point anywhere, optional
# exponent.  "NaN", "inf", "1,5", "." and the empty string do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MISSING_MARK = "?"
_INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unquote(c: str | Column) -> Column:
    """Remove every double quote, interior ones included."""
    return F.translate(col(c), '"', "")


def trim_space(c: str | Column) -> Column:
    """Strip surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def number_is_valid(c: str | Column) -> Column:
    """True when a raw feature value is the missing mark or a finite number."""
    raw = col(c)
    v = unquote(raw)
    t = trim_space(v)
    finite = F.abs(t.try_cast("double")) < F.lit(_INF)
    ok = (v == F.lit(MISSING_MARK)) | (t.rlike(NUMBER_PATTERN) & finite)
    return raw.isNotNull() & F.coalesce(ok, F.lit(False))


def number_value(c: str | Column) -> Column:
    """The double a valid raw feature value stands for; the missing mark is 0.0."""
    v = unquote(c)
    return F.when(v == F.lit(MISSING_MARK), F.lit(0.0)).otherwise(
        trim_space(v).try_cast("double")
    )


def label_is_valid(c: str | Column) -> Column:
    """A label is valid when, unquoted, it is exactly 0 or 1."""
    return F.coalesce(unquote(c).isin("0", "1"), F.lit(False))


def label_value(c: str | Column) -> Column:
    return unquote(c).try_cast("int")


def category_is_valid(c: str | Column) -> Column:
    v = unquote(c)
    return F.coalesce(v != F.lit(""), F.lit(False))


def unit_hash(s: Column) -> Column:
    """First 8 hex digits of md5(s) as an integer, divided by 2^32: a value in [0, 1)."""
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("bigint") / F.lit(2.0**32)


def split_hash(key: str | Column, seed: int) -> Column:
    return unit_hash(F.concat(F.lit(f"split:{seed}:"), col(key).cast("string")))


def batch_hash(key: str | Column, seed: int, t: int) -> Column:
    return unit_hash(F.concat(F.lit(f"batch:{seed}:{t}:"), col(key).cast("string")))


def host_of(url: str | Column) -> Column:
    """Host of a url: after the first ://, up to the next / or ?, lower-cased.

    A value without :// is its own host.
    """
    u = unquote(url)
    pos = F.instr(u, "://")
    after = u.substr(pos + F.lit(3), F.lit(2147483647))
    return F.lower(F.when(pos > 0, F.regexp_extract(after, r"^[^/?]*", 0)).otherwise(u))


def dot(x: str | Column, weights: Sequence[float]) -> Column:
    """w.x for an array column x and literal weights, summed left to right."""
    x = col(x)
    terms = [x[j] * F.lit(float(w)) for j, w in enumerate(weights)]
    if not terms:
        return F.lit(0.0)
    return reduce(add, terms)


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def hard_class(margin: Column) -> Column:
    """Class 1 when the probability is strictly above 0.5, i.e. margin > 0."""
    return F.when(margin > 0, F.lit(1)).otherwise(F.lit(0))


def class_name(prediction: str | Column) -> Column:
    p = col(prediction)
    return F.when(p == 1, F.lit(CLASS_NAMES[1])).when(p == 0, F.lit(CLASS_NAMES[0]))


def prediction_line(url: str | Column, prediction: str | Column) -> Column:
    """The written output line of one scored page."""
    return F.concat(F.lit(LINE_PREFIX), col(url), F.lit(LINE_SEPARATOR), class_name(prediction))


def array_of(values: Sequence[Column]) -> Column:
    return F.array(*values) if values else F.array().cast("array<double>")


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / hour) * hour)
