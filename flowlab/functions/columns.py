"""Column-expression helpers shared by the operators. All are native Spark expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A number as text: optional sign, digits with optional point (or a leading point), optional exponent.
# Anything else (inf/nan spellings, '1d', '1_000', 'N/A', empty) is not a number.
NUMERIC_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# A time as flow files write it.
TIME_TEXT = r"^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"

# Leading and trailing white space: spaces, tabs, carriage returns, newlines.
_EDGE_SPACE = r"^\s+|\s+$"

POS_INF = float("inf")


def strip_space(col: Column) -> Column:
    """Trim every kind of white space at both ends (``trim`` alone removes only spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def finite_or_null(col: Column) -> Column:
    """NaN, +Infinity and -Infinity become null; other values pass."""
    return F.when(F.isnan(col) | (F.abs(col) == F.lit(POS_INF)), F.lit(None).cast("double")).otherwise(col)


def coerce_double(col: Column, data_type: T.DataType) -> Column:
    """Clean double of a measure: guarded parse of text, then NaN/inf/overflow to null.

    ``try_cast`` alone would accept '1d' or '1.0f'; the regex guard restricts the
    accepted text to plain decimal and exponent forms.
    """
    return finite_or_null(parsed_double(col, data_type))


def parsed_double(col: Column, data_type: T.DataType) -> Column:
    """The value of a number or of its guarded text, before NaN, infinities and overflow are sorted out."""
    if isinstance(data_type, T.StringType):
        return _number(strip_space(col))
    return col.cast("double")


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMERIC_TEXT), text.try_cast("double"))


def coerce_texts(texts: Column) -> Column:
    """As `coerce_double`, for an array of texts, step by step so that no value is stripped or parsed twice."""
    return F.transform(F.transform(F.transform(texts, strip_space), _number), finite_or_null)


def raw_double(col: Column, data_type: T.DataType) -> Column:
    """Value as a double with NaN and infinities kept (used where values must stay unchanged)."""
    if isinstance(data_type, T.StringType):
        return col.try_cast("double")
    return col.cast("double")


def seconds_of(col: Column) -> Column:
    """Seconds since 1970 of a time written as yyyy-MM-dd HH:mm:ss, whatever the session's time zone; null for other text."""
    clock = F.substring(col, 12, 2).cast("long") * 3600 + F.substring(col, 15, 2).cast("long") * 60 + F.substring(col, 18, 2).cast("long")
    return F.when(col.rlike(TIME_TEXT), F.unix_date(F.substring(col, 1, 10).try_cast("date")) * F.lit(86400) + clock)


def stem_of_pcap(col: Column) -> Column:
    """Capture id of a manifest file name: every literal '.pcap' removed."""
    return F.replace(col, F.lit(".pcap"), F.lit(""))


def stem_of_csv(col: Column) -> Column:
    """Stem of a flow file name: one trailing '.csv' removed."""
    return F.regexp_replace(col, r"\.csv$", "")


def manifest_class(col: Column) -> Column:
    return F.lower(F.trim(col))


def round_of_capture(col: Column) -> Column:
    """Digits after the last underscore when the id ends in '_<digits>', else 'unknown'."""
    digits = F.regexp_extract(col, r"_(\d+)$", 1)
    return F.when(digits == "", F.lit("unknown")).otherwise(digits)


def round_half_up(col: Column, digits: int = 4) -> Column:
    """Round half away from zero (Spark's ``round`` rounds HALF_UP on the decimal value)."""
    return F.round(col, digits)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0.0 when the divisor is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def sorted_items(probs: Column, names: list[str]) -> Column:
    """Array of struct(neg_p, name, p) sorted by probability descending, ties by name ascending.

    ``probs`` is aligned with ``names``; the sort key is (-p, name).
    """
    name_arr = F.array(*[F.lit(n) for n in names])
    zipped = F.arrays_zip(probs.alias("p"), name_arr.alias("name"))
    keyed = F.transform(zipped, lambda s: F.struct((-s["p"]).alias("neg_p"), s["name"].alias("name"), s["p"].alias("p")))
    return F.array_sort(keyed)


def item_text(item: Column) -> Column:
    """'class:0.1234' with exactly four decimals."""
    return F.when(item.isNotNull(), F.concat(item["name"], F.lit(":"), F.format_string("%.4f", item["p"])))
