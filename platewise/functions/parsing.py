"""Lenient typing of CSV text.

Every parser returns NULL for text it does not accept instead of failing the
job, so one bad line never stops a batch. Each one gates the text with a
regular expression first and only then casts it, which keeps the rules exact
and independent of Spark's ANSI setting. All functions are built-in Column
expressions, so they stay inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, TimestampType

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Order line time accepted by the silver rule: ISO-8601 with 'T', an optional
# fraction of 1 to 6 digits, then 'Z' or an offset written +hh:mm / -hh:mm.
ISO_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

# The stricter rule of the second job version (yyyy-MM-dd'T'HH:mm:ss.SSSX):
# exactly three fraction digits, then 'Z' or an offset written +hh or +hhmm.
STRICT_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"\.[0-9]{3}(Z|[+-][0-9]{2}([0-9]{2})?)\z"
)

# Flag spellings, compared after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_decimal(c) -> Column:
    """Plain decimal text as a double of any size; anything else ('12,50', '$9.99') is NULL."""
    text = strip_space(c)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(DoubleType()))


def parse_quantity(c) -> Column:
    """Plain number truncated toward zero ('2.7' gives 2, '1.0' gives 1), else NULL."""
    text = strip_space(c)
    whole = F.regexp_replace(text, r"\..*", "")
    whole = F.when(whole.isin("", "+", "-"), "0").otherwise(whole)
    return F.when(text.rlike(PLAIN_NUMBER), whole.try_cast(IntegerType()))


def parse_flag(c) -> Column:
    """true/t/yes/y/1 and false/f/no/n/0, any case, surrounding space ignored; else NULL."""
    text = F.lower(strip_space(c))
    return F.when(text.isin(TRUE_WORDS), F.lit(True)).when(text.isin(FALSE_WORDS), F.lit(False))


def parse_timestamp(c) -> Column:
    """ISO-8601 line time with optional fraction and Z or +hh:mm offset, as an instant."""
    text = _col(c)
    return F.when(text.rlike(ISO_TIMESTAMP), text.try_cast(TimestampType()))


def parse_timestamp_strict(c) -> Column:
    """Line time under the stricter rule: three fraction digits and Z, +hh or +hhmm."""
    text = _col(c)
    return F.when(text.rlike(STRICT_TIMESTAMP), text.try_cast(TimestampType()))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast(IntegerType())
    return F.date_from_unix_date(days)


def normalize_name(c) -> Column:
    """Header name as a column name: trimmed, lower-cased, each space turned into '_'."""
    return F.replace(F.lower(strip_space(c)), F.lit(" "), F.lit("_"))
