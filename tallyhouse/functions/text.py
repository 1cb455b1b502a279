"""Lenient parsers for exported strings. Unparseable values become null and never fail a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.measures import MONEY_TYPE

# Null markers used by export tools. They are matched exactly, without trimming.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Characters with the Unicode White_Space property. Spark's trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_YEAR_PATTERN = r"(?:2[01]\d\d|1[7-9]\d\d|16[89]\d|167[89]|22[0-5]\d|226[01])"
_TIMESTAMP_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"
_NUMBER_PATTERN = r"^[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d\d?)?\z"
_PLAIN_NUMBER_PATTERN = r"^-?+\d{1,9}+(?:\.\d{1,9}+)?+\z"
# Matches excess decimals (double rounding risk) and exponents on zero (false overflow on cast).
_EXCESS_DIGITS_PATTERN = r"(\.\d{29})\d+$|^([+-]?[0.]+)[eE].*"


def null_if_missing(name: str) -> Column:
    """Replace ``MISSING_VALUES`` with null and leave other values unchanged."""
    text = F.col(name)
    return F.when(~text.isin(*MISSING_VALUES), text)


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def lower_case(text: ColumnOrName) -> Column:
    """Trim and lowercase text, the stored format for cities, statuses and payment types."""
    return F.lower(trimmed(text))


def upper_case(text: ColumnOrName) -> Column:
    """Trim and uppercase text, the stored format for state codes."""
    return F.upper(trimmed(text))


def as_time(name: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` as a timestamp without time zone.

    Years outside 1678 to 2261 are treated as placeholders (e.g. 9999-12-31) and become null.
    """
    return _trim_and_validate(F.col(name), _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def parse_number(name: str, sql_type: str = "decimal(38, 29)") -> Column:
    """Parse a number with optional sign, decimal point and exponent, and cast it to ``sql_type``.

    Parsing uses a decimal, never a double, so rounding and truncation are exact. The decimal's nine
    integer digits limit the magnitude to below 10^9. Plainly formatted values take a fast path.
    """
    text = F.col(name)
    fast_path = text.cast("decimal(18, 9)").cast(sql_type)
    normalised = F.regexp_replace(
        _trim_and_validate(text, _NUMBER_PATTERN), _EXCESS_DIGITS_PATTERN, "$1$2"
    )
    fallback = normalised.try_cast("decimal(38, 29)").cast(sql_type)
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), fast_path).otherwise(fallback)


def as_amount(name: str) -> Column:
    """Parse a monetary amount, rounding to cents with ties away from zero."""
    return parse_number(name, MONEY_TYPE)


def as_whole_number(name: str) -> Column:
    """Parse an integer, truncating toward zero: '5.0' becomes 5 and '2.7' becomes 2."""
    return parse_number(name, "int")


def parse_double(name: str) -> Column:
    """Parse a measurement as the nearest double."""
    return F.when(as_whole_number(name).isNotNull(), trimmed(name).try_cast("double"))


def _trim_and_validate(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it matches ``pattern``, else null. Most values need no trim."""
    trimmed_text = trimmed(text)
    return F.when(text.rlike(pattern), text).when(
        trimmed_text.rlike(pattern), trimmed_text
    )
