"""Parse source text into typed values. Padding is ignored, and invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.text import strip
from tillhouse.schemas import SOURCE_DECIMAL, LONG, TEXT, TIMESTAMP

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PADDING = r"(?U:\s*+)"
_YEAR = "((?!0000)[0-9]{4})"
_DAY = "([0-9]{1,2})"
_MONTH = "(0?[1-9]|1[0-2])"
_HOUR_MINUTE = "([0-9]{1,2}:[0-9]{2})"

_ISO_TIME = _YEAR + "-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
# Patterns for M/d/yyyy H:mm, d/M/yyyy H:mm and yyyy-MM-dd HH:mm:ss, with replacements in ISO order.
_TIME_LAYOUTS = (
    (f"{_MONTH}/{_DAY}/{_YEAR} {_HOUR_MINUTE}", "$3-$1-$2 $4"),
    (f"{_DAY}/{_MONTH}/{_YEAR} {_HOUR_MINUTE}", "$3-$2-$1 $4"),
    (f"({_ISO_TIME})", "$1"),
)


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{pattern}\z"


def parse_number(text: Column, kind: DecimalType = SOURCE_DECIMAL) -> Column:
    """Parse an ASCII decimal such as ``-2.5``, ``.85`` or ``1e2``, rounding half away from zero.

    Return null for other input (``1,000``, ``nan``, ``1.5d``) and for values that overflow ``kind``.
    """
    number = F.regexp_extract(
        strip(text), _anchor_pattern(f"{_MANTISSA}(?:[eE][+-]?[0-9]++)?"), 0
    )
    # Rounding 1e-999999999 as a decimal would take minutes, so detect near-zero values first.
    is_near_zero = F.abs(number.try_cast("double")) < 1e-40
    return (
        F.when(text.rlike(_anchor_pattern(_MANTISSA)), text)
        .when(is_near_zero, "0")
        .otherwise(number)
        .try_cast(kind)
    )


def _significant_digits(number: Column) -> Column:
    return F.btrim(F.regexp_replace(number, "[eE].*|[^0-9]", ""), F.lit("0"))


def parse_identifier(text: Column) -> Column:
    """Normalize a 64-bit integer string: ``007.0`` becomes ``7``. Return null for fractional values."""
    rounded = parse_number(text, DecimalType(19, 0)).try_cast(LONG).cast(TEXT)
    is_integer = _significant_digits(text) == _significant_digits(rounded)
    return F.when(text.rlike(_anchor_pattern("[1-9][0-9]{0,17}")), text).when(
        is_integer, rounded
    )


def parse_time(text: Column) -> Column:
    """Parse a wall-clock timestamp in a supported format. Month-first takes priority: ``05/10/2022 9:07`` is May 10.

    The text is cast rather than parsed by pattern, because pattern parsing uses the
    session time zone and would shift timestamps that fall in a daylight-saving gap.
    """
    iso = F.when(text.rlike(_anchor_pattern(_ISO_TIME)), text)
    for pattern, replacement in _TIME_LAYOUTS:
        padded_pattern = _anchor_pattern(f"{_PADDING}{pattern}{_PADDING}")
        iso = iso.when(
            text.rlike(padded_pattern),
            F.regexp_replace(text, padded_pattern, replacement),
        )
    return iso.try_cast(TIMESTAMP)
