"""Parse numbers and ids from raw strings without floating-point precision loss.

Spark's built-in casts are too permissive (``12f`` casts to a double), so strings are validated
against a numeric pattern before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import strip

EXACT_DECIMAL_TYPE = "decimal(24,6)"
MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

_PADDING = r"\p{IsWhite_Space}*+"
_NUMBER = rf"\A{_PADDING}[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+{_PADDING}\z"

# Fast path: most values match these patterns and skip full validation.
_PLAIN_AMOUNT = r"\A[0-9]++\.?+[0-9]*+\z"
_PLAIN_ID = r"\A[1-9][0-9]{0,17}+(?:\z|\.[0-9]*+\z)"

_TWENTIETH_DIGIT = r"\A([+-]?+[0.]*+(?:[0-9]\.?+){19})[0-9]"


def safe_numeric(text: Column) -> Column:
    """Parse a decimal to six places, rounding half away from zero. Return null for invalid input.

    Accepts surrounding whitespace, a sign and an exponent. Magnitudes of 10^18 or more return null.
    """
    numeric_text = F.when(text.rlike(_PLAIN_AMOUNT), text).otherwise(
        _guard_numeric_cast(text, strip(text))
    )
    return numeric_text.try_cast(EXACT_DECIMAL_TYPE)


def safe_quantity(text: Column) -> Column:
    """The number cut toward zero, or 0 if it is unreadable or does not fit 32 bits."""
    return F.coalesce(safe_numeric(text).try_cast("int"), F.lit(0))


def clean_id(text: Column) -> Column:
    """Normalize an id that may have been exported as an integer, a float or a padded string.

    Numbers are truncated to their integer part if it fits in 64 bits: ``007``, ``7.9`` and ``0.7e1``
    all become ``7``, with no precision loss above 2^53. Other strings are only trimmed.
    """
    stripped = strip(text)
    # A 64-bit integer has at most 19 digits, so zeroing the 20th leaves the integer part unchanged
    # and prevents the decimal cast from rounding 7.999... up to 8.
    rounding_safe_text = F.regexp_replace(stripped, _TWENTIETH_DIGIT, r"$1\0")
    integer_part = (
        _guard_numeric_cast(text, rounding_safe_text)
        .try_cast("decimal(38,19)")
        .try_cast("long")
    )
    fast_path_id = F.when(text.rlike(_PLAIN_ID), F.substring_index(text, ".", 1))
    return F.coalesce(fast_path_id, integer_part.cast("string"), stripped)


def to_money(amount: Column) -> Column:
    """Round an amount to two decimal places, half away from zero. Return null on overflow."""
    return amount.try_cast(MONEY_TYPE)


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Multiply the quantity by the unrounded unit price, then round to two decimal places."""
    return to_money(quantity * unit_price)


def sum_money(amount: Column | str) -> Column:
    """Sum amounts to a fixed decimal type so that repeated aggregation does not widen the precision."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def format_decimal(value: Column) -> Column:
    """Format a number without trailing zeros, keeping at least one decimal place (e.g. ``-5.0``)."""
    return F.regexp_replace(
        value.try_cast(EXACT_DECIMAL_TYPE).cast("string"), r"0{1,5}\z", ""
    )


def _guard_numeric_cast(text: Column, normalized_text: Column) -> Column:
    """Return ``normalized_text`` for casting if ``text`` is a valid number, otherwise null.

    Magnitudes below 1e-9 become ``0`` and those of 1e20 or more become null. Without this guard,
    even ``try_cast`` hangs on ``1e-99999999`` and fails on ``1e2147483647``.
    """
    magnitude = F.abs(strip(text).try_cast("double"))
    return F.when(
        text.rlike(_NUMBER),
        F.when(magnitude < 1e-9, "0").when(magnitude < 1e20, normalized_text),
    )
