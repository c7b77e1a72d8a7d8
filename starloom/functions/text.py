"""Text cleaning and normalization functions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Lowercase strings that parse as true.
TRUE_VALUES = ("true", "1", "t")

# Latin letters and their Cyrillic homoglyphs, aligned by position.
LATIN_HOMOGLYPHS = "abcehkmoptxyuin"
CYRILLIC_HOMOGLYPHS = "авсенкмортхууип"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_text(text: Column | str) -> Column:
    """Strip whitespace and convert empty strings to null."""
    return F.nullif(strip(text), F.lit(""))


def clean_lower(text: Column | str) -> Column:
    return F.lower(clean_text(text))


def clean_upper(text: Column | str) -> Column:
    return F.upper(clean_text(text))


def parse_flag(text: Column | str) -> Column:
    """Parse ``true``, ``t`` or ``1`` (case-insensitive) as true and anything else, including null, as false."""
    return F.coalesce(F.lower(text).isin(*TRUE_VALUES), F.lit(False))


def null_if_in(text: Column, null_values: Sequence[str]) -> Column:
    """Replace text that exactly matches one of ``null_values`` with null."""
    return F.when(~text.isin(*null_values), text)


def extract_digits(text: Column | str) -> Column:
    """Keep only ASCII digits, so that differently formatted phone numbers can be compared."""
    return F.regexp_replace(text, "[^0-9]+", "")


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and replace Latin homoglyphs with their Cyrillic counterparts.

    This is not transliteration: letters are mapped by appearance, not sound. Null becomes ``''``.
    """
    return F.coalesce(
        F.translate(F.lower(name), LATIN_HOMOGLYPHS, CYRILLIC_HOMOGLYPHS), F.lit("")
    )


def row_to_json(columns: Sequence[str]) -> Column:
    """Serialize the columns to a JSON object with explicit nulls and microsecond timestamps."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return F.to_json(F.struct(*columns), options)
