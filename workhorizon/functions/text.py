"""String helpers for cleaning and formatting labels, codes and headers."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from workhorizon.functions.columns import ColumnOrName, as_column

MISSING_TEXT = "NA"

# Applied in order to convert a raw header to snake_case. The regexes behave the same in Python and Java.
HEADER_REPLACEMENTS = (
    ("[̀-ͯ'\"‘’“”]", ""),
    ("%", " percent "),
    ("#", " number "),
    ("(?<=[a-z])(?=[A-Z])", "_"),
    ("[^A-Za-z0-9]+", "_"),
    ("^_|_$", ""),
    ("^(?![A-Za-z])", "x"),
)


def spell_ampersands(label: ColumnOrName) -> Column:
    """Replace each ``&`` with ``and``, adding no spaces, so that both spellings of a name match."""
    return F.replace(as_column(label), F.lit("&"), F.lit("and"))


def extract_code_digit(code: ColumnOrName, position: int) -> Column:
    """Return the digit at a 1-based ``position`` in a code, skipping its one-character prefix."""
    return F.substring(as_column(code), position + 1, 1)


def or_missing(text: ColumnOrName) -> Column:
    """Replace nulls with the ``MISSING_TEXT`` placeholder."""
    return F.coalesce(as_column(text), F.lit(MISSING_TEXT))


def unite(*parts: ColumnOrName, separator: str = ": ") -> Column:
    """Concatenate labels, replacing nulls with ``MISSING_TEXT`` because ``concat_ws`` skips them."""
    return F.concat_ws(separator, *map(or_missing, parts))


def trimmed(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and tabs, returning null if the result is empty."""
    return F.nullif(F.btrim(as_column(text), F.lit(" \t")), F.lit(""))


def number_as_text(number: ColumnOrName) -> Column:
    """Cast a number to a string for use in a code or header, omitting decimals for integers."""
    number = as_column(number)
    int_value = number.try_cast("bigint")
    return F.when(number == int_value, int_value.cast("string")).otherwise(
        number.cast("string")
    )


def if_else(condition: Column, if_true: str, if_false: str) -> Column:
    """Choose between two labels. A null condition returns null rather than ``if_false``."""
    return F.when(condition, if_true).when(~condition, if_false)


def title_case(name: ColumnOrName) -> Column:
    """Convert a column name to title case: ``job_openings`` becomes ``Job Openings``."""
    return F.initcap(F.translate(as_column(name), "_", " "))


def snake_case(header: ColumnOrName) -> Column:
    """Normalize a column of header strings to snake_case identifiers."""
    cleaned = F.translate(as_column(header), *_build_accent_translation())
    for pattern, replacement in HEADER_REPLACEMENTS:
        cleaned = F.regexp_replace(cleaned, pattern, replacement)
    return F.lower(cleaned)


def snake_case_name(header: str) -> str:
    """Normalize a schema field name using the same rules as :func:`snake_case`."""
    cleaned = unicodedata.normalize("NFD", header)
    for pattern, replacement in HEADER_REPLACEMENTS:
        cleaned = re.sub(pattern, replacement, cleaned)
    return cleaned.lower()


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Return the ``translate`` arguments that map accented Latin letters to their ASCII bases."""
    base_chars = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(0xC0, 0x2200)
    }
    ascii_map = {
        letter: base
        for letter, base in base_chars.items()
        if base.isascii() and base.isalpha()
    }
    return "".join(ascii_map), "".join(ascii_map.values())
