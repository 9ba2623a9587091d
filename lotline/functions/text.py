"""Text helpers. A *space* is U+0020 only: tabs and non-breaking spaces are treated as ordinary characters."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace NULL with an empty string."""
    return F.coalesce(text, F.lit(""))


def trim_or_empty(text: Column | str) -> Column:
    """Trim leading and trailing spaces. NULL becomes an empty string."""
    return null_to_empty(F.trim(text))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is NULL, empty or only spaces. Never returns NULL."""
    return trim_or_empty(text) == ""


def blank_to_null(text: str) -> Column:
    """Replace blank text with NULL, leaving other values unchanged."""
    return F.when(~is_blank(text), F.col(text))


def collation_key(text: Column | str) -> Column:
    """Trim trailing spaces and uppercase a-z to match a case-insensitive database collation."""
    return ascii_upper(F.rtrim(text))


def normalize_alphanumeric(text: Column | str) -> Column:
    """Keep only ASCII letters and digits, and uppercase the result."""
    return ascii_upper(F.regexp_replace(text, "[^A-Za-z0-9]+", ""))


def ascii_upper(text: Column | str) -> Column:
    """Uppercase a-z, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)
