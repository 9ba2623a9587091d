"""Column expressions for normalizing user-entered addresses."""

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lotline.functions.text import ascii_upper, null_to_empty

# Postal abbreviations for street types and compass directions.
STREET_TYPES = {
    "STREET": "ST",
    "ROAD": "RD",
    "AVENUE": "AVE",
    "DRIVE": "DR",
    "LANE": "LN",
    "COURT": "CT",
    "BOULEVARD": "BLVD",
    "CIRCLE": "CIR",
}
DIRECTIONS = {
    "NORTH": "N",
    "NORTHEAST": "NE",
    "EAST": "E",
    "SOUTHEAST": "SE",
    "SOUTH": "S",
    "SOUTHWEST": "SW",
    "WEST": "W",
    "NORTHWEST": "NW",
}

# The only non-ASCII letters that are unchanged by NFKD normalization and uppercase to A-Z.
_ASCII_UPPERCASE_MAP = {"ß": "SS", "ı": "I"}


def standard_text(text: Column | str) -> Column:
    """Strip accents and normalize to single-spaced words of A-Z and 0-9. NULL becomes an empty string."""
    normalized = F.regexp_replace(_normalize_nfkd(null_to_empty(text)), r"\p{M}+", "")
    for letter, replacement in _ASCII_UPPERCASE_MAP.items():
        normalized = F.replace(normalized, F.lit(letter), F.lit(replacement))
    return F.trim(F.regexp_replace(ascii_upper(normalized), "[^A-Z0-9]+", " "))


def standard_street(text: Column | str) -> Column:
    """Apply `standard_text` and abbreviate street types."""
    return _abbreviate_words(standard_text(text), STREET_TYPES)


def standard_direction(text: Column | str) -> Column:
    """Apply `standard_text` and abbreviate compass directions."""
    return _abbreviate_words(standard_text(text), DIRECTIONS)


def parse_house_number(text: str) -> Column:
    """Parse a string of one to nine digits as an integer. Return NULL for any other input."""
    return F.expr(
        rf"IF({text} RLIKE r'\A[0-9]{{1,9}}\z', try_cast({text} AS INT), NULL)"
    )


def _normalize_nfkd(text: Column) -> Column:
    """Apply Unicode NFKD normalization. Uses a vectorized Arrow UDF because Spark has no built-in for it."""

    @F.arrow_udf(StringType())
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFKD")

    return decompose(text)


def _abbreviate_words(text: Column, abbreviations: Mapping[str, str]) -> Column:
    lookup = F.create_map(
        *(F.lit(word) for pair in abbreviations.items() for word in pair)
    )
    words = F.transform(
        F.split(text, " "),
        lambda word: F.coalesce(F.try_element_at(lookup, word), word),
    )
    return F.array_join(words, " ")
