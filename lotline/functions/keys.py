"""Address join keys for matching permits to map sites.

Every geocoded permit stores its key, so changing either format makes the whole table stale. The
two formats differ intentionally: only sites have units, and only permits get defaults for missing parts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.text import is_blank, null_to_empty, blank_to_null

# Fallback ZIP code for permits without one, and the width of the map's house, community and zip fields.
DEFAULT_ZIP = "99999"
SITE_FIELD_WIDTH = 50


def permit_key(default_zip: str = DEFAULT_ZIP) -> Column:
    """`lookup_key` of a row with the permit address columns, such as `12--NOAK-TOWN32001`. Never NULL."""
    return F.concat(
        null_to_empty("addr_number"),
        F.lit("-"),
        _optional_key_part("pre_dir"),
        null_to_empty("street"),
        F.lit("-"),
        _optional_key_part("post_dir"),
        null_to_empty("city"),
        F.coalesce(blank_to_null("zip"), F.lit(default_zip)),
    ).alias("lookup_key")


def site_key(with_unit: bool = True) -> Column:
    """Build `lookup_key` for a map site. The key is NULL if house, street, community or zip is NULL.

    Pass `with_unit=False` to get the building-level key.
    """
    return F.concat(
        _truncate_field("house"),
        F.lit("-"),
        _optional_key_part("unit") if with_unit else F.lit(""),
        _optional_key_part("pre_dir"),
        "street",
        F.lit("-"),
        _optional_key_part("suffix_dir"),
        _truncate_field("community"),
        _truncate_field("zip"),
    ).alias("lookup_key")


def _optional_key_part(col_name: str) -> Column:
    return F.when(is_blank(col_name), "").otherwise(
        F.concat(F.lit("-"), F.trim(col_name))
    )


def _truncate_field(col_name: str) -> Column:
    return F.substring(col_name, 1, SITE_FIELD_WIDTH)
