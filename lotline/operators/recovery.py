"""Fallback matching for permits whose address or parcel number fails the exact lookup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.addresses import (
    DIRECTIONS,
    standard_direction,
    standard_street,
    standard_text,
)
from lotline.functions.keys import permit_key, site_key
from lotline.functions.points import is_valid_point
from lotline.functions.text import normalize_alphanumeric, is_blank
from lotline.operators.partitioning import skew_join
from lotline.sources.scratch import materialize

# Maps site address column names to their equivalents in the permit table.
SITE_TO_PERMIT_NAMES = {
    "house": "addr_number",
    "suffix_dir": "post_dir",
    "community": "city",
}

STANDARD_FORMS = {
    "addr_number": standard_text,
    "pre_dir": standard_direction,
    "street": standard_street,
    "post_dir": standard_direction,
    "city": standard_text,
}

# Matches a single-spaced, one-line address. The street group is non-greedy but takes at least one word.
_DIRECTION = "|".join(DIRECTIONS.values())
_UNIT_MARK = "(?:APT |#)"
_UNIT = f"{_UNIT_MARK}[^ ]*"
_ONE_LINE = rf"(?s)\A([0-9]+) (?:({_DIRECTION}) (?!{_UNIT}\z))?(.+?)(?: ({_DIRECTION}))?(?: ({_UNIT}))?\z"
_ONE_LINE_PARTS = ("addr_number", "pre_dir", "street", "post_dir", "unit")


def standardize(addresses: DataFrame) -> DataFrame:
    """Standardize permit or site address columns, except the zip, using the permit table's column names."""
    renamed = addresses.withColumnsRenamed(SITE_TO_PERMIT_NAMES)
    return renamed.withColumns(
        {name: standardize_fn(name) for name, standardize_fn in STANDARD_FORMS.items()}
    )


def match_standardized_addresses(permits: DataFrame, sites: DataFrame) -> DataFrame:
    """Match each permit to the latest site with the same standardized address."""
    address_cols = list(STANDARD_FORMS)
    candidates = (
        standardize(sites.filter(is_blank("unit") & is_valid_point()))
        .groupBy(*address_cols)
        .agg(
            F.expr("max(object_id) AS object_id"),
            F.expr("max_by(x, object_id) AS x"),
            F.expr("max_by(y, object_id) AS y"),
            F.expr("count(*) AS n_candidates"),
        )
    )
    permit_addresses = standardize(permits).select("base_id", *address_cols)
    complete_addresses = materialize(permit_addresses).filter(
        "addr_number != '' AND street != ''"
    )
    return skew_join(complete_addresses, materialize(candidates), address_cols).drop(
        *address_cols
    )


def unit_fallback(permits: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the mean unit coordinates for permits at buildings that the map lists only by unit."""
    buildings = (
        sites.filter(~is_blank("unit") & is_valid_point())
        .groupBy(site_key(with_unit=False), F.trim("unit"))
        .agg(F.expr("max_by(x, object_id) AS x"), F.expr("max_by(y, object_id) AS y"))
        .groupBy("lookup_key")
        .agg(
            F.expr("count(*) AS n_units"), F.expr("avg(x) AS x"), F.expr("avg(y) AS y")
        )
    )
    return skew_join(
        permits.select("base_id", permit_key()), buildings, "lookup_key"
    ).drop("lookup_key")


def repair_parcel_numbers(permits: DataFrame, shapes: DataFrame) -> DataFrame:
    """Match each unknown parcel number to the pin with the same alphanumeric characters, if the match is unique."""
    pins = shapes.select("pin").dropna().distinct()
    candidates = (
        pins.groupBy(normalize_alphanumeric("pin").alias("bare"))
        .agg(
            F.expr("count(*) AS n_candidates"),
            F.expr("IF(count(*) = 1, min(pin), NULL) AS pin"),
        )
        .filter("bare != ''")
    )
    permit_parcels = permits.filter(~is_blank("parcel_no")).select(
        "base_id", "parcel_no"
    )
    unmatched = skew_join(
        permit_parcels, pins.toDF("parcel_no"), "parcel_no", "left_anti"
    )
    return skew_join(
        unmatched.withColumn("bare", normalize_alphanumeric("parcel_no")),
        candidates,
        "bare",
        "left",
    ).selectExpr(
        "base_id", "parcel_no", "coalesce(n_candidates, 0) AS n_candidates", "pin"
    )


def split_one_line_addresses(permits: DataFrame) -> DataFrame:
    """Parse full addresses entered in `street`, such as "12 N OAK ST APT 4", into their components.

    Adds `unit` and `was_split`, and leaves other rows unchanged. A component is extracted only if
    at least one word remains for the street.
    """
    was_split = is_blank("addr_number") & F.expr(
        r"(street RLIKE r'\A *+[0-9]++ ++[^ ]') IS TRUE"
    )
    address_line = F.trim(F.regexp_replace("street", " +", " "))

    def extract_component(name: str) -> Column:
        extracted = F.regexp_extract(
            address_line, _ONE_LINE, _ONE_LINE_PARTS.index(name) + 1
        )
        return F.when(F.col("was_split"), F.nullif(extracted, F.lit(""))).otherwise(
            F.col(name)
        )

    return (
        permits.withColumns(
            {"was_split": was_split, "unit": F.lit(None).cast("string")}
        )
        .withColumns({name: extract_component(name) for name in _ONE_LINE_PARTS})
        .withColumn("unit", F.regexp_replace("unit", f"^{_UNIT_MARK}", ""))
    )
