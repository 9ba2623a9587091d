"""Propose one location per unlocated permit, using the most reliable recovery method that finds a match."""

from pyspark.sql import DataFrame

from lotline.functions.points import is_valid_point
from lotline.operators.addresses import address_points
from lotline.operators.eligibility import with_lookup_key
from lotline.operators.interpolation import interpolate_house_numbers
from lotline.operators.partitioning import first_row_per_key, skew_join, union_all
from lotline.operators.recovery import (
    split_one_line_addresses,
    match_standardized_addresses,
    unit_fallback,
)
from lotline.operators.spelling import suggest_spellings


def propose_locations(
    permits: DataFrame, sites: DataFrame, parcel_candidates: DataFrame
) -> DataFrame:
    """Return `base_id, method, x, y` for each permit, with NULLs where no method finds a valid point.

    `permits` should be materialized. `parcel_candidates` holds the `x` and `y` of the likely matches for
    mistyped parcel numbers. Proposals are for review by a clerk and are never written back.
    """
    split_addresses = with_lookup_key(
        split_one_line_addresses(permits).filter("was_split")
    ).select("base_id", "lookup_key")
    matches_in_priority_order = {
        "one_line_address": skew_join(
            split_addresses, address_points(sites), "lookup_key"
        ),
        "standardized_address": match_standardized_addresses(permits, sites),
        "building_units": unit_fallback(permits, sites),
        "parcel_number": parcel_candidates,
        "house_number": interpolate_house_numbers(permits, sites),
        "street_spelling": suggest_spellings(permits, sites, best=1),
    }
    candidates = union_all(
        matches.selectExpr(
            "base_id", f"{rank} AS rank", f"'{method}' AS method", "x", "y"
        )
        for rank, (method, matches) in enumerate(matches_in_priority_order.items())
    )
    best_matches = first_row_per_key(
        candidates.filter(is_valid_point()), ["base_id"], ["rank"]
    ).drop("rank")
    return permits.select("base_id").join(best_matches, "base_id", "left")
