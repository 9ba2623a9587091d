"""Match mistyped addresses to mapped sites with a model trained on clerks' corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import is_blank, null_to_empty
from lotline.models.logistic import fit_log_odds, is_held_out
from lotline.operators.addresses import address_points
from lotline.operators.edits import winning_edits
from lotline.operators.eligibility import with_lookup_key
from lotline.operators.partitioning import skew_join
from lotline.operators.recovery import split_one_line_addresses, standardize
from lotline.operators.spelling import fuzzy_match_streets
from lotline.sources.schemas import PERMIT_ADDRESS, SITE_ADDRESS
from lotline.sources.scratch import materialize

# Features comparing a typed address with a mapped one, after both are standardized.
FEATURES = {
    "one_slip": "edit_distance = 1",
    "two_slips": "edit_distance = 2",
    "other_pre_dir": "typed.pre_dir != mapped.pre_dir",
    "other_post_dir": "typed.post_dir != mapped.post_dir",
    "city_left_out": "typed.city = ''",
    "other_city": "typed.city NOT IN ('', mapped.city)",
    "zip_left_out": "typed.zip = ''",
    "other_zip": "typed.zip NOT IN ('', mapped.zip)",
    "site_has_unit": "has_unit",
    "site_is_padded": "is_padded",
}

_BLOCKING_KEYS = ["house", "locality"]


def propose_sites(permits: DataFrame, sites: DataFrame, edits: DataFrame) -> DataFrame:
    """Return `base_id, held_out, label_id, predicted_id, confidence` for every permit with no lookup match.

    The label is the site matched by the permit's winning edit. Candidates share the house number
    and the city or zip, and have a similar street. A logistic model scores each candidate; `confidence`
    is the top candidate's share of the total odds, including a no-match option.
    """
    points = materialize(address_points(sites, *SITE_ADDRESS))
    site_lookup = points.select("lookup_key", "object_id")
    labels = skew_join(
        with_lookup_key(winning_edits(edits, "base_id")), site_lookup, "lookup_key"
    )
    unmatched = skew_join(
        with_lookup_key(permits), site_lookup, "lookup_key", "left_anti"
    )
    requests = materialize(
        _with_standard_address(split_one_line_addresses(unmatched), "typed")
        .join(labels.selectExpr("base_id", "object_id AS label_id"), "base_id", "left")
        .select(
            "base_id", is_held_out("base_id").alias("held_out"), "label_id", "typed"
        )
    )
    candidates = materialize(
        _generate_candidates(requests.select("typed").distinct(), points)
    )
    training = skew_join(
        requests.filter("label_id IS NOT NULL AND NOT held_out"), candidates, "typed"
    )
    log_odds = fit_log_odds(
        training.selectExpr("*", "object_id = label_id AS is_meant"),
        "is_meant",
        list(FEATURES),
    )
    n_differences = " + ".join(f"int({name})" for name in FEATURES)
    best_matches = (
        candidates.withColumn("odds", F.exp(log_odds))
        .groupBy("typed")
        .agg(
            F.expr(
                f"max(struct(odds, -({n_differences}), object_id)).object_id AS predicted_id"
            ),
            F.expr("round(max(odds) / (1 + sum(odds)), 6) AS confidence"),
        )
    )
    return skew_join(requests, best_matches, "typed", "left").drop("typed")


def _with_standard_address(addresses: DataFrame, output_column: str) -> DataFrame:
    numeric_fields = {
        "addr_number": F.regexp_extract("addr_number", "0*([0-9]+)", 1),
        "zip": F.regexp_extract(null_to_empty("zip"), "0*([0-9]+)", 1),
    }
    return (
        standardize(addresses)
        .withColumns(numeric_fields)
        .withColumn(output_column, F.struct(*PERMIT_ADDRESS))
    )


def _generate_candidates(typed: DataFrame, points: DataFrame) -> DataFrame:
    """Return candidate `typed, object_id` pairs with their features, keeping the newest of indistinguishable sites."""
    is_padded = F.expr(
        "exists(array(house, street, community, zip), text -> text != trim(text))"
    )
    flagged_points = points.withColumns(
        {"has_unit": ~is_blank("unit"), "is_padded": is_padded}
    )
    mapped = materialize(
        _with_standard_address(flagged_points, "mapped")
        .groupBy("mapped", "has_unit", "is_padded")
        .agg(F.max("object_id").alias("object_id"))
    )
    typed = _with_blocking_keys(typed, "typed", "typed_street")
    mapped = _with_blocking_keys(mapped, "mapped", "street")
    matches = skew_join(
        typed,
        fuzzy_match_streets(typed, mapped, _BLOCKING_KEYS),
        [*_BLOCKING_KEYS, "typed_street"],
    )
    pairs = skew_join(matches, mapped, [*_BLOCKING_KEYS, "street"])
    return pairs.selectExpr(
        "typed", "object_id", *(f"{expr} AS {name}" for name, expr in FEATURES.items())
    ).distinct()


def _with_blocking_keys(
    df: DataFrame, address_column: str, street_alias: str
) -> DataFrame:
    return df.selectExpr(
        "*",
        f"{address_column}.addr_number AS house",
        f"{address_column}.street AS {street_alias}",
        f"explode(array_remove(array({address_column}.city, {address_column}.zip), '')) AS locality",
    )
