"""Predict at data entry whether a typed address will miss the lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.addresses import DIRECTIONS, STREET_TYPES
from lotline.functions.text import trim_or_empty
from lotline.models.logistic import fit_log_odds, is_held_out
from lotline.operators.addresses import with_site_id
from lotline.operators.partitioning import skew_join
from lotline.sources.scratch import materialize

# Format checks for each field. Each yields a feature that is true when the check fails or is NULL.
_DIRECTION = rf"r'\A *({'|'.join(DIRECTIONS.values())})? *\z'"
_PLAIN_WORDS = r"r'\A[^\p{Ll}\p{M}\p{Z}\s.,]++( [^\p{Ll}\p{M}\p{Z}\s.,]++)*+\z'"
WELL_FORMED = {
    "number": r"addr_number RLIKE r'\A[1-9][0-9]*\z'",
    "directions": f"coalesce(pre_dir, '') RLIKE {_DIRECTION} AND coalesce(post_dir, '') RLIKE {_DIRECTION}",
    "street": f"street RLIKE {_PLAIN_WORDS}",
    "street_type": rf"street NOT RLIKE r'\b({'|'.join(STREET_TYPES)})\b'",
    "city": f"city RLIKE {_PLAIN_WORDS}",
    "zip": r"zip RLIKE r'\A[0-9]{5}\z'",
    "parcel": r"parcel_no RLIKE r'\A[0-9]++(-[0-9]++)++\z'",
}

# Rare values are likely typos. Each threshold yields a feature: "occurs at most this many times".
RARITY_STEPS = (1, 2, 4, 8)


def predict_misses(permits: DataFrame, sites: DataFrame) -> DataFrame:
    """Return `base_id, held_out, missed, miss_probability` for every permit.

    `sites` supplies only the label. Features come from the permit table alone: the format of each
    field, and how many permits share the address, the street and the street name.
    """
    street = F.struct(
        trim_or_empty("pre_dir"), "street", trim_or_empty("post_dir"), "city", "zip"
    )
    hash_keys = {
        "address": F.xxhash64("lookup_key"),
        "street": F.xxhash64(street),
        "name": F.xxhash64("street"),
    }
    examples = materialize(
        with_site_id(permits, sites).select(
            "base_id",
            is_held_out("base_id").alias("held_out"),
            F.isnull("object_id").alias("missed"),
            *(
                F.expr(f"({check}) IS NOT TRUE AS odd_{name}")
                for name, check in WELL_FORMED.items()
            ),
            *(value.alias(name) for name, value in hash_keys.items()),
        )
    )
    with_counts = examples
    for name in hash_keys:
        with_counts = skew_join(
            with_counts,
            examples.groupBy(name).agg(F.count("*").alias(f"n_{name}")),
            name,
        )
    rarity = {
        f"{name}_seen_{limit}": F.expr(f"n_{name} <= {limit}")
        for name in hash_keys
        for limit in RARITY_STEPS
    }
    features = [*(f"odd_{name}" for name in WELL_FORMED), *rarity]
    dataset = materialize(
        with_counts.withColumns(rarity).select(
            "base_id", "held_out", "missed", *features
        )
    )
    log_odds = fit_log_odds(dataset.filter("NOT held_out"), "missed", features)
    return dataset.select(
        "base_id",
        "held_out",
        "missed",
        (1 / (1 + F.exp(-log_odds))).alias("miss_probability"),
    )
