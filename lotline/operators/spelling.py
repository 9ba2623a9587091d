"""Fuzzy matching of street names by edit distance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import is_blank
from lotline.operators.addresses import address_points
from lotline.operators.partitioning import (
    disable_broadcast,
    skew_join,
    repartition_if_small,
    top_n_per_key,
)
from lotline.sources.scratch import materialize

# Blocks with up to this many reference names use an all-pairs comparison.
MAX_UNINDEXED_BLOCK_SIZE = 200
# Longer values are free-text notes rather than street names, and have too many variants to enumerate.
MAX_INDEXED_LENGTH = 48


def fuzzy_match_streets(
    queries: DataFrame,
    reference: DataFrame,
    block_cols: Sequence[str],
    max_edits: int = 2,
) -> DataFrame:
    """Return the distinct (`typed_street`, `street`) pairs per block within `max_edits`, with their `edit_distance`.

    In large blocks, two names are compared only if deleting up to `max_edits` characters from each can
    make them equal (symmetric delete). Every pair within `max_edits` shares such a variant, so none is missed.
    """
    streets = reference.select(*block_cols, "street").distinct()
    blocks = streets.groupBy(*block_cols).agg(
        F.expr(f"count(*) > {MAX_UNINDEXED_BLOCK_SIZE} AS crowded")
    )

    def explode_variants(df: DataFrame, column: str) -> DataFrame:
        variants = F.when(
            F.col("crowded"), _deletion_variants(column, max_edits)
        ).otherwise(F.array(F.lit("")))
        flagged = repartition_if_small(
            skew_join(df, blocks, block_cols), *block_cols, column
        )
        return flagged.select(*block_cols, column, F.explode(variants).alias("variant"))

    query_variants = explode_variants(
        queries.select(*block_cols, "typed_street").distinct(), "typed_street"
    )
    return (
        skew_join(
            disable_broadcast(query_variants),
            explode_variants(streets, "street"),
            [*block_cols, "variant"],
        )
        .filter(f"abs(length(typed_street) - length(street)) <= {max_edits:d}")
        .select(
            *block_cols,
            "typed_street",
            "street",
            F.levenshtein("typed_street", "street").alias("edit_distance"),
        )
        .filter(f"edit_distance <= {max_edits:d}")
        .distinct()
    )


def _deletion_variants(column: str, max_edits: int) -> Column:
    """Generate deletion variants. Overlong names share the empty variant instead; names near the limit get both."""
    variants = f"array({column})"
    for _ in range(max_edits):
        variants = f"""array_distinct(flatten(transform({variants},
            text -> transform(sequence(0, length(text)), i -> left(text, i) || substring(text, i + 2)))))"""
    return F.expr(
        f"""concat(IF(length({column}) <= {MAX_INDEXED_LENGTH + max_edits}, {variants}, array()),
                   IF(length({column}) > {MAX_INDEXED_LENGTH}, array(''), array()))"""
    )


def suggest_spellings(
    permits: DataFrame, sites: DataFrame, max_edits: int = 2, best: int = 3
) -> DataFrame:
    """Return up to `best` site addresses per permit with the same house number and city and a similar street."""
    block_cols = ["house", "community"]
    query_cols = [*block_cols, "typed_street"]
    queries = permits.selectExpr(
        "base_id", "addr_number AS house", "city AS community", "street AS typed_street"
    )
    queries = materialize(queries.dropna())
    buildings = address_points(sites, *block_cols, "street", "unit").filter(
        is_blank("unit")
    )
    latest_sites = top_n_per_key(
        buildings, [*block_cols, "street"], [F.desc("object_id")], best, "rank"
    )
    reference = materialize(
        latest_sites.select(*block_cols, "street", "object_id", "x", "y")
    )
    candidates = skew_join(
        fuzzy_match_streets(queries, reference, block_cols, max_edits),
        reference,
        [*block_cols, "street"],
    )
    ranked = top_n_per_key(
        candidates,
        query_cols,
        ["edit_distance", F.desc("object_id")],
        best,
        "suggestion_no",
    )
    return skew_join(queries, ranked, query_cols).drop(*query_cols)
