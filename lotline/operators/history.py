"""Version history (SCD Type 2) of each permit's address key and parcel number."""

from pyspark.sql import DataFrame

from lotline.functions.times import truncate_to_hour
from lotline.operators.eligibility import with_lookup_key
from lotline.operators.partitioning import skew_join

_HOUR_WINDOW = "PARTITION BY base_id, hour ORDER BY valid_from, edit_id"
_FULL_HOUR_WINDOW = (
    f"{_HOUR_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def address_history(permits: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row per version of a permit's `lookup_key` and `parcel_no`, with `valid_from` and `valid_to`.

    The stored row is the initial state, followed by the edits in event-time order. Each state
    that differs from the previous one starts a new version.

    To avoid sorting all of a permit's edits in one task, they are compared and numbered within each
    hour. A second pass over one summary row per hour then links versions across hours.
    """
    states = _build_states(permits, edits).selectExpr(
        "*",
        f"row_number() OVER ({_HOUR_WINDOW}) = 1 AS is_first",
        f"coalesce(state != lag(state) OVER ({_HOUR_WINDOW}), false) AS differs",
        f"last(state) OVER ({_FULL_HOUR_WINDOW}) AS last_state",
    )
    candidate_versions = states.filter("is_first OR differs").selectExpr(
        "*",
        f"count_if(differs) OVER ({_HOUR_WINDOW}) AS change_no",
        f"count_if(differs) OVER ({_FULL_HOUR_WINDOW}) AS n_changes",
        f"lead(valid_from) OVER ({_HOUR_WINDOW}) AS next_in_hour",
    )
    return (
        skew_join(
            candidate_versions,
            _link_hours(candidate_versions.filter("is_first")),
            ["base_id", "hour"],
        )
        .filter("differs OR opens_with_change")
        .selectExpr(
            "base_id",
            "CAST(earlier_versions + int(opens_with_change) + change_no AS INT) AS version_no",
            "state.*",
            "valid_from",
            "coalesce(next_in_hour, next_after_hour) AS valid_to",
        )
    )


def _build_states(permits: DataFrame, edits: DataFrame) -> DataFrame:
    """Union edits with stored rows, whose NULL `hour` is wrapped in a struct so it sorts first and still joins."""
    state_expr = "struct(lookup_key, parcel_no) AS state"
    stored = with_lookup_key(permits).selectExpr("base_id", state_expr)
    edited = (
        with_lookup_key(edits)
        .selectExpr("base_id", state_expr, "edit_id", "edited_at AS valid_from")
        .distinct()
    )
    states = edited.unionByName(stored, allowMissingColumns=True).withColumn(
        "hour", truncate_to_hour("valid_from")
    )
    return states.selectExpr(*edited.columns, "struct(hour) AS hour")


def _link_hours(first_states: DataFrame) -> DataFrame:
    window = "PARTITION BY base_id ORDER BY hour"
    flagged = first_states.selectExpr(
        "*",
        f"coalesce(state != lag(last_state) OVER ({window}), true) AS opens_with_change",
    )
    return flagged.selectExpr(
        "base_id",
        "hour",
        "opens_with_change",
        f"coalesce(sum(int(opens_with_change) + n_changes) OVER ({window} {_PRECEDING_FRAME}), 0) AS earlier_versions",
        f"min(IF(opens_with_change, valid_from, next_in_hour)) OVER ({window} DESC {_PRECEDING_FRAME}) AS next_after_hour",
    )
