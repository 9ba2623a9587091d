"""Incrementally maintain `open_projects` and its underlying `project_counts` from signed change rows."""

from functools import partial

from pyspark.sql import DataFrame

from lotline.operators import project_counts
from lotline.operators.project_counts import (
    ASSOC_COUNTS,
    IS_OPEN,
    PROJECT_COUNTS,
    all_zero,
)
from lotline.plans.journal import Change, Journal
from lotline.plans.outputs import Outputs
from lotline.rules import EligibilityRules
from lotline.session import map_concurrently
from lotline.sources.keyed import TOMBSTONE_COLUMN
from lotline.sources.scratch import materialize


def open_counts_journal(
    outputs: Outputs, job_name: str, rules: EligibilityRules
) -> Journal:
    """Open the journal of the job that owns an output folder's project counts. Its first commit must record `rules`.

    Raises `ValueError` for a different job, which would double-count rows, or for different rules, which would
    make the counts inconsistent.
    """
    journal = Journal(outputs, job_name)
    if journal.state.get("rules", repr(rules)) != repr(rules):
        raise ValueError(
            f"the projects in {outputs.folder} were counted under {journal.state['rules']}"
        )
    if not journal.is_started and outputs.keyed("counts/finals").exists:
        raise ValueError(f"another job counts the projects in {outputs.folder}")
    return journal


def compute_count_changes(
    journal: Journal,
    masters: DataFrame,
    assocs: DataFrame,
    inspection_deltas: DataFrame,
    rules: EligibilityRules,
) -> dict[str, Change]:
    """Compute changes to the count tables and `open_projects` from signed permits and final inspection deltas.

    `inspection_deltas` is the output of `compute_final_deltas`. Only changed counts and projects that open or close
    are written. All rows include `TOMBSTONE_COLUMN`.
    """
    # Existing rows without a delta are no-ops, so the lookups can safely return extra rows.
    look_up_existing = partial(journal.look_up, exact=False)
    deltas = (
        inspection_deltas.filter(~all_zero("n_finals")),
        project_counts.compute_assoc_deltas(assocs, rules).filter(
            ~all_zero(*ASSOC_COUNTS)
        ),
    )
    final_deltas, assoc_deltas = map_concurrently(
        masters.sparkSession, materialize, deltas
    )
    keyed_assoc_deltas = assoc_deltas.dropna(subset="permit_no")

    def union_assoc_keys(df: DataFrame) -> DataFrame:
        return df.select("permit_no").union(keyed_assoc_deltas.select("permit_no"))

    def build_change(df: DataFrame, *count_cols: str) -> Change:
        return Change(df.withColumn(TOMBSTONE_COLUMN, all_zero(*count_cols)))

    old_finals = look_up_existing(
        "counts/finals", union_assoc_keys(final_deltas), like=final_deltas
    )
    finals = materialize(project_counts.apply_final_deltas(old_finals, final_deltas))
    old_assoc_counts = look_up_existing(
        "counts/holdings",
        union_assoc_keys(finals.filter("opened != 0")),
        like=keyed_assoc_deltas,
    )
    old_assoc_counts = (
        materialize(old_assoc_counts) if journal.is_started else old_assoc_counts
    )
    project_deltas = project_counts.compute_project_deltas(
        masters, assoc_deltas, old_assoc_counts, finals, rules
    )
    nonzero_deltas = materialize(project_deltas.filter(~all_zero(*PROJECT_COUNTS)))

    # On the initial load, the deltas are already the full counts.
    assoc_counts = keyed_assoc_deltas
    projects = nonzero_deltas.selectExpr("*", "0 AS was_open")
    if journal.is_started:
        old_projects = look_up_existing(
            "counts/projects", nonzero_deltas, like=nonzero_deltas
        ).selectExpr("*", f"int({IS_OPEN}) AS was_open")
        projects = materialize(
            project_counts.apply_deltas(old_projects, projects, ["base_id"])
        )
        assoc_counts = project_counts.apply_deltas(
            old_assoc_counts, assoc_counts, ["permit_no", "base_id"]
        )
    status_changes = projects.filter(f"int({IS_OPEN}) != was_open")
    return {
        "counts/finals": build_change(
            finals.filter("n_finals != n_before").select(*final_deltas.columns),
            "n_finals",
        ),
        "counts/holdings": build_change(assoc_counts, *ASSOC_COUNTS),
        "counts/projects": build_change(projects.drop("was_open"), *PROJECT_COUNTS),
        "open_projects": Change(
            status_changes.selectExpr("base_id", f"NOT {IS_OPEN} AS {TOMBSTONE_COLUMN}")
        ),
    }
