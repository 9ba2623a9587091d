"""Merge change feeds into their target tables."""

from pyspark.sql import DataFrame, SparkSession

from lotline.operators import edits
from lotline.plans.outputs import Outputs
from lotline.sources.schemas import ADDRESS_SITE, BASE_PERMIT, PERMIT_EDIT, SITE_EDIT
from lotline.sources.scratch import materialize, scratch_scope
from lotline.sources.tables import read_table, read_tables


def merge_permit_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    from_published: bool | None = None,
) -> DataFrame:
    """Upsert the full `permit_edit` feed into the permit table, publish it, and return the published table.

    If `output_dir` already has a published table, the edits are merged into it and only the edited rows are
    written. `from_published=False` rebuilds from the table in `input_dir`.
    """
    outputs = Outputs(spark, output_dir)
    permits = outputs.permits()
    feed = read_table(spark, input_dir, PERMIT_EDIT)
    if outputs.continues_published(from_published):
        matched_permits = permits.look_up(feed).select(*BASE_PERMIT.columns)
        with scratch_scope(spark):
            permits.upsert(edits.merge_permit_edits(matched_permits, feed))
    else:
        permits.replace(
            edits.merge_permit_edits(read_table(spark, input_dir, BASE_PERMIT), feed)
        )
    return permits.read()


def merge_site_feed(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Merge valid `site_edit` rows into the address layer, publish it, and return the published table.

    Invalid rows go to `site_edit_quarantine`. Raises `ValueError` if a stream maintains the layer in `output_dir`.
    """
    outputs = Outputs(spark, output_dir)
    if outputs.keyed("site_states").exists:
        raise ValueError(
            f"a stream keeps the address layer in {output_dir}; deliver the edits to its feed"
        )
    sites, feed = read_tables(spark, input_dir, ADDRESS_SITE, SITE_EDIT)
    with scratch_scope(spark):
        validated = materialize(edits.check_site_edits(feed))
        outputs.keyed("site_edit_quarantine").upsert(
            edits.quarantined_site_edits(validated)
        )
        return outputs.table(ADDRESS_SITE.name).replace(
            edits.merge_site_changes(sites, edits.site_changes(validated))
        )
