"""Streaming job that detects project closures from inspection results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotline.operators.closures import get_required_permit_numbers, find_closed_projects
from lotline.operators.eligibility import passed_final_inspections
from lotline.plans.outputs import Outputs
from lotline.rules import DEFAULT_RULES, EligibilityRules
from lotline.sources.schemas import (
    ASSOC_PERMIT,
    BASE_PERMIT,
    INSPECTION,
    INSPECTION_TYPE,
    MASTER_PERMIT,
)
from lotline.sources.scratch import materialize
from lotline.sources.tables import read_table, read_tables
from lotline.streaming.feeds import Feed


def start_closures(
    spark: SparkSession,
    feed: Feed,
    input_dir: str,
    output_dir: str,
    rules: EligibilityRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain `closures`: the projects closed by incoming inspections, with their closure times.

    The state store holds the earliest passed final inspection per permit number. Each batch
    re-evaluates only the projects that require one of its permit numbers.
    """
    outputs = Outputs(spark, output_dir)
    required_by_number = outputs.built_once(
        "awaited_by_number",
        lambda: get_required_permit_numbers(
            *read_tables(spark, input_dir, BASE_PERMIT, MASTER_PERMIT, ASSOC_PERMIT),
            rules
        ),
    )
    required_by_project = outputs.built_once(
        "awaited_by_project", required_by_number.read
    )
    inspection_types_df = read_table(spark, input_dir, INSPECTION_TYPE)
    passed_df = passed_final_inspections(
        feed.read(spark, INSPECTION), inspection_types_df, rules
    )

    def process_batch(new_finals_df: DataFrame, _batch_id: int) -> None:
        finals_table = outputs.keyed("first_finals")
        finals_table.upsert(new_finals_df)
        required_df = materialize(
            required_by_project.look_up(
                materialize(required_by_number.look_up(new_finals_df))
            )
        )
        outputs.keyed("closures").upsert(
            find_closed_projects(required_df, finals_table.look_up(required_df))
        )

    return feed.start(
        passed_df.groupBy("permit_no").agg(F.min("inspected_at").alias("passed_at")),
        process_batch,
    )
