"""Streaming job that consumes the change feeds for master permits, associated permits and inspections."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotline.plans.outputs import Outputs
from lotline.plans.pending_list import PendingList
from lotline.rules import DEFAULT_RULES, EligibilityRules
from lotline.sources.schemas import STATUS_TABLES, build_change_feed_schema
from lotline.streaming.feeds import Feed, start_batches


@dataclass(frozen=True)
class StatusFeeds:
    """The change feed directory for each table (see `build_change_feed_schema`). Other attributes are as in `Feed`."""

    master_permit: str
    assoc_permit: str
    inspection: str
    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Union the three feeds into one stream with the schema that `PendingList.apply` expects."""
        master_df, assoc_df, inspection_df = (
            Feed(getattr(self, table.name), self.checkpoint, self.files_per_batch)
            .read(spark, build_change_feed_schema(table))
            .selectExpr(
                "change_id",
                f"'{table.name}' AS source",
                f"struct(before, after) AS {table.name}",
            )
            for table in STATUS_TABLES
        )
        return master_df.unionByName(assoc_df, allowMissingColumns=True).unionByName(
            inspection_df, allowMissingColumns=True
        )


def start_pending_list(
    spark: SparkSession,
    feeds: StatusFeeds,
    input_dir: str,
    output_dir: str,
    locate: bool = True,
    rules: EligibilityRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain the `pending` permits table as the three feeds deliver changes to the tables in `input_dir`.

    An inspection may not reference its project, and a void or a corrected result can close or reopen one. Closing
    a project does not clear its location. With `locate`, every batch ends by geocoding the pending permits.
    Otherwise, call `PendingList.locate` when the feeds are caught up.
    """
    outputs = Outputs(spark, output_dir)
    PendingList(outputs, input_dir, rules)

    def process_batch(changes_df: DataFrame, _batch_id: int) -> None:
        pending_list = PendingList(outputs, input_dir, rules)
        pending_list.apply(changes_df)
        if locate:
            pending_list.locate()

    return start_batches(
        feeds.read(spark), process_batch, feeds.checkpoint, feeds.interval
    )
