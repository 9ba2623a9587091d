"""Incremental refresh of open projects as files are appended to the master, associated and inspection tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.partitioning import union_all
from lotline.operators.project_counts import compute_final_deltas
from lotline.plans.journal import Change
from lotline.plans.open_projects import compute_count_changes, open_counts_journal
from lotline.plans.outputs import Outputs
from lotline.rules import DEFAULT_RULES, EligibilityRules
from lotline.session import map_concurrently
from lotline.sources.keyed import KeyedTable
from lotline.sources.schemas import INSPECTION_TYPE, STATUS_TABLES, TableSchema
from lotline.sources.scratch import materialize, scratch_scope
from lotline.sources.tables import (
    fingerprint_tables,
    list_files,
    read_files,
    read_table,
)


def refresh_open_projects(
    outputs: Outputs, input_dir: str, rules: EligibilityRules = DEFAULT_RULES
) -> KeyedTable:
    """Return the `base_id` of every open project, reading only the files added since the last call.

    Rows from a replaced or deleted file cannot be retracted, so this triggers a full rebuild in a new directory, as
    does a change in rules or inspection types. The old counts stay in use until the rebuild is complete.
    """
    spark = outputs.spark
    publication = outputs.publication("lookups/deliveries")
    config_fingerprint = (
        f"{fingerprint_tables(spark, input_dir, INSPECTION_TYPE)} {rules}"
    )
    metadata = {
        "basis": config_fingerprint,
        "edition": fingerprint_tables(spark, input_dir, *STATUS_TABLES),
    }

    def open_ledger(part: str) -> FileLedger:
        return FileLedger(Outputs(spark, publication.folder_of(part)), input_dir, rules)

    if publication.notes != metadata:
        with scratch_scope(spark):
            files = materialize(
                union_all(
                    list_files(spark, input_dir, table) for table in STATUS_TABLES
                )
            )
            is_incremental = publication.notes.get(
                "basis"
            ) == config_fingerprint and open_ledger(*publication.parts).is_within(files)
            part = publication.parts[0] if is_incremental else publication.new_part()
            open_ledger(part).count(files)
        publication.publish([part], **metadata)
    return open_ledger(*publication.parts).open_projects()


class FileLedger:
    """Tracks project counts and processed files. Both are committed atomically, so no file is counted twice."""

    def __init__(self, outputs: Outputs, input_dir: str, rules: EligibilityRules):
        self._outputs = outputs
        self._input_dir = input_dir
        self._rules = rules
        self._journal = open_counts_journal(outputs, "deliveries", rules)

    def open_projects(self) -> KeyedTable:
        """Return the projects that are open according to the processed files."""
        return self._outputs.keyed("open_projects")

    def is_within(self, files: DataFrame) -> bool:
        """Return whether every processed file is still in `files`, with the same size and modification time."""
        return self._counted().join(files, files.columns, "left_anti").isEmpty()

    def count(self, files: DataFrame) -> None:
        """Add rows from unprocessed files to the counts. Only those files' paths are collected to the driver."""
        spark = self._outputs.spark
        journal = self._journal
        rules = self._rules
        new_files = (
            materialize(files.join(self._counted(), "path", "left_anti"))
            if journal.is_started
            else files
        )

        def read_new_rows(table: TableSchema) -> DataFrame:
            paths = [
                path
                for (path,) in new_files.filter(F.col("source") == table.name)
                .select("path")
                .collect()
            ]
            return read_files(spark, self._input_dir, table, paths).selectExpr(
                "*", "1L AS weight"
            )

        masters, assocs, inspections = map_concurrently(
            spark, read_new_rows, STATUS_TABLES
        )
        final_deltas = compute_final_deltas(
            inspections, read_table(spark, self._input_dir, INSPECTION_TYPE), rules
        )
        changes = compute_count_changes(journal, masters, assocs, final_deltas, rules)
        journal.commit(changes | {"counts/files": Change(new_files)}, rules=repr(rules))

    def _counted(self) -> DataFrame:
        return self._outputs.keyed("counts/files").read()
