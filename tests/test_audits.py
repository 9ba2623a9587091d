"""Tests for the parallelism and shuffle volume of the referential integrity audit."""

from pyspark.sql import functions as F

from lotline.queries.upkeep import orphan_records
from tests.support import measuring, collect_dicts, write_input


def test_orphan_counts_span_partitions_and_preaggregate_skewed_keys(spark, tmp_path):
    rare_keys = [f"N{i}" for i in range(2000)]
    inspections = [
        {"permit_no": permit_no}
        for permit_no in rare_keys + ["blanket", "known", None] * 60_000
    ]
    input_dir = write_input(
        tmp_path,
        inspection=inspections,
        assoc_permit=[{"permit_no": "known"}, {"permit_no": "N0"}],
    )
    with measuring(spark) as metrics:
        orphans = collect_dicts(
            orphan_records(spark, input_dir).withColumn("task", F.spark_partition_id())
        )
    expected = [(permit_no, 1) for permit_no in rare_keys[1:]] + [("blanket", 60_000)]
    assert sorted((row["key_value"], row["n_rows"]) for row in orphans) == sorted(
        expected
    )
    assert (
        len({row["task"] for row in orphans if row["n_rows"] == 1}) > 1
        and metrics["rows_shuffled"] < 3000
    )
