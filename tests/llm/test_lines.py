import random
import string

import pyarrow as pa

from lotline.llm.lines import _scan_range_partition, dedup_lines, build_keep_bitmaps
from lotline.llm.queries import line_dedup
from lotline.llm.sql import DEDUPLICATED_LINES_SQL
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    run_sql,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_table,
    collect_by_key,
    collect_dicts,
    collect_sorted_tuples,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_deduplicate_lines(texts: dict[int, str]) -> dict[int, str]:
    first_doc_by_key, deduplicated = {}, {}
    for doc_id, text in sorted(texts.items()):
        keyed_lines = [
            (line, line.strip(string.whitespace).translate(ASCII_LOWERCASE_TABLE))
            for line in text.split("\n")
        ]
        retained_lines = [
            line
            for line, key in keyed_lines
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        deduplicated[doc_id] = "\n".join(retained_lines)
    return deduplicated


def test_normalizes_dedup_keys_and_handles_edge_case_rows(spark):
    rows = [
        (1, "Shared line\nshared line\n123456789\néééééééééé\nééééé"),
        (
            2,
            " \tSHARED LINE\r\n123456789\nÉÉÉÉÉÉÉÉÉÉ\néééééééééé\nééééé\n shared line\n",
        ),
        (3, "shared line"),
        (3, "shared line"),
        (3, "own\nshared line"),
        (4, None),
        (5, ""),
        (None, "shared line"),
    ]
    actual = collect_dicts(
        dedup_lines(
            with_conflicting_columns(make_documents_df(spark, rows)), with_counts=True
        )
    )
    assert_conflicting_columns_preserved(actual)
    assert sorted(
        ((r["doc_id"] or 0, r["text"], r["n_lines"], r["n_dropped"]) for r in actual),
        key=str,
    ) == [
        (0, "shared line", 1, 0),
        (1, rows[0][1], 5, 0),
        (2, "123456789\nÉÉÉÉÉÉÉÉÉÉ\nééééé\n shared line\n", 7, 2),
        (3, "", 1, 1),
        (3, "", 1, 1),
        (3, "own", 2, 1),
        (4, None, 1, 0),
        (5, "", 1, 0),
    ]


def test_hot_key_spanning_partitions_and_batches_is_kept_in_one_document(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 700})
    rng = random.Random(1)

    def make_line() -> str:
        return (
            "the one hot line"
            if rng.random() < 0.4
            else f"line number {rng.randrange(9000)}"
        )

    texts = {
        doc_id: "\n".join(make_line() for _ in range(rng.randint(1, 30)))
        for doc_id in range(-50, 300)
    }
    texts[-50] = "\n".join(make_line() for _ in range(20_000))
    texts[300] = "\n".join(f"{make_line()}\nshort" for _ in range(100_000))
    assert collect_by_key(
        dedup_lines(make_documents_df(spark, texts)), "doc_id", "text"
    ) == brute_force_deduplicate_lines(texts)


def test_only_first_documents_of_partition_boundary_keys_remain_unresolved():
    rows = [
        (b"a", 2),
        (b"a", 3),
        (b"b", 1),
        (b"b", 1),
        (b"b", 4),
        (b"c", 5),
        (b"d", 6),
        (b"d", 6),
        (b"d", 7),
    ]
    table = pa.table(list(zip(*rows)), names=["key", "doc_id"])
    for batch_size in range(1, len(rows) + 1):
        actual = (
            pa.Table.from_batches(
                _scan_range_partition(iter(table.to_batches(batch_size)))
            )
            .sort_by("doc_id")
            .to_pydict()
        )
        assert actual == {
            "key": [b"a", None, None, b"d", b"d", None],
            "doc_id": [2, 3, 4, 6, 6, 7],
        }


def test_keep_bitmaps_are_run_length_encoded(spark):
    texts = {1: "a repeated line", 2: "a\nb\na repeated line\na repeated line\nc"}
    assert collect_sorted_tuples(
        build_keep_bitmaps(make_documents_df(spark, texts)), "doc_id", "n_lines", "keep"
    ) == [(2, 5, [2, 2, 1])]


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, DEDUPLICATED_LINES_SQL)
    assert_same_table(line_dedup(spark, sample_dir).toArrow(), expected)
