import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lotline.llm import queries
from lotline.llm.frames import read_corpus_table
from lotline.sources.scratch import materialize
from tests.llm.corpus import make_random_text, with_conflicting_columns
from tests.support import collect_by_key, collect_sorted_tuples


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in ("documents", "embeddings", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            corpus_dir / f"{table}.parquet",
        )
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    footer = make_random_text(1, 60)
    benchmark_text = make_random_text(2, 30)
    texts = {
        1: f"{make_random_text(3, 4000)}\n{footer}",
        2: f"{make_random_text(4, 200)}\n{footer}",
        3: f"{make_random_text(3, 4000)} more",
        4: f"{make_random_text(5, 100)} {benchmark_text}",
        5: f"{make_random_text(6, 1000)} {benchmark_text}",
        6: "12345 67890",
        7: None,
    }
    rows = [
        {"doc_id": i, "text": text, "lang": "xx", "n_chars": len(text or "")}
        for i, text in texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    docs_df = with_conflicting_columns(
        read_corpus_table(spark, str(tmp_path), "documents")
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(collect_by_key(docs_df, "doc_id", "text", "n_chars"))
    assert [sorted(output) for output in stage_outputs] == [
        [1, 2, 3, 4, 5],
        [1, 2, 3, 4, 5],
        [1, 2, 4, 5],
        [1, 2, 5],
    ]
    expected_texts = {
        1: texts[1],
        2: make_random_text(4, 200),
        5: f"{make_random_text(6, 1000)} \n",
    }
    assert stage_outputs[-1] == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_tuples(corpus_pipeline.pack(spark, docs_df, str(tmp_path)))


@pytest.mark.parametrize("label", ["xx", None])
def test_handles_edge_cases_and_residual_duplicate_fragments_with_or_without_labels(
    spark, tmp_path, caplog, label
):
    page = "\n".join(make_random_text(seed, 20) for seed in range(10, 30))
    rows = [
        (1, page),
        (1, page),
        (2, page),
        (3, f"{page}\nok"),
        (4, f"{page} and one longer line"),
        (5, ""),
        (6, None),
    ]
    rows += [
        (7, make_random_text(7, 150_000)),
        (None, make_random_text(8, 50)),
        (9, make_random_text(9, 50)),
        (9, make_random_text(99, 50)),
    ]
    labels = pa.array([None, *[label] * (len(rows) - 1)], pa.string())
    corpus = pa.table([*map(list, zip(*rows)), labels], ["doc_id", "text", "lang"])
    pq.write_table(corpus, tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [None, ""]}),
        tmp_path / "benchmark.parquet",
    )
    first_pieces_df = corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0")
    assert collect_sorted_tuples(first_pieces_df, "doc_id") == [
        (None,),
        (1,),
        (7,),
        (9,),
        (9,),
    ]
    assert ("no labelled document" in caplog.text) == (label is None)


def test_scratch_dir_retains_only_latest_materialized_text(
    spark, monkeypatch, data_root, tmp_path
):
    monkeypatch.setattr("lotline.sources.scratch._shared_root", lambda _: str(tmp_path))
    assert collect_sorted_tuples(corpus_pipeline.run(spark, str(data_root / "sf0.001")))
    columns_by_table = {
        path.parent.name: pq.read_schema(path).names
        for path in tmp_path.rglob("part-*.parquet")
    }
    assert "text" in columns_by_table.pop("benchmark_decontamination.parquet")
    assert ["ids" in columns for columns in columns_by_table.values()] == [True]
