import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotline.llm import frames
from lotline.sources.scratch import materialize
from tests.llm.corpus import make_documents_df, get_physical_plan
from tests.support import collect_by_key


@pytest.mark.parametrize(
    "broadcast_bytes, hashed_bytes, join",
    [
        (1 << 20, 1, "BroadcastHashJoin"),
        (1, 1 << 20, "ShuffledHashJoin"),
        (1, 1, "SortMergeJoin"),
    ],
)
def test_uses_hash_join_only_when_lookup_fits_in_memory(
    spark, settings, monkeypatch, broadcast_bytes, hashed_bytes, join
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    monkeypatch.setattr(frames, "MAX_HASHED_BYTES", hashed_bytes)
    lookup_df = materialize(
        spark.createDataFrame([(1, 10), (None, 20)], "doc_id long, value long")
    )
    joined_df = frames.join_as_struct(
        make_documents_df(spark, {1: "a", 2: "b", None: "c"}),
        lookup_df,
        {"doc_id": F.col("doc_id")},
        "fact",
    )
    assert join in get_physical_plan(joined_df)
    assert collect_by_key(joined_df.select("text", "fact.value"), "text", "value") == {
        "a": 10,
        "b": None,
        "c": 20,
    }


def test_split_batch_respects_byte_limit_except_for_single_rows():
    texts = ["short"] * 50 + ["long" * 100] + ["short"] * 50
    chunks = list(frames.split_batch(pa.array(texts), 100))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(chunk.nbytes <= 100 or len(chunk) == 1 for chunk in chunks)
