"""A published table with one row per key, for jobs that look up and upsert only a few keys at a time."""

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.operators.bloom import build_bloom_filter
from lotline.operators.partitioning import (
    UNKNOWN_SIZE,
    estimate_input_bytes,
    can_broadcast,
    rows_matching,
)
from lotline.sources.bucketed import BucketSpec
from lotline.sources.published import MAX_APPENDED_PARTS, PublishedTable
from lotline.sources.scratch import materialize

# Marks the rows of an upsert that delete their key.
TOMBSTONE_COLUMN = "_removed"
# Target maximum size of a bucket. Bucket counts are powers of two, so the buckets of all parts nest.
BUCKET_BYTES = 64 * 1024 * 1024
MAX_BUCKETS = 65_536


class KeyedTable(PublishedTable):
    """A merge-on-read table: upserts write only the changed rows, and lookups read only the matching buckets.

    The first part holds the full table and each later part holds one upsert. Every part is bucketed by the first
    key column (see `BucketSpec`). Its bucket count depends on its size and is stored as a suffix of its name.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_additions: int = MAX_APPENDED_PARTS,
    ):
        super().__init__(spark, path, max_additions)
        self.key = list(key)

    def read(self) -> DataFrame:
        """Return the latest row for each key that has not been deleted."""
        return self._merged()

    def look_up(self, lookup_df: DataFrame, exact: bool = True) -> DataFrame:
        """Return the rows whose first key column occurs in the materialized `lookup_df`, with bucket pruning.

        With a single-column key, a bucketed table is not shuffled, however many keys are requested.
        With a composite key, each part is filtered before the merge, so very few unmatched rows are shuffled.

        Callers that match the keys themselves can pass `exact=False`. Large key sets then use a Bloom filter instead
        of a join, so the result includes some false positives, which may be stale.
        """
        key_column = self.key[0]
        keys_df = lookup_df.select(
            F.col(key_column).cast(self._schema()[key_column].dataType)
        )
        finest_spec = max(
            map(self._buckets, self.folders()), key=lambda spec: spec.count
        )
        bucket_ids = None
        if finest_spec.count > 1:
            bucket_ids = [
                bucket_id
                for (bucket_id,) in keys_df.select(finest_spec.of_row())
                .distinct()
                .collect()
            ]
        if not exact and not can_broadcast(lookup_df):
            return self._merged(bucket_ids, build_bloom_filter(keys_df, key_column))
        if len(self.key) > 1:
            if can_broadcast(lookup_df):
                return self._merged(
                    bucket_ids,
                    lambda part_df: rows_matching(part_df, keys_df, key_column),
                )
            return rows_matching(
                self._merged(bucket_ids, build_bloom_filter(keys_df, key_column)),
                keys_df,
                key_column,
            )
        merged_df = self._merged(bucket_ids)
        return merged_df.join(
            self._aligned(keys_df.distinct()), key_column, "left_semi"
        ).select(*merged_df.columns)

    def read_part(self, part: str) -> DataFrame:
        """Return the rows of one upsert, including any superseded by later upserts."""
        return self._scan(self.folder_of(part)).drop(TOMBSTONE_COLUMN)

    def stage(self, rows: DataFrame, min_buckets: int = 1) -> str:
        """Write the rows as an unpublished part, with a bucket count based on the estimated input size."""
        rows = rows if estimate_input_bytes(rows) < UNKNOWN_SIZE else materialize(rows)
        required_buckets = max(
            min_buckets, 1 + estimate_input_bytes(rows) // BUCKET_BYTES
        )
        part = f"{self.new_part()}-{min(1 << (required_buckets - 1).bit_length(), MAX_BUCKETS)}"
        self._buckets(part).write(rows, self.folder_of(part))
        return part

    def stage_changes(self, changes_df: DataFrame) -> str:
        """Stage rows that include `TOMBSTONE_COLUMN`.

        Changes derived from a large input may be much smaller than it, so they are materialized to get their size.
        """
        return self.stage(
            changes_df
            if estimate_input_bytes(changes_df) < BUCKET_BYTES
            else materialize(changes_df)
        )

    def replace_in_buckets(
        self, rows: DataFrame, min_buckets: int, **notes: Any
    ) -> None:
        """Overwrite the table like `replace`, using at least `min_buckets` buckets."""
        self.publish(
            [self.stage(rows, min_buckets)],
            **notes | {"schema": rows.schema.jsonValue()},
        )

    def upsert(self, rows: DataFrame, remove_where: str = "false", **notes: Any) -> str:
        """Upsert the rows and return the new part's name. Rows matching `remove_where` delete their key instead.

        Keys must be unique and non-NULL.
        """
        part = self.stage_changes(
            rows.withColumn(TOMBSTONE_COLUMN, F.expr(remove_where))
        )
        self.add_part(part, schema=rows.schema.jsonValue(), **notes)
        return part

    def _buckets(self, folder: str) -> BucketSpec:
        return BucketSpec(
            self.key, int(folder.rpartition("/")[2].partition("-")[2] or 1)
        )

    def _aligned(self, keys_df: DataFrame) -> DataFrame:
        """Co-partition the keys with the base part. Otherwise Spark might shuffle that part to match them."""
        num_buckets = self._buckets(self.parts[0]).count
        return (
            keys_df.repartition(num_buckets, *self.key)
            if num_buckets > 1 and len(self.key) == 1
            else keys_df
        )

    def _scan(
        self, folder: str, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        spec = self._buckets(folder)
        schema = self._schema().add(TOMBSTONE_COLUMN, "boolean")
        part_bucket_ids = (
            None
            if bucket_ids is None
            else {bucket_id % spec.count for bucket_id in bucket_ids}
        )
        return spec.read(self.spark, folder, schema, part_bucket_ids).selectExpr(
            *schema.names
        )

    def _merged(
        self,
        bucket_ids: Collection[int] | None = None,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        df, *upsert_dfs = (
            prefilter(self._scan(folder, bucket_ids)) for folder in self.folders()
        )
        if upsert_dfs:
            changed_keys_df = self._aligned(
                reduce(DataFrame.union, upsert_dfs).select(*self.key)
            )
            df = self._newest(upsert_dfs).unionByName(
                df.join(changed_keys_df, self.key, "left_anti")
            )
        return df.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(TOMBSTONE_COLUMN)

    def _combined(self, folders: Sequence[str]) -> DataFrame:
        return self._newest([self._scan(folder) for folder in folders])

    def _newest(self, upsert_dfs: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row for each key across a sequence of upserts, including tombstones."""
        if len(upsert_dfs) == 1:
            return upsert_dfs[0]
        dfs_with_age = [
            df.withColumn("_age", F.lit(-i)) for i, df in enumerate(upsert_dfs)
        ]
        rank = F.row_number().over(Window.partitionBy(*self.key).orderBy("_age"))
        return (
            reduce(DataFrame.union, dfs_with_age)
            .withColumn("_age", rank)
            .filter("_age = 1")
            .drop("_age")
        )
