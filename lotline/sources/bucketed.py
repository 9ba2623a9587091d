"""Read and write directories in Spark's native bucketed, sorted layout for shuffle-free joins on the bucket key.

Spark reads bucketing metadata only from its catalog. Each directory is registered as an external table under a
random name only while the plan is built, so jobs do not need a persistent metastore.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.sources.files import Folder


@dataclass(frozen=True)
class BucketSpec:
    """A layout of `count` buckets, hashed on `key[0]` and sorted by all `key` columns. One bucket is plain Parquet."""

    key: Sequence[str]
    count: int

    def of_row(self) -> Column:
        """Return an expression for the bucket ID that Spark assigns to each row."""
        return F.pmod(F.hash(self.key[0]), F.lit(self.count))

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write to a new directory. A bucket is split across tasks if it is skewed or if cores would be idle."""
        if self.count == 1:
            rows.write.parquet(folder)
            return
        # Use a multiple of the bucket count so that each partition maps to exactly one bucket.
        n_partitions = self.count * math.ceil(
            rows.sparkSession.sparkContext.defaultParallelism / self.count
        )
        writer = rows.hint(
            "rebalance", n_partitions, F.col(self.key[0])
        ).write.bucketBy(self.count, self.key[0])
        with _temporary_table_name(rows.sparkSession) as table_name:
            writer.sortBy(*self.key).saveAsTable(
                table_name,
                "parquet",
                path=Folder(rows.sparkSession, folder).full_path(),
            )

    def read(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        bucket_ids: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a directory, pruning files to `bucket_ids` if given. The result may be a superset of those buckets."""
        if self.count == 1:
            return spark.read.schema(schema).parquet(folder)
        bucket_clause = f"CLUSTERED BY ({self.key[0]}) SORTED BY ({', '.join(self.key)}) INTO {self.count:d} BUCKETS"
        with _temporary_table_name(spark) as table_name:
            ddl = f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {bucket_clause}"
            spark.sql(
                ddl + " LOCATION {folder}", folder=Folder(spark, folder).full_path()
            )
            rows = spark.table(table_name)
        if bucket_ids is None or len(bucket_ids) == self.count:
            return rows
        bucket_id = F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("int")
        return rows.filter(
            F.array_contains(
                F.expr(f"CAST(array({', '.join(map(str, bucket_ids))}) AS array<int>)"),
                bucket_id,
            )
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"lotline_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
