"""DataFrame utilities that minimize shuffling and copying of large text columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lotline.operators.partitioning import (
    estimate_input_bytes,
    can_broadcast,
    get_shuffle_partitions,
)
from lotline.sources.scratch import materialize

# Size of the Arrow batches sent to Python, unless the session overrides it. Spark's default suits small
# rows, but with large texts both the JVM and the Python worker would hold several 64 MB copies per task.
BATCH_BYTES = 4 << 20
# Maximum bytes of an Arrow batch converted to Python objects at once. A larger row is processed on its own.
SLICE_BYTES = 1 << 20
# Maximum bytes of a materialized table that one task may hold in a hash table, which cannot spill to disk.
MAX_HASHED_BYTES = 32 << 20
# Minimum skew threshold: one task can sort this many rows, even if that is far above the average.
MIN_CROWD_ROWS = 10_000


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of `<name>.parquet` from an input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to `BATCH_BYTES` unless it is already configured."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def split_batch(batch: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Recursively halve a batch until each slice is a single row or fits within `max_bytes`."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from split_batch(batch.slice(0, len(batch) // 2), max_bytes)
        yield from split_batch(batch.slice(len(batch) // 2), max_bytes)
    elif len(batch):
        yield batch


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: Column,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of a column as an Arrow UDF.

    The UDF is marked nondeterministic only to stop Spark from inlining it into a filter and evaluating it twice.
    """
    set_default_arrow_batch_size(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, split_batch(batch, max_bytes))

    return F.arrow_udf(process_batches, result_type).asNondeterministic()(column)


def apply_batch_udf(
    func: Callable[..., Iterable], result_type: str, *columns: Column
) -> Column:
    """Like `apply_arrow_udf`, but on Python values: `func` takes one list per column and returns one value per row."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(rows: pa.StructArray) -> pa.Array:
        return pa.array(
            list(func(*(field.to_pylist() for field in rows.flatten()))), arrow_type
        )

    arguments = F.struct(
        *(column.alias(f"argument_{i}") for i, column in enumerate(columns))
    )
    return apply_arrow_udf(process_batch, result_type, arguments)


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with NULL replaced by an empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def text_bytes(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating NULL as empty."""
    return text_or_empty(name).cast("binary")


def text_hash(name: str = "text") -> Column:
    """Return a 64-bit hash used to distinguish texts that share a document ID."""
    return F.xxhash64(text_or_empty(name))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once per row and add each of its fields as a column."""
    name = unique_column_name(rows, "fields")
    rows = rows.withColumn(name, struct)
    return rows.withColumns(
        {field: F.col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def join_as_struct(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: dict[str, Column],
    name: str,
    how: str = "left",
) -> DataFrame:
    """Join a narrow, materialized lookup table to wide rows as the struct column `name`, using null-safe equality.

    `join_keys` maps each key column of `lookup_df` to an expression on `rows`. Spark broadcasts the lookup table if
    its stored size is within the broadcast threshold. Otherwise a shuffle hash join avoids sorting the texts, with
    a fallback to sort-merge above `MAX_HASHED_BYTES` per partition. All three strategies give the same result.
    """
    right_df = lookup_df.select(F.struct(*lookup_df.columns).alias(name))
    join_conditions = [
        value.eqNullSafe(F.col(name)[key]) for key, value in join_keys.items()
    ]
    if not can_broadcast(lookup_df):
        fits_in_memory = estimate_input_bytes(
            lookup_df
        ) <= MAX_HASHED_BYTES * get_shuffle_partitions(lookup_df)
        right_df = right_df.hint("shuffle_hash" if fits_in_memory else "merge")
    return rows.join(right_df, join_conditions, how)


def with_group_row_number(
    rows: DataFrame, group_col: str, key_cols: Sequence[str], name: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, ordered by a hash of `key_cols`.

    To avoid sending a whole group to one task, the hash range is split into buckets. Rows are numbered
    within their bucket and offset by the sizes of the preceding buckets. Computing the sizes takes two
    extra scans of only the group and key columns. If a hot key skews a bucket, the buckets are rebalanced
    to split that key's rows. The row numbers assigned to a key do not depend on the bucket boundaries.
    """
    bucket_col, size_col, offset_col = (
        unique_column_name(rows, base_name)
        for base_name in ("stripe", "size", "before")
    )
    n_partitions = get_shuffle_partitions(rows)
    key_hash = F.xxhash64(*key_cols)
    bucketed_df = rows.withColumn(
        bucket_col, F.shiftright(key_hash, 64 - n_partitions.bit_length())
    )

    def count_by_bucket(df: DataFrame) -> DataFrame:
        return df.groupBy(group_col, bucket_col).agg(F.count("*").alias(size_col))

    bucket_sizes = count_by_bucket(bucketed_df)
    max_bucket_size, total_rows = bucket_sizes.agg(
        F.max(size_col), F.sum(size_col)
    ).first()
    if total_rows and max_bucket_size > max(
        MIN_CROWD_ROWS, 2 * total_rows / n_partitions
    ):
        bucketed_df = _with_balanced_range_id(
            rows, [group_col, key_hash, *key_cols], bucket_col
        )
        bucket_sizes = count_by_bucket(bucketed_df)

    cumulative_window = Window.partitionBy(group_col).orderBy(bucket_col)
    offsets = bucket_sizes.select(
        group_col,
        bucket_col,
        (F.sum(size_col).over(cumulative_window) - F.col(size_col)).alias(offset_col),
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(group_col, bucket_col).orderBy(key_hash, *key_cols)
    )
    joined_df = bucketed_df.join(offsets.hint("shuffle_hash"), [group_col, bucket_col])
    return joined_df.withColumn(name, F.col(offset_col) + bucket_row_number - 1).select(
        *map(quoted, rows.drop(name).columns), name
    )


def _with_balanced_range_id(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Range-partition by `order` and add each row's partition ID. Partitions stay roughly balanced despite ties.

    The tiebreaker IDs are materialized first so that a retried task sends each row to the same partition.
    """
    with_tiebreaker = materialize(
        rows.withColumn(name, F.monotonically_increasing_id())
    )
    partitioned_df = with_tiebreaker.repartitionByRange(
        get_shuffle_partitions(rows), *order, name
    )
    return materialize(partitioned_df.withColumn(name, F.spark_partition_id()))
