"""Helpers for running vectorised Arrow functions over a corpus and joining the results back to the documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.arrays import BLOCK_BYTES, blocks
from barloom.session import configure
from barloom.sources.scratch import materialize

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20

# Lookup tables up to this size are broadcast to avoid shuffling the texts.
BROADCAST_BYTES_KEY = "spark.barloom.findings.broadcastBytes"
BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 48


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Limit Arrow batches by byte size, since a fixed number of documents can be arbitrarily large."""
    configure(spark).conf.set(BATCH_BYTES_KEY, str(BATCH_BYTES))
    return spark


def set_worker_idle_timeout(spark: SparkSession, seconds: int) -> SparkSession:
    """Configure the session to kill Python workers that are idle for `seconds`, so that Spark retries their tasks.

    Under heavy two-way traffic, the socket between an executor and its worker can fill up and deadlock.
    """
    spark.conf.set("spark.sql.execution.pyspark.udf.idleTimeoutSeconds", str(seconds))
    spark.conf.set("spark.sql.execution.pyspark.udf.killOnIdleTimeout", "true")
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_for_text(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size along with its class. Workers cache their copy across tasks."""
    return spark.sparkContext.broadcast(_PickledFunction(value))


class _PickledFunction:
    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def make_block_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    result_type: str,
    block_size: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to blocks of rows, sized by the first input column."""
    configure_for_text(spark)

    def apply_to_blocks(*columns: pa.Array) -> pa.Array:
        row_ranges = blocks(columns[0], block_size)
        return pa.concat_arrays(
            [
                func(*(column[row_range] for column in columns))
                for row_range in row_ranges
            ]
        )

    # Spark would re-evaluate a deterministic UDF for each filter on its result.
    return F.arrow_udf(apply_to_blocks, result_type).asNondeterministic()


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into blocks based on the size of its `text` column."""
    for batch in batches:
        yield from (batch[row_range] for row_range in blocks(batch["text"]))


def map_text_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each block of rows in `df`, which must have a `text` column."""
    configure_for_text(df.sparkSession)
    return df.mapInArrow(lambda batches: map(func, iter_text_blocks(batches)), schema)


def materialize_lookup(df: DataFrame, extra_bytes: Column | None = None) -> DataFrame:
    """Materialize `df` for use as the lookup side of a join.

    It is broadcast if its measured size is within the limit; `extra_bytes` is the size of a row's arrays and strings.
    Otherwise the join shuffles, and because both sides are plain scans Spark can split skewed partitions.
    """
    return broadcast_if_small(materialize(df), extra_bytes)


def broadcast_if_small(df: DataFrame, extra_bytes: Column | None = None) -> DataFrame:
    """Add a broadcast hint to an already materialized DataFrame if it is small enough. See `materialize_lookup`."""
    return F.broadcast(df) if _is_broadcastable(df, extra_bytes) else df


def build_semi_join_keys(df: DataFrame, key: str) -> DataFrame:
    """Select semi-join lookup keys from a materialized DataFrame, deduplicating only if too large to broadcast."""
    keys = df.select(key)
    return (
        F.broadcast(keys)
        if _is_broadcastable(keys)
        else materialize_lookup(keys.distinct())
    )


def _is_broadcastable(df: DataFrame, extra_bytes: Column | None = None) -> bool:
    limit = int(df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(BROADCAST_BYTES)))
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES) + (0 if extra_bytes is None else extra_bytes)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than for each array element that `func` iterates over."""
    return F.transform(F.array(value), func)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def get_versioned_texts(docs: DataFrame) -> DataFrame:
    """Select non-null `doc_id` and `text` pairs, with a `version` hash that distinguishes texts sharing an id."""
    valid_docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    return valid_docs.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text"
    )


def with_findings(
    docs: DataFrame, findings: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, str]:
    """Left-join `findings` as a struct column (null if unmatched), and return the DataFrame and the column name."""
    result_name = unique_column_name(docs, "findings")
    key_name = unique_column_name(docs, "findings_key")
    lookup = findings.select(
        F.struct("doc_id", "version").alias(key_name),
        F.struct(*columns).alias(result_name),
    )
    join_condition = (F.col("doc_id") == F.col(f"{key_name}.doc_id")) & (
        F.hash("text") == F.col(f"{key_name}.version")
    )
    return docs.join(lookup, join_condition, "left").drop(key_name), result_name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if that column exists."""
    docs = docs.withColumn("text", text)
    types = dict(docs.dtypes)
    return (
        docs.withColumn("n_chars", F.length("text").cast(types["n_chars"]))
        if "n_chars" in types
        else docs
    )


def is_held_out(key: str = "doc_id") -> Column:
    """Flag the deterministic 20% holdout set that is excluded from training. Rows with a null key are held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(True))
