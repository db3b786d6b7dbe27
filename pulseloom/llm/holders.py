"""Annotate each hash occurrence with statistics about the documents that contain the hash.

A corpus has hundreds of hashes per document, and most occur once. Per-row overhead would dominate
with one row per hash, so records are packed into binary blocks. Spark first buckets the blocks by
hash to co-locate matching occurrences, then buckets the remaining records by document.

To avoid skew, hot keys are spread across all buckets. Their statistics are computed with an
aggregation and a join on single-hash blocks, which Spark can split across tasks.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pulseloom.llm import arrays
from pulseloom.llm.arrays import Columns
from pulseloom.llm.corpus import stored
from pulseloom.llm.tasks import Batches, prepare_workers
from pulseloom.operators.joins import join_lookup

BLOCK_SCHEMA = "bucket int, records binary"

# Separate columns allow the few hot-key records to be read without scanning all other records.
_HOT_KEY_BLOCK_SCHEMA = "hash bigint, first_id bigint, first_place int, holders bigint, last_id bigint, crowded binary"

_RECORDS_PER_BUCKET = 2**19
_RECORDS_PER_BLOCK = 256

# IDs are hashed modulo a prime, so Spark and NumPy get identical results without overflow.
_PRIME, _FACTOR = 2**31 - 1, 950_706_376


class RecordBlocks(NamedTuple):
    """Bucketed records of dtype `layout`, packed into `rows` with schema `BLOCK_SCHEMA`."""

    rows: DataFrame
    layout: np.dtype
    buckets: int

    def apply(self, func: Callable[[Columns], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to the records of each bucket."""
        dtype = self.layout
        return self.rows.groupBy("bucket").applyInArrow(
            lambda blocks: func(_records_to_columns(_decode_blocks(blocks, dtype))),
            schema,
        )

    def apply_with(
        self,
        other: DataFrame,
        func: Callable[[Columns, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup records bucketed by `doc_id` with `other`, and apply `func` to each bucket."""
        dtype = self.layout
        bucket_id = pmod("doc_id", lit(_PRIME)) * _FACTOR % _PRIME % self.buckets
        return (
            self.rows.groupBy("bucket")
            .cogroup(other.withColumn("home", bucket_id.cast("int")).groupBy("home"))
            .applyInArrow(
                lambda left, right: func(
                    _records_to_columns(_decode_blocks(left, dtype)), right
                ),
                schema,
            )
        )

    def apply_by_hash(
        self,
        other: DataFrame,
        func: Callable[[Columns, pa.Table | None], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the output of `matched` with `other` by `hash` bucket, and apply `func`.

        Hot keys have no single hash bucket. They remain bucketed by document, and `func` receives
        None instead of rows from `other`.
        """
        dtype = self.layout

        def apply_cogroup(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
            return func(
                _records_to_columns(_decode_blocks(left, dtype)),
                right if key[0].as_py() >= 0 else None,
            )

        blocks = self.rows.withColumn("met_in", coalesce("met_in", -1 - col("bucket")))
        bucket_id = pmod("hash", lit(self.buckets)).cast("int")
        return (
            blocks.groupBy("met_in")
            .cogroup(other.withColumn("home", bucket_id).groupBy("home"))
            .applyInArrow(apply_cogroup, schema)
        )

    def unpacked(self) -> DataFrame:
        """Unpack the blocks into one row per record."""
        dtype = self.layout

        def unpack_batches(batches: Batches) -> Batches:
            return (
                pa.record_batch(_records_to_columns(_decode_blocks(batch, dtype)))
                for batch in batches
            )

        schema = pa.record_batch(_records_to_columns(np.empty(0, dtype))).schema
        return self.rows.mapInArrow(unpack_batches, from_arrow_schema(schema))


def layout(**fields: str) -> np.dtype:
    """Build a structured dtype from field names and NumPy type codes."""
    return np.dtype(list(fields.items()))


def occurrence_dtype(**extra_fields: str) -> np.dtype:
    """Build the dtype for an occurrence of `hash` at position `place` in a document.

    The `asks` flag marks query occurrences, which are checked against earlier documents.
    """
    return layout(
        hash="i8", doc_id="i8", place="i4", asks="?", is_crowded="?", **extra_fields
    )


def choose_bucket_count(spark: SparkSession, n_records: float) -> int:
    """Choose enough buckets for each to fit in memory and for all cores to be used.

    Every bucket sends a block to every other bucket, so too many buckets fragment the blocks.
    """
    return max(
        math.ceil(n_records / _RECORDS_PER_BUCKET),
        4 * spark.sparkContext.defaultParallelism,
    )


def partition_by_hash(
    chunks: Iterable[Columns], dtype: np.dtype, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack `occurrence_dtype` columns into hash-bucketed blocks for `matched`, within a task."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(_columns_to_records(chunk | {"is_crowded": False}, dtype))
        n_buffered += len(buffer[-1])
        if n_buffered >= _RECORDS_PER_BUCKET:
            yield _distribute_to_buckets(np.concatenate(buffer), n_buckets)
            buffer, n_buffered = [], 0
    if buffer:
        yield _distribute_to_buckets(np.concatenate(buffer), n_buckets)


def occurrences(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    dtype: np.dtype,
    estimated_count: float,
) -> RecordBlocks:
    """Extract occurrences from each partition of `df` with `func`, and bucket them by hash.

    `estimated_count` is the approximate total number of records, used to choose the bucket count.
    """
    prepare_workers(df.sparkSession)
    n_buckets = choose_bucket_count(df.sparkSession, estimated_count)
    blocks = df.mapInArrow(
        lambda batches: partition_by_hash(func(batches), dtype, n_buckets), BLOCK_SCHEMA
    )
    return RecordBlocks(blocks, dtype, n_buckets)


@contextmanager
def matched(
    input_blocks: RecordBlocks,
    select: Callable[[Columns], Columns],
    output_dtype: np.dtype,
) -> Iterator[RecordBlocks]:
    """Yield the occurrences of all hashes that a query document shares with an earlier document.

    The result is only valid inside the `with` block.

    Args:
        select: converts occurrences to `output_dtype` records, which are bucketed by `doc_id`.
            It also receives per-hash statistics: `holders` (the occurrence count), `first_id`
            (the lowest document ID), `first_place` (a position in that document) and `last_id`
            (the highest query document ID).
    """
    input_dtype = input_blocks.layout
    n_buckets = input_blocks.buckets

    def partition_by_document(matches: Columns) -> pa.RecordBatch:
        selected = select(
            arrays.take(matches, matches["first_id"] < matches["last_id"])
        )
        return _pack_record_batch(
            _columns_to_records(selected, output_dtype),
            _bucket_for_ids(selected["doc_id"], n_buckets),
        )

    def match_bucket(key: tuple, blocks: pa.Table) -> pa.Table:
        matches = _with_hash_stats(_decode_blocks(blocks, input_dtype))
        regular_blocks = pa.table(
            partition_by_document(arrays.take(matches, ~matches["is_crowded"]))
        )
        regular_blocks = regular_blocks.append_column(
            "met_in", pa.repeat(key[0], len(regular_blocks))
        )
        hot_blocks = _pack_hot_key_blocks(
            arrays.take(matches, matches["is_crowded"]), input_dtype
        )
        return pa.concat_tables([regular_blocks, hot_blocks], promote_options="default")

    def repack_hot_blocks(batches: Batches) -> Batches:
        for batch in batches:
            counts = (
                pc.binary_length(batch["records"]).to_numpy() // input_dtype.itemsize
            )
            stat_names = ("holders", "first_id", "first_place", "last_id")
            hash_stats = {
                name: batch[name].to_numpy().repeat(counts) for name in stat_names
            }
            yield partition_by_document(
                _records_to_columns(_decode_blocks(batch, input_dtype)) | hash_stats
            )

    combined_df = input_blocks.rows.groupBy("bucket").applyInArrow(
        match_bucket, f"{BLOCK_SCHEMA}, met_in int, {_HOT_KEY_BLOCK_SCHEMA}"
    )
    with stored(combined_df, "matched") as matched_df:
        regular_df = matched_df.where(col("bucket").isNotNull()).select(
            "bucket", "records", "met_in"
        )
        hot_df = matched_df.where(col("bucket").isNull())
        if hot_df.isEmpty():
            yield RecordBlocks(regular_df, output_dtype, n_buckets)
            return
        joined_df = _join_hot_key_stats(hot_df).mapInArrow(
            repack_hot_blocks, BLOCK_SCHEMA
        )
        with stored(joined_df, "crowded") as hot_matches_df:
            yield RecordBlocks(
                regular_df.unionByName(hot_matches_df, allowMissingColumns=True),
                output_dtype,
                n_buckets,
            )


def _distribute_to_buckets(records: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    hashes = records["hash"].copy()
    bucket_ids = hashes % n_buckets
    sorted_hashes = np.sort(hashes)
    threshold = max(len(records) // (8 * n_buckets), 16)
    hot_keys = np.unique(
        sorted_hashes[threshold:][
            sorted_hashes[threshold:] == sorted_hashes[:-threshold]
        ]
    )
    key_indices = pd.Index(hot_keys).get_indexer(hashes)
    hot_rows = np.flatnonzero(key_indices >= 0)
    records["is_crowded"][hot_rows] = True

    # Keep one document in the hash's original bucket so records from other tasks are flagged too.
    doc_ids = records["doc_id"][hot_rows]
    marker_ids = np.empty(len(hot_keys), np.int64)
    marker_ids[key_indices[hot_rows]] = doc_ids
    should_move = doc_ids != marker_ids[key_indices[hot_rows]]
    bucket_ids[hot_rows[should_move]] = _bucket_for_ids(doc_ids[should_move], n_buckets)
    return _pack_record_batch(records, bucket_ids)


def _with_hash_stats(records: np.ndarray) -> Columns:
    """Return occurrences of repeated or hot hashes, with bucket-local statistics for each hash."""
    hashes = records["hash"].astype(np.uint64)
    order = arrays.argsort_hashes(hashes)
    is_first = arrays.changes(hashes[order])
    is_candidate = (
        ~(is_first & np.roll(is_first, -1)) | records["is_crowded"].copy()[order]
    )
    matches = _records_to_columns(records.take(order[is_candidate]))
    doc_ids = matches["doc_id"]
    group_starts = np.flatnonzero(is_first[is_candidate])
    counts = np.diff(group_starts, append=len(doc_ids))

    def reduce_by_hash(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values, group_starts).repeat(counts)

    first_id = reduce_by_hash(np.minimum, doc_ids)
    first_doc_rows = reduce_by_hash(
        np.maximum, np.where(doc_ids == first_id, np.arange(len(doc_ids)), 0)
    )
    return matches | {
        "holders": counts.repeat(counts),
        "first_id": first_id,
        "first_place": matches["place"][first_doc_rows],
        "last_id": reduce_by_hash(
            np.maximum, np.where(matches["asks"], doc_ids, first_id)
        ),
        "is_crowded": reduce_by_hash(np.logical_or, matches["is_crowded"]),
    }


def _pack_hot_key_blocks(matches: Columns, dtype: np.dtype) -> pa.Table:
    """Pack hash-sorted occurrences into single-hash blocks with `_HOT_KEY_BLOCK_SCHEMA`."""
    starts = _block_starts(matches["hash"])
    query_ids = np.where(matches["asks"], matches["doc_id"], np.iinfo(np.int64).min)
    return pa.table(
        {
            **{
                name: matches[name][starts]
                for name in ("hash", "first_id", "first_place")
            },
            "holders": np.diff(starts, append=len(query_ids)),
            "last_id": np.maximum.reduceat(query_ids, starts),
            "crowded": _encode_blocks(_columns_to_records(matches, dtype), starts),
        }
    )


def _join_hot_key_stats(hot_df: DataFrame) -> DataFrame:
    hash_stats = hot_df.groupBy("hash").agg(
        F.sum("holders").alias("holders"),
        F.min("first_id").alias("first_id"),
        min_by("first_place", "first_id").alias("first_place"),
        F.max("last_id").alias("last_id"),
    )
    blocks = hot_df.select("hash", col("crowded").alias("records"))
    return join_lookup(
        blocks, hash_stats.where(col("first_id") < col("last_id")), ["hash"]
    )


def _bucket_for_ids(doc_ids: np.ndarray, n_buckets: int) -> np.ndarray:
    return doc_ids % _PRIME * _FACTOR % _PRIME % n_buckets


def _pack_record_batch(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    order = arrays.argsort_hashes(bucket_ids.astype(np.uint64) << 32)
    bucket_ids = bucket_ids.astype(np.int32)[order]
    starts = _block_starts(bucket_ids)
    blocks = _encode_blocks(records.take(order), starts)
    return pa.record_batch({"bucket": bucket_ids[starts], "records": blocks})


def _block_starts(keys: np.ndarray) -> np.ndarray:
    is_first = arrays.changes(keys)
    is_first[::_RECORDS_PER_BLOCK] = True
    return np.flatnonzero(is_first)


def _encode_blocks(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Serialize records into blocks, byte-transposing each block to improve compression."""
    record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)
    bounds = pairwise([*starts.tolist(), len(records)])
    # Without the copy, `tobytes` would gather a transposed view byte by byte, several times slower.
    return pa.array(
        [record_bytes[start:end].T.copy().tobytes() for start, end in bounds],
        pa.binary(),
    )


def _decode_blocks(blocks: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    buffers = [
        np.frombuffer(block, np.uint8)
        for block in [b"", *blocks["records"].to_pylist()]
    ]
    record_bytes = np.empty(
        (sum(map(len, buffers)) // dtype.itemsize, dtype.itemsize), np.uint8
    )
    np.concatenate(
        [buffer.reshape(dtype.itemsize, -1).T for buffer in buffers], out=record_bytes
    )
    return record_bytes.ravel().view(dtype)


def _columns_to_records(columns: Columns, dtype: np.dtype) -> np.ndarray:
    records = np.empty(len(columns["doc_id"]), dtype)
    for name in dtype.names:
        records[name] = columns[name]
    return records


def _records_to_columns(records: np.ndarray) -> Columns:
    return {name: records[name].copy() for name in records.dtype.names}
