"""Helpers for running NumPy code in Spark tasks on chunks of bounded size."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseloom.llm.corpus import text_or_empty
from pulseloom.session import apply_defaults
from pulseloom.storage import Location, create_scratch_folder

Batches = Iterable[pa.RecordBatch]
Arrays = Sequence[np.ndarray | pa.Array]

# Vectorized code uses tens of bytes of memory per character, and hundreds even for an empty text.
_CHUNK_BYTES = 2**19
_BYTES_PER_TEXT = 512
_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_TREE_REDUCE_FAN_IN = 32

_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, and limit the Arrow batch size."""
    apply_defaults(spark, _ARROW_BATCH_SETTINGS)
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        target = (
            Location(spark, create_scratch_folder(spark, "library"))
            / "pulseloom-workers.zip"
        )
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.path)
        _prepared_contexts.add(spark.sparkContext)


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def iter_text_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the rows in chunks of about 512 KiB of `text`. Longer texts are never split."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_TEXT
        )


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split `batch` into chunks of about 512 KiB, given `row_sizes` in bytes."""
    starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // _CHUNK_BYTES, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def flat_map_texts(
    docs: DataFrame,
    func: Callable[..., tuple[np.ndarray, Arrays]],
    schema: str,
    keep_cols: Sequence[Column | str] = ("doc_id",),
    arg_cols: Sequence[str] = (),
) -> DataFrame:
    """Map each text to zero or more rows containing `keep_cols` followed by the `schema` columns.

    Args:
        func: Takes a list of texts, plus one list per column in `arg_cols`. Returns the index of
            each output row's input text, and one array per column of `schema`.
    """
    prepare_workers(docs.sparkSession)
    keep_schema = docs.select(*keep_cols).schema
    added_schema = StructType.fromDDL(schema)
    added_types = to_arrow_schema(added_schema).types

    def process_batches(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            row_indices, arrays = func(
                *(chunk[name].to_pylist() for name in ("text", *arg_cols))
            )
            columns = [chunk[name].take(row_indices) for name in keep_schema.names]
            columns += [
                _to_arrow_array(array).cast(dtype)
                for array, dtype in zip(arrays, added_types)
            ]
            yield pa.record_batch(columns, names=keep_schema.names + added_schema.names)

    texts = docs.select(sanitized_text(), *arg_cols, *keep_cols)
    return texts.mapInArrow(process_batches, StructType([*keep_schema, *added_schema]))


def map_texts(
    docs: DataFrame,
    func: Callable[[list[str]], Arrays],
    schema: str,
    keep_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Map each text to exactly one row. Unlike in `flat_map_texts`, `func` returns only the arrays."""
    return flat_map_texts(
        docs, lambda texts: (np.arange(len(texts)), func(texts)), schema, keep_cols
    )


def sum_over_partitions(
    df: DataFrame, func: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Apply `func` to each partition and sum the resulting vectors of length `size`.

    Uses a tree reduction, so neither a task nor the driver receives more than a few dozen vectors.
    """
    prepare_workers(df.sparkSession)

    def serialize_vector(vector: np.ndarray) -> Batches:
        yield pa.record_batch({"vector": [vector.astype(np.float64).tobytes()]})

    def sum_vectors(vectors: Iterable[bytes]) -> np.ndarray:
        return sum(map(np.frombuffer, vectors), np.zeros(size))

    def sum_partition(batches: Batches) -> Batches:
        return serialize_vector(
            sum_vectors(
                vector.as_py() for batch in batches for vector in batch["vector"]
            )
        )

    partial_sums = df.mapInArrow(
        lambda batches: serialize_vector(func(batches)), "vector binary"
    )
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > _TREE_REDUCE_FAN_IN:
        n_partitions = math.ceil(n_partitions / _TREE_REDUCE_FAN_IN)
        partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
            sum_partition, "vector binary"
        )
    return sum_vectors(row.vector for row in partial_sums.collect())


def _to_arrow_array(array: np.ndarray | pa.Array) -> pa.Array:
    return array if isinstance(array, pa.Array) else pa.array(array)
