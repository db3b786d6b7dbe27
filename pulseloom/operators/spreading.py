"""Scale the shuffle partition count with input size to keep the data per task bounded."""

import math

from pyspark.sql import DataFrame

# A reading takes about ten bytes in Parquet, but several hundred once it is sorted or exploded.
STORED_BYTES_PER_TASK = 2 * 2**20

# Aggregating this many times STORED_BYTES_PER_TASK needs about as much memory as sorting a file split.
_MOST_SHARES = 16

_UNKNOWN_SIZE_BYTES = 2**63 - 1


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, with one partition per `STORED_BYTES_PER_TASK` of source data.

    By default, Spark caps shuffle partitions at a fixed setting and coalesces them by compressed
    size, which is a poor estimate of the memory that the next stage needs.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, _estimate_partition_count(rows)), *keys)


def repartition_from_scan(rows: DataFrame, *keys: str) -> DataFrame:
    """Like `repartition_by_size`, for file scans where each map task reads a whole file split.

    A map task streams rows to disk only while the partition count is within the bypass merge
    threshold. Above it, the task first sorts them in memory, using ten times its split size. The
    count is therefore capped at the threshold while larger partitions need less memory than that.
    """
    sc = rows.sparkSession.sparkContext
    num_partitions = _estimate_partition_count(rows)
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if bypass_threshold < num_partitions <= bypass_threshold * _MOST_SHARES:
        num_partitions = bypass_threshold
    return rows.repartition(max(sc.defaultParallelism, num_partitions), *keys)


def _estimate_partition_count(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(i) for i in range(leaves.size())]
    # Only file sources have a measured size; Spark can vastly overestimate other sources.
    files = [source for source in sources if source.nodeName() == "LogicalRelation"]
    sizes = [
        size
        for file in files
        if (size := file.relation().sizeInBytes()) < _UNKNOWN_SIZE_BYTES
    ]
    num_partitions = math.ceil(sum(sizes) / STORED_BYTES_PER_TASK)
    if len(sizes) < len(sources):
        return max(
            num_partitions,
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
    return num_partitions
