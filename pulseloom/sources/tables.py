"""Parquet table readers. Table `name` is the file or folder `name.parquet` in the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pulseloom.schema import TABLE_SCHEMAS

# By default a stream ignores files a week older than the newest that it has seen. Backlogged or
# restored files keep their modification time when moved in, and would be skipped.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from the data folder."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. All rows pending at startup arrive in one micro-batch."""
    # A streaming source cannot be a single file, but it can be a glob that matches one.
    return stream_parquet(spark, f"{data_dir}/{{{name}.parquet}}", name)


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder with the schema of table `name`, regardless of partitioning."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_parquet(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder with the schema of table `name`."""
    return (
        file_stream_reader(spark, max_files_per_trigger)
        .schema(TABLE_SCHEMAS[name])
        .parquet(folder)
    )


def file_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None
) -> DataStreamReader:
    """Create a stream reader for files of any age. A limit splits a backlog into micro-batches."""
    limit_options = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    return spark.readStream.options(maxFileAge=_MAX_FILE_AGE, **limit_options)
