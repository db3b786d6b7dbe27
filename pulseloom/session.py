"""Spark session configuration. These settings affect speed and memory use, not results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

# These only take effect at session startup.
STARTUP_SETTINGS = {
    # The Spark UI has no authentication, and query plans can expose patient ids.
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression more than doubles the calls to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark's default Parquet timestamp type (INT96) has no statistics, so scans cannot skip old rows.
WRITER_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Open-window state grows with the number of patients, so keep it off-heap on a cluster.
CLUSTER_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk the default file manager spawns several processes per checkpoint file, and
# Hadoop already writes a checksum for each file.
LOCAL_STREAM_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_STREAM_START_LOCK = RLock()


def build_session(
    app_name: str = "pulseloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session whose time zone defaults to UTC.

    `settings` override all defaults. Cluster settings override all but the startup defaults.
    """
    settings = STARTUP_SETTINGS | dict(settings or {})
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = WRITER_SETTINGS | {"spark.sql.session.timeZone": "UTC"}
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # Opening a local file is cheap, so small tables can be split across all cores.
        defaults["spark.sql.files.openCostInBytes"] = "512k"
    apply_defaults(spark, defaults)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply the defaults that are not already set on the session."""
    for key, value in _get_unset_settings(spark, defaults).items():
        spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a `with` block and restore them on exit."""
    original_settings = spark.conf.getAll
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            if key in original_settings:
                spark.conf.set(key, original_settings[key])
            else:
                spark.conf.unset(key)


@contextmanager
def starting_stream(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Configure a stream started inside the `with` block; the settings last for its whole run.

    Applies `overrides` plus any defaults not already set on the session. A lock prevents streams
    started by other threads from inheriting these settings.
    """
    state_settings = (
        LOCAL_STREAM_SETTINGS if is_local_mode(spark) else CLUSTER_STREAM_SETTINGS
    )
    defaults = WRITER_SETTINGS | state_settings
    with _STREAM_START_LOCK, overridden(
        spark, _get_unset_settings(spark, defaults) | dict(overrides or {})
    ):
        yield


def _get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    current_settings = spark.conf.getAll
    return {
        key: value for key, value in settings.items() if key not in current_settings
    }
