"""SparkSession setup for the CLI, and accessors for the settings that the library reads from any session."""

from pyspark.sql import SparkSession

SKEW_THRESHOLD_ROWS = "spark.tallyhouse.hotGroupRows"
MAX_BROADCAST_BYTES = "spark.tallyhouse.maxBroadcastBytes"

# Static settings that must be set at application startup. They reduce overhead in jobs with many small steps.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # When enabled, every column operation makes several extra JVM calls to record its Python call site.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A dedicated session needs no isolated class loader, which would compile each generated class twice.
    "spark.sql.artifact.isolation.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # For user-supplied SQL: choose broadcast joins from runtime statistics, never from file size estimates.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row may hold an entire response or file, so the default batch size of 4096 would use gigabytes per task.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Streaming state grows with the number of hosts and cities, so it is stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str) -> SparkSession:
    """Return a session for one job. Master, memory and any SQL config overrides come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    submit_conf = spark.sparkContext.getConf()
    for key, default in _SQL_DEFAULTS.items():
        spark.conf.set(key, submit_conf.get(key, default))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_skew_threshold_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is treated as skewed and split across tasks."""
    return int(spark.conf.get(SKEW_THRESHOLD_ROWS, "100000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table or aggregate is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 1024 * 1024)))


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for stages whose cost cannot be estimated from their input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
