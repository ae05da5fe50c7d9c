"""SparkSession builders for the CLI and local runs."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE coalesce a small cached micro-batch instead of writing one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Compressing a micro-batch that is cached for a few seconds costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Recording the Python call site of every column expression costs more than processing a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse the codegen cache across a pipeline's streaming queries and across micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

LOCAL_CHECKPOINT_SETTINGS = {
    # The default manager spawns a shell process for every rename on a local disk.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # The local file system already writes a checksum sidecar for every file.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

LOCAL_SETTINGS = LOCAL_CHECKPOINT_SETTINGS | {
    "spark.ui.showConsoleProgress": "false",
    # Listing a few hundred local folders on the driver is faster than launching a Spark job to list them.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def get_cluster_session(app_name: str) -> SparkSession:
    """Get or create a session whose master, memory and parallelism are set by ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def get_local_session(
    app_name: str, cores: int = 8, memory: str = "8g"
) -> SparkSession:
    """Get or create a local-mode session with the given core count and driver memory."""
    resource_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    builder = SparkSession.builder.appName(app_name).master(f"local[{cores}]")
    return builder.config(
        map=SETTINGS | LOCAL_SETTINGS | resource_settings
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")
