"""SparkSession builder with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillwatch import settings

_COMMON_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoints so they don't accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Record skewed shuffle block sizes accurately so AQE detects skew above 2,000 partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Loops and micro-batches repeat the same plans, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_CLUSTER_CONFIG = {
    # Keep window and session state on disk so it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LOCAL_CONFIG = {
    # Local files are cheap to open, so even small ones are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    # On local disk, the default manager spawns several shell commands per file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    # Hadoop's local file system already writes its own checksums.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def build_session(
    app_name: str = "tillwatch",
    cores: int | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session on ``cores`` local cores, or on the ``spark-submit`` master if None."""
    options = dict(_COMMON_CONFIG)
    if cores is None:
        options |= _CLUSTER_CONFIG
    else:
        options |= _LOCAL_CONFIG
        options |= {
            "spark.master": f"local[{cores}]",
            settings.SHUFFLE_PARTITIONS_KEY: str(cores),
        }
    options |= conf or {}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
