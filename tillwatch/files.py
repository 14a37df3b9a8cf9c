"""Utilities for accessing the cluster's file system through the Hadoop FileSystem API.

These functions handle only paths and small JSON files. Table data is always read and written by Spark.
"""

import json
import tempfile
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tillwatch import settings


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all machines of the cluster can reach, named by ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(settings.CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not settings.is_local_mode(spark):
        raise RuntimeError(
            f"set {settings.CHECKPOINT_DIR_KEY} to a folder that all executors reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return context.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for use when no output path is specified."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.isFile(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively. Use only on directories the caller wrote during this run."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.delete(hadoop_path, True)


def validate_input_outside_output(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ``ValueError`` if a job's input equals or is inside the directory it may overwrite."""
    if f"{qualify_path(spark, input_path)}/".startswith(
        f"{qualify_path(spark, output_path)}/"
    ):
        raise ValueError(
            f"replacing {output_path} would destroy the input {input_path}"
        )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def set_modification_time(spark: SparkSession, path: str, modified_ms: int) -> None:
    """Set the modification time of a file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.setTimes(hadoop_path, modified_ms, -1)


def publish_atomically(
    spark: SparkSession, source: str, target: str, modified_ms: int
) -> None:
    """Set the mtime of a completed file or directory, then move it atomically into a watched directory."""
    fs, source_path = _resolve_filesystem(spark, source)
    _, target_path = _resolve_filesystem(spark, target)
    set_modification_time(spark, source, modified_ms)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as model weights."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def json_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``write_json`` completed for ``path``. An interrupted write leaves an empty file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).getLen() > 0


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by ``write_json``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same on every node."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
