"""Helpers for the session's configured file system: local, HDFS or an object store."""

import re
import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

# Skip the _SUCCESS marker for outputs whose completion is tracked another way.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Writer options for the largest tables.
COMPRESSION_OPTIONS = {"compression": "zstd"}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so that it resolves identically on every node."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, for use on executors."""
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a small directory's direct children, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    return sorted(path.rpartition("/")[2] for path in _to_python_strings(spark, paths))


def get_input_files(df: DataFrame) -> list[str]:
    """Return the file URIs that Spark listed for a scan, including empty files."""
    return _to_python_strings(df.sparkSession, df._jdf.inputFiles())


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of all files under a directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    return filesystem.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if the file already exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. ``new_path`` must not already exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Cannot rename {path} to {new_path}")


def new_shared_folder(spark: SparkSession, label: str) -> str:
    """A path that nothing uses yet, below the folder that the session names in ``spark.checkpoint.dir``."""
    return f"{_get_shared_root(spark).rstrip('/')}/meterloom/{label}-{uuid.uuid4().hex}"


def _to_python_strings(spark: SparkSession, java_array: JavaObject) -> list[str]:
    """Convert a Java array to a list of strings, concatenating in the JVM to avoid several Py4J calls per element."""
    return [
        item
        for item in spark._jvm.scala.Predef.genericWrapArray(java_array)
        .mkString("\0")
        .split("\0")
        if item
    ]


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterloom-"))
    return sc.getCheckpointDir()
