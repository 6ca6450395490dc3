"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work with any path the cluster can read.
"""

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path.

    The last character is always escaped, so a list of results never mixes glob patterns with
    plain paths.
    """
    return re.sub(r"[\\*?\[\]{}]|.$", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which is atomic on every storage backend."""
    fs, hadoop_path = locate(spark, path)
    fs.create(hadoop_path, False).close()


def fingerprint(spark: SparkSession, paths: Iterable[str], *settings: object) -> str:
    """Return a short hash of `settings` and every file's path, size and modification time."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    metadata_hash = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hashlib.sha256(repr((metadata_hash, settings)).encode()).hexdigest()[:16]
