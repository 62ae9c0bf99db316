"""Hadoop FileSystem helpers that work on HDFS, object stores and local disks."""

import re
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so non-Hadoop readers resolve it identically."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, source = resolve_hadoop_path(spark, path)
    if not file_system.rename(source, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}.")


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write("\n".join(lines).encode())


def read_lines(spark: SparkSession, path: str) -> list[str]:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode().splitlines()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that they match literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the paths that match the glob pattern, relative to ``parent``."""
    file_system, glob_path = resolve_hadoop_path(
        spark, f"{escape_glob(parent)}/{pattern}"
    )
    matches = (
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or []
    )
    return ["/".join(path.split("/")[-pattern.count("/") - 1 :]) for path in matches]


def list_committed_dirs(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the directories in ``parent`` that have a ``_SUCCESS`` marker."""
    return [
        marker.partition("/")[0] for marker in glob_paths(spark, parent, "*/_SUCCESS")
    ]


def input_files(df: DataFrame) -> list[str]:
    """Return the sorted input file paths of ``df``, fetched from the JVM in one call."""
    string_utils = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils
    joined_uris = string_utils.join("\r\n", df._jdf.inputFiles())
    return sorted(map(unquote, joined_uris.splitlines()))


def input_file_sizes(df: DataFrame, max_files: int) -> list[int]:
    """Return input file sizes in bytes, or an empty list if there are more than ``max_files``."""
    # Keep the array in the JVM, because fetching a million paths would take minutes.
    uris = df._jdf.inputFiles()
    if len(uris) > max_files:
        return []
    resolved_paths = (
        resolve_hadoop_path(df.sparkSession, unquote(uri)) for uri in uris
    )
    return [
        file_system.getFileStatus(path).getLen() for file_system, path in resolved_paths
    ]
