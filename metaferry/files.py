"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([folder.rstrip("/"), *parts])


def validate_name(name: str) -> str:
    """Validate that a run or commit name is safe to use in a directory name, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9_-]+", name):
        raise ValueError(
            f"a name may hold only letters, digits, '-' and '_', not {name!r}"
        )
    return name


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it is not a directory."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path).close()


def create(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. A second writer to the same path gets ``FileExistsError``."""
    fs, hadoop_path = _resolve(spark, path)
    try:
        stream = fs.create(hadoop_path, False)
        stream.write(text.encode())
        stream.close()
    except Py4JJavaError as error:
        if fs.exists(hadoop_path):
            raise FileExistsError(path) from error
        raise


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.rename(hadoop_path, _resolve(spark, new_path)[1]):
        raise OSError(f"can't rename {path} to {new_path}")
