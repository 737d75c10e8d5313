"""File system helpers that work on any Hadoop-compatible storage."""

import re

from pyspark.sql import SparkSession

# Entries Spark writes to a table or model folder: part files, markers, partitions and stages.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|_[A-Za-z].*|\..*\.crc|\w+=.*|metadata|stages"
)


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's entry names, sorted. A missing path returns ``[]``; a file lists itself."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path contains anything other than previous Spark output."""
    unexpected_names = [
        name
        for name in list_names(spark, path)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"Not replacing {path}: {unexpected_names[0]} is no table or model file"
        )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_signature(spark: SparkSession, path: str) -> str:
    """Return the size and modification time of a file or folder, for change detection."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return f"{size(spark, path)}@{fs.getFileStatus(hadoop_path).getModificationTime()}"


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it cannot be partially written."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its fully qualified URI. Fails if the file already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toString()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
