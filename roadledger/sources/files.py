"""Helpers for folder listings and small marker files on any Hadoop-compatible file system."""

from collections.abc import Iterable

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append path segments to a local path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def filter_existing_names(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the given names that exist in a folder, without listing the folder."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    return [name for name in names if fs.exists(hadoop_path.suffix(f"/{name}"))]


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the sorted partition values from a table's `<column>=<value>` folders."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_child_names(spark, folder)
        if name.startswith(prefix)
    ]


def get_modification_time(spark: SparkSession, path: str) -> float:
    """Return the modification time of a file, or of a folder's newest entry, in epoch seconds."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return (
        max(
            (status.getModificationTime() for status in fs.listStatus(hadoop_path)),
            default=0,
        )
        / 1000
    )


def get_max_file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of the largest file directly in a folder; 0 if there is none."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return (
        max((status.getLen() for status in fs.listStatus(hadoop_path)), default=0)
        if fs.exists(hadoop_path)
        else 0
    )


def get_folder_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total size in bytes and the file count of a path, including subfolders."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()


def copy_file(spark: SparkSession, source: str, destination: str) -> None:
    """Copy a small file, overwriting the destination if it exists."""
    (src_fs, src_path), (dst_fs, dst_path) = get_filesystem_and_path(
        spark, source
    ), get_filesystem_and_path(spark, destination)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        src_fs.open(src_path), dst_fs.create(dst_path, True), 2**16, True
    )


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a marker file containing one line of metadata."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text of a marker file, or None if it is missing or partially written."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return content[:-1].decode() if content.endswith(b"\n") else None
