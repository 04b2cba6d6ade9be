"""File utilities built on the Hadoop FileSystem API, so they work with any path that Spark can resolve."""

import uuid

from pyspark.sql import SparkSession


def join(root: str, *parts: str) -> str:
    return "/".join([str(root).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file without overwriting. This is a no-op if `target` already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if not (
        fs.exists(target_path)
        or fs.rename(_resolve_hadoop_path(spark, source)[1], target_path)
    ):
        raise OSError(f"could not move {source} to {target}")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when files under the path are added, removed or replaced."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return f"{summary.getFileCount()}:{summary.getLength()}:{fs.getFileStatus(hadoop_path).getModificationTime()}"


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small marker file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def require_disjoint_paths(spark: SparkSession, read: str, written: str) -> None:
    """Raise ValueError if a job's input and output paths are equal or one contains the other."""
    input_prefix, output_prefix = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (read, written)
    )
    if input_prefix.startswith(output_prefix) or output_prefix.startswith(input_prefix):
        raise ValueError(
            f"cannot write to {written}: it overlaps {read}, which is being read"
        )


class OwnedFolder:
    """A uniquely named directory created by this process. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = join(parent, uuid.uuid4().hex)
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
