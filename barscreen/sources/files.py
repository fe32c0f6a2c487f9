"""Hadoop file system utilities and executor-side I/O for individual files."""

import os
import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from barscreen.schemas import CACHE_FILES
from barscreen.session import is_single_machine


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API, supporting any URI Spark can read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Use getattr because each step of an attribute chain would search the whole JVM classpath.
        self._glob = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(str(path))
        self._system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._system.makeQualified(jvm_path).toString()

    def exists(self, child: str = "") -> bool:
        """Return whether the folder, or the path ``child`` inside it, exists."""
        return self._system.exists(self._hadoop_path(f"{self.uri}/{child}"))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._hadoop_path(self.uri))

    def find(self, pattern: str) -> Iterator[str]:
        """Lazily iterate over the names that match a glob, in descending order."""
        matches = self._system.globStatus(
            self._hadoop_path(f"{escape_glob(self.uri)}/{pattern}")
        )
        return (match.getPath().getName() for match in reversed(matches or []))

    def has(self, pattern: str) -> bool:
        """Return whether any name in the folder matches a glob. Supports names with colons."""
        return (
            len(
                self._system.listStatus(
                    self._hadoop_path(self.uri), self._glob(pattern)
                )
            )
            > 0
        )

    def count(self, pattern: str) -> int:
        """Count the names that match a glob; return 0 if the folder is missing."""
        if not self.exists():
            return 0
        return len(
            self._system.listStatus(self._hadoop_path(self.uri), self._glob(pattern))
        )

    def size(self) -> int:
        """Return the total size of the folder's files in bytes."""
        return self._system.getContentSummary(self._hadoop_path(self.uri)).getLength()

    def move_to(self, target: str) -> None:
        """Move the folder to ``target``, which must not already exist."""
        if not self._system.rename(
            self._hadoop_path(self.uri), self._hadoop_path(target)
        ):
            raise OSError(f"could not move {self.uri} to {target}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_files(files: DataFrame, folder: str) -> None:
    """Write each ``file_name, content`` row as a UTF-8 file with exactly that name.

    Spark's writers generate their own file names, so tasks write these directly. Each file is
    written to a temporary path and then renamed, making task failures and retries safe. Other
    files in the folder are left unchanged. On a cluster, a local path must be a shared mount.
    """
    target = HadoopFolder(files.sparkSession, folder)
    target.create()
    uri = target.uri

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _task_file_system(uri)
        if marker_path and not os.path.exists(marker_path):
            raise OSError(f"{uri} is not a folder that all executors share")
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(
                        f"{name!r} is not the name of a file inside the folder"
                    )
                temp_path = posixpath.join(root, f".{uuid.uuid4().hex}.part")
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, posixpath.join(root, name))
            yield batch.select(["file_name"])

    with _witness_file(files.sparkSession, uri) as marker_path:
        written_files = files.select(*CACHE_FILES.names).mapInArrow(
            write_partition, "file_name string"
        )
        written_files.write.format("noop").mode("append").save()


def read_files(
    spark: SparkSession, folder: str, name_filter: Callable[[str], bool]
) -> DataFrame:
    """Read files matching ``name_filter`` as ``file_name, content``, for names Spark cannot read."""
    uri = HadoopFolder(spark, folder).uri

    def list_file_names(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _task_file_system(uri)
        files = (
            entry for entry in fs.get_file_info(FileSelector(root)) if entry.is_file
        )
        names = [entry.base_name for entry in files if name_filter(entry.base_name)]
        yield pa.record_batch({"file_name": pa.array(names, pa.string())})

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _task_file_system(uri)
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                with fs.open_input_file(posixpath.join(root, name)) as stream:
                    content = stream.read().decode(errors="replace")
                yield pa.record_batch({"file_name": [name], "content": [content]})

    file_names = spark.range(1, numPartitions=1).mapInArrow(
        list_file_names, "file_name string"
    )
    return file_names.repartition("file_name").mapInArrow(read_partition, CACHE_FILES)


@contextmanager
def _witness_file(spark: SparkSession, uri: str) -> Iterator[str | None]:
    """Create a temporary marker file, if needed, so tasks can verify the folder is a shared mount."""
    if is_single_machine(spark) or not uri.startswith("file:"):
        yield None
    else:
        with tempfile.NamedTemporaryFile(
            dir=uri.removeprefix("file:"), prefix="."
        ) as marker_file:
            yield marker_file.name


def _task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path; Python tasks cannot access the JVM's."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
