"""Small-file I/O and directory listings on any file system that Spark can access."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around Spark's Hadoop client that handles local, HDFS and object-store paths uniformly."""

    def __init__(self, spark: SparkSession):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def subfolders(self, path: str) -> list[str]:
        """Return the sorted names of the directories directly under `path`, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName()
            for status in fs.listStatus(hadoop_path)
            if status.isDirectory()
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. If it already exists, leave it unchanged and raise `FileExistsError`."""
        fs, hadoop_path = self._locate(path)
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def ensure_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def create_folder(self, path: str, write_contents: Callable[[str], None]) -> None:
        """Create a directory atomically. `write_contents` writes to a temporary path that Spark's readers ignore."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        write_contents(temp_path)
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path) or not fs.rename(
            self._path_class(temp_path), hadoop_path
        ):
            raise FileExistsError(path)

    def session_folder(self, parent: str) -> str:
        """Create a uniquely named directory under `parent`. Only that directory is deleted on application exit."""
        path = f"{parent.rstrip('/')}/ratehouse-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path
