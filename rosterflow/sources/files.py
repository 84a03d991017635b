"""File operations missing from the DataFrame API, on any file system Spark is configured for."""

import uuid
from collections.abc import Iterator
from dataclasses import replace
from itertools import islice

from pyspark.sql import SparkSession

from rosterflow.sources.storage import (
    RetryPolicy,
    SerializableFolder,
    resolve_remote_folder,
)

# By default, a file stream silently skips files more than a week older than the newest file.
MAX_FILE_AGE = "36500d"


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path_type = self._hadoop.fs.Path
        # Apply the session config on top of the cluster's Hadoop config, as Spark's readers do.
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        hadoop_path = self._path_type(path)
        self._files = hadoop_path.getFileSystem(self._settings)
        self._folder = self._files.makeQualified(hadoop_path)
        self.path: str = self._folder.toString()

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is on a locally mounted file system (the `file:` scheme)."""
        return self.path.startswith("file:")

    def for_tasks(self) -> SerializableFolder:
        """Return a serializable handle for Python tasks, applying Hadoop mount tables and config."""
        if not self._files.exists(self._folder):
            raise FileNotFoundError(self.path)
        uri = self._files.resolvePath(self._folder).toUri()
        scheme = uri.getScheme()
        retry = RetryPolicy.from_session(self._spark)
        if scheme == "file":
            return SerializableFolder(uri.getPath(), retry=retry)
        hadoop_conf = dict(self._settings.getPropsWithPrefix(""))
        remote = resolve_remote_folder(
            scheme, uri.getAuthority() or "", uri.getPath(), hadoop_conf
        )
        return replace(remote, retry=retry)

    def names(self) -> list[str]:
        """List the names of a small folder's direct children; empty if it does not exist."""
        if not self._files.exists(self._folder):
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._folder)
        )
        # Fetching one joined string from the JVM is much faster than a Py4J call per file.
        joined = self._spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in joined.split("\0") if path]

    def name_pages(self, page_size: int) -> Iterator[list[str]]:
        """Lazily yield pages of entry names from a folder of any size."""
        cursor = self._files.listStatusIterator(self._folder)
        names = (cursor.next().getPath().getName() for _ in iter(cursor.hasNext, False))
        while page := list(islice(names, page_size)):
            yield page

    def glob_as_regex(self, pattern: str) -> str:
        """Convert a glob to an anchored regex matching the same names as Spark's `pathGlobFilter`."""
        return rf"(?s)\A(?:{self._hadoop.fs.GlobPattern.compile(pattern).pattern()})\z"

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. Fails if it already exists."""
        temp_path = self._child(f"draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def move(self, name: str, destination: "Folder") -> None:
        """Move a file or subfolder into another folder. Fails if the target already exists."""
        target_path = destination._child(name)
        if self._files.exists(target_path) or not self._files.rename(
            self._child(name), target_path
        ):
            raise FileExistsError(f"{destination.path}/{name}")

    def _child(self, name: str):
        return self._path_type(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, randomly named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        if self._files.exists(self._folder):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._folder)
        self._files.deleteOnExit(self._folder)

    def remove(self) -> None:
        """Delete the folder and all its contents immediately."""
        self._files.delete(self._folder, True)
        self._files.cancelDeleteOnExit(self._folder)
