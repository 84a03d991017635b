"""Access shared storage from Python tasks using Arrow and the session's Hadoop configuration."""

import io
import sys
import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from typing import Any, BinaryIO, Self

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

READ_ATTEMPTS_SETTING = "spark.rosterflow.read.attempts"
RETRY_DELAY_SETTING = "spark.rosterflow.read.pauseSeconds"

BUFFER_BYTES = 4 * 2**20

# Map Hadoop config keys under `fs.s3a.` to Arrow option names.
_S3_CREDENTIAL_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}
_S3_ROLE_OPTIONS = {
    "assumed.role.arn": "role_arn",
    "assumed.role.session.name": "session_name",
}
_S3_ENDPOINT_OPTIONS = {"endpoint": "endpoint_override", "endpoint.region": "region"}


class ReadFailure(Exception):
    """Raised when a file is missing, changes during a read, or fails every read attempt."""


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum attempts per read and the initial backoff delay, which doubles on each retry."""

    attempts: int = 3
    pause_seconds: float = 0.5

    @classmethod
    def from_session(cls, spark: SparkSession) -> Self:
        """Build a retry policy from the session configuration."""
        return cls(
            int(spark.conf.get(READ_ATTEMPTS_SETTING, str(cls.attempts))),
            float(spark.conf.get(RETRY_DELAY_SETTING, str(cls.pause_seconds))),
        )

    def run(self, read: Callable[[], Any]) -> Any:
        """Call `read` with retries, raising `ReadFailure` on failure. Missing files fail fast."""
        attempt = 1
        while True:
            try:
                return read()
            except FileNotFoundError as error:
                raise ReadFailure("the file is gone") from error
            except OSError as error:
                if attempt >= self.attempts:
                    raise ReadFailure(f"{error} (tried {attempt} times)") from error
            time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            attempt += 1


@dataclass(frozen=True)
class SerializableFolder:
    """A folder reference that can be serialized and sent to tasks.

    Attributes:
        path: The folder's path within its file system.
        kind: The name of the Arrow file system class.
        options: Constructor arguments for that class. May contain credentials.
        retry: The retry policy for reads.
    """

    path: str
    kind: str = "LocalFileSystem"
    options: Mapping[str, Any] = field(default_factory=dict, repr=False)
    retry: RetryPolicy = RetryPolicy()

    def connect(self) -> fs.FileSystem:
        """Create a file system client for the current process."""
        return getattr(fs, self.kind)(**self.options)

    def describe(
        self, filesystem: fs.FileSystem, names: Sequence[str]
    ) -> list[fs.FileInfo]:
        """Return each entry's type, size and mtime. Failed lookups get `FileType.Unknown`."""
        paths = [f"{self.path}/{name}" for name in names]
        try:
            return filesystem.get_file_info(paths)
        except OSError:
            if len(paths) == 1:
                return [fs.FileInfo(paths[0], fs.FileType.Unknown)]
            return [self.describe(filesystem, [name])[0] for name in names]

    def open(self, filesystem: fs.FileSystem, name: str) -> BinaryIO:
        """Open a file for random-access reads, buffering at most `BUFFER_BYTES` in memory."""
        file = RetryingFile(
            lambda: filesystem.open_input_file(f"{self.path}/{name}"), self.retry
        )
        if file.size > BUFFER_BYTES:
            return io.BufferedReader(file, BUFFER_BYTES)
        with file:
            return io.BytesIO(file.read(file.size))


class RetryingFile(io.RawIOBase):
    """A reader that reopens its file after a failed read and resumes from the same offset."""

    def __init__(
        self, open_file: Callable[[], pa.NativeFile], retry: RetryPolicy
    ) -> None:
        self._open_file, self._retry = open_file, retry
        self._file: pa.NativeFile | None = None
        self._position = 0
        self.size: int = self._ask(lambda file: file.size())

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self.size)[whence]
        if position < 0:
            raise OSError("the position lies before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        def read(file: pa.NativeFile) -> bytes:
            if file.size() != self.size:
                raise ReadFailure("the file changed while it was read")
            return file.read_at(len(buffer), self._position)

        data = self._ask(read) if self._position < self.size else b""
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._let_go()
        super().close()

    def _ask(self, operation: Callable[[pa.NativeFile], Any]) -> Any:
        def attempt() -> Any:
            try:
                if self._file is None:
                    self._file = self._open_file()
                return operation(self._file)
            except OSError:
                self._let_go()
                raise

        return self._retry.run(attempt)

    def _let_go(self) -> None:
        file, self._file = self._file, None
        if file is not None:
            with suppress(OSError):
                file.close()


def resolve_remote_folder(
    scheme: str, authority: str, path: str, hadoop_conf: Mapping[str, str]
) -> SerializableFolder:
    """Resolve a URI to the same folder that Hadoop would open with `hadoop_conf`.

    Arrow accesses S3 natively. For any other scheme it calls the Hadoop connector through
    libhdfs, which accepts the configuration unchanged.
    """
    if scheme not in ("s3", "s3a"):
        extra_conf = {**hadoop_conf, "fs.defaultFS": f"{scheme}://{authority}/"}
        options = {"host": "default", "port": 0, "extra_conf": extra_conf}
        return SerializableFolder(path, "HadoopFileSystem", options)

    def get_setting(name: str) -> str:
        global_value = hadoop_conf.get(f"fs.s3a.{name}", "")
        return hadoop_conf.get(
            f"fs.s3a.bucket.{authority}.{name}", global_value
        ).strip()

    def to_arrow_options(mapping: Mapping[str, str]) -> dict[str, str]:
        return {
            option: get_setting(name)
            for name, option in mapping.items()
            if get_setting(name)
        }

    provider = get_setting("aws.credentials.provider")
    if provider.endswith("AnonymousAWSCredentialsProvider") and "," not in provider:
        auth_options = {"anonymous": True}
    else:
        auth_options = to_arrow_options(
            _S3_ROLE_OPTIONS if "AssumedRole" in provider else _S3_CREDENTIAL_OPTIONS
        )
    options = {
        **auth_options,
        **to_arrow_options(_S3_ENDPOINT_OPTIONS),
        "scheme": (
            "http" if get_setting("connection.ssl.enabled") == "false" else "https"
        ),
        "force_virtual_addressing": get_setting("path.style.access") != "true",
    }
    return SerializableFolder(f"{authority}{path}".rstrip("/"), "S3FileSystem", options)
