"""Basic file operations on any file system that Spark supports."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self.resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        file_system, path = self.resolve()
        return file_system.isFile(path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching ``pattern``, or an empty list if the directory is missing."""
        file_system, path = (self / pattern).resolve()
        matches = _get_java_class(
            self.spark._jvm, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths(file_system.globStatus(path))
        # Serialize as one "{uri,uri}" string to fetch thousands of paths in a single Py4J call.
        listing = _get_java_class(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(matches)
        depth = len(pattern.split("/"))
        return sorted(
            "/".join(match.split("/")[-depth:])
            for match in re.split(r",(?=\w+:/)", listing[1:-1])
            if match
        )

    def make_folder(self) -> None:
        """Create this directory and its parents."""
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def rename(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        file_system, path = self.resolve()
        _, target_path = target.resolve()
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def move(self, target: "Location") -> None:
        """Rename idempotently, ignoring failures if an earlier or concurrent attempt already created ``target``."""
        try:
            self.rename(target)
        except (OSError, Py4JJavaError):
            if not target.exists():
                raise

    def move_files(self, files: Sequence[str], target: "Location") -> None:
        """Move files from this directory to ``target``, preserving their relative paths."""
        for file in files:
            (self / file).move(target / file)

    @contextmanager
    def lock(self) -> Iterator[None]:
        """Hold a lock file at this path for the duration of the context, or fail if another job holds it."""
        file_system, path = self.resolve()
        if not file_system.createNewFile(path):
            raise FileExistsError(
                f"another job holds {self.path}; if none is running, remove that file"
            )
        try:
            yield
        finally:
            file_system.delete(path, False)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        file_system, path = self.resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        file_system, path = self.resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def uri(self) -> str:
        """Return the fully qualified URI, which is unambiguous without the Hadoop configuration."""
        file_system, path = self.resolve()
        return file_system.makeQualified(path).toString()

    def resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = _get_java_class(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@cache
def _get_java_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, name)
