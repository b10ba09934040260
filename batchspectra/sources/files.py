"""Directory listings and small marker files on any Hadoop-compatible file system."""

from copy import copy

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, uri: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.uri = str(uri).rstrip("/")
        self.path = self._path_class(self.uri)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child.uri = f"{self.uri}/{name}"
        child.path = self._path_class(child.uri)
        return child

    def qualified_uri(self) -> str:
        """Return the fully qualified URI with its scheme, which resolves the same on every node."""
        return self.file_system.makeQualified(self.path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def matches_anything(self) -> bool:
        """Return whether the path exists or is a glob pattern with at least one match."""
        return self.exists() or bool(self.file_system.globStatus(self.path))

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.path)
        )

    def make_folder(self) -> None:
        if not self.file_system.mkdirs(self.path):
            raise OSError(f"could not create {self.uri}")

    def move_to(self, target: "Location") -> None:
        if not self.file_system.rename(self.path, target.path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def write_text(self, text: str = "") -> None:
        stream = self.file_system.create(self.path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        stream = self.file_system.open(self.path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()
