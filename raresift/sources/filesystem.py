"""File listing and small-file I/O on any Hadoop-compatible file system. No data is deleted."""

from collections.abc import Sequence
from contextlib import closing, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 2**20
_CONCAT_CAPABILITY = "fs.capability.paths.concat"


class Folder:
    """A directory on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._as_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        if not (matches := self._files.globStatus(self._child(pattern))):
            return []
        # Concatenate the paths in the JVM to avoid one Py4J round trip per path.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
        listing = (
            self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in listing)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file under a temporary name and rename it to ``name`` once complete."""
        temp_name = f"{name}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source_name: str, name: str) -> None:
        """Rename a newly written file to its final name."""
        if not self._files.rename(self._child(source_name), self._child(name)):
            raise OSError(f"Could not create {self.path}/{name}.")

    def can_concat(self, source: "Folder") -> bool:
        """Return whether ``source`` is on the same file system and supports concat (e.g. HDFS)."""
        return self._files.getUri().equals(source._files.getUri()) and (
            source._files.hasPathCapability(
                self._as_path(source.path), _CONCAT_CAPABILITY
            )
        )

    def join(self, source: "Folder", parts: Sequence[str], name: str) -> None:
        """Concatenate new part files from ``source`` into one file, visible only once complete."""
        target = self._child(name)
        self._files.mkdirs(target.getParent())
        if parts and self.can_concat(source):
            parts = [source._concat(parts)]
            # Renames across mount points or encryption zones fail, so fall back to copying.
            with suppress(Py4JJavaError):
                if self._files.rename(source._child(parts[0]), target):
                    return
        temp_name = f"{name}.draft"
        copy_bytes = self._jvm.org.apache.hadoop.io.IOUtils.copyBytes
        with closing(
            self._files.create(self._child(temp_name), False)
        ) as output_stream:
            for part in parts:
                with closing(source._files.open(source._child(part))) as input_stream:
                    copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)
        self.rename(temp_name, name)

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._as_path(self.path))

    def _concat(self, parts: Sequence[str]) -> str:
        if len(parts) == 1:
            return parts[0]
        paths = self._gateway.new_array(self._as_path, len(parts))
        for index, part in enumerate(parts):
            paths[index] = self._child(part)
        # Start with an empty target, since some file systems append to it and others overwrite it.
        target_name = f"{parts[0]}.joined"
        self._files.create(self._child(target_name), False).close()
        self._files.concat(self._child(target_name), paths)
        return target_name

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")
