"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import uuid
from collections.abc import Iterable
from contextlib import closing

from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._configuration = spark._jsc.hadoopConfiguration()
        self._handle = self._hadoop.fs.Path(path)
        self._system = self._handle.getFileSystem(self._configuration)

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._handle).toUri().toASCIIString()

    def arrow_uri(self) -> str:
        """Return the URI that Python tasks use to access this directory through PyArrow."""
        return self.uri().replace("s3a://", "s3://", 1)

    def is_open_to_arrow(self) -> bool:
        """Return whether PyArrow supports this file system and can see this existing directory."""
        try:
            arrow_fs, path = FileSystem.from_uri(self.arrow_uri())
            return arrow_fs.get_file_info(path).type == FileType.Directory
        except (OSError, ValueError, NotImplementedError):
            return False

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_local(self) -> bool:
        """Return whether this path is locally mounted, not in a distributed or object store."""
        return self._system.getUri().getScheme() == "file"

    def size(self) -> int:
        return self._system.getFileStatus(self._handle).getLen()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match ``pattern``."""
        statuses = (
            self._system.globStatus(self._hadoop.fs.Path(self._handle, pattern)) or []
        )
        return sorted(status.getPath().toString() for status in statuses)

    def touch(self) -> None:
        """Create an empty file."""
        self._system.createNewFile(self._handle)

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def move_to(self, target: "Location") -> None:
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_bytes(self, offset: int, length: int) -> bytes:
        """Read up to ``length`` bytes from this file, starting at ``offset``."""
        with closing(self._system.open(self._handle)) as stream:
            stream.seek(offset)
            return bytes(stream.readNBytes(length))

    def assemble(
        self, header: bytes, parts: Iterable[tuple["Location", int]], footer: bytes
    ) -> None:
        """Write this file by concatenating ``header``, each part from its offset, and ``footer``.

        The parts are streamed through a fixed-size buffer into a temporary file that is renamed
        once complete, so readers never see a partial write.
        """
        temp_path = self._handle.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as output:
            output.write(bytearray(header))
            for part, offset in parts:
                with closing(part._system.open(part._handle)) as stream:
                    stream.seek(offset)
                    self._hadoop.io.IOUtils.copyBytes(
                        stream, output, _COPY_BUFFER_BYTES, False
                    )
            output.write(bytearray(footer))

        rename_enum = self._hadoop.fs.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop.fs.FileContext.getFileContext(
            self._system.getUri(), self._configuration
        )
        file_context.rename(temp_path, self._handle, options)


class TemporaryFolder(Location):
    """A new, uniquely named subdirectory that is deleted on close or on application exit.

    If ``hidden`` is set, readers of a table at ``parent`` ignore it.
    """

    def __init__(
        self, spark: SparkSession, parent: str, *, hidden: bool = False
    ) -> None:
        name = f"{'.' if hidden else ''}motevault-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{name}")
        self.make_folder()
        self._system.deleteOnExit(self._handle)

    def remove(self, name: str) -> None:
        """Recursively delete one entry without waiting for this directory to be closed."""
        self._system.delete(self._hadoop.fs.Path(self._handle, name), True)

    def close(self) -> None:
        self._system.delete(self._handle, True)
        self._system.cancelDeleteOnExit(self._handle)
