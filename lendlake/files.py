"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on storage shared by the whole cluster."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. Raise FileExistsError if it already exists."""
        temp_file = SharedPath(
            self._spark, f"{self._location}.{uuid.uuid4().hex}.draft"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(self._location)


class OwnedFolder:
    """A new, uniquely named folder. These are the only paths that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.location = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._shared = SharedPath(spark, self.location)
        self._shared._fs.mkdirs(self._shared._path)

    def remove(self) -> None:
        self._shared._fs.delete(self._shared._path, True)

    def remove_at_exit(self) -> None:
        self._shared._fs.deleteOnExit(self._shared._path)
