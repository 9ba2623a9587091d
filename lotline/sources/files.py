"""Basic file operations for any file system that Spark can write to."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._fs.exists(self._entry(name))

    def size(self) -> int:
        """Return the total size of all files in bytes."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def n_files(self) -> int:
        """Return the file count: 1 if the path is a single file, and 0 if it does not exist."""
        path = self._hadoop_path(self.path)
        return (
            self._fs.getContentSummary(path).getFileCount()
            if self._fs.exists(path)
            else 0
        )

    def edition(self) -> str:
        """Return a fingerprint that changes when files are added or removed, or the path itself is replaced."""
        path = self._hadoop_path(self.path)
        if not self._fs.exists(path):
            return "missing"
        summary = self._fs.getContentSummary(path)
        status = self._fs.getFileStatus(path)
        return f"{summary.getFileCount()}:{summary.getLength()}:{status.getModificationTime()}"

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = f"_{name}.{uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory within this directory, failing if the target exists.

        HDFS rejects an existing target atomically. Local disks and object stores do not, so two
        writers racing for the same name can both succeed: run only one writer per table there.
        """
        target = self._entry(new_name)
        if self._fs.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._entry(name), target):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def _entry(self, name: str):
        return self._hadoop_path(self.path, name)


class TemporaryFolder(Folder):
    """A randomly named directory that is deleted on application exit, if not before.

    These are the only directories that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/lotline-{uuid4().hex}")
        self._own_path = self._hadoop_path(self.path)
        self._fs.mkdirs(self._own_path)
        self._fs.deleteOnExit(self._own_path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._fs.delete(self._own_path, True)
        self._fs.cancelDeleteOnExit(self._own_path)
