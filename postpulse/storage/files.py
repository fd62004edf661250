"""Hadoop file system operations that Spark's readers and writers do not provide."""

import posixpath
import uuid

from pyspark.sql import SparkSession


class Files:
    """Helpers for marker files, listings and small text files, using the session's Hadoop config."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()

    def locate(self, path: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.isFile(hadoop_path)

    def require_new(self, path: str) -> str:
        """Return ``path``, or raise if it already exists. Jobs call this first to fail fast."""
        if self.exists(path):
            raise FileExistsError(f"{path} exists already; name a new folder")
        return path

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self.locate(path)
        fs.mkdirs(hadoop_path)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children; empty if it does not exist."""
        fs, hadoop_path = self.locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))

    def touch(self, path: str) -> None:
        """Create an empty marker file unless the path exists."""
        fs, hadoop_path = self.locate(path)
        fs.createNewFile(hadoop_path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder to ``target``, which must not already exist."""
        fs, source_path = self.locate(source)
        if self.exists(target) or not fs.rename(source_path, self._hadoop.Path(target)):
            raise OSError(f"cannot rename {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file atomically, so readers never see partial content."""
        folder, name = posixpath.split(path)
        fs, temp_path = self.locate(
            posixpath.join(folder, f".{name}.{uuid.uuid4().hex}")
        )
        stream = fs.create(temp_path, False)
        try:
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            file_context = self._hadoop.FileContext.getFileContext(
                fs.getUri(), self._settings
            )
            file_context.rename(temp_path, self._hadoop.Path(path), options)
        finally:
            fs.delete(temp_path, False)


class ManagedFolder:
    """A folder created under a unique random name, and thus the only kind the library deletes."""

    def __init__(self, files: Files, parent: str, prefix: str):
        self._files = files
        self._path = f"{parent}/{prefix}{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def publish_as(self, path: str) -> None:
        self._files.rename(self._path, path)
        self._path = path

    def discard(self) -> None:
        fs, hadoop_path = self._files.locate(self._path)
        fs.delete(hadoop_path, True)
