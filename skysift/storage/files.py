"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopFiles:
    """File system access using the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def watchable(self, path: str) -> str:
        """Return a file stream source path: a directory unchanged, or a single file as a glob."""
        fs, hadoop_path = self._open(path)
        parent, sep, name = path.rpartition("/")
        return f"{parent}{sep}{{{name}}}" if fs.isFile(hadoop_path) else path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, so the catalog cannot resolve it differently."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file or a directory tree."""
        fs, hadoop_path = self._open(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the glob pattern."""
        fs, hadoop_path = self._open(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        fs, hadoop_path = self._open(source)
        if self.exists(target) or not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._open(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_path, path)


class FolderAllocator(HadoopFiles):
    """Allocates unique directory paths and deletes only the directories it allocated."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._made: set[str] = set()

    def new(self, prefix: str) -> str:
        path = self.absolute(f"{prefix}-{uuid.uuid4().hex[:12]}")
        self._made.add(path)
        return path

    def release(self, path: str) -> None:
        """Delete the directory if this instance allocated it with ``new``."""
        if path in self._made:
            self._made.remove(path)
            fs, hadoop_path = self._open(path)
            fs.delete(hadoop_path, True)
