"""File and directory operations on any Hadoop-compatible file system configured for the cluster."""

import posixpath

from pyspark.sql import SparkSession


def join(base: str, *parts: str) -> str:
    """Join path components onto ``base``, which may be a URL."""
    return posixpath.join(base, *parts)


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, resolving relative paths against the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of the entries in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches the glob ``pattern``."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file if it does not exist."""
        self._fs.createNewFile(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        target_path = self._path(target)
        if self._fs.exists(target_path):
            raise FileExistsError(target)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")
