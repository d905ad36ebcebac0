"""File system operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import create_parquet_writer, generate_unique_name


class HadoopFileSystem:
    """Manage small metadata files and directory moves using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def make_folder(self, location: str) -> None:
        fs, path = self._resolve(location)
        if not fs.exists(path):
            fs.mkdirs(path)

    def is_file(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.isFile(path)

    def folders(self, location: str) -> list[str]:
        """Return the sorted names of the non-hidden directories directly under ``location``."""
        fs, path = self._resolve(location)
        statuses = fs.listStatus(path) if fs.exists(path) else []
        names = (
            status.getPath().getName() for status in statuses if status.isDirectory()
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, location: str) -> int:
        """Return the total size in bytes of the files under ``location``."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def move(self, source: str, target: str) -> None:
        """Atomically rename a file or directory to ``target``. Fails if the target already exists."""
        fs, path = self._resolve(target)
        self.make_folder(target.rsplit("/", 1)[0])
        if fs.exists(path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), path):
            raise OSError(f"could not move {source} to {target}")

    def read_json(self, location: str) -> Any:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, location: str, value: Any) -> None:
        """Atomically create a JSON file. Fails if the file already exists."""
        temp_location = generate_unique_name(f"{location.rsplit('/', 1)[0]}/.draft")
        fs, path = self._resolve(temp_location)
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(json.dumps(value).encode()))
        finally:
            stream.close()
        self.move(temp_location, location)

    def remember(self, location: str, compute_value: Callable[[], Any]) -> Any:
        """Return the JSON value stored at ``location``, computing and persisting it first if it is missing."""
        if not self.exists(location):
            self.write_json(location, compute_value())
        return self.read_json(location)

    @contextmanager
    def staged(
        self, df: DataFrame, root: str, partition_col: str
    ) -> Iterator[dict[str, str]]:
        """Write ``df`` to a hidden staging directory and yield a mapping of partition value to directory.

        The caller moves the directories it needs into place. The staging directory is deleted on exit.
        """
        staging_dir = generate_unique_name(f"{root}/_staging")
        try:
            create_parquet_writer(df).partitionBy(partition_col).save(staging_dir)
            yield {
                name.split("=", 1)[1]: f"{staging_dir}/{name}"
                for name in self.folders(staging_dir)
            }
        finally:
            fs, path = self._resolve(staging_dir)
            fs.delete(path, True)

    def _resolve(self, location: str) -> tuple[Any, Any]:
        path = self._path(location)
        return path.getFileSystem(self._configuration), path
