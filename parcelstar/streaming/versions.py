"""Versions of a stored table, of which only one writer can add the next.

A version is one small file, ``versions/<number>.json``, that names the data
folder of every part of the table.  It is written beside its place and then
renamed to it, which fails if the name is taken: of two writers that start from
the same version one adds the next, and the other learns that it did not.  The
store must refuse to rename onto a file, as HDFS does; a Structured Streaming
checkpoint asks the same of it.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Versions:
    """The versions of the table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm, self._gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(path).getFileSystem(self._conf)
        self.path = path
        self.folder = self._path(f"{path}/versions")

    def _path(self, text: str):
        return self._jvm.org.apache.hadoop.fs.Path(text)

    def names(self, folder: str) -> list[str]:
        """What a folder of the table holds; nothing if there is no such folder."""
        place = self._path(f"{self.path}/{folder}")
        return [s.getPath().getName() for s in self._fs.listStatus(place)] if self._fs.exists(place) else []

    def latest(self) -> tuple[int, dict[str, str]]:
        """The latest version's number and its folder for each part; 0 and none before the first."""
        numbers = [int(name.removesuffix(".json")) for name in self.names("versions") if name.endswith(".json")]
        if not numbers:
            return 0, {}
        stream = self._fs.open(self._path(f"{self.path}/versions/{max(numbers):08d}.json"))
        try:
            return max(numbers), json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def add(self, number: int, folders: dict[str, str]) -> bool:
        """Make a version the latest; False if another writer has already added that number."""
        self._fs.mkdirs(self.folder)
        draft = self._path(f"{self.path}/versions/.{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        out.write(bytearray(json.dumps(folders, sort_keys=True).encode()))
        out.close()
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.makeQualified(self.folder).toUri(), self._conf)
        keep = self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            files.rename(draft, self._path(f"{self.path}/versions/{number:08d}.json"), keep)
        except Py4JJavaError as problem:
            self._fs.delete(draft, False)
            if problem.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
                return False
            raise
        return True

    def drop(self, folder: str) -> None:
        """Remove a data folder that this writer has just written and that no version names."""
        self._fs.delete(self._path(f"{self.path}/data/{folder}"), True)
