"""File-system operations on any URI Spark can address (local, HDFS, object
stores), through the Hadoop FileSystem API of the session.

Only metadata goes through here (listing, renames, folder creation); data is
always read and written by Spark jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class Entry:
    path: str
    name: str
    is_dir: bool
    length: int


class FileSystem:
    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, uri: str):
        return self._jvm.org.apache.hadoop.fs.Path(uri)

    def _fs(self, uri: str):
        return self._path(uri).getFileSystem(self._conf)

    def qualify(self, uri: str) -> str:
        p = self._path(uri)
        return str(p.getFileSystem(self._conf).makeQualified(p).toString())

    def exists(self, uri: str) -> bool:
        return bool(self._fs(uri).exists(self._path(uri)))

    def mkdirs(self, uri: str) -> None:
        self._fs(uri).mkdirs(self._path(uri))

    def rename(self, src: str, dst: str) -> bool:
        """Atomic directory rename where the file system offers one."""
        return bool(self._fs(src).rename(self._path(src), self._path(dst)))

    def copy_tree(self, src: str, dst: str) -> None:
        """Copy a folder (small ones: used for empty snapshots)."""
        util = self._jvm.org.apache.hadoop.fs.FileUtil
        util.copy(self._fs(src), self._path(src), self._fs(dst), self._path(dst), False,
                  self._conf)

    def delete_tree(self, uri: str) -> None:
        """Delete a folder. Callers pass only folders they created this run."""
        self._fs(uri).delete(self._path(uri), True)

    def children(self, uri: str) -> list[Entry]:
        if not self.exists(uri):
            return []
        out = []
        for st in self._fs(uri).listStatus(self._path(uri)):
            p = st.getPath()
            out.append(Entry(str(p.toString()), str(p.getName()), bool(st.isDirectory()),
                             int(st.getLen())))
        return out

    def write_text(self, uri: str, text: str) -> None:
        out = self._fs(uri).create(self._path(uri), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, uri: str) -> str:
        stream = self._fs(uri).open(self._path(uri))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()
