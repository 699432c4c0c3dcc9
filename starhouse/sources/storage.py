"""File-system helpers and table sinks on any Hadoop-compatible store.

Published data is never overwritten in place: every build writes new
folders, and a small numbered manifest names the folders that make up the
current warehouse. Creating the next manifest is the single atomic step of a
publish, so readers always see either the whole previous warehouse or the
whole new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Store:
    """Minimal file operations through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs(path).listStatus(self._path(path)))

    def create_exclusive(self, path: str, text: str) -> None:
        """Write a new small file; fails if it already exists."""
        out = self._fs(path).create(self._path(path), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        try:
            chunks = []
            buf = self._jvm.java.io.ByteArrayOutputStream()
            self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, 65536, False)
            chunks.append(bytes(buf.toByteArray()))
            return b"".join(chunks).decode("utf-8")
        finally:
            stream.close()

    def file_fingerprint(self, path: str) -> list[tuple[str, int, int]]:
        """(path, length, modification time) of every file under ``path``."""
        fs = self._fs(path)
        it = fs.listFiles(self._path(path), True)
        out = []
        while it.hasNext():
            status = it.next()
            out.append((str(status.getPath().toString()), int(status.getLen()),
                        int(status.getModificationTime())))
        return sorted(out)


def write_table(df: DataFrame, path: str) -> None:
    """Write a complete table to a new folder (Parquet); never overwrites."""
    df.write.mode("errorifexists").format("parquet").save(path)


def append_table(df: DataFrame, path: str, columns: list[str]) -> None:
    """Append rows into the named columns of an existing Parquet table; the
    table's other columns are NULL for the new rows."""
    existing = df.sparkSession.read.parquet(path).schema
    chosen = {c: df[c] for c in columns}
    row = [chosen[f.name].cast(f.dataType).alias(f.name) if f.name in chosen
           else F.lit(None).cast(f.dataType).alias(f.name) for f in existing.fields]
    df.select(*row).write.mode("append").parquet(path)
