"""What a session needs before the operators of this package run on it."""

from __future__ import annotations

import gc
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir

_served: set[str] = set()


def prepare(spark: SparkSession) -> None:
    """Set the checkpoint folder and give Python workers this package.

    The package is sent once per application, so workers need no install of it."""
    checkpoint_dir(spark)
    package, sc = Path(__file__).resolve().parents[1], spark.sparkContext
    if sc.applicationId in _served or not package.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="run-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _served.add(sc.applicationId)


def release(spark: SparkSession) -> None:
    """Free the disk space of finished steps. Spark deletes the files of a shuffle when
    the driver's garbage collection finds that no table refers to it any more, which
    can take half an hour on a driver with little to do."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new path in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


class Scratch:
    """Tables written to the shared checkpoint folder, deleted on leaving. They take
    a fraction of the space of a checkpoint, which isn't compressed."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.tables = spark, scratch_folder(spark, name), 0

    def __enter__(self) -> Scratch:
        return self

    def keep(self, table: DataFrame) -> DataFrame:
        """``table`` as written; its lineage ends here."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        table.write.parquet(path)
        return self.spark.read.parquet(path)

    def __exit__(self, *error) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
