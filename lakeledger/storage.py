"""Where the layers live.

Every layer table is written as Parquet under one root folder: the one named by ``spark.lakeledger.warehouse``,
which later sessions open again, or else a folder of this session under the cluster's shared
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets a temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_SETTING = "spark.lakeledger.warehouse"


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode.

    A folder named in the session's settings is also given to the SparkContext, so that
    ``DataFrame.checkpoint()`` writes there even when the setting was made after start-up.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="lakeledger-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return a scan of the written files.

    The result no longer depends on the executors that computed it, and later steps that read it
    several times do not compute it again.
    """
    path = f"{shared_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Warehouse:
    """Tables stored by layer and name under one root folder.

    Every write goes to a new folder, ``<root>/<layer>/<name>/build-<number>-<stamp>``, and readers take the last
    finished one, so results read from an earlier build stay readable and a stopped write is never seen.  The
    ``stamp`` says what a build was made from; ``find`` opens only builds that carry it.  Nothing is deleted here:
    old builds can go once no session reads them.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_root(spark)}/lakeledger-{uuid.uuid4().hex[:12]}").rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def new_build(self, layer: str, name: str, stamp: str = "") -> str:
        """The folder for the next build of a table or model."""
        taken = sub_folders(self.spark, self.path(layer, name), "build-")
        number = max((int(build.split("-")[1]) for build in taken), default=0) + 1
        return f"{self.path(layer, name)}/build-{number:06d}-{stamp}"

    def write(self, layer: str, name: str, df: DataFrame, partition_by: list[str] | None = None,
              stamp: str = "") -> DataFrame:
        """Store the table as a new build, register it as the view ``<layer>_<name>`` and return a scan of it."""
        path = self.new_build(layer, name, stamp)
        df.write.partitionBy(*(partition_by or [])).parquet(path)
        if partition_by and not sub_folders(self.spark, path, f"{partition_by[0]}="):
            df.limit(0).write.mode("append").parquet(path)  # a table without rows has no partitions to tell its columns
        return self._scan(layer, name, path)

    def find(self, layer: str, name: str, stamp: str) -> DataFrame | None:
        """The last finished build with this stamp, if there is one."""
        builds = [b for b in sub_folders(self.spark, self.path(layer, name), "build-", finished=True)
                  if b.split("-")[2] == stamp]
        return self._scan(layer, name, f"{self.path(layer, name)}/{max(builds)}") if builds else None

    def read(self, layer: str, name: str) -> DataFrame:
        """The last finished build, whatever it was made from."""
        last = max(sub_folders(self.spark, self.path(layer, name), "build-", finished=True))
        return self.spark.read.parquet(f"{self.path(layer, name)}/{last}")

    def _scan(self, layer: str, name: str, path: str) -> DataFrame:
        stored = self.spark.read.parquet(path)
        stored.createOrReplaceTempView(f"{layer}_{name}")
        return stored


def sub_folders(spark: SparkSession, folder: str, prefix: str, finished: bool = False) -> list[str]:
    """Names of the sub-folders of ``folder`` that begin with ``prefix``; on request only finished writes."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    pattern = hadoop.Path(folder, f"{prefix}*/_SUCCESS" if finished else f"{prefix}*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = [status.getPath() for status in fs.globStatus(pattern) or []]
    return sorted((path.getParent() if finished else path).getName() for path in paths)


def files_stamp(spark: SparkSession, paths: str) -> str:
    """A short text that changes when a file matching ``paths`` is added, removed or replaced."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    seen = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return hashlib.sha256(repr(tuple(seen)).encode()).hexdigest()[:16]
