"""Stage tables: whole-table overwrites that readers never see half-written, and season appends.

Every stage table lives under a workspace root on shared storage. An overwrite writes a new
version folder and readers pick the newest version whose `_SUCCESS` marker exists, so a reader
either sees the previous table or the new one. A per-partition overwrite is a version folder that holds
only the partitions it touches; readers list the folders and open the newest version of each partition.
Appends add files to one partitioned folder; Spark commits each append as a unit. Nothing here deletes
files.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{6})$")
# Partition column above those of a table written by `overwrite_partitions`.
STAGE_VERSION = "stage_version"


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stage tables: the cluster's `spark.checkpoint.dir`.

    Only a local session without that setting gets a private folder of its own, which also becomes
    its checkpoint folder; on a cluster the setting must name shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for stage tables")
    root = tempfile.mkdtemp(prefix="courtline-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


class Files:
    """Minimal file-system access through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def matching(self, pattern: str) -> list[str]:
        """Full paths that match a pattern with wildcards."""
        p, fs = self._fs(pattern)
        return [s.getPath().toString() for s in fs.globStatus(p) or []]


class Workspace:
    """A set of named stage tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = Files(spark)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Workspace":
        """A new, empty workspace under the shared storage root, unique to this run."""
        return cls(spark, f"{storage_root(spark)}/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[int]:
        out = []
        for d in self._fs.list_dirs(self.path(name)):
            m = _VERSION.match(d)
            if m and self._fs.exists(f"{self.path(name)}/{d}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def exists(self, name: str) -> bool:
        return bool(self._versions(name)) or self._fs.exists(f"{self.path(name)}/data/_SUCCESS")

    def overwrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace table `name` with the rows of `df` and return the table as stored."""
        versions = [int(m.group(1)) for d in self._fs.list_dirs(self.path(name))
                    if (m := _VERSION.match(d))]
        nxt = (max(versions) + 1) if versions else 1
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{self.path(name)}/v{nxt:06d}")
        return self.read(name)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Add the rows of `df` to the appendable table `name`."""
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{self.path(name)}/data")

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Replace, for readers, only the partitions of table `name` that `df` has rows for.

        The rows become a version folder of their own, which readers look at once it is complete.
        Nothing is deleted. Rows are dealt out by partition first, so each has few files.
        """
        (df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
           .parquet(f"{self.path(name)}/data/{STAGE_VERSION}={time.time_ns()}"))

    def newest_partitions(self, name: str, partition_by: list[str]) -> list[str]:
        """Folders of the newest complete version of each partition."""
        data = f"{self.path(name)}/data"
        whole = {p.rsplit("/", 2)[1] for p in self._fs.matching(f"{data}/{STAGE_VERSION}=*/_SUCCESS")}
        newest: dict[str, str] = {}
        for path in sorted(self._fs.matching("/".join([data, f"{STAGE_VERSION}=*", *(f"{c}=*" for c in partition_by)]))):
            version, partition = path.rsplit(f"/{name}/data/", 1)[1].split("/", 1)
            if version in whole:
                newest[partition] = path
        return list(newest.values())

    def read_partitions(self, name: str, partition_by: list[str], schema: StructType | str) -> DataFrame:
        """The newest version of each partition of a table written by `overwrite_partitions`; older ones aren't read.

        `schema` has all columns, partition columns too. A table that was never written is empty.
        """
        paths = self.newest_partitions(name, partition_by)
        if not paths:
            return self.spark.createDataFrame([], schema)
        columns = self.spark.createDataFrame([], schema).columns
        return (self.spark.read.schema(schema).option("basePath", f"{self.path(name)}/data").parquet(*paths)
                .select(*columns))

    def read(self, name: str) -> DataFrame:
        versions = self._versions(name)
        if versions:
            return self.spark.read.parquet(f"{self.path(name)}/v{versions[-1]:06d}")
        return self.spark.read.parquet(f"{self.path(name)}/data")
