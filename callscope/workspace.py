"""Where jobs keep checkpoints, sink output and intermediate tables.

On a cluster these must live in the shared folder named by ``spark.checkpoint.dir``, never on a
machine-local disk, because any executor or a restarted driver has to find them again.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every node can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/callscope/{name}-{uuid.uuid4().hex[:12]}"


# The folder in which jobs keep their space from run to run; without it every run has a new one.
SPACE_SETTING = "spark.callscope.space"


class JobSpace:
    """The folders and table store of a job: checkpoints, outputs and tables apart.

    The same folder always has the same database, so a later run continues where the last one stopped.
    """

    def __init__(self, spark: SparkSession, root: str):
        from callscope.sinks.tables import CatalogTables

        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoints = f"{self.root}/checkpoints"
        self.store = CatalogTables(spark, f"callscope_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}", f"{self.root}/tables")

    @classmethod
    def create(cls, spark: SparkSession, name: str) -> "JobSpace":
        """The job's lasting space if the session names a folder for it, else a new one."""
        lasting = spark.conf.get(SPACE_SETTING, None)
        return cls(spark, f"{lasting.rstrip('/')}/{name}" if lasting else run_folder(spark, name))

    def output(self, name: str) -> str:
        return f"{self.root}/out/{name}"
