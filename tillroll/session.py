"""Session-level helpers: the shared work folder and lineage cuts.

Intermediate tables, stream state and exported files go under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared storage that every
executor and the driver can reach, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. It must be set: a cluster names its
    shared checkpoint storage there, and tests set their own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run's output, under the shared checkpoint folder.

    Each call returns a new, unused path, so runs never overwrite each other and
    nothing has to be cleared first.
    """
    return f"{checkpoint_root(spark)}/tillroll/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable checkpoint storage and cut its lineage.

    Used before iterative work (model fitting, several consumers of one
    expensive input): a lost executor then recomputes from the checkpoint,
    not from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")
