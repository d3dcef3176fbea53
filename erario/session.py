"""Where jobs that write tables keep their output.

Jobs that write (the mart load, staging, streaming sinks) take their target
folder as an argument.  The query runners that only get a session and an
input folder put their output under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, in a fresh subfolder per run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured (tests, a laptop), a private
    folder is created and registered as the checkpoint folder.  On a cluster
    the setting is required, because executors must all see the folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="erario-work-")
        sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared work folder."""
    return f"{shared_work_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once into a fresh folder under the shared work folder and return it read back.

    This cuts the lineage in a way that survives lost executors, and the files' size tells Spark
    whether a later join may broadcast the table.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_model(spark: SparkSession, model: Model, label: str) -> Model:
    """Save ``model`` into a fresh folder under the shared work folder and return it loaded again, without its training summary.

    The summary of a model of two classes holds the session, which is sent to executors with the model.  That fails once
    anything in the session was observed while it was written.
    """
    path = new_run_dir(spark, label)
    model.write().save(path)
    return type(model).load(path)
