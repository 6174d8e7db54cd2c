"""Where jobs keep the tables, stores and checkpoints they write.

Jobs that store results (trip targets, staging tables, embedding stores,
stream checkpoints) write below the shared folder named by the session's
``spark.checkpoint.dir``. On a cluster that folder is shared storage, so a
lost executor or a restarted driver finds the same files. Each job run takes
a fresh sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir``.

    A session running in local mode without the setting gets a new folder
    of its own (one machine, so local storage is shared by every task); any
    other session must name a shared folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loadstone-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor and the driver can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    return f"{shared_root(spark)}/loadstone/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written below the shared folder and read back: computed once, and
    of a size that later joins know."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def run_database(spark: SparkSession, job: str) -> tuple[str, str]:
    """Create a fresh database for one run of ``job``.

    Returns ``(database name, folder)``. Tables created in the database
    without a location live in the folder.
    """
    from loadstone.operators.tables import create_namespace

    folder = run_folder(spark, job)
    name = re.sub(r"[^a-z0-9_]", "_", f"{job}_{os.path.basename(folder)}".lower())
    create_namespace(spark, name, folder)
    return name, folder


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``loadstone`` importable in Python workers of a local session.

    Jobs that run Python inside tasks (pandas functions) call this. In local
    mode the package is zipped once and added with ``addPyFile``; on a
    cluster the package is deployed with the application (``--py-files`` or
    installed on the nodes), so nothing is written here.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="loadstone-py-"), "loadstone.zip")
    with zipfile.ZipFile(out, "w") as z:
        for dirpath, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(sc.applicationId)
