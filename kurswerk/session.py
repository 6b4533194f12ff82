"""Session-level helpers: shared work folders and shipping the package to workers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_SHIPPED: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this must be set to shared storage. Only a local session
    without it gets a private folder, so that tests and laptops work.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage for this cluster"
        )
    root = tempfile.mkdtemp(prefix="kurswerk-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a table in a fresh folder under the shared
    checkpoint folder and return it read back, cutting its lineage.

    Used for small derived tables (parsed page fields, link lists) that a plan
    reads several times, so the work behind them is not redone per use. A
    written table takes one pass; an eager ``checkpoint()`` would compute the
    rows once to count them and again to save them.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def state_session(spark: SparkSession) -> SparkSession:
    """A session beside the given one whose streams keep their state on disk, and may keep several states
    per key; other streams keep their state store."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    return session


def ship_package(spark: SparkSession) -> None:
    """Make ``kurswerk`` importable by Python workers of a local session (once).

    Functions of the page-parsing pass and the model fit run on executors and
    are pickled by reference to this package.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        # on a cluster the package is deployed with the job (``--py-files`` or
        # an installed wheel); nothing is staged in a machine-local folder
        return
    key = f"{sc.applicationId}"
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="kurswerk-pyfiles-"), "kurswerk.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(key)
