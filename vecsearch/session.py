"""Session helpers: shipping the package to Python workers and locating shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``vecsearch`` importable in Python workers, whatever their working directory.

    The package is zipped once per application and added with ``addPyFile``, which is how
    Spark distributes Python code to executors.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="vecsearch-pkg-")
    zpath = os.path.join(out_dir, "vecsearch.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    arc = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, arc)
    sc.addPyFile(zpath)
    _SHIPPED.add(app)


def ship_active() -> None:
    """Ship the package to the active session's workers, if there is an active session.

    A Python UDF records the session's Python files when the UDF column is created, so this
    runs before every UDF is built.
    """
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only a
    local-mode session without one gets a fresh folder of its own; a cluster must name one,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="vecsearch-ckpt-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def materialize(df):
    """Write ``df`` to the checkpoint folder and read it from there (eager ``checkpoint``).

    Used where a small derived table is read several times (a size check, a collect, a
    join back), so its lineage runs once and survives the loss of an executor.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/vecsearch/{name}/{uuid.uuid4().hex}"


def spread(df):
    """Round-robin a plain scan over the cores when it has fewer splits than cores (a small
    file scans as one), so CPU-heavy Python steps run on every core. A plan that already
    shuffles keeps its partitions."""
    if "Exchange" in df._jdf.queryExecution().executedPlan().toString():
        return df
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the ``<root>/<prefix>=<n>`` folders whose write committed (``_SUCCESS``)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(prefix + "="):
            if fs.exists(_fs(spark, f"{root}/{name}/_SUCCESS")[1]):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)
