"""Session helpers: sane defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "sluice", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution, skew-join splitting and UTC time.

    Stream state (deduplication keys, running totals) lives in RocksDB, which
    keeps it on local disk and checkpoints it incrementally, so state larger
    than executor memory does not fail a query.  On a cluster the master and
    most settings come from the launcher; these defaults only fill gaps.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def runs_locally(master: str) -> bool:
    """Whether driver and executors are one process."""
    return master == "local" or master.startswith("local[")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster must name a shared folder there.  Only a local session gets a
    fresh private folder when nothing is set.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not runs_locally(spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="sluice-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def write_shared_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write ``data`` to ``path`` on the folder's file system (local, HDFS, object store).

    Goes through Hadoop's ``FileSystem`` so a shared folder named by a URI is
    written where the executors can read it.  The bytes land in a unique
    part file first and are renamed into place; if another writer got there
    first, its copy is kept.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        return
    part = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.part")
    out = fs.create(part, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    if not fs.rename(part, target):
        fs.delete(part, False)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of this application.

    Operators that run Python on executors (pandas, Arrow or table
    functions) call this first.  The package is zipped once, in memory, into
    the shared checkpoint folder and added with ``addPyFile``; a cluster that
    installs the package on every node loses nothing by it.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import hashlib
    import io
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    files = sorted(os.path.join(d, f) for d, _, fs in os.walk(pkg_dir) for f in fs
                   if f.endswith(".py"))
    digest = hashlib.sha1()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for f in files:
            with open(f, "rb") as fh:
                content = fh.read()
            digest.update(f.encode() + content)
            zf.writestr(os.path.relpath(f, os.path.dirname(pkg_dir)), content)
    root = ensure_checkpoint_dir(spark).rstrip("/")
    target = f"{root}/sluice-{app}-{digest.hexdigest()[:12]}.zip"
    write_shared_file(spark, target, buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)

