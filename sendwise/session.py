"""Session-level settings: where lineage is cut and where job outputs live.

Jobs that must materialise intermediate results (exact global ranks, model
artefacts, streaming sinks) write them under the shared folder that the cluster
names in ``spark.checkpoint.dir``.  When a session has no such folder (a bare
local session), one is chosen under the SQL warehouse directory, which is the
other location a Spark deployment treats as shared storage.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.sendwise.work.dir"
# Raise this when a stream's or log's stored layout changes, so that it starts anew.
LAYOUT_VERSION = "3"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints: ``spark.checkpoint.dir`` when set."""
    root = _conf(spark, "spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable directory and return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(shared_root(spark))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Folder for tables and models written by the jobs of this library."""
    explicit = _conf(spark, WORK_DIR_CONF)
    if explicit:
        return explicit.rstrip("/")
    return shared_root(spark) + "/sendwise-work"


def _code_version() -> str:
    """Hash of this package's source, so artefacts made by older code are not reused."""
    h = hashlib.sha1()
    root = os.path.dirname(os.path.abspath(__file__))
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
    return h.hexdigest()


def _fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """A short, stable tag for a directory of input tables and the code reading them.

    It changes when a table changes or the library does, so artefacts derived
    from an older copy of the data or code are not reused.  A table in one file
    is known by its size and time, a table in a folder by its files' number and
    total size, as stores of objects keep no times of folders.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    h = hashlib.sha1(fs.makeQualified(folder).toString().encode())
    h.update(_code_version().encode())
    for table in sorted(fs.listStatus(folder) if fs.exists(folder) else [], key=lambda t: t.getPath().getName()):
        if table.isFile():
            state = f"{table.getLen()}:{table.getModificationTime()}"
        else:
            files = fs.getContentSummary(table.getPath())
            state = f"{files.getLength()}/{files.getFileCount()}"
        h.update(f"{table.getPath().getName()}:{state}".encode())
    return h.hexdigest()[:16]


def dataset_work_dir(spark: SparkSession, tables_dir: str) -> str:
    """Per-dataset output folder: models, holdouts and reports of one input."""
    return f"{work_root(spark)}/{_fingerprint(spark, tables_dir)}"


def lasting_work_dir(spark: SparkSession, tables_dir: str) -> str:
    """Output folder of streams and logs: the same for a folder of tables whatever arrives in it."""
    place = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    return f"{work_root(spark)}/lasting-{hashlib.sha1(f'{LAYOUT_VERSION}:{place}'.encode()).hexdigest()[:16]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a directory of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Hadoop resolves for it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose writing has finished."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [found.getPath().getParent().getName() for found in fs.globStatus(done) or []]
