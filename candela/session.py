"""Session settings the jobs in this package are written for.

The jobs run on any SparkSession, but they rely on a few settings:

* the session time zone is UTC, so ``timestamp`` columns (broker times,
  fetch times) render the same everywhere; local wall-clock candle times are
  ``timestamp_ntz`` and never shift;
* adaptive query execution is on, so joins against small derived tables
  (per-minute counts, chunk summaries, market lists) become broadcast joins
  only when their measured size allows it, and skewed shuffle partitions are
  split at run time.
"""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


#: The folders that this process made for staged tables.
_staged: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def build_session(master: str | None = None, app_name: str = "candela",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs need on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints and tables written only to cut lineage go below it.
    A session with a ``local`` master, whose tasks all run in one process, gets a
    fresh temporary folder when the setting is missing. Anywhere else a missing
    setting is an error, because executors cannot see each other's folders.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for "
                               "checkpoints and staged tables")
        path = tempfile.mkdtemp(prefix="candela-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table that a job wrote; empty where the job had nothing to write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def staged(df: DataFrame, name: str, **options) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Cuts the lineage: what follows reads the files, also after an executor is
    lost, and reads only the columns it needs. The schema is kept, so an empty
    result reads back as an empty table. ``options`` are those of the writer. Spark's
    process removes the folder when it ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/candela/staged/{name}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    table = spark.read.schema(df.schema).parquet(path)
    _staged[table] = folder
    return table


def discard(table: DataFrame) -> None:
    """Remove the files of a table from :func:`staged` before Spark's process ends.

    Only for tables that nothing will read again, not even a result that isn't computed yet.
    """
    folder = _staged.pop(table)
    folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def checkpointed(df):
    """``df.checkpoint()`` into the shared folder named by ``spark.checkpoint.dir``."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Jobs with Python tasks (streaming state, the history-API source) need
    ``candela`` on the executors. Clusters usually install it or pass it
    with ``--py-files``; otherwise this zips the installed package and adds it
    with ``addPyFile``, which Spark copies to every executor.

    Also limits the rows and bytes that Spark hands to Python at once: a row can hold a long text.
    """
    import os
    import tempfile
    import zipfile

    import candela

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    if spark.conf.get("candela.package.shipped", "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(candela.__file__))
    fd, zip_path = tempfile.mkstemp(prefix="candela-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(zip_path)
    spark.conf.set("candela.package.shipped", "true")
