"""Where jobs keep their work: the shared checkpoint folder and the publishing database."""

import re

from pyspark.sql import SparkSession

# Catalog database that receives published tables and views.
DEFAULT_DATABASE = "order_marts"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.sparkContext.getConf().get(key, None)
    if not value:
        value = spark.conf.get(key, None)
    return value or None


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder on storage every executor sees, under ``spark.checkpoint.dir``.

    The cluster names that folder.  Only a local session may leave it unset and then
    keeps its work under the warehouse folder; elsewhere that could be a folder of one
    machine, so a cluster without the setting is an error.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return "/".join([root.rstrip("/"), *parts])


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


_SHIPPED: set[str] = set()

# Rows go to Python workers in batches of a number of rows; long texts need a bound in bytes, too.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES_DEFAULT = "4m"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor, and keep the batches
    that they are sent small unless the session sets a size of its own.

    Jobs that run Python on executors (pandas UDFs) need the package there.  When
    it is not installed cluster-wide, it is zipped in memory, written once (named
    by its content hash) into the shared checkpoint folder and registered like
    ``--py-files``, so every executor fetches the same archive.
    """
    import hashlib
    import io
    import os
    import zipfile

    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, BATCH_BYTES_DEFAULT)
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if not os.path.isdir(package_dir):  # already running from an archive
        _SHIPPED.add(app)
        return
    root = os.path.dirname(package_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(package_dir)):
            for f in sorted(files):
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    info = zipfile.ZipInfo(os.path.relpath(full, root), date_time=(1980, 1, 1, 0, 0, 0))
                    with open(full, "rb") as fh:
                        zf.writestr(info, fh.read())
    data = buf.getvalue()
    target = shared_dir(spark, "pyfiles", f"ordermart-{hashlib.sha1(data).hexdigest()[:16]}.zip")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
    _SHIPPED.add(app)
