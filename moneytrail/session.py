"""Spark session settings and the shared storage area of a session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zoneless minute times must not shift, and
# adaptive execution re-plans joins and partition counts from runtime sizes.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "moneytrail",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder where jobs keep stored tables and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``, so stored
    ledgers are found again by later applications. Without that setting the
    context's own checkpoint folder is used; only when neither is set, as in
    a local test session, a fresh private folder is created and registered.
    """
    sc = spark.sparkContext
    shared = sc.getConf().get("spark.checkpoint.dir", None)
    if shared:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared)
        return shared.rstrip("/")
    current = sc.getCheckpointDir()
    if not current:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="moneytrail-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def storage_path(spark: SparkSession, *parts: str) -> str:
    """A path under the session's storage root."""
    root = storage_root(spark)
    return "/".join([root, *[p.strip("/") for p in parts]])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file; readers see the old text or the new one, never a part.

    The text goes to a new file beside it, which then takes the marker's name
    in one step.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    target = fs.makeQualified(target)
    new = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"{target.getName()}.{uuid.uuid4().hex}")
    out = fs.create(new, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(new, target, options)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Read a marker file written by ``write_marker``; None when absent."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(jpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Size and modification time of input files, to tell stored results apart."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        jpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = jpath.getFileSystem(conf)
        if not fs.exists(jpath):
            parts.append(f"{p}:absent")
            continue
        summary = fs.getContentSummary(jpath)
        status = fs.getFileStatus(jpath)
        parts.append(f"{fs.makeQualified(jpath).toString()}:{summary.getLength()}:{status.getModificationTime()}")
    return "|".join(parts)
