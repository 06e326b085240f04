"""Session helpers: shared work folders and file-system checks.

Jobs that must cut lineage or write intermediate tables use the folder named
by ``spark.checkpoint.dir``, which on a cluster is shared storage.  When it is
unset we only make one up for a local-mode session (tests, notebooks).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables, set up if missing."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running a load")
        base = tempfile.mkdtemp(prefix="strata-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", base)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint base (not created yet)."""
    return f"{checkpoint_base(spark)}/strata-{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files of one folder into another; hidden files stay."""
    for name in list_names(spark, source):
        if not name.startswith(("_", ".")):
            p, fs = _fs(spark, f"{source}/{name}")
            if not fs.rename(p, _fs(spark, f"{target}/{name}")[0]):
                raise OSError(f"can't move {source}/{name} to {target}")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file, used to record that a step finished."""
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries (files and folders) directly under ``path``."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def read_small_text(spark: SparkSession, path: str) -> str:
    """Contents of a small file written by ``write_marker``."""
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


# Settings the jobs are designed for, for whoever builds the session (the
# library does not apply them; it only names a checkpoint folder for a
# local-mode session that has none).
RECOMMENDED_CONF = {
    # re-plan joins and partition counts from real sizes; split skewed join partitions
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # start wide and let adaptive execution coalesce; large inputs stay in memory-sized tasks
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    # filter a big join side with a bloom filter built from a selective small side
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # zone-free times are compared as written; the session zone never enters a result
    "spark.sql.session.timeZone": "UTC",
}
