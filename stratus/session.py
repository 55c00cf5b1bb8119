"""Session construction and the shared folder used for checkpoints and staged tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic, adaptive execution (partition
# coalescing, skew splitting, runtime broadcast conversion) and the Arrow data path.
# Shuffle partitions start high and are coalesced at run time to about 128 MB each, and
# scan splits are 256 MB, so a task's input fits executor memory at any table size.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Running totals keep one state row per station-day with no watermark (late data
    # must still count), so state grows with history: keep it in RocksDB, off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "stratus",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or return) a session with the library's settings.

    On a cluster, pass no ``master`` and let ``spark-submit`` decide; size
    ``spark.sql.shuffle.partitions`` for the data (AQE coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh temporary
    folder; on a cluster the setting is required, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="stratus-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for staged tables and stream state."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (a staged copy).

    Uses the Hadoop file system of the path, so it works on any shared storage.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file on any shared storage. It appears whole or not at all."""
    jvm = spark.sparkContext._jvm
    target, started = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{path}.{uuid.uuid4().hex}.tmp"))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(started)
    out.write(text.encode())
    out.close()
    fs.rename(started, target)


def _text(fs, path) -> str:
    stream = fs.open(path)
    text = bytes(stream.readAllBytes()).decode()
    stream.close()
    return text


def read_texts(spark: SparkSession, folder: str) -> dict[str, str]:
    """The small text files that ``write_text`` finished in a folder, by name; none if it is missing."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    texts = {}
    for status in fs.listStatus(root) if fs.exists(root) else ():
        name = status.getPath().getName()
        if not name.endswith(".tmp"):
            texts[name] = _text(fs, status.getPath())
    return texts


def newest_text(spark: SparkSession, folder: str) -> tuple[str | None, str | None]:
    """Name and text of the last file, by name, that ``write_text`` finished in a folder; None without any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in (fs.listStatus(root) if fs.exists(root) else ())]
    name = max((name for name in names if not name.endswith(".tmp")), default=None)
    return name, name and _text(fs, jvm.org.apache.hadoop.fs.Path(root, name))
