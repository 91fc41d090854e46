"""Session settings and the shared folder where jobs write their tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session setting naming the folder where jobs write tables (splits, ranges, models, ...).
# When unset, tables go below the cluster's shared checkpoint folder.
TABLES_DIR_CONF = "spark.tidemark.tablesDir"


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs assume.

    AQE re-plans joins and coalesces small shuffles at run time; the session time zone is UTC
    because every timestamp in the inputs is UTC wall time; Arrow carries the batches handed
    to Python model kernels.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def tables_dir(spark: SparkSession) -> str:
    """Folder for written tables: the explicit setting, else ``<spark.checkpoint.dir>/tidemark``."""
    explicit = spark.conf.get(TABLES_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        raise RuntimeError(
            "no shared folder for written tables: set spark.checkpoint.dir (a folder every "
            f"executor can reach) or {TABLES_DIR_CONF}")
    return shared.rstrip("/") + "/tidemark"


def fingerprint(*parts) -> str:
    """Short stable digest of a job's inputs and parameters, used in table paths."""
    text = "\x1f".join(str(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


_CODE_DIGEST: list[str] = []


def code_digest() -> str:
    """Digest of this package's source, so tables written by other code versions are never reused."""
    if not _CODE_DIGEST:
        root = os.path.dirname(os.path.abspath(__file__))
        h = hashlib.sha1()
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith(".py"):
                    with open(os.path.join(folder, name), "rb") as fh:
                        h.update(name.encode("utf-8") + fh.read())
        _CODE_DIGEST.append(h.hexdigest()[:12])
    return _CODE_DIGEST[0]


def table_path(spark: SparkSession, name: str, *key_parts) -> str:
    """Path of table ``name`` for a given input/parameter fingerprint and code version."""
    return f"{tables_dir(spark)}/{name}/{fingerprint(code_digest(), *key_parts)}"


def write_table(df: DataFrame, path: str, **options) -> DataFrame:
    """Write ``df`` as Parquet once, with the writer's ``options``, and return the table read back.

    Paths carry the code version, input version and parameters, so a complete table already at
    ``path`` holds the same result and is reused; only a write that stopped half way (no
    ``_SUCCESS`` marker) is replaced. Reading back cuts the lineage: later steps and any
    recomputation after a lost executor start from the written files.
    """
    spark = df.sparkSession
    if not path_has_success(spark, path):
        df.write.mode("overwrite").options(**options).parquet(path)
    return spark.read.parquet(path)


def reuse_or_write(df_factory, spark: SparkSession, path: str, **options) -> DataFrame:
    """Return the table stored at ``path`` when a finished copy exists, else build and write it.

    A finished copy carries Spark's ``_SUCCESS`` marker, so a write that stopped half way is
    rebuilt rather than reused.
    """
    if path_has_success(spark, path):
        return spark.read.parquet(path)
    return write_table(df_factory(), path, **options)


def path_has_success(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed Spark write (works for any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def input_path(base_dir: str, table: str) -> str:
    """Location of a named input table below ``base_dir``."""
    return os.path.join(base_dir, f"{table}.parquet")


def read_input(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read a named Parquet input table below ``base_dir``."""
    return spark.read.parquet(input_path(base_dir, table))


def ship_package(spark: SparkSession, workdir: str) -> str:
    """Zip this package into ``workdir`` and add it to the session's Python path on every executor.

    Clusters usually ship the package at submit time (``--py-files``); this does the same for a
    session started from a plain Python process.
    """
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(workdir, "tidemark"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    return archive


def input_key(spark: SparkSession, path: str) -> str:
    """An input's path together with a digest of its files, for table fingerprints."""
    return f"{path}@{input_version(spark, path)}"


def latest_version(spark: SparkSession, base: str) -> tuple[int, str] | None:
    """Highest ``<base>/v=<n>`` folder holding a complete write, or None."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            n = int(name[2:])
            path = f"{base}/{name}"
            if path_has_success(spark, path) and (best is None or n > best[0]):
                best = (n, path)
    return best


def input_version(spark: SparkSession, path: str) -> int:
    """Digest of an input's files (path, size, modification time), so stored results follow changes.

    Spark lists the files, those in partition folders too, without reading them; their order plays
    no part.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    digest = F.sum(F.xxhash64("path", "length", F.col("modificationTime").cast("long")).cast("decimal(38,0)"))
    return int(files.agg(digest).first()[0] or 0)


def stored(spark: SparkSession, name: str, src: str, build, *params) -> DataFrame:
    """Result of ``build()`` written once per input version and parameters, then read back."""
    return reuse_or_write(build, spark, table_path(spark, name, src, input_version(spark, src), *params))
