"""Spark session settings and the shared work folder.

The analytics are plain DataFrame plans; these settings are what they rely on:
UTC session time (bar times are zone-less UTC), adaptive execution (runtime
broadcast of small per-symbol tables, skew splitting of hot keys, partition
coalescing) and Arrow for the few grouped Python passes.
"""

from __future__ import annotations

import hashlib
import pkgutil
import uuid
from functools import cache
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming counts keep one state row per key; RocksDB keeps that state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "barlytics",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings on an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Jobs that materialise intermediate tables or keep
    streaming state need it; there is no machine-local fallback.
    """
    d = spark.sparkContext.getCheckpointDir() if hasattr(spark.sparkContext, "getCheckpointDir") else None
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return d.rstrip("/")


def kept_root(spark: SparkSession) -> str:
    """The folder for tables that later sessions go on with, in the shared checkpoint folder."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    return f"{d.rstrip('/') if d else checkpoint_root(spark)}/barlytics"


@cache
def code_version() -> str:
    """Digest of the library's source. Tables kept from another version of it are left alone and built anew."""
    import barlytics

    digest = hashlib.sha256()
    for part in ("functions", "operators", "sources", "streaming"):
        for module in pkgutil.iter_modules([f"{p}/{part}" for p in barlytics.__path__], f"barlytics.{part}."):
            digest.update((find_spec(module.name).loader.get_source(module.name) or "").encode())
    return digest.hexdigest()[:12]


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/barlytics/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting lineage.

    Used where several branches of a plan read the same expensive result, so
    that it is computed once and a lost executor does not force a recompute
    of everything upstream.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    # Read back with the written schema: partition values stay strings, never inferred as numbers.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of the files under ``path`` (names, sizes, modification times).

    Changes whenever the input is rewritten or appended to, so derived tables
    keyed by it are rebuilt exactly when their input changes.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    it = fs.listFiles(p, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:24]


def stored(spark: SparkSession, name: str, key: str, build) -> DataFrame:
    """Read the table ``name`` for ``key`` from the shared folder, building it once per version of the code if absent.

    ``build`` returns the DataFrame to store. The table is complete once
    Spark's commit marker (``_SUCCESS``) exists; an interrupted write is
    simply rebuilt.
    """
    path = f"{checkpoint_root(spark)}/barlytics/{name}/{key}-{code_version()}"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not marker.getFileSystem(conf).exists(marker):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
