"""Spark session settings the warehouse jobs are designed for.

Adaptive execution re-plans at runtime: it coalesces small shuffle partitions,
splits the partition of a hot join key (one host or neighbourhood may hold a
large share of rows), and turns a join into a broadcast when a shuffled side
turns out small. Timestamps are read and written in UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Runtime SQL settings every job applies to the session it runs in. The cleaning
# projections over 20+ text columns generate large methods; above 8000 bytes of
# bytecode the JVM never JIT-compiles a method, so such stages are split into
# per-operator code instead of one huge whole-stage method.
#
# Extracts repeat their texts so much that a row takes about 25 bytes in Parquet
# and several hundred in memory. Scans are cut small enough that a task can group
# or sort its rows without spilling, and rows are written to the open files of
# their partitions (months) rather than sorted by partition first.
JOB_CONF: dict[str, str] = {
    "spark.sql.files.maxPartitionBytes": "32MB",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.files.maxPartitionBytes": "32MB",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder.

    ``shuffle_partitions`` should give partitions of roughly 128-256 MB at the
    largest shuffle (about total shuffle bytes / 200 MB); adaptive execution
    coalesces them when a stage is smaller.
    """
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder


def local_session(cores: int = 8, app_name: str = "roost", memory: str = "16g") -> SparkSession:
    """A local session for development and tests (no web UI).

    In local mode the driver JVM runs every task, so its heap is the only
    memory setting that matters; it takes effect when this call starts the JVM.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    return configure(builder, shuffle_partitions=cores).getOrCreate()


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on for speed (not for results).

    Also points the context's reliable checkpoints at ``spark.checkpoint.dir``
    when the cluster names that folder but the context has none yet.
    """
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return spark
