"""A SparkSession configured for the pipeline's workloads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    app: str = "careatlas",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    initial_partitions: int | None = None,
    advisory_partition_mb: int | None = None,
) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time.

    Adaptive query execution re-plans joins from measured sizes (broadcast
    when a side is small, sort-merge with skew splitting otherwise) and
    coalesces small shuffle partitions. ``checkpoint_dir`` is applied only
    when the session has none, so a cluster's shared setting always wins.

    For large inputs, ``initial_partitions`` sets how many partitions a
    shuffle starts with (about the shuffled bytes divided by the advisory
    size, so each fits in executor memory without spilling), and
    ``advisory_partition_mb`` the size adaptive execution coalesces towards.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if initial_partitions:
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(initial_partitions)
    if advisory_partition_mb:
        conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = f"{int(advisory_partition_mb)}m"
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
