"""Spark session settings that the jobs rely on."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # By default, AQE skips skew join optimization if it adds a shuffle. One chain customer or
    # top-selling product can account for a third of a fact table, so the shuffle is worth it.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Intervals explode into daily rows after the last shuffle, so small partitions can be costly.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

WAREHOUSE_SETTINGS = {
    **JOB_SETTINGS,
    # One open writer per month or week partition lets a task skip the sort before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Codes and dates expand to 20x their Parquet size when sorted or hashed. Spark's default of
    # 128 MB of input per task would grow to gigabytes and spill to disk.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}

# Sales data expands to about 4x its Parquet size when shuffled.
INPUT_BYTES_PER_PARTITION = 4 << 20
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A full build compiles several hundred stages; the default cache holds one hundred.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a call site for every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The query plan is rendered for listeners after every stage, and the default mode is verbose.
    "spark.sql.ui.explainMode": "simple",
}

# Settings for local mode, where jobs run as thousands of small tasks. Each task would otherwise
# allocate and zero memory pages of up to 64 MB.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "256k",
    # A single user needs no isolation, which makes codegen query the class server for every name.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
    ),
}


def create_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. ``master`` defaults to the spark-submit value."""
    settings = {"spark.app.name": "routemart", **SESSION_SETTINGS}
    if master:
        settings["spark.master"] = master
        settings |= LOCAL_SETTINGS if master.startswith("local") else {}
    settings.update(conf or {})
    return prepare_session(SparkSession.builder.config(map=settings).getOrCreate())


def prepare_session(
    spark: SparkSession, settings: Mapping[str, str] = JOB_SETTINGS
) -> SparkSession:
    """Apply ``settings`` as defaults, without overriding values already set on ``spark``."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_initial_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    return int(
        spark.conf.get(
            _INITIAL_PARTITIONS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
        )
    )


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the initial shuffle partition count if it is too low for the input size.

    AQE coalesces small partitions, but never splits the partitions of an aggregation.
    """
    required_partitions = input_bytes // INPUT_BYTES_PER_PARTITION
    if required_partitions > get_initial_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS_SETTING, required_partitions)
