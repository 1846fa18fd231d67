"""Default state store configuration for streaming queries. Session settings take precedence."""

from pyspark.sql import SparkSession

from routetally.session import is_single_machine

# Use RocksDB because state may exceed the executor heap. Each batch still checkpoints only its changelog.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the streaming state defaults that do not conflict with the session's configuration."""
    defaults = _defaults_if_compatible(spark, ROCKSDB_STATE_CONF)
    if not is_single_machine(spark):
        return defaults
    # Every partition checkpoints its state each batch, and one machine gains nothing from more partitions than cores.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return defaults | _defaults_if_compatible(spark, shuffle_conf)


def _defaults_if_compatible(
    spark: SparkSession, defaults: dict[str, str]
) -> dict[str, str]:
    """Return ``defaults``, or an empty dict if the session sets any of them to a different value."""
    return (
        defaults
        if all(spark.conf.get(key, value) == value for key, value in defaults.items())
        else {}
    )
