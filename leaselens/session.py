"""Spark session settings the jobs rely on, and the shared folder for lineage cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes. AQE re-plans joins from measured shuffle sizes (size-checked
# broadcast of small sides, skew-join splitting of hot complexes) and coalesces partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "leaselens",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the library's recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any.

    Registers it with the SparkContext so ``DataFrame.checkpoint()`` writes there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Keep a result that several branches of a job read: written to the shared folder in
    ``spark.checkpoint.dir`` when one is set (the lineage is cut, so a lost executor re-reads
    it instead of recomputing it), cached otherwise."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist()
