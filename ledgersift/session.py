"""SparkSession setup for the CLI. The jobs themselves can run on any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh compiles several hundred codegen stages, many of which repeat across layers.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("ledgersift").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a session on the same SparkContext with the config of ``spark``, overridden by ``conf``."""
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **conf}.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session
