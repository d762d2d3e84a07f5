"""SparkSession configuration for this library. Any other classic (non-Connect) session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Meter reads compress to about ten bytes each, so the default 4 MB minimum split produces long-running tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # A publishing run has more stages than the default codegen cache holds, and many of them repeat.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # No job adds JARs, and a per-session class loader slows down compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("meterloom").config(
        map={**SESSION_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, which the library also uses for explicit repartitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
