"""Outbox table of new-report notifications for a mail service to consume. This module sends nothing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.keys import RFP_KEY
from meterloom.sinks.tables import Table

_SCHEMA = "utility string, rfp_name string, subject string, body string, attachment_path string"


class Outbox:
    """Stores one notification per report."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, _SCHEMA)

    def queue(self, reports: DataFrame) -> None:
        """Append a notification for each report (utility, RFP, ``report_path``) that is not already queued."""
        notifications = reports.select(
            *RFP_KEY,
            F.concat_ws("--", *RFP_KEY).alias("subject"),
            F.col("rfp_name").alias("body"),
            F.col("report_path").alias("attachment_path"),
        )
        new_notifications = notifications.join(
            self.read(), [*RFP_KEY, "attachment_path"], "left_anti"
        )
        if not self._table.exists() or not new_notifications.isEmpty():
            self._table.append(new_notifications)

    def read(self) -> DataFrame:
        """Return all queued notifications."""
        return self._table.read()
