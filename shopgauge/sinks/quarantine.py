"""Sink that splits the tracking feed into accepted and quarantined scans."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shopgauge.frames import union_by_name
from shopgauge.functions.sql import literal, named, value_if
from shopgauge.operators.tracking import PARCEL, USABLE
from shopgauge.sources.schemas import SCHEMAS
from shopgauge.sources.tables import read_if_exists

_ACCEPTED_SCHEMA = {
    "express_id": "string",
    "express_code": "string",
    "scanned_at": "bigint",
}
_QUARANTINE_SCHEMA = {**SCHEMAS["tracking_scans"], "verdict": "string"}


@dataclass(frozen=True)
class ScanQuarantineSink:
    """Writes accepted and quarantined scans to two partitions under `root` in a single pass."""

    spark: SparkSession
    root: str

    def write(self, validated_scans: DataFrame) -> None:
        """Overwrite both partitions with the output of `operators.tracking.validate_scans`."""
        is_valid = f"verdict = {literal(USABLE)}"
        routed_scans = validated_scans.selectExpr(
            *PARCEL,
            f"{value_if(is_valid, 'scanned_at')} AS scanned_at",
            f"{value_if(f'NOT {is_valid}', 'express_time')} AS express_time",
            "verdict",
            f"if({is_valid}, 'accepted', 'quarantine') AS output",
        )
        writer = routed_scans.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("output").parquet(f"{self.root}/scans")

    def accepted(self) -> DataFrame:
        """Read the valid scans, with timestamps in epoch seconds."""
        return read_if_exists(
            self.spark, f"{self.root}/scans/output=accepted", _ACCEPTED_SCHEMA
        )

    def quarantined(self) -> DataFrame:
        """Read the rejected scans with their raw values and the rejection reason in `verdict`."""
        return read_if_exists(
            self.spark, f"{self.root}/scans/output=quarantine", _QUARANTINE_SCHEMA
        )

    def counts(self) -> DataFrame:
        """Count the stored scans per carrier code and `verdict`."""
        accepted = self.accepted().selectExpr(
            "express_code", f"{literal(USABLE)} AS verdict"
        )
        return (
            union_by_name([accepted, self.quarantined()])
            .groupBy("express_code", "verdict")
            .agg(*named(scans="count(*)"))
        )
