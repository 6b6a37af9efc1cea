"""Reload days whose files were re-uploaded by their senders, possibly with events removed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatehouse.operators.keyed import skew_join
from slatehouse.operators.partitions import list_partitions
from slatehouse.plans.landing.raw_zone import land_files
from slatehouse.plans.loading.raw import load_from_raw_zone
from slatehouse.schemas import build_schema
from slatehouse.sources.documents import with_parsed_records
from slatehouse.sources.scratch import temporary_table
from slatehouse.sources.warehouse import Warehouse


def reload_amended(
    warehouse: Warehouse, uploads: DataFrame, manifest: DataFrame, run_time: datetime
) -> DataFrame:
    """Land ``uploads``, and overwrite each day whose raw zone count then matches ``manifest``.

    An upload replaces its whole file, so only the latest readable upload per path is used. An
    unreadable upload is quarantined and removes no events. A day for which ``manifest`` declares no
    events is emptied if the raw zone has none either. Returns the status rows for the days.
    """
    is_readable = F.col("records").isNotNull().alias("is_readable")
    validated = with_parsed_records(uploads, build_schema()).select(
        "upload_no", "file_path", is_readable
    )
    with temporary_table(validated) as validated:
        unreadable = skew_join(
            uploads, validated.filter("NOT is_readable"), ["upload_no"], "left_semi"
        )
        warehouse.set_aside(
            "file_uploads", unreadable.withColumn("reason", F.lit("UNREADABLE_FILE"))
        )
        uploads_by_path = validated.filter("is_readable").groupBy("file_path")
        latest_uploads = uploads_by_path.agg(F.max("upload_no").alias("upload_no"))
        files = skew_join(uploads, latest_uploads, ["upload_no"], "left_semi")
        landed_days = land_files(
            warehouse, files, run_time, accept_late=True, order_by="upload_no"
        )
    days = {*landed_days, *list_partitions(manifest, "batch_id")}
    return load_from_raw_zone(
        warehouse,
        days,
        manifest,
        accept_late=True,
        replace_days=True,
        order=["record_no"],
    )
