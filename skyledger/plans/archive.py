"""Archive fully superseded payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import audits
from skyledger.operators.joins import IdSet
from skyledger.sources.warehouse import Warehouse

LIVE_PAYLOADS = "live_payloads"
ARCHIVED_PAYLOADS = "archived_payloads"
PAYLOAD_USAGE = "payload_usage"


def archive_superseded(payloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write each payload, unchanged, to the live or archive table and return the payload usage report.

    The live table alone produces the same current, best daily and best hourly rows as the full input.
    """
    usage_df = (
        warehouse.table(PAYLOAD_USAGE)
        .replace(audits.compute_payload_usage(payloads))
        .read()
    )
    # In a daily feed nearly every payload remains the latest for its first day, so the archived ids are the smaller set.
    archived_ids = IdSet(usage_df.filter(F.col("tier") == audits.ARCHIVE).select("id"))
    live_table, archive_table = tables = warehouse.table(
        LIVE_PAYLOADS
    ), warehouse.table(ARCHIVED_PAYLOADS)
    with warehouse.together(tables):
        live_table.replace(archived_ids.drop(payloads, "id"))
        archive_table.replace(archived_ids.keep(payloads, "id"))
    return usage_df
