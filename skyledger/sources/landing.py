"""Landing zone for API responses, stored as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from skyledger.schemas import RESPONSES

CORRUPT_LINE_COLUMN = "corrupt_line"

_LANDING_SCHEMA = StructType(
    [*RESPONSES.fields, StructField(CORRUPT_LINE_COLUMN, StringType())]
)
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def save_responses(responses: DataFrame, landing_dir: str) -> None:
    """Append responses to the landing directory, one per line. Newlines in a body are preserved by escaping."""
    responses.write.mode("append").json(landing_dir, timestampFormat=_TIMESTAMP_FORMAT)


def stream_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream responses from the landing directory. Malformed lines are captured in ``corrupt_line``."""
    return spark.readStream.json(
        landing_dir,
        _LANDING_SCHEMA,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT_LINE_COLUMN,
    )
