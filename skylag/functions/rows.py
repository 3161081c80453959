"""Row serialization helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECOND_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def serialize_for_hash(*columns: str) -> Column:
    """Serialize columns to JSON for hashing. Spark's hashes skip nulls, losing their positions."""
    return F.to_json(F.struct(*columns), _MICROSECOND_JSON_OPTIONS)
