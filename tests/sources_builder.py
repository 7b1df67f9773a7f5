"""Write small source tables, built row by row in a test, with the declared
schemas; unspecified columns are NULL."""

import datetime as dt
import os
from decimal import Decimal

from rxlens.sources.schemas import SOURCE_SCHEMAS


def _coerce(value, dtype):
    name = dtype.simpleString()
    if value is None:
        return None
    if name.startswith("decimal"):
        return Decimal(str(value))
    if name == "date" and isinstance(value, str):
        return dt.date.fromisoformat(value)
    if name.startswith("timestamp") and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def write_sources(spark, folder, tables):
    """``tables`` maps a source name to a list of dicts; every declared source
    is written (empty when not given)."""
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
