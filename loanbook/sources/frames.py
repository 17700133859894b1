"""Small literal tables built inside the JVM.

``SparkSession.createDataFrame`` on a Python list plans a Python-side scan,
which starts Python workers when it runs; these helpers build the same small
tables from literals, so the plans stay in the JVM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table with ``schema`` and no rows."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def typed_literal(value, data_type: T.DataType):
    """A literal of ``data_type``; date-times are written as text first so that
    no time zone takes part in the conversion."""
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast(data_type)
    return F.lit(value).cast(data_type)


def literal_frame(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """A table holding ``rows`` (tuples in ``schema`` order) as literals."""
    if not rows:
        return empty_frame(spark, schema)
    structs = [
        F.struct(*[typed_literal(v, f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
