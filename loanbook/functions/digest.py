"""A short stand-in for a whole row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str]) -> Column:
    """16 bytes that two rows share only if they agree in every one of ``columns``, NULLs included.

    Each value is preceded by its length, so no two rows give the same text.
    """

    def marked(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.left(F.sha2(F.concat(*[marked(c) for c in columns]), 256), F.lit(32)))
