"""As-of lookups: for each row, the latest earlier row of another table.

Both tables go onto one line ordered by key and time. The line is cut into ranges of equal size,
wherever they fall, so neither a busy hour nor a busy key lands in one task. Inside a range
the latest point so far is carried along, and each range starts with what the ranges before it
hand over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.operators.prefix import ranged, running_max


def as_of(queries: DataFrame, points: DataFrame, at: str, time: str, carry, by=(), tie: str | None = None,
          inclusive: bool = True) -> DataFrame:
    """``queries`` with the ``carry`` columns of the latest point at or before each row's ``at``.

    ``time`` orders the points, and of several at one time the one with the largest ``tie`` counts.
    With ``inclusive=False`` a point must lie strictly before. ``by`` names columns that must be equal and
    never NULL. Rows without such a point, or with a NULL ``at``, get NULLs. ``at`` and ``time`` are of one type.
    """
    by, carry = list(by), list(carry)
    tied = F.col(tie) if tie else F.lit(None).cast("string")
    point = F.struct(F.col(time).alias("_t"), tied.alias("_tie"), *carry)
    row = F.struct(*queries.columns)
    found = points.where(F.col(time).isNotNull()).select(
        *by, F.col(time).alias("_t"), F.lit(1).alias("_kind"), tied.alias("_tie"), point.alias("_point")
    )
    asked = queries.select(
        *by, F.col(at).alias("_t"), F.lit(2 if inclusive else 0).alias("_kind"), row.alias("_row")
    )
    line = ranged(found.unionByName(asked, allowMissingColumns=True), *by, "_t", "_kind", "_tie")
    latest = running_max(line, "_point", ["_t", "_kind", "_tie"], F.col("part"), "_latest", partition=by)
    return latest.where(F.col("_kind") != 1).select("_row.*", *[F.col(f"_latest.{c}").alias(c) for c in carry])
