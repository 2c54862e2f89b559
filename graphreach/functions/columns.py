"""Column expressions shared by the operators; all run in the JVM, inside generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 10  # scores are compared after rounding to this many decimals


def rounded_score(col: str | Column, decimals: int | None = SCORE_DECIMALS) -> Column:
    """A score as compared for ties: rounded half up to ``decimals`` (None keeps it exact)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, decimals) if decimals is not None else c


def md5_draw(trial: Column | str, modulus: int | Column) -> Column:
    """Reproducible draw for a trial number: first 8 hex digits of md5(decimal text) mod modulus."""
    t = F.col(trial) if isinstance(trial, str) else trial
    h = F.conv(F.substring(F.md5(t.cast("string")), 1, 8), 16, 10).cast("long")
    m = F.lit(modulus) if isinstance(modulus, int) else modulus
    return F.pmod(h, m.cast("long"))


def composite_key(cols: list[str], sep: str = ",") -> Column:
    """Text key joining the columns with ``sep``; a null part makes the key null.

    ``concat`` (not ``concat_ws``) so that a missing part is never silently skipped.
    """
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts)


def any_null(cols: list[str]) -> Column:
    return F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) == 1 if len(cols) > 1 \
        else F.col(cols[0]).isNull()
