"""Reproducible Bernoulli sampling keyed on a row id.

``DataFrame.sample``/``sampleBy`` draw from a per-partition random stream, so the
sample changes when the input is split differently. Hashing the row id with the seed
gives every row its own fixed uniform draw: the same seed selects the same rows on
any cluster layout, and rows are chosen independently of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 52


def uniform_draw(row_id: Column, seed: int) -> Column:
    """A deterministic draw in [0, 1) for each row id."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), row_id)
    return (F.pmod(h, F.lit(_SCALE)) / F.lit(float(_SCALE))).cast("double")


def stratified_sample(df: DataFrame, stratum: str, id_col: str, fractions: dict | float,
                      seed: int) -> DataFrame:
    """Keep each row with the probability given for its stratum (one fraction or a dict)."""
    draw = uniform_draw(F.col(id_col), seed)
    if isinstance(fractions, dict):
        p = F.lit(0.0)
        expr = None
        for k, v in fractions.items():
            expr = (F.when(F.col(stratum) == F.lit(k), F.lit(float(v))) if expr is None
                    else expr.when(F.col(stratum) == F.lit(k), F.lit(float(v))))
        p = expr.otherwise(F.lit(0.0)) if expr is not None else p
    else:
        p = F.lit(float(fractions))
    return df.filter(draw < p)
