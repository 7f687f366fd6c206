"""Keep one row per key, chosen by an ordering, as a single aggregation.

``max_by``/``min_by`` over a struct of the wanted columns is aggregated partially on the
map side, so a key repeated millions of times (a hot account, redelivered copies) is
collapsed to one row per input partition before anything is shuffled. A window with
``row_number`` would instead ship every copy of the hot key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], cols: Sequence[str] | None,
          latest: bool, tiebreak: Sequence[str] = ()) -> DataFrame:
    keys = list(keys)
    cols = [c for c in (cols or df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    if tiebreak:
        # One struct, compared field by field: the ordering, then the tie-break
        # columns, then the rest. Carrying each column once keeps the shuffle narrow.
        rest = [c for c in cols if c not in tiebreak]
        row = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                       *[F.col(c) for c in tiebreak], *[F.col(c) for c in rest])
        chosen = F.max(row) if latest else F.min(row)
    else:
        order_expr = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
        value = F.struct(*[F.col(c) for c in cols])
        chosen = F.max_by(value, order_expr) if latest else F.min_by(value, order_expr)
    out = df.groupBy(*keys).agg(chosen.alias("_row"))
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
              cols: Sequence[str] | None = None, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Per key, the row with the greatest ``order`` (compared left to right).

    ``tiebreak`` columns decide between rows equal in ``order`` (greatest wins, nulls
    lowest), so the choice is the same in every job that reads the same rows.
    """
    return _pick(df, keys, order, cols, latest=True, tiebreak=tiebreak)


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
             cols: Sequence[str] | None = None, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Per key, the row with the least ``order``; ``tiebreak`` as in ``latest_by`` (least wins)."""
    return _pick(df, keys, order, cols, latest=False, tiebreak=tiebreak)
