"""Netting of opposite movements (activations against reversals).

A movement carries a sign (+1 sale, -1 reversal). Netting runs level by
level: at each level the signs of the rows still alive are summed per
``(period, level value)`` and groups that cancel out (sum 0) are dropped.
The levels do not nest, so each needs its own pass over the survivors. At the
last level (the seller) only groups with a positive net ``n`` stay, and each
keeps its first ``n`` rows in a fixed order.

Rows move once per level: they are brought together by ``(period, level
value)``, summed and filtered in the same step, so what is shuffled grows with
the rows whatever their number. Levels with few values (``broad``) would leave
most tasks idle that way; their totals are added up where the rows are, and only
the cancelled groups are sent to them. The seller's net and the final cap come from
:func:`commispark.operators.ranking.position_in_group`, which stays balanced when
one seller holds a large share of the month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commispark.operators.ranking import position_in_group


@dataclass(frozen=True)
class NettingSpec:
    """How to net one kind of movement.

    ``sign``: integer sign column. ``levels``: key columns in netting order,
    the last one being the seller. ``period``: the month column that scopes
    every group. ``order``: row order of the per-seller cap as
    ``(column, ascending)`` pairs; ascending puts nulls first. ``broad``: levels
    with few values, such as the services on sale.
    """

    sign: str
    levels: tuple[str, ...]
    period: str
    order: tuple[tuple[str, bool], ...]
    broad: tuple[str, ...] = ()

    def order_columns(self) -> list[Column]:
        return [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last()
                for c, asc in self.order]

    def columns(self) -> list[str]:
        """All columns that netting itself uses."""
        return list(dict.fromkeys([self.period, *self.levels, self.sign, *(c for c, _ in self.order)]))


def _drop_cancelled(df: DataFrame, spec: NettingSpec, level: str) -> DataFrame:
    """Keep rows whose ``(period, level)`` group has a non-zero signed total."""
    if level in spec.broad:
        totals = df.groupBy(F.col(spec.period).alias("_p"), F.col(level).alias("_k")).agg(F.sum(spec.sign).alias("_net"))
        cancelled = F.broadcast(totals.where(F.coalesce("_net", F.lit(0)) == 0))
        return df.join(cancelled, df[spec.period].eqNullSafe(F.col("_p")) & df[level].eqNullSafe(F.col("_k")), "left_anti")
    total = F.sum(spec.sign).over(Window.partitionBy(spec.period, level))
    return df.withColumn("_net", total).where(F.col("_net") != 0).drop("_net")


def survivors(df: DataFrame, spec: NettingSpec, levels: int) -> DataFrame:
    """Rows that survive the first ``levels`` levels."""
    for level in spec.levels[:levels]:
        df = _drop_cancelled(df, spec, level)
    return df


def ranked_survivors(df: DataFrame, spec: NettingSpec, leave_out: list[str] | None = None) -> DataFrame:
    """Rows that survive all levels before the seller, with their place ``_pos`` in the seller's month and its net ``_net``.

    The columns ``leave_out`` are not stored with them.
    """
    rows = survivors(df, spec, len(spec.levels) - 1).drop(*leave_out or [])
    return position_in_group(rows, [spec.period, spec.levels[-1]],
                             spec.order_columns(), "_pos", {"_net": spec.sign})


def net_movements(df: DataFrame, spec: NettingSpec, columns: list[str] | None = None, keep_levels: bool = True) -> DataFrame:
    """Rows that survive netting (see module docstring).

    Rows are shuffled at nearly every level and stored once, with all their columns. If
    ``columns`` names the wanted ones, only these and the columns that netting
    uses travel and are returned. Without ``keep_levels``, a level that is not
    wanted travels no further than it is netted.
    """
    done = []
    if columns is not None:
        df = df.select(*dict.fromkeys([*spec.columns(), *columns]))
        if not keep_levels:
            done = [c for c in spec.levels[:-1] if c not in {spec.period, *columns, *(name for name, _ in spec.order)}]
    # Places start at 1, so sellers without a positive net keep nothing.
    return ranked_survivors(df, spec, done).where(F.col("_pos") <= F.col("_net")).drop("_pos", "_net")
