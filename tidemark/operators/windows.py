"""Time windows over irregular series: patches, sliding chunks, lags and positional splits.

Membership of a reading in fixed-size windows is computed with closed-form bounds and a guarded
``sequence``/``explode``, so no interval join (which would plan as a nested loop) is needed and
rows never move between partitions for it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def n_patches(history: float, patch: float, stride: float) -> int:
    """Number of patches covering ``[0, history)``: ``ceil((H - P) / S) + 1``."""
    return int(math.ceil((history - patch) / stride)) + 1


def patch_bounds(t: Column, history: float, patch: float, stride: float) -> tuple[Column, Column]:
    """First and last patch index holding time ``t`` (patch i covers ``[i*S, i*S + P)``)."""
    m = n_patches(history, patch, stride)
    lo = F.greatest(F.lit(0), (F.floor((t - F.lit(patch)) / F.lit(stride)) + 1).cast("int"))
    hi = F.least(F.lit(m - 1), F.floor(t / F.lit(stride)).cast("int"))
    return lo, hi


def patch_ids(t: Column, history: float, patch: float, stride: float) -> Column:
    """Array of the patch indices holding ``t``; empty for ``t >= history`` or a gap between patches."""
    lo, hi = patch_bounds(t, history, patch, stride)
    return (F.when((t < F.lit(history)) & (lo <= hi), F.sequence(lo, hi))
            .otherwise(F.array().cast("array<int>")))


def single_patch_id(t: Column, history: float, patch: float) -> Column:
    """Patch index for tiling patches (stride = size): ``floor(t / P)`` below ``history``, else NULL."""
    return F.when(t < F.lit(history), F.floor(t / F.lit(patch)).cast("int"))


def chunk_bounds(t: Column, end: Column, history: float, horizon: float, n_chunks: Column):
    """Chunks ``k`` holding ``t``: chunk k covers ``[k*W, k*W + H + W)``, plus ``t = end`` when a
    chunk ends exactly at ``end``. Returns (lo, hi); no chunk when lo > hi."""
    span = history + horizon
    hi = F.least(n_chunks - 1, F.floor(t / F.lit(horizon)).cast("int"))
    lo_open = F.floor((t - F.lit(span)) / F.lit(horizon)).cast("int") + 1
    lo_end = F.ceil((t - F.lit(span)) / F.lit(horizon)).cast("int")
    lo = F.greatest(F.lit(0), F.when(t == end, lo_end).otherwise(lo_open))
    return lo, hi


def explode_chunks(obs: DataFrame, t_col: str, end: Column, history: float, horizon: float,
                   n_chunks: Column, k_name: str = "k") -> DataFrame:
    """One row per (chunk, reading) for every chunk holding the reading, with chunk index ``k``.

    The copies are made in place with ``explode``; a reading belongs to at most
    ``ceil((H + W) / W)`` chunks, which bounds the row growth.
    """
    t = F.col(t_col)
    lo, hi = chunk_bounds(t, end, history, horizon, n_chunks)
    ks = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    return obs.withColumn(k_name, F.explode(ks))


def extent_chunk_count(t_max: Column, history: float, horizon: float) -> Column:
    """Chunks of an entity running up to its last time: ``max(0, ceil((T - H) / W))``."""
    return F.greatest(F.lit(0), F.ceil((t_max - F.lit(history)) / F.lit(horizon)).cast("int"))


def span_chunk_count(span: float, history: float, horizon: float) -> int:
    """Chunks over one fixed span: ``max(0, floor((T - H - W) / W) + 1)``."""
    return max(0, int(math.floor((span - history - horizon) / horizon)) + 1)


def with_lag(obs: DataFrame, key_cols: list[str], order_col: str, value_cols: list[str],
             prefix: str = "prev_", seeds: dict[str, Column] | None = None) -> DataFrame:
    """Previous row's values within each key by ``order_col``.

    The first row of a key gets NULL, or the given seed expression for that column (for example a
    value joined from the end of an earlier window), which makes this a one-step shift.
    """
    w = Window.partitionBy(*key_cols).orderBy(order_col)
    for c in value_cols:
        lagged = F.lag(c).over(w)
        if seeds and c in seeds:
            lagged = F.when(F.row_number().over(w) == 1, seeds[c]).otherwise(lagged)
        obs = obs.withColumn(prefix + c, lagged)
    return obs


def time_point_rank(obs: DataFrame, entity_cols: list[str], t_col: str = "t",
                    rank_name: str = "tp_rank") -> DataFrame:
    """0-based rank of each distinct time point within its entity, and the entity's count ``n_tp``.

    The distinct points are ranked first and joined back, so all variables at one time share a rank.
    """
    points = obs.select(*entity_cols, t_col).distinct()
    w = Window.partitionBy(*entity_cols).orderBy(t_col)
    ranked = (points.withColumn(rank_name, F.dense_rank().over(w) - 1)
                    .withColumn("n_tp", F.count(F.lit(1)).over(Window.partitionBy(*entity_cols))))
    return obs.join(ranked, entity_cols + [t_col])


def linear_grid(start: float, stop: float, n: int) -> Column:
    """Array of ``n`` evenly spaced numbers from ``start`` to ``stop``, both included; one point is ``start``."""
    step = (stop - start) / max(1, n - 1)
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.lit(float(start)) + i * step)
