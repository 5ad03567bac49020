"""Exact order statistics without sending a whole column to one task.

Spark's exact ``percentile`` merges every distinct value into one aggregation
buffer on a single task. For customer-sized columns that does not scale, so
exact ranks are found by narrowing: a ``percentile_approx`` sketch (bounded
memory, fully partial-aggregated) brackets the wanted rank, an exact count
places the bracket, and the search repeats inside the bracket. Each round
shrinks the candidate band by about ``accuracy / 4``; once a band holds at
most ``collect_limit`` values it is sorted on the driver. Every round is one
or two aggregate jobs over the column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_ROUNDS = 16


def _band(lo, hi):
    v = F.col("v")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (v >= F.lit(lo))
    if hi is not None:
        cond = cond & (v <= F.lit(hi))
    return cond


def order_statistics(
    df: DataFrame,
    column: str,
    ranks,
    *,
    collect_limit: int = 4096,
    accuracy: int = 10000,
) -> dict:
    """The exact values at 0-based ``ranks`` of the ascending non-null ``column``.

    Returns ``{rank: value}``. Ties are values like any other: the value at a
    rank is well defined. Raises ``ValueError`` for a rank outside the data.
    """
    data = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    # Per rank: [lo, hi, number of values strictly below lo].
    state = {r: [None, None, 0] for r in sorted(set(int(r) for r in ranks))}
    answers: dict = {}
    for _ in range(_MAX_ROUNDS):
        pending = [r for r in state if r not in answers]
        if not pending:
            return answers
        sizes = data.agg(
            *[F.count_if(_band(state[r][0], state[r][1])).alias(f"n{i}") for i, r in enumerate(pending)]
        ).first()
        narrow, small = [], {}
        for i, r in enumerate(pending):
            lo, hi, below = state[r]
            n_band, k = sizes[i], r - below
            if k < 0 or k >= n_band:
                raise ValueError(f"rank {r} is outside the {column} values")
            if n_band <= collect_limit:
                small.setdefault((lo, hi), []).append((r, k))
            else:
                margin = 2.0 * n_band / accuracy + 1.0
                p_lo = max(0.0, (k - margin) / n_band)
                p_hi = min(1.0, (k + margin) / n_band)
                narrow.append((r, p_lo, p_hi))
        # Ranks whose band is small enough are answered from one sorted collect per band.
        for (lo, hi), wanted in small.items():
            top = max(k for _, k in wanted) + 1
            values = [row.v for row in data.where(_band(lo, hi)).orderBy("v").limit(top).collect()]
            for r, k in wanted:
                answers[r] = values[k]
        if not narrow:
            continue
        bounds = data.agg(
            *[
                F.percentile_approx(
                    F.when(_band(state[r][0], state[r][1]), F.col("v")), [p_lo, p_hi], accuracy
                ).alias(f"b{i}")
                for i, (r, p_lo, p_hi) in enumerate(narrow)
            ]
        ).first()
        placed = data.agg(
            *[
                x
                for i, (r, _, _) in enumerate(narrow)
                for x in (
                    F.count_if(_band(state[r][0], state[r][1]) & (F.col("v") < F.lit(bounds[i][0]))).alias(f"below{i}"),
                    F.count_if(_band(bounds[i][0], bounds[i][1]) & _band(state[r][0], state[r][1])).alias(f"inside{i}"),
                )
            ]
        ).first()
        for i, (r, _, _) in enumerate(narrow):
            lo, hi, below = state[r]
            new_lo, new_hi = bounds[i]
            k_new = r - below - placed[f"below{i}"]
            if 0 <= k_new < placed[f"inside{i}"]:
                if new_lo == new_hi:
                    answers[r] = new_lo
                state[r] = [new_lo, new_hi, below + placed[f"below{i}"]]
            elif k_new < 0:
                state[r] = [lo, new_hi, below]
            else:
                state[r] = [new_lo, hi, below + placed[f"below{i}"]]
    if len(answers) < len(state):
        raise RuntimeError(f"order statistics of {column} did not converge")
    return answers


def interpolated_quantiles(df: DataFrame, column: str, probabilities, count: int) -> list:
    """Quantiles by linear interpolation at position p*(count-1) of the ascending values."""
    if count == 0:
        return [None for _ in probabilities]
    positions = [p * (count - 1) for p in probabilities]
    ranks = {int(pos // 1) for pos in positions} | {min(int(-(-pos // 1)), count - 1) for pos in positions}
    values = order_statistics(df, column, ranks)
    out = []
    for pos in positions:
        lo_rank = int(pos // 1)
        hi_rank = min(lo_rank + 1, count - 1)
        frac = pos - lo_rank
        lo_v, hi_v = float(values[lo_rank]), float(values[hi_rank] if frac > 0 else values[lo_rank])
        out.append(lo_v + (hi_v - lo_v) * frac)
    return out
