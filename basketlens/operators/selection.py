"""Exact order statistics: the values at given positions of a column, per group.

Two passes find them, neither of which sorts or shuffles rows.  The first keeps a
quantile sketch per group, which tells within narrow bounds where each wanted
value must lie.  The second counts exactly: what lies between those cells adds up to
one number each, and only the values inside them reach the driver.  Where the
sketch was wrong, or a cell holds too much, the part in question is searched again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Key = tuple

SKETCH_SIZE = 2048       # ranks within about 0.2 % of the rows
GRID = 1000              # quantiles read from each sketch
MARGIN = 4               # grid steps by which the bounds reach beyond its position
FETCHED_ROWS = 20_000    # most rows of one cell whose values are fetched


def select_positions(long: DataFrame, value_col: str, group_cols: Sequence[str],
                     positions: Callable[[int], Sequence[int]] | dict[Key, Sequence[int]],
                     weight_col: str | None = None,
                     ) -> tuple[dict[Key, int], dict[Key, dict[int, tuple[float, int]]]]:
    """Values at 0-based positions of ``value_col`` (ascending, nulls and NaN ignored) per group.

    ``positions`` is a function of the group's row count or a dict of
    positions per group key.  With ``weight_col`` a row stands for that many
    rows.  Returns the row count per group and, per group and position, the
    value there and the number of rows with a strictly smaller value.
    """
    value = F.col(value_col).cast("double")
    weight = F.col(weight_col).cast("bigint") if weight_col else F.lit(1).cast("bigint")
    rows = long.select(*group_cols, value.alias("_v"), weight.alias("_w")).where("_v is not null and not isnan(_v)")
    totals, found = _search(rows, list(group_cols), positions)
    if not group_cols:
        return {(): totals.get((), 0)}, {(): found.get((), {})}
    return totals, found


def _same_group(keys: Sequence[str]) -> Column:
    """Joins rows to a table whose key columns are named ``_k0``, ``_k1`` and so on; null equals null."""
    return reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)], F.lit(True))


def _search(rows: DataFrame, keys: list[str], positions) -> tuple[dict[Key, int], dict[Key, dict[int, tuple[float, int]]]]:
    spark, types = rows.sparkSession, [f"_k{i} {rows.schema[k].dataType.simpleString()}" for i, k in enumerate(keys)]
    ranks = F.expr(f"array({', '.join(f'{i / GRID}D' for i in range(GRID + 1))})")
    sketched = rows.groupBy(*keys).agg(F.sum("_w").alias("n"), F.count(F.lit(1)).alias("rows"),
                                       F.kll_sketch_agg_double("_v", F.lit(SKETCH_SIZE)).alias("sketch"))
    stats = {tuple(r[:len(keys)]): r for r in sketched.where("n > 0").select(
        *keys, "n", "rows", F.kll_sketch_get_quantile_double("sketch", ranks).alias("grid")).collect()}
    totals = {key: r["n"] for key, r in stats.items()}
    wanted = {key: sorted({int(p) for p in (positions(n) if callable(positions) else positions.get(key, ())) if 0 <= p < n})
              for key, n in totals.items()}
    cells = {key: _cells(stats[key]["grid"], stats[key]["rows"], totals[key], ps) for key, ps in wanted.items() if ps}
    if not cells:
        return totals, {}
    table = spark.createDataFrame([(*key, *both) for key, both in cells.items()],
                                  ", ".join([*types, "_bounds array<double>", "_fetch array<boolean>"]))
    # A row equals the first bound that is not below it, or lies in the cell before that bound.
    passed = [F.when(F.get("_bounds", F.lit(i)) < F.col("_v"), 1).otherwise(0)
              for i in range(max(len(bounds) for bounds, _ in cells.values()))]
    placed = rows.join(F.broadcast(table), _same_group(keys)).withColumn("_at", reduce(Column.__add__, passed))
    shown = F.get("_fetch", F.col("_at")) | F.coalesce(F.get("_bounds", F.col("_at")) == F.col("_v"), F.lit(False))
    counts: dict[Key, list] = {}
    for r in placed.groupBy(*keys, "_at", F.when(shown, F.col("_v")).alias("_v")).agg(F.sum("_w")).collect():
        counts.setdefault(tuple(r[:len(keys)]), []).append(r[len(keys):])

    found: dict[Key, dict[int, tuple[float, int]]] = {}
    open_parts = []   # (key, rows below, bound before, bound after, positions)
    for key, parts in counts.items():
        bounds, below, left = cells[key][0], 0, list(wanted[key])
        for at, v, n in sorted(parts, key=lambda p: (p[0], p[1] is not None, p[1] or 0.0)):
            here = [p for p in left if p < below + n]
            left = left[len(here):]
            if v is not None:
                found.setdefault(key, {}).update({p: (v, below) for p in here})
            elif here:
                open_parts.append((key, below, bounds[at - 1] if at else None, bounds[at] if at < len(bounds) else None, here))
            below += n
    if open_parts:
        part = f"_part{len(keys)}"
        table = spark.createDataFrame([(*key, i, before, after) for i, (key, _, before, after, _) in enumerate(open_parts)],
                                      ", ".join([*types, f"{part} int", "_before double", "_after double"]))
        within = ((F.col("_before").isNull() | (F.col("_v") > F.col("_before")))
                  & (F.col("_after").isNull() | (F.col("_v") < F.col("_after"))))
        rest = rows.join(F.broadcast(table), _same_group(keys) & within).select(*keys, part, "_v", "_w")
        _, deeper = _search(rest, [*keys, part], {(*key, i): [p - below for p in ps]
                                                  for i, (key, below, _, _, ps) in enumerate(open_parts)})
        for (*key, i), values in deeper.items():
            below = open_parts[i][1]
            found.setdefault(tuple(key), {}).update({p + below: (v, less + below) for p, (v, less) in values.items()})
    return totals, found


def _cells(grid: Sequence[float], rows: int, n: int, positions: Sequence[int]) -> tuple[list[float], list[bool]]:
    """Bounds around the wanted positions, and for the cell before each bound and the last whether to fetch its values."""
    ranges = [(max(0, p * GRID // n - MARGIN), min(GRID, p * GRID // n + 1 + MARGIN)) for p in positions]
    steps = sorted({step for ends in ranges for step in ends})
    bounds, fetch = [grid[steps[0]]], [False]
    for start, stop in zip(steps, steps[1:]):
        if grid[stop] > bounds[-1]:
            bounds.append(grid[stop])
            fetch.append(any(a <= start < b for a, b in ranges) and (stop - start) * rows <= FETCHED_ROWS * GRID)
    return bounds, [*fetch, False]


def edge_positions(n: int, k: int) -> list[int]:
    """Positions read by the k+1 interpolated quantile edges at i/k."""
    out = set()
    for i in range(k + 1):
        out.add((i * (n - 1)) // k)
        out.add(-((-i * (n - 1)) // k))
    return sorted(out)


def interpolated(values: dict[int, float], n: int, p_num: int, p_den: int) -> float:
    """Linear interpolation at position p (n-1) with p = p_num / p_den."""
    exact = p_num * (n - 1)
    lo, hi = exact // p_den, -((-exact) // p_den)
    frac = (exact - lo * p_den) / p_den
    v_lo, v_hi = values[lo], values[hi]
    return v_lo + (v_hi - v_lo) * frac
