"""Exact quantile bins and interpolated quantiles.

Both need only a few order statistics per group, which
``basketlens.operators.selection`` finds; no row is ranked on its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.selection import edge_positions, interpolated, select_positions


class DuplicateEdges(ValueError):
    """Two quantile edges coincide, so the bins are not well defined."""


@dataclass(frozen=True)
class BinSpec:
    """One binned column: its source, output, tie rule, duplicate-edge rule and label order."""
    value_col: str
    out_col: str
    by_row: bool = False
    on_duplicate_edges: str = "raise"
    descending_labels: bool = False


def quantile_bins(df: DataFrame, value_col: str, k: int, out_col: str, key_cols: Sequence[str],
                  group_cols: Sequence[str] = (), by_row: bool = False,
                  on_duplicate_edges: str = "raise", descending_labels: bool = False) -> DataFrame:
    """Right-closed quantile bins 1..k of ``value_col`` within each group; see ``quantile_bins_many``."""
    spec = BinSpec(value_col, out_col, by_row, on_duplicate_edges, descending_labels)
    return quantile_bins_many(df, [spec], k, key_cols, group_cols)


def quantile_bins_many(df: DataFrame, specs: Sequence[BinSpec], k: int, key_cols: Sequence[str],
                       group_cols: Sequence[str] = ()) -> DataFrame:
    """Right-closed quantile bins 1..k of several columns within each group, in shared Spark jobs.

    With ranks r (1-based) among n values, ``bin = max(1, ceil(k (r-1)/(n-1)))``.
    A spec with ``by_row=False`` ranks values with ties sharing the lowest
    rank, so equal values share a bin; ``by_row=True`` ranks by (value, key),
    so equal values can fall in different bins, and needs one numeric key.

    The bin only depends on which of k-1 order statistics the row exceeds:
    ``bin = 1 + #{i in 1..k-1 : value > s(floor(i (n-1)/k))}`` where s(p) is the
    value at 0-based position p.  The columns are stacked into (spec, value)
    pairs and those few order statistics found by one exact distributed
    selection, so no customer is ranked individually and nothing is sorted;
    a final join of a small threshold table (one row per group) bins every
    column at once.  ``on_duplicate_edges`` decides what happens when two of
    the k+1 interpolated edges coincide: 'raise' fails the job, 'drop_group'
    removes the group's rows, 'ignore' keeps the bins.  ``descending_labels``
    maps bin b to k + 1 - b.  Null and NaN values get a null bin.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    specs = list(specs)
    for spec in specs:
        if spec.on_duplicate_edges not in ("raise", "drop_group", "ignore"):
            raise ValueError(f"unknown on_duplicate_edges: {spec.on_duplicate_edges}")
    stacked = df.select(*group_cols, F.explode(F.array(*[
        F.struct(F.lit(i).alias("_spec"), F.col(spec.value_col).cast("double").alias("_v"))
        for i, spec in enumerate(specs)])).alias("_s")).select(*group_cols, "_s._spec", "_s._v")
    counts, found = select_positions(stacked, "_v", group_cols + ["_spec"], lambda n: edge_positions(n, k))

    # Per group: for each spec the cut values, the rows below each cut and the cut positions.
    cuts_of: dict[tuple, dict[int, tuple[list[float], list[int], list[int]]]] = {}
    dropped: set = set()
    for key, n in counts.items():
        group, i = tuple(key[:-1]), key[-1]
        if n == 0:
            continue
        spec = specs[i]
        at = {t: v for t, (v, _) in found[key].items()}
        edges = [interpolated(at, n, j, k) for j in range(k + 1)]
        if n > 1 and len(set(edges)) < len(edges):
            where = f"group {group}" if group else "all rows"
            if spec.on_duplicate_edges == "raise":
                raise DuplicateEdges(f"quantile edges of {spec.value_col} are not unique for {where}: {edges}")
            if spec.on_duplicate_edges == "drop_group":
                dropped.add(group)
        cuts = [(j * (n - 1)) // k for j in range(1, k)]
        cuts_of.setdefault(group, {})[i] = ([float(at[c]) for c in cuts],
                                            [int(found[key][c][1]) for c in cuts], cuts)

    # For by-row specs, the key at each cut's offset among the rows tied at the cut value.
    tie_keys: dict[tuple, dict[int, list[float]]] = {}
    row_specs = [i for i, spec in enumerate(specs) if spec.by_row]
    if row_specs:
        if len(key_cols) != 1:
            raise ValueError("by_row bins need exactly one numeric key column")
        tie = key_cols[0]
        tie_rows, wanted = [], {}
        for group, per_spec in cuts_of.items():
            for i in row_specs:
                if i not in per_spec:
                    continue
                values, less, cuts = per_spec[i]
                for j, (v, below, cut) in enumerate(zip(values, less, cuts)):
                    tie_rows.append((*group, i, j, v))
                    wanted[(*group, i, j)] = [cut - below]
        tie_schema = ", ".join(_schema_of(df, group_cols) + ["_spec int", "_j int", "_tv double"])
        tie_table = spark.createDataFrame(tie_rows, tie_schema)
        tied_long = df.select(*group_cols, F.col(tie), F.explode(F.array(*[
            F.struct(F.lit(i).alias("_spec"), F.col(specs[i].value_col).cast("double").alias("_v"))
            for i in row_specs])).alias("_s")).select(*group_cols, tie, "_s._spec", "_s._v")
        tied = (_join_groups(tied_long, tie_table, group_cols + ["_spec"])
                .filter(F.col("_v") == F.col("_tv")).select(*group_cols, "_spec", "_j", F.col(tie)))
        _, tie_found = select_positions(tied, tie, group_cols + ["_spec", "_j"], wanted)
        for (*group, i, j), at in tie_found.items():
            slot = tie_keys.setdefault(tuple(group), {}).setdefault(i, [0.0] * (k - 1))
            slot[j] = float(next(iter(at.values()))[0])

    # Threshold table: one row per group, an array of cut values (and cut keys) per spec.
    ungrouped = not group_cols
    join_cols = ["_one"] if ungrouped else group_cols
    columns = []
    for i, spec in enumerate(specs):
        columns.append(f"_th{i} array<double>")
        if spec.by_row:
            columns.append(f"_tk{i} array<double>")
    rows = []
    for group, per_spec in cuts_of.items():
        if group in dropped:
            continue
        row = [0] if ungrouped else list(group)
        for i, spec in enumerate(specs):
            row.append(per_spec[i][0] if i in per_spec else None)
            if spec.by_row:
                row.append(tie_keys.get(group, {}).get(i) if i in per_spec else None)
        rows.append(tuple(row))
    key_schema = ["_one int"] if ungrouped else _schema_of(df, group_cols)
    thresholds = spark.createDataFrame(rows, ", ".join(key_schema + columns))
    if ungrouped:
        df = df.withColumn("_one", F.lit(0))
    how = "inner" if any(spec.on_duplicate_edges == "drop_group" for spec in specs) and dropped else "left"
    joined = _join_groups(df, thresholds, join_cols, how)
    helper = ["_one"] if ungrouped else []
    for i, spec in enumerate(specs):
        value = F.col(spec.value_col).cast("double")
        th = F.col(f"_th{i}")
        if spec.by_row:
            tie_value = F.col(key_cols[0]).cast("double")
            past = F.zip_with(th, f"_tk{i}", lambda t, tk: F.when(
                (value > t) | ((value == t) & (tie_value > tk)), 1).otherwise(0))
            b = F.lit(1) + F.aggregate(past, F.lit(0), lambda acc, x: acc + x)
            helper.append(f"_tk{i}")
        else:
            b = F.lit(1) + F.size(F.filter(th, lambda t: value > t))
        if spec.descending_labels:
            b = F.lit(k + 1) - b
        present = value.isNotNull() & ~F.isnan(value) & th.isNotNull()
        joined = joined.withColumn(spec.out_col, F.when(present, b).cast("int"))
        helper.append(f"_th{i}")
    return joined.drop(*helper)


def _join_groups(df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a small table by its group keys, where null is a group of its own."""
    renamed = table.withColumnsRenamed({k: f"_group_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in keys]
    return df.join(renamed, same, how).drop(*[f"_group_{k}" for k in keys])


def _schema_of(df: DataFrame, cols: Sequence[str]) -> list[str]:
    return [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in cols]


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    names: Sequence[str] | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles of each numeric column, one row per column.

    The columns are stacked into (column, value) pairs and the needed order
    statistics found by exact distributed selection; only a few values per
    column reach the driver.  NaN counts as missing.  Output: ``column_name``
    and one double per probability (named by ``names``), null for a column
    without values.
    """
    names = list(names or [f"q{int(round(p * 100)):02d}" for p in probs])
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("s")).select("s.*")

    def needed(n: int) -> list[int]:
        out = set()
        for p in probs:
            exact = p * (n - 1)
            out.update({int(math.floor(exact)), int(math.ceil(exact))})
        return sorted(out)

    counts, found = select_positions(stacked, "value", ["column_name"], needed)
    rows = []
    for c in columns:
        n = counts.get((c,), 0)
        vals = []
        for p in probs:
            if n == 0:
                vals.append(None)
                continue
            exact = p * (n - 1)
            lo, hi = int(math.floor(exact)), int(math.ceil(exact))
            v_lo, v_hi = found[(c,)][lo][0], found[(c,)][hi][0]
            vals.append(v_lo + (v_hi - v_lo) * (exact - lo))
        rows.append((c, *vals))
    schema = ", ".join(["column_name string"] + [f"{n} double" for n in names])
    return df.sparkSession.createDataFrame(rows, schema)
