"""Wide exports that pair ``value_<k>`` columns with ``mask_<k>`` columns (admissions, stations).

Pairs are discovered from the schema by column prefix, then the wide rows are turned into long
cells with one ``inline`` of an array of structs, so the conversion is a single narrow step.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import merge_readings


def read_wide_csv(spark: SparkSession, path: str, id_col: str, index_col: str | None = None) -> DataFrame:
    """Read a headed wide export (``Value<k>``/``Mask<k>`` pairs) with inferred types.

    Column names are lower-cased and ``ValueK`` becomes ``value_K`` (likewise masks), so the
    result has the layout the ingestion jobs read. A leading index column is kept as
    ``row_idx`` when ``index_col`` names it; the id column must exist.
    """
    df = spark.read.csv(path, header=True, inferSchema=True)
    renamed = []
    for c in df.columns:
        m = re.fullmatch(r"(?i)(value|mask)_?(\w+)", c)
        if c == index_col:
            renamed.append(F.col(f"`{c}`").alias("row_idx"))
        elif m:
            renamed.append(F.col(f"`{c}`").cast("double").alias(f"{m.group(1).lower()}_{m.group(2)}"))
        else:
            renamed.append(F.col(f"`{c}`").alias(c.lower()))
    out = df.select(*renamed)
    if id_col.lower() not in out.columns:
        raise ValueError(f"export at {path} has no id column {id_col!r}")
    return out


def value_mask_pairs(df: DataFrame, value_prefix: str = "value_", mask_prefix: str = "mask_") -> list[tuple[str, str]]:
    """``(value column, mask column)`` pairs found by prefix, in the order of their suffix."""
    pairs = []
    for c in df.columns:
        m = re.fullmatch(re.escape(value_prefix) + r"(.+)", c)
        if m and f"{mask_prefix}{m.group(1)}" in df.columns:
            pairs.append((c, f"{mask_prefix}{m.group(1)}"))
    def order(p):
        s = p[0][len(value_prefix):]
        return (0, int(s), s) if s.isdigit() else (1, 0, s)
    return sorted(pairs, key=order)


def long_cells(df: DataFrame, key_cols: list[str], pairs: list[tuple[str, str]]) -> DataFrame:
    """One row per input row and pair: ``key..., variable, value, mask``."""
    cells = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"),
                               F.col(m).cast("double").alias("mask")) for v, m in pairs])
    return df.select(*key_cols, F.inline(cells))


def observed_cells(df: DataFrame, key_cols: list[str], pairs: list[tuple[str, str]]) -> DataFrame:
    """Cells whose mask is exactly 1; a mask of 0 or any other value is not observed."""
    return long_cells(df, key_cols, pairs).filter(F.col("mask") == 1).drop("mask")


def merged_observations(df: DataFrame, entity_col: str, t_expr, pairs: list[tuple[str, str]]) -> DataFrame:
    """Per (entity, time, variable): mean of the observed cells and the number of rows merged."""
    timed = df.withColumn("t", t_expr)
    cells = observed_cells(timed, [entity_col, "t"], pairs)
    return merge_readings(cells, [entity_col, "t", "variable"], count_name="n_rows", n_rows=df.count() * len(pairs))


def mask_violations(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Per variable: rows, observed cells, masks other than 0/1 and masked-out non-zero values.

    One aggregate over the wide rows computes every pair's counts; they are then stacked long.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for v, m in pairs:
        aggs += [F.count(F.when(F.col(m) == 1, 1)).alias(f"{v}__obs"),
                 F.count(F.when(~F.col(m).isin(0, 1) | F.col(m).isNull(), 1)).alias(f"{v}__bad"),
                 F.count(F.when((F.col(m) == 0) & (F.col(v) != 0), 1)).alias(f"{v}__nz")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{v}', `{v}__obs`, `{v}__bad`, `{v}__nz`" for v, _ in pairs)
    return wide.selectExpr("_rows AS n_rows", f"stack({len(pairs)}, {stack}) AS (variable, n_observed, n_bad_mask, n_masked_nonzero)")
