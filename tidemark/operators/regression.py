"""Least squares per group, fitted from one aggregate."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_linear(rows: DataFrame, group: str, inputs: list[str], target: str, ridge: float = 1e-3) -> DataFrame:
    """Coefficients (``group``, ``weights``: intercept first, ``n``) of a linear fit in each group.

    The sums of products of inputs and target are combined map-side, so a group may hold any
    number of rows. One row per group reaches the driver, where its small system is solved with a
    ridge term on everything but the intercept. Groups must be few, such as variable names.
    """
    terms = [F.lit(1.0), *(F.col(name) for name in inputs)]
    size = len(terms)
    products = [F.sum(terms[i] * terms[j]) for i in range(size) for j in range(i, size)]
    products += [F.sum(term * F.col(target)) for term in terms]
    found = []
    for row in rows.groupBy(group).agg(F.array(*products).alias("sums")).collect():
        sums = np.array(row["sums"], dtype=float)
        system = np.zeros((size, size))
        system[np.triu_indices(size)] = sums[:-size]
        system = system + np.triu(system, 1).T + ridge * np.diag([0.0] + [1.0] * len(inputs))
        found.append((row[group], np.linalg.solve(system, sums[-size:]).tolist(), int(system[0, 0])))
    return rows.sparkSession.createDataFrame(found, f"{group} string, weights array<double>, n long")


def predicted(inputs: list[str], weights: str = "weights"):
    """Column with the fitted value, given the coefficients of the row's group in ``weights``."""
    return sum((F.col(name) * F.col(weights)[i + 1] for i, name in enumerate(inputs)), F.col(weights)[0])
