"""Whitening of embeddings: leading principal components, each scaled to unit variance.

Vectors are whole numbers (codes on a fixed grid), so equal vectors compare equal and
sums of them are exact. The components are fitted on every distinct vector once, however
many rows hold it. Spark sums the centred covariance in partitions; only matrices of the
size of the dimension reach the driver, where they are decomposed, and the components go
back to all tasks as one small matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.leading_components import leading_components
from meterline.sources.workspace import stored

GRID_STEPS = 64
GRID_OFFSET = 1_000_000
# Codes beyond this are clipped, so that sums of them stay exact.
LARGEST_CODE = 1 << 40
# Components with a smaller share of the variance are rounding noise.
LEAST_SHARE = 1e-12
LARGEST_LONG = float(2**63 - 1024)

RESULT = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Whitening:
    """What the fit learnt: n distinct vectors, their sums, and the components as columns."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def components(self) -> int:
        return self.axes.shape[1]


def grid_codes(vector: Column) -> Column:
    """Each entry as a whole number of steps of 1/64, moved up so that codes are positive.

    NULL if the vector is NULL or holds a NULL or non-finite entry.
    """
    entry = lambda c: c.cast("double")
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(entry(c)) < F.lit(float("inf"))))
    limit = float(LARGEST_CODE)
    steps = lambda c: F.greatest(F.least(entry(c) * GRID_STEPS, F.lit(limit)), F.lit(-limit))
    return F.when(usable, F.transform(vector, lambda c: F.floor(steps(c)) + F.lit(GRID_OFFSET)))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _moments(fit: DataFrame, centre: np.ndarray, axes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sum and sum of products of the centred vectors, projected on axes if given.

    Each partition adds up its rows; the partial matrices are then added row by row.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = (_matrix(batch.column(0)) - centre).astype(np.float64)
                rows = rows if axes is None else rows @ axes
                part = np.vstack([rows.sum(axis=0), rows.T @ rows])
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": np.arange(len(total)), "cells": list(total)})

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": parts["line"][:1], "cells": [np.sum(np.stack(parts["cells"]), axis=0)]})

    form = "line bigint, cells array<double>"
    lines = fit.mapInArrow(partial, form).groupBy("line").applyInPandas(added, form).collect()
    table = np.array([line["cells"] for line in sorted(lines, key=lambda line: line["line"])])
    return table[0], table[1:]


def fit_whitening(fit: DataFrame, components: int) -> Whitening:
    """Fit on distinct vectors of equal length: a DataFrame of one column and at least one row.

    The vectors are centred at whole numbers next to their mean before they are
    multiplied, so large common offsets cost no precision.
    """
    n = fit.count()
    start = np.array(fit.first()[0], dtype=np.int64)
    moved, _ = _moments(fit, start)
    sums = start * n + moved.astype(np.int64)
    centre = np.rint(start + moved / n).astype(np.int64)
    beside, products = _moments(fit, centre)
    covariance = products / n - np.outer(beside / n, beside / n)
    trace = float(np.trace(covariance))
    values, vectors = leading_components(covariance, components)
    varied = values > LEAST_SHARE * trace
    values, axes = values[varied], vectors[:, varied] / np.sqrt(values[varied])
    error = 0.0
    if len(values):
        total, products = _moments(fit, centre + beside / n, axes)
        whitened = products / n - np.outer(total / n, total / n)
        error = float(np.max(np.abs(whitened - np.eye(len(values)))))
    return Whitening(n, sums, axes, values / trace if len(values) else values, error)


def _projector(model: Whitening):
    """A function from a column of vectors to their deviation and whitened entries."""
    centre = np.rint(model.sums / model.n).astype(np.int64)
    beside = model.sums - centre * model.n

    @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
    def project(codes: pa.Array) -> pa.Array:
        away = _matrix(codes) - centre
        rough = away.astype(np.float64) * model.n - beside
        fits = np.sum(rough**2, axis=1) < LARGEST_LONG
        exact = np.where(fits[:, None], away, 0) * model.n - np.where(fits[:, None], beside, 0)
        whitened = (away - beside / model.n) @ model.axes
        places = np.arange(0, whitened.size + 1, model.components, dtype=np.int32)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.sum(exact**2, axis=1), pa.int64(), mask=~fits),
                pa.ListArray.from_arrays(pa.array(places), pa.array(whitened.ravel())),
            ],
            names=["deviation", "whitened"],
        )

    return project


def whiten(rows: DataFrame, name: str, codes: Column, components: int = 16) -> DataFrame:
    """One row for each vector and component: its whitened entry and how good the fit is.

    name is the column that identifies a row; other columns are not read. Rows whose codes
    are NULL are left out, and so are vectors of another length than most distinct ones
    have. Components without variance are left out, hence equal vectors give no rows.
    deviation, the squared distance from the mean times n squared, is exact, and NULL
    where it exceeds a long.
    """
    vectors = rows.select(F.col(name).alias("name"), codes.alias("codes")).where("size(codes) > 0")
    distinct = stored(vectors.select("codes").distinct(), "distinct-vectors")
    length = F.size("codes")
    usual = distinct.groupBy(length.alias("length")).count().orderBy(F.desc("count"), "length").first()
    model = None
    if usual is not None:
        vectors = vectors.where(length == F.lit(usual["length"]))
        model = fit_whitening(distinct.where(length == F.lit(usual["length"])), components)
    if model is None or not model.components:
        return rows.sparkSession.createDataFrame([], f"`{name}` {rows.schema[name].dataType.simpleString()}, {RESULT}")
    found = vectors.select("name", _projector(model)("codes").alias("found"))
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    return found.select("name", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened")).select(
        F.col("name").alias(name),
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
