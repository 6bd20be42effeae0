"""Small dense linear algebra fed by distributed aggregates.

Covariance and Gram matrices are sums over rows, so Spark computes them in one
pass with map-side partial aggregation; only the d x d result (d = number of
features, fixed by the caller) reaches the driver or a grouped task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def covariance_matrix(df: DataFrame, columns: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and sample covariance matrix of the columns (rows with nulls excluded)."""
    d = len(columns)
    clean = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).na.drop()
    aggs = [F.count("*").alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.covar_samp(columns[i], columns[j]).alias(f"c{i}_{j}"))
    r = clean.agg(*aggs).first()
    n = int(r["n"])
    means = np.array([r[f"m{i}"] or 0.0 for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"] or 0.0
    return n, means, cov


def principal_components(cov: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top-k eigenvalues (descending) and unit eigenvectors as columns, each signed so
    its loading of largest magnitude is positive."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs


def project(columns: list[str], means: np.ndarray, vecs: np.ndarray, names: list[str]) -> list[Column]:
    """Column expressions for the centred dot products with each component."""
    out = []
    for j, name in enumerate(names):
        terms = [(F.col(c).cast("double") - F.lit(float(means[i]))) * F.lit(float(vecs[i, j]))
                 for i, c in enumerate(columns)]
        expr = terms[0]
        for t in terms[1:]:
            expr = expr + t
        out.append(expr.alias(name))
    return out


def principal_axes(df: DataFrame, columns: list[str], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Column means and the top-k unit eigenvectors of the sample covariance (signed so the
    largest-magnitude loading is positive), from MLlib's distributed covariance."""
    from pyspark.ml.feature import PCA, VectorAssembler

    vec = VectorAssembler(inputCols=columns, outputCol="__v").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in columns]).na.drop())
    model = PCA(k=k, inputCol="__v", outputCol="__p").fit(vec)
    vecs = model.pc.toArray().copy()
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    means = np.array(vec.agg(*[F.avg(c) for c in columns]).first(), dtype=float)
    return means, vecs


def correlation_matrix(df: DataFrame, columns: list[str]) -> np.ndarray:
    """Pearson correlation matrix (NaN where a column is constant) via MLlib."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    vec = VectorAssembler(inputCols=columns, outputCol="__v").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in columns]).na.drop())
    return Correlation.corr(vec, "__v", "pearson").first()[0].toArray()
