"""Chained-regression imputation against a row-wise NumPy run of the same algorithm."""

import numpy as np
import pytest

from roomgrid.operators.impute import impute_chained


def ridge_rowwise(x, y, max_iter=300, tol=1e-3, h=1e-6):
    """Evidence-maximising ridge regression on the rows themselves (SVD form)."""
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    n, p = xc.shape
    u, s, vt = np.linalg.svd(xc, full_matrices=False)
    eig = s ** 2
    xty = xc.T @ yc
    alpha, lam = 1.0 / (np.var(yc) + np.finfo(float).eps), 1.0
    old = None

    def coef_for(a, l):
        w = vt.T @ ((vt @ xty) / (eig + l / a))
        return w, float(np.sum((yc - xc @ w) ** 2))
    for it in range(max_iter):
        w, sse = coef_for(alpha, lam)
        gamma = float(np.sum(alpha * eig / (lam + alpha * eig)))
        lam = (gamma + 2 * h) / (float(np.sum(w ** 2)) + 2 * h)
        alpha = (n - gamma + 2 * h) / (sse + 2 * h)
        if it != 0 and np.sum(np.abs(old - w)) < tol:
            break
        old = w.copy()
    w, _ = coef_for(alpha, lam)
    return w, ym - xm @ w


def chained_rowwise(data, max_rounds=10, tol=1e-3):
    miss = np.isnan(data)
    filled = np.where(miss, np.nanmean(data, axis=0), data)
    order = np.argsort(miss.sum(axis=0), kind="mergesort")
    limit = tol * np.max(np.abs(data[~miss]))
    prev = filled.copy()
    for _ in range(max_rounds):
        for f in order:
            others = [j for j in range(data.shape[1]) if j != f]
            rows = ~miss[:, f]
            w, b = ridge_rowwise(filled[rows][:, others], filled[rows, f])
            if miss[:, f].any():
                filled[miss[:, f], f] = filled[miss[:, f]][:, others] @ w + b
        if np.max(np.sum(np.abs(filled - prev), axis=1)) < limit:
            break
        prev = filled.copy()
    return filled


def make_panel(seed, n, k, room):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, 1))
    data = base @ rng.normal(size=(1, k)) * 3 + rng.normal(scale=0.5, size=(n, k)) + rng.normal(size=k) * 10
    mask = rng.random((n, k)) < 0.25
    mask[rng.random(n) < 0.05] = True
    data[mask] = np.nan
    return data


@pytest.mark.parametrize("k", [2, 3, 5])
def test_matches_rowwise_run(spark, k):
    panels = {"r1": make_panel(1 + k, 300, k, "r1"), "r2": make_panel(7 + k, 120, k, "r2")}
    cols = [f"c{j}" for j in range(k)]
    rows = []
    for room, data in panels.items():
        for i, row in enumerate(data):
            rows.append((room, i, *[None if np.isnan(v) else float(v) for v in row]))
    schema = "room string, i long, " + ", ".join(f"{c} double" for c in cols)
    df = spark.createDataFrame(rows, schema)
    out = impute_chained(df, ["room"], cols).collect()
    for room, data in panels.items():
        want = chained_rowwise(data.copy())
        got = np.array([[r[c] for c in cols] for r in sorted((r for r in out if r.room == room), key=lambda r: r.i)])
        np.testing.assert_allclose(got, want, rtol=1e-6, atol=1e-6)


def test_observed_values_unchanged_and_empty_column_stays_null(spark):
    rows = [("a", 1, 1.0, None, 3.0), ("a", 2, 2.0, None, None), ("a", 3, None, None, 9.0), ("a", 4, 4.0, None, 12.0)]
    df = spark.createDataFrame(rows, "room string, i long, x double, y double, z double")
    out = {r.i: r for r in impute_chained(df, ["room"], ["x", "y", "z"]).collect()}
    assert all(out[i].y is None for i in out)
    assert out[1].x == 1.0 and out[4].z == 12.0
    assert out[2].z is not None and out[3].x is not None
