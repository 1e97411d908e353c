"""Gap filling on the dense grid, fitted per entity over its whole history.

* mean fill and mode fill: one grouped aggregate per entity, joined back;
* chained regression (multiple imputation by chained equations with a
  Bayesian ridge regressor, mean start, columns visited from fewest gaps to
  most, at most ten rounds): an imputed value is always an affine function of
  the row's observed values whose coefficients depend only on the entity and
  on which columns are missing. Spark aggregates count, sums and
  cross-products per ``(entity, missing pattern)``; all rounds are solved on
  those small matrices in ``applyInPandas`` (one group per entity, at most
  ``2^k`` rows); the stopping rule is evaluated for every round in one more
  aggregate; the chosen round's maps are applied as column expressions.
  No series has to fit in one worker and the number of passes over the grid
  does not grow with the rounds.

``fit_fills`` keeps what a filler learned as a table, one row per entity, and
``apply_fills`` fills other rows with it: validation rows by what the training
rows taught, or only the rows that a later join kept.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomgrid.operators.coverage import with_scalars
from roomgrid.session import cut_lineage


def _fit_values(df: DataFrame, keys: Sequence[str], cols: Sequence[str], how: str) -> DataFrame:
    """One value per key and column: the mean, or the most frequent value (the smallest on ties)."""
    value = F.avg if how == "mean" else lambda c: F.mode(c, deterministic=True)
    return df.groupBy(*keys).agg(*[value(c).alias(f"_fill_{c}") for c in cols])


def _apply_values(df: DataFrame, values: DataFrame, keys: Sequence[str], cols: Sequence[str], flag: str | None) -> DataFrame:
    out = df.join(values, list(keys), "left") if keys else with_scalars(df, values)
    if flag:
        out = out.withColumn(flag, F.exists(F.array(*[F.col(c).isNull() for c in cols]), lambda x: x))
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_fill_{c}"))).drop(f"_fill_{c}")
    return out


def fill_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
              flag: str | None = "imputed") -> DataFrame:
    """Replace NULLs by the per-key mean of the non-null values; observed values stay."""
    return _apply_values(df, _fit_values(df, keys, cols, "mean"), keys, cols, flag)


def fill_mode(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
              flag: str | None = "imputed") -> DataFrame:
    """Replace NULLs by the per-key most frequent value, the smallest on ties."""
    return _apply_values(df, _fit_values(df, keys, cols, "mode"), keys, cols, flag)


# ------------------------------------------------------------ Bayesian ridge on moments

_EPS = float(np.finfo(np.float64).eps)


def bayesian_ridge_from_moments(n: float, mean_x: np.ndarray, mean_y: float, gram: np.ndarray,
                                xty: np.ndarray, yty: float, max_iter: int = 300,
                                tol: float = 1e-3, hyper: float = 1e-6) -> tuple[np.ndarray, float]:
    """Evidence-maximising ridge fit (MacKay 1992) from centred moments.

    ``gram = Xc^T Xc``, ``xty = Xc^T yc`` and ``yty = yc^T yc`` of the
    centred design. Returns ``(coef, intercept)``.
    """
    p = gram.shape[0]
    if p == 0:
        return np.zeros(0), float(mean_y)
    eig, vec = np.linalg.eigh((gram + gram.T) / 2.0)
    eig = np.clip(eig, 0.0, None)
    vtb = vec.T @ xty
    alpha = 1.0 / (yty / n + _EPS)
    lam = 1.0

    def solve(alpha_: float, lam_: float) -> tuple[np.ndarray, float]:
        w = vec @ (vtb / (eig + lam_ / alpha_))
        sse = max(yty - 2.0 * w @ xty + w @ gram @ w, 0.0)
        return w, sse

    coef_old = None
    for it in range(max_iter):
        coef, sse = solve(alpha, lam)
        gamma = float(np.sum((alpha * eig) / (lam + alpha * eig)))
        lam = (gamma + 2 * hyper) / (float(np.sum(coef ** 2)) + 2 * hyper)
        alpha = (n - gamma + 2 * hyper) / (sse + 2 * hyper)
        if it != 0 and float(np.sum(np.abs(coef_old - coef))) < tol:
            break
        coef_old = coef.copy()
    coef, _ = solve(alpha, lam)
    return coef, float(mean_y - mean_x @ coef)


def _mean_maps(missing: np.ndarray, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per gap pattern, the affine maps ``A`` (k x k) and ``c`` (k) that keep observed columns and set others to the mean."""
    return np.stack([np.diag(~m).astype(float) for m in missing]), np.where(missing, mean, 0.0)


def _refit(a: np.ndarray, c: np.ndarray, missing: np.ndarray, column: int, step: np.ndarray) -> None:
    """Let the patterns that lack ``column`` predict it from the others by ``step``: an intercept, then a weight per column."""
    rows = missing[:, column]
    a[rows, column], c[rows, column] = step[1:] @ a[rows], step[0] + c[rows] @ step[1:]


def _missing(patterns: np.ndarray, k: int) -> np.ndarray:
    return ((patterns[:, None] >> np.arange(k)[None, :]) & 1).astype(bool)


def chained_rounds(patterns: np.ndarray, counts: np.ndarray, sums: np.ndarray, cross: np.ndarray, max_rounds: int = 10,
                   without_gaps: bool = False) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Run the chained-equation rounds on per-pattern moments of one entity.

    ``patterns[p]`` is the missing-column bitmask, ``counts[p]`` its row count,
    ``sums[p]`` the column sums and ``cross[p]`` the cross-product sums of the
    rows with missing entries set to 0. Returns per round (round 0 is the mean
    fill) the affine maps ``A[r][p]`` (k x k) and ``c[r][p]`` (k), the columns'
    means (NaN without an observed value), the order in which columns are
    visited, and each round's regressions ``steps[r, column]``. Rows without any
    gap need no regressions; ``without_gaps`` fits them all the same.
    """
    k = sums.shape[1]
    missing = _missing(patterns, k)
    observed_n = (counts[:, None] * ~missing).sum(axis=0)
    valid = observed_n > 0
    mean = np.where(valid, (sums * ~missing).sum(axis=0) / np.where(valid, observed_n, 1), 0.0)
    a, c = _mean_maps(missing, mean)
    rounds_a, rounds_c, steps = [a.copy()], [c.copy()], []
    cols = np.flatnonzero(valid)
    order = cols[np.argsort((counts[:, None] * missing).sum(axis=0)[cols], kind="mergesort")]
    needed = len(cols) > 1 and (without_gaps or (missing[:, cols] & (counts[:, None] > 0)).any())
    for _ in range(max_rounds if needed else 0):
        steps.append(np.zeros((k, k + 1)))
        for f in order:
            others = np.array([j for j in cols if j != f])
            train = ~missing[:, f] & (counts > 0)
            n = float(counts[train].sum())
            tot = np.zeros(k)
            sq = np.zeros((k, k))
            for p in np.flatnonzero(train):
                ap, cp = a[p], c[p]
                s = ap @ sums[p]
                tot += s + counts[p] * cp
                sq += ap @ cross[p] @ ap.T + np.outer(s, cp) + np.outer(cp, s) + counts[p] * np.outer(cp, cp)
            mu = tot / n
            cov = sq - n * np.outer(mu, mu)
            coef, intercept = bayesian_ridge_from_moments(n, mu[others], mu[f], cov[np.ix_(others, others)], cov[others, f],
                                                          float(cov[f, f]))
            steps[-1][f, 0], steps[-1][f, others + 1] = intercept, coef
            _refit(a, c, missing, f, steps[-1][f])
        rounds_a.append(a.copy())
        rounds_c.append(c.copy())
    return rounds_a, rounds_c, np.where(valid, mean, np.nan), order, np.array(steps).reshape(-1, k, k + 1)


def _solver(keys: Sequence[str], k: int, max_rounds: int, keep: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pat").reset_index(drop=True)
        patterns = pdf["_pat"].to_numpy(dtype=np.int64)
        counts = pdf["_n"].to_numpy(dtype=np.float64)
        sums = np.stack([pdf[f"_s{j}"].to_numpy(dtype=np.float64) for j in range(k)], axis=1)
        cross = np.zeros((len(pdf), k, k))
        for i in range(k):
            for j in range(i, k):
                v = pdf[f"_x{i}_{j}"].to_numpy(dtype=np.float64)
                cross[:, i, j] = v
                cross[:, j, i] = v
        ra, rc, mean, order, steps = chained_rounds(patterns, counts, sums, cross, max_rounds, without_gaps=keep)
        maxabs = float(np.nanmax(pdf["_maxabs"].to_numpy(dtype=np.float64))) if len(pdf) else 0.0
        out = {key: [pdf[key].iloc[0]] * len(pdf) for key in keys}
        out["_pat"] = patterns
        out["_A"] = [[ra[r][p].ravel().tolist() for r in range(len(ra))] for p in range(len(pdf))]
        out["_C"] = [[rc[r][p].tolist() for r in range(len(rc))] for p in range(len(pdf))]
        rounds = len(ra) - 1
        deltas = []
        for p in range(len(pdf)):
            flat = np.zeros(max_rounds * k * (k + 1))
            for r in range(1, rounds + 1):
                block = np.concatenate([rc[r][p][:, None] - rc[r - 1][p][:, None], ra[r][p] - ra[r - 1][p]], axis=1)
                flat[(r - 1) * k * (k + 1):r * k * (k + 1)] = block.ravel()
            deltas.append(flat.tolist())
        out["_D"] = deltas
        out["_valid"] = [(~np.isnan(mean)).tolist()] * len(pdf)
        out["_rounds"] = [len(ra) - 1] * len(pdf)
        out["_tol"] = [maxabs] * len(pdf)
        if keep:  # once per entity
            rest = [None] * (len(pdf) - 1)
            out["means"] = [[None if np.isnan(m) else m for m in mean.tolist()], *rest]
            out["visited"] = [order.tolist(), *rest]
            out["steps"] = [[s.ravel().tolist() for s in steps], *rest]
        return pd.DataFrame(out)
    return run


def _patterned(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``df`` with ``_pat``, the bitmask of the columns that a row lacks."""
    return df.withColumn("_pat", sum((F.when(F.col(c).isNull(), F.lit(1 << j)).otherwise(F.lit(0)) for j, c in enumerate(cols)),
                                     F.lit(0)).cast("long"))


def _filled(df: DataFrame, maps: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Fill the gaps of patterned rows by their pattern's map; without one, or without a usable column, they stay."""
    k, out = len(cols), df.join(maps, [*keys, "_pat"], "left")
    for j, c in enumerate(cols):
        est = F.element_at("_c", j + 1)
        for i, other in enumerate(cols):
            est = est + F.element_at("_a", j * k + i + 1) * F.coalesce(F.col(other), F.lit(0.0))
        out = out.withColumn(f"_v{j}", F.when(F.col(c).isNull(), F.when(F.element_at("_valid", j + 1), est)).otherwise(F.col(c)))
    for j, c in enumerate(cols):
        out = out.withColumn(c, F.col(f"_v{j}")).drop(f"_v{j}")
    return out.drop("_valid", "_a", "_c")


def _chained(rows: DataFrame, keys: list[str], cols: Sequence[str], max_rounds: int, tol: float, materialize: bool,
             keep: bool = False) -> tuple[DataFrame, DataFrame]:
    """Solve all rounds for patterned rows: the maps per (key, pattern), and per key the round at which to stop."""
    k = len(cols)
    xs = [F.coalesce(F.col(c), F.lit(0.0)) for c in cols]
    aggs = [F.count(F.lit(1)).cast("double").alias("_n")]
    aggs += [F.sum(xs[j]).alias(f"_s{j}") for j in range(k)]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"_x{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs.append(F.max(F.greatest(*[F.abs(F.col(c)) for c in cols]) if k > 1 else F.abs(F.col(cols[0])))
                .alias("_maxabs"))
    moments = rows.groupBy(*keys, "_pat").agg(*aggs)
    if not keys:
        moments = moments.withColumn("_all", F.lit(1))
    gkeys = keys or ["_all"]
    key_fields = [f for f in moments.schema.fields if f.name in gkeys]
    schema = T.StructType(key_fields + [
        T.StructField("_pat", T.LongType()),
        T.StructField("_A", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("_C", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("_D", T.ArrayType(T.DoubleType())),
        T.StructField("_valid", T.ArrayType(T.BooleanType())),
        T.StructField("_rounds", T.IntegerType()),
        T.StructField("_tol", T.DoubleType()),
    ] + ([
        T.StructField("means", T.ArrayType(T.DoubleType())),
        T.StructField("visited", T.ArrayType(T.IntegerType())),
        T.StructField("steps", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ] if keep else []))
    maps = moments.groupBy(*gkeys).applyInPandas(_solver(gkeys, k, max_rounds, keep), schema)
    if not keys:
        maps = maps.drop("_all")
    maps = cut_lineage(maps) if materialize else maps

    # Stopping rule: largest row sum of absolute changes per round, first round below tol.
    # Only rows with a gap can change; each round's change is an explicit (codegen'd)
    # sum over columns of |d + D x| with the per-round difference coefficients.
    gaps = rows.where(F.col("_pat") > 0).join(maps.select(*keys, "_pat", "_D"), [*keys, "_pat"], "inner")
    width = k * (k + 1)
    changes = []
    for r in range(max_rounds):
        total = None
        for j in range(k):
            base = r * width + j * (k + 1) + 1
            term = F.element_at("_D", base)
            for i in range(k):
                term = term + F.element_at("_D", base + 1 + i) * xs[i]
            total = F.abs(term) if total is None else total + F.abs(term)
        changes.append(total.alias(f"_c{r + 1}"))
    per_row = gaps.select(*keys, *changes)
    rounds_info = maps.groupBy(*keys).agg(F.first("_rounds").alias("_rounds"), F.first("_tol").alias("_tolabs")) \
        if keys else maps.agg(F.first("_rounds").alias("_rounds"), F.first("_tol").alias("_tolabs"))
    maxima = per_row.groupBy(*keys).agg(*[F.max(f"_c{r}").alias(f"_d{r}") for r in range(1, max_rounds + 1)])
    per_round = (rounds_info.join(maxima, keys, "left") if keys else with_scalars(rounds_info, maxima))
    for r in range(1, max_rounds + 1):
        per_round = per_round.withColumn(f"_d{r}", F.coalesce(F.col(f"_d{r}"), F.lit(0.0)))
    stop = F.lit(None).cast("int")
    for r in range(max_rounds, 0, -1):
        stop = F.when((F.lit(r) <= F.col("_rounds")) & (F.col(f"_d{r}") < F.col("_tolabs") * tol), F.lit(r)).otherwise(stop)
    return maps, per_round.select(*keys, F.coalesce(stop, F.col("_rounds")).alias("_stop"))


def impute_chained(df: DataFrame, keys: Sequence[str], cols: Sequence[str], max_rounds: int = 10,
                   tol: float = 1e-3, flag: str | None = "imputed",
                   materialize: bool = True) -> DataFrame:
    """Chained-regression imputation of ``cols`` per key; observed values never change.

    Columns with no observed value for a key stay NULL. With one usable
    column the result is the mean fill. Set ``materialize`` to checkpoint the
    input grid first (to the shared checkpoint folder, when configured), since
    it is read three times; an empty grid then ends the work.
    """
    keys = list(keys)
    if len(cols) == 1:
        # With one column the chained equations stop after the initial mean fill.
        return fill_mean(df, keys, cols, flag)
    src = cut_lineage(df) if materialize else df
    if materialize and src.isEmpty():
        return src.withColumn(flag, F.lit(False)) if flag else src
    rows = _patterned(src, cols)
    maps, chosen = _chained(rows, keys, cols, max_rounds, tol, materialize)
    final_maps = (maps.join(chosen, keys, "inner") if keys else with_scalars(maps, chosen))
    final_maps = final_maps.select(*keys, "_pat", "_valid",
                                   F.element_at("_A", F.col("_stop") + 1).alias("_a"),
                                   F.element_at("_C", F.col("_stop") + 1).alias("_c"))
    complete, out = rows.where(F.col("_pat") == 0), _filled(rows.where(F.col("_pat") > 0), final_maps, keys, cols)
    if flag:
        out, complete = out.withColumn(flag, F.lit(True)), complete.withColumn(flag, F.lit(False))
    return out.unionByName(complete).drop("_pat")


# ------------------------------------------------------------ fills kept for other rows

def fit_fills(df: DataFrame, keys: Sequence[str], cols: Sequence[str], how: str, max_rounds: int = 10,
              tol: float = 1e-3) -> DataFrame:
    """What the filler ``how`` (mean, mode or chained) learns from ``df``: a table with one row per key, for ``apply_fills``.

    ``df`` is read several times, so pass a stored table. The regressions of
    ``chained`` are fitted for every column, also for those without gaps here.
    """
    keys = list(keys)
    if how in ("mean", "mode") or how == "chained" and len(cols) == 1:
        return _fit_values(df, keys, cols, "mode" if how == "mode" else "mean")
    if how != "chained":
        raise ValueError(f"unknown gap filler {how}")
    maps, chosen = _chained(_patterned(df, cols), keys, cols, max_rounds, tol, materialize=True, keep=True)
    once = maps.where(F.col("means").isNotNull())
    return (once.join(chosen, keys) if keys else with_scalars(once, chosen)).select(
        *keys, "means", "visited", F.slice("steps", F.lit(1), F.col("_stop")).alias("steps"))


def _replayed(keys: Sequence[str], k: int):
    """Patterns of one key and its fit -> each pattern's map after the fitted rounds."""
    def run(found: pd.DataFrame, fit: pd.DataFrame) -> pd.DataFrame:
        if found.empty or fit.empty:
            return found.iloc[:0].assign(_valid=None, _a=None, _c=None)
        mean, missing = np.array(fit["means"].iloc[0], float), _missing(found["_pat"].to_numpy(np.int64), k)
        a, c = _mean_maps(missing, np.nan_to_num(mean))
        for steps in fit["steps"].iloc[0]:
            for column in fit["visited"].iloc[0]:
                _refit(a, c, missing, column, np.asarray(steps, float).reshape(k, k + 1)[column])
        return found.assign(_valid=[(~np.isnan(mean)).tolist()] * len(found), _a=a.reshape(len(found), -1).tolist(), _c=c.tolist())
    return run


def apply_fills(df: DataFrame, fits: DataFrame, keys: Sequence[str], cols: Sequence[str], how: str,
                flag: str | None = "imputed") -> DataFrame:
    """Fill the gaps of ``df`` by what ``fit_fills`` learned for the same ``keys``, ``cols`` and ``how``.

    Any combination of missing columns can be filled, whether or not the fitted
    rows had it. Gaps of keys and columns that had no observed value there stay.
    """
    keys = list(keys)
    if how != "chained" or len(cols) == 1:
        return _apply_values(df, fits, keys, cols, flag)
    rows = _patterned(df, cols)
    found, by = rows.where(F.col("_pat") > 0).select(*keys, "_pat").distinct(), keys or ["_all"]
    if not keys:
        found, fits = found.withColumn("_all", F.lit(1)), fits.withColumn("_all", F.lit(1))
    schema = T.StructType([found.schema[name] for name in (*by, "_pat")] + [
        T.StructField("_valid", T.ArrayType(T.BooleanType())), T.StructField("_a", T.ArrayType(T.DoubleType())),
        T.StructField("_c", T.ArrayType(T.DoubleType()))])
    maps = found.groupBy(*by).cogroup(fits.groupBy(*by)).applyInPandas(_replayed(by, len(cols)), schema)
    out = _filled(rows, maps if keys else maps.drop("_all"), keys, cols)
    return (out.withColumn(flag, F.col("_pat") > 0) if flag else out).drop("_pat")
