"""Point-estimate forecast models for one daily series, in NumPy.

Spark distributes series x configuration x fold and calls ``fit_predict`` once
per group inside ``applyInPandas``; each call sees one short series.

Model forms (published references):
* ETS, level only: simple exponential smoothing, alpha by least squares of
  one-step errors (Hyndman et al., 2008).
* DLT: a global trend (linear, log-linear or flat) plus calendar regressors fit
  by penalized least squares (fixed ridge, ridge chosen by GCV, or lasso), then
  a damped local trend on the remainder (Gardner and McKenzie, 1985; Ng et al.,
  2020).
* LGT: a global power trend c + d * t^lambda plus regressors, then an undamped
  local level and trend (Ng et al., 2020).
* KTR: a level and regressor coefficients that vary in time as kernel-weighted
  combinations of knot values around a global linear trend, with weekly Fourier
  terms, by ridge (Ng et al., 2021).
Prediction intervals come from a seeded bootstrap of one-step residuals pushed
through the local state recursion.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

ALPHAS = np.linspace(0.05, 0.95, 19)
BETAS = np.array([0.0, 0.01, 0.03, 0.05, 0.1, 0.2, 0.3])


@dataclass
class Fit:
    prediction: np.ndarray       # future point forecasts
    lower: np.ndarray
    upper: np.ndarray
    fitted: np.ndarray           # in-sample one-step predictions
    params: int                  # number of fitted parameters (for BIC)
    info: dict


# ---------------------------------------------------------------------------
# Level-only exponential smoothing
# ---------------------------------------------------------------------------

def _ses_sse(y: np.ndarray, alphas: np.ndarray):
    level = np.full(alphas.shape, y[0], dtype=float)
    sse = np.zeros(alphas.shape)
    for t in range(1, len(y)):
        err = y[t] - level
        sse += err * err
        level = level + alphas * err
    return sse, level


def ets_level(y: np.ndarray) -> tuple[float, float, np.ndarray]:
    """alpha in [0.01, 0.99] minimizing sum (y_t - level_{t-1})^2, the final level
    and the one-step fitted values. Grid search, then golden-section refinement."""
    grid = np.linspace(0.01, 0.99, 99)
    sse, _ = _ses_sse(y, grid)
    i = int(np.argmin(sse))
    lo, hi = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
    ratio = (math.sqrt(5) - 1) / 2
    for _ in range(60):
        a = hi - ratio * (hi - lo)
        b = lo + ratio * (hi - lo)
        fa, fb = _ses_sse(y, np.array([a, b]))[0]
        if fa <= fb:
            hi = b
        else:
            lo = a
    alpha = float((lo + hi) / 2)
    if _ses_sse(y, np.array([alpha]))[0][0] > sse[i]:
        alpha = float(grid[i])
    level = y[0]
    fitted = np.empty(len(y))
    fitted[0] = y[0]
    for t in range(1, len(y)):
        fitted[t] = level
        level = level + alpha * (y[t] - level)
    return alpha, float(level), fitted


# ---------------------------------------------------------------------------
# Global part: trend and regressors by penalized least squares
# ---------------------------------------------------------------------------

def trend_design(t: np.ndarray, kind: str | None) -> np.ndarray:
    ones = np.ones_like(t, dtype=float)
    if kind in (None, "flat"):
        return ones[:, None]
    if kind == "linear":
        return np.column_stack([ones, t])
    if kind == "loglinear":
        return np.column_stack([ones, np.log1p(t)])
    raise ValueError(f"unknown global trend {kind!r}")


def _ridge(a: np.ndarray, y: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    return np.linalg.solve(a.T @ a + np.diag(penalty), a.T @ y)


def _lasso(g: np.ndarray, x: np.ndarray, y: np.ndarray, lam: float, iters: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Coordinate descent for (1/2n)||y - g c - x b||^2 + lam ||b||_1, c unpenalized."""
    n = len(y)
    b = np.zeros(x.shape[1])
    c = np.linalg.lstsq(g, y, rcond=None)[0]
    for _ in range(iters):
        c = np.linalg.lstsq(g, y - x @ b, rcond=None)[0]
        r = y - g @ c - x @ b
        for j in range(x.shape[1]):
            xj = x[:, j]
            denom = (xj @ xj) / n
            if denom == 0:
                b[j] = 0.0
                continue
            rho = (xj @ (r + xj * b[j])) / n
            new = np.sign(rho) * max(abs(rho) - lam, 0.0) / denom
            r = r + xj * (b[j] - new)
            b[j] = new
    return c, b


def global_fit(y: np.ndarray, g: np.ndarray, x: np.ndarray, penalty: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of the trend design ``g`` (unpenalized) and regressors ``x``."""
    if x.shape[1] == 0:
        return np.linalg.lstsq(g, y, rcond=None)[0], np.zeros(0)
    a = np.column_stack([g, x])
    k = g.shape[1]
    if penalty == "lasso":
        return _lasso(g, x, y, lam=0.05 * float(np.std(y)) + 1e-12)
    if penalty == "auto_ridge":
        best, best_gcv = None, np.inf
        n = len(y)
        for lam in (0.01, 0.1, 1.0, 10.0, 100.0):
            pen = np.r_[np.zeros(k), np.full(x.shape[1], lam)]
            hat = a @ np.linalg.solve(a.T @ a + np.diag(pen), a.T)
            resid = y - hat @ y
            dof = np.trace(hat)
            gcv = (resid @ resid / n) / max((1 - dof / n) ** 2, 1e-12)
            if gcv < best_gcv:
                best, best_gcv = lam, gcv
        lam = best
    else:
        lam = 1.0
    coef = _ridge(a, y, np.r_[np.zeros(k), np.full(x.shape[1], lam)])
    return coef[:k], coef[k:]


# ---------------------------------------------------------------------------
# Local damped trend on the remainder
# ---------------------------------------------------------------------------

def _local_grid(r: np.ndarray, phi: float):
    aa, bb = np.meshgrid(ALPHAS, BETAS, indexing="ij")
    aa, bb = aa.ravel(), bb.ravel()
    level = np.full(aa.shape, r[0], dtype=float)
    trend = np.full(aa.shape, (r[1] - r[0]) if len(r) > 1 else 0.0)
    sse = np.zeros(aa.shape)
    for t in range(1, len(r)):
        pred = level + phi * trend
        err = r[t] - pred
        sse += err * err
        level = pred + aa * err
        trend = phi * trend + bb * err
    i = int(np.argmin(sse))
    return float(aa[i]), float(bb[i])


def local_trend(r: np.ndarray, phi: float):
    """Smoothing weights chosen on one-step errors; final states and fitted values."""
    alpha, beta = _local_grid(r, phi)
    level, trend = r[0], (r[1] - r[0]) if len(r) > 1 else 0.0
    fitted = np.empty(len(r))
    fitted[0] = r[0]
    for t in range(1, len(r)):
        pred = level + phi * trend
        fitted[t] = pred
        err = r[t] - pred
        level = pred + alpha * err
        trend = phi * trend + beta * err
    return alpha, beta, level, trend, fitted


def _paths(level: float, trend: float, phi: float, alpha: float, beta: float, resid: np.ndarray,
           horizon: int, draws: int, rng: np.random.Generator) -> np.ndarray:
    """Simulated local-part paths (draws x horizon) from bootstrapped residuals."""
    lv = np.full(draws, level)
    tr = np.full(draws, trend)
    out = np.empty((draws, horizon))
    pool = resid if len(resid) else np.zeros(1)
    for h in range(horizon):
        err = pool[rng.integers(0, len(pool), draws)]
        pred = lv + phi * tr
        out[:, h] = pred + err
        lv = pred + alpha * err
        tr = phi * tr + beta * err
    return out


def _damped_sum(phi: float, horizon: int) -> np.ndarray:
    return np.cumsum(phi ** np.arange(1, horizon + 1))


# ---------------------------------------------------------------------------
# Local and global trend
# ---------------------------------------------------------------------------

POWERS = np.array([0.0, 0.25, 0.5, 0.75, 0.9, 1.0])


def _local_global_trend(y: np.ndarray, x: np.ndarray, x_future: np.ndarray, penalty: str | None,
                        rng: np.random.Generator, draws: int, q: tuple[float, float]) -> Fit:
    """Next value = level + size * level^power + share * local trend, for positive series.

    Level and local trend are smoothed from the values alone. So for every
    smoothing weight and power, size and share (0 to 1) follow by least squares.
    A series with a value of 0 or less has NaN forecasts.
    """
    n, horizon = len(y), len(x_future)
    if n < 3 or (y <= 0).any():
        none = np.full(horizon, np.nan)
        return Fit(none, none, none, np.full(n, np.nan), 0, {})
    effect, effect_future = np.zeros(n), np.zeros(horizon)
    if x.shape[1]:
        b = global_fit(y, trend_design(np.arange(n, dtype=float), "linear"), x, penalty)[1]
        effect, effect_future = (x - x.mean(axis=0)) @ b, (x_future - x.mean(axis=0)) @ b
    z = y - effect
    least = 1e-9 * float(y.max())
    alphas, betas = (grid.ravel() for grid in np.meshgrid(ALPHAS, BETAS, indexing="ij"))
    levels, trends = np.full((n, len(alphas)), z[0]), np.zeros((n, len(alphas)))
    for i in range(1, n):
        levels[i] = alphas * z[i] + (1 - alphas) * levels[i - 1]
        trends[i] = betas * (levels[i] - levels[i - 1]) + (1 - betas) * trends[i - 1]
    step, local = z[1:, None] - levels[:-1], trends[:-1]
    best = None
    for power in POWERS:
        growth = np.maximum(levels[:-1], least) ** power
        gg, gl, ll = (growth * growth).sum(0), (growth * local).sum(0), (local * local).sum(0)
        gs, ls = (growth * step).sum(0), (local * step).sum(0)
        spread = gg * ll - gl * gl
        solvable = spread > 1e-9 * gg * ll
        share = np.clip(np.where(solvable, (gg * ls - gl * gs) / np.where(solvable, spread, 1), 0), 0, 1)
        size = (gs - share * gl) / gg
        errors = ((step - size * growth - share * local) ** 2).sum(0)
        i = int(np.argmin(errors))
        if best is None or errors[i] < best[0]:
            best = (errors[i], i, power, size[i], share[i])
    _, i, power, size, share = best
    alpha, beta = alphas[i], betas[i]

    def following(level: np.ndarray, trend: np.ndarray) -> np.ndarray:
        return level + size * np.maximum(level, least) ** power + share * trend

    fitted = np.r_[z[0], following(levels[:-1, i], trends[:-1, i])]
    resid = (z - fitted)[1:]
    # The first path has no errors: it is the forecast.
    level, trend = np.full(draws + 1, levels[-1, i]), np.full(draws + 1, trends[-1, i])
    paths = np.empty((draws + 1, horizon))
    for h in range(horizon):
        paths[:, h] = following(level, trend) + np.r_[0.0, resid[rng.integers(0, len(resid), draws)]]
        moved = alpha * paths[:, h] + (1 - alpha) * level
        level, trend = moved, beta * (moved - level) + (1 - beta) * trend
    paths += effect_future
    pred = paths[0]
    return Fit(pred, np.minimum(np.quantile(paths[1:], q[0], axis=0), pred),
               np.maximum(np.quantile(paths[1:], q[1], axis=0), pred), fitted + effect, x.shape[1] + 5,
               {"alpha": alpha, "beta": beta, "power": power, "size": size, "share": share})


# ---------------------------------------------------------------------------
# Families
# ---------------------------------------------------------------------------

def fit_predict(y: np.ndarray, x: np.ndarray, x_future: np.ndarray, family: str, global_trend: str | None,
                damping: float | None, penalty: str | None, seed: int = 0, draws: int = 1000,
                level: float = 0.95) -> Fit:
    """Fit one configuration to ``y`` (with regressors ``x``) and forecast
    ``len(x_future)`` steps ahead."""
    y = np.asarray(y, dtype=float)
    n, horizon = len(y), len(x_future)
    t = np.arange(n, dtype=float)
    tf = np.arange(n, n + horizon, dtype=float)
    rng = np.random.default_rng(seed)
    q = ((1 - level) / 2, (1 + level) / 2)
    if family == "ets":
        alpha, lvl, fitted = ets_level(y)
        resid = (y - fitted)[1:]
        paths = _paths(lvl, 0.0, 0.0, alpha, 0.0, resid, horizon, draws, rng)
        pred = np.full(horizon, lvl)
        return Fit(pred, np.quantile(paths, q[0], axis=0), np.quantile(paths, q[1], axis=0), fitted, 2,
                   {"alpha": alpha})
    if family == "lgt":
        return _local_global_trend(y, x, x_future, penalty, rng, draws, q)
    if family == "dlt":
        phi = float(damping) if damping is not None and not math.isnan(damping) else 1.0
        g, gf = trend_design(t, global_trend), trend_design(tf, global_trend)
        trend_k = g.shape[1]
        c, b = global_fit(y, g, x, penalty if x.shape[1] else None)
        glob = g @ c + (x @ b if x.shape[1] else 0.0)
        glob_f = gf @ c + (x_future @ b if x.shape[1] else 0.0)
        r = y - glob
        alpha, beta, lvl, tr, fitted_r = local_trend(r, phi)
        resid = (r - fitted_r)[1:]
        pred = glob_f + lvl + _damped_sum(phi, horizon) * tr
        paths = glob_f[None, :] + _paths(lvl, tr, phi, alpha, beta, resid, horizon, draws, rng)
        lower = np.minimum(np.quantile(paths, q[0], axis=0), pred)
        upper = np.maximum(np.quantile(paths, q[1], axis=0), pred)
        return Fit(pred, lower, upper, glob + fitted_r, trend_k + x.shape[1] + 4,
                   {"alpha": alpha, "beta": beta, "damping": phi})
    if family == "ktr":
        spacing = 7.0
        knots = np.arange(0.0, n + spacing, spacing)

        def weights(tt: np.ndarray) -> np.ndarray:
            w = np.exp(-0.5 * ((tt[:, None] - knots[None, :]) / spacing) ** 2)
            return w / w.sum(axis=1, keepdims=True)

        def design(tt: np.ndarray, xx: np.ndarray) -> np.ndarray:
            w = weights(tt)
            four = np.column_stack([f(2 * math.pi * k * tt / 7.0) for k in (1, 2) for f in (np.sin, np.cos)])
            parts = [np.ones((len(tt), 1)), (tt / max(n - 1, 1))[:, None], w, four]
            parts += [w * xx[:, [j]] for j in range(xx.shape[1])]
            return np.column_stack(parts)

        d, df_ = design(t, x), design(tf, x_future)
        scale = max(float(np.std(y)), 1e-9)
        # The intercept and global slope are unpenalized; knot deviations of the
        # level and of the regressor coefficients are shrunk toward zero.
        pen = np.r_[0.0, 0.0, np.full(d.shape[1] - 2, 0.05 * n)]
        coef = _ridge(d, y, pen)
        fitted = d @ coef
        resid = y - fitted
        pred = df_ @ coef
        sims = pred[None, :] + resid[rng.integers(0, n, (draws, horizon))]
        return Fit(pred, np.minimum(np.quantile(sims, q[0], axis=0), pred),
                   np.maximum(np.quantile(sims, q[1], axis=0), pred), fitted, d.shape[1],
                   {"knots": len(knots), "scale": scale})
    raise ValueError(f"unknown model family {family!r}")


def bic(y: np.ndarray, fitted: np.ndarray, params: int) -> float:
    resid = np.asarray(y, float)[1:] - np.asarray(fitted, float)[1:]
    n = len(resid)
    sse = float(resid @ resid)
    if n == 0 or sse <= 0:
        return float("nan")
    return n * math.log(sse / n) + params * math.log(n)
