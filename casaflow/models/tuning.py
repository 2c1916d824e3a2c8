"""Bayesian optimisation of cross-validated objectives.

A Gaussian process with a Matérn (nu = 5/2) kernel models the objective
over the unit cube of the current bounds; its length scale is picked by
marginal likelihood over a grid. Points are proposed by maximising expected
improvement over random candidates. Every evaluation is the caller's
objective, usually a Spark cross-validation job; the process itself holds
only the trial points (tens of numbers) on the driver.

Optional sequential domain reduction (Stander and Craig, 2002) pans the
bounds to the best point and shrinks them between trials, with the usual
oscillation and panning factors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass
class Dimension:
    name: str
    low: float
    high: float
    log: bool = False
    integer: bool = False

    def to_value(self, z: float) -> float:
        v = 10 ** z if self.log else z
        return float(int(round(v))) if self.integer else float(v)

    @property
    def bounds(self) -> tuple[float, float]:
        return ((math.log10(self.low), math.log10(self.high)) if self.log
                else (self.low, self.high))


def matern52(a: np.ndarray, b: np.ndarray, length: float) -> np.ndarray:
    d = np.sqrt(np.maximum(((a[:, None, :] - b[None, :, :]) ** 2).sum(-1), 0.0)) / length
    return (1 + math.sqrt(5) * d + 5.0 / 3.0 * d * d) * np.exp(-math.sqrt(5) * d)


def _norm_cdf(z):
    return 0.5 * (1 + np.vectorize(math.erf)(z / math.sqrt(2)))


def _norm_pdf(z):
    return np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)


class GaussianProcess:
    def __init__(self, noise: float = 1e-6):
        self.noise = noise

    def fit(self, x: np.ndarray, y: np.ndarray) -> "GaussianProcess":
        self.mu, self.sd = float(y.mean()), float(y.std()) or 1.0
        yn = (y - self.mu) / self.sd
        best = None
        for length in np.logspace(-2, 1, 25):
            k = matern52(x, x, length) + self.noise * np.eye(len(x))
            try:
                chol = np.linalg.cholesky(k)
            except np.linalg.LinAlgError:
                continue
            alpha = np.linalg.solve(chol.T, np.linalg.solve(chol, yn))
            ll = -0.5 * yn @ alpha - np.log(np.diag(chol)).sum()
            if best is None or ll > best[0]:
                best = (ll, length, chol, alpha)
        _, self.length, self.chol, self.alpha = best
        self.x = x
        return self

    def predict(self, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ks = matern52(z, self.x, self.length)
        mean = ks @ self.alpha
        v = np.linalg.solve(self.chol, ks.T)
        var = np.maximum(1.0 - (v * v).sum(0), 1e-12)
        return mean * self.sd + self.mu, np.sqrt(var) * self.sd


def expected_improvement(mean, sd, best, xi: float = 0.0):
    imp = mean - best - xi
    z = imp / sd
    return imp * _norm_cdf(z) + sd * _norm_pdf(z)


class DomainReducer:
    """Pan the bounds to the best point and shrink them (Stander and Craig, 2002)."""

    def __init__(self, bounds: np.ndarray, gamma_osc: float = 0.7, gamma_pan: float = 1.0,
                 eta: float = 0.9, minimum_window: float = 0.0):
        self.original = bounds.copy()
        self.bounds = bounds.copy()
        self.gamma_osc, self.gamma_pan, self.eta = gamma_osc, gamma_pan, eta
        self.minimum_window = minimum_window
        self.r = bounds[:, 1] - bounds[:, 0]
        self.previous_optimal = bounds.mean(axis=1)
        self.current_optimal = self.previous_optimal.copy()
        self.previous_d = np.zeros(len(bounds))

    def update(self, best_point: np.ndarray) -> np.ndarray:
        self.previous_optimal, self.current_optimal = self.current_optimal, best_point
        d = 2.0 * (self.current_optimal - self.previous_optimal) / np.where(self.r > 0, self.r, 1)
        c_hat = np.sign(d * self.previous_d) * np.sqrt(np.abs(d * self.previous_d))
        self.previous_d = d
        gamma = 0.5 * (self.gamma_pan * (1 + c_hat) + self.gamma_osc * (1 - c_hat))
        contraction = self.eta + np.abs(d) * (gamma - self.eta)
        self.r = np.maximum(contraction * self.r, self.minimum_window)
        lo = np.maximum(self.current_optimal - self.r / 2, self.original[:, 0])
        hi = np.minimum(self.current_optimal + self.r / 2, self.original[:, 1])
        self.bounds = np.stack([lo, hi], axis=1)
        return self.bounds


def bayes_tune(dims: list[Dimension], objective: Callable[[dict], float], init_points: int = 3,
               n_iter: int = 10, seed: int = 42, domain_reduction: bool = False,
               stop_delta: float | None = None, candidates: int = 2000) -> list[dict]:
    """Maximise ``objective`` over ``dims``; one record per trial.

    Records carry the trial number, whether the point was random or proposed
    by expected improvement, the parameters, the objective, and the bounds in
    force (they move only with domain reduction). ``stop_delta`` ends the
    search when two successive points are closer than it in the unit cube.
    """
    rng = np.random.default_rng(seed)
    bounds = np.array([d.bounds for d in dims], dtype=float)
    reducer = DomainReducer(bounds) if domain_reduction else None
    points: list[np.ndarray] = []
    scores: list[float] = []
    trials = []
    for t in range(init_points + n_iter):
        lo, hi = bounds[:, 0], bounds[:, 1]
        if t < init_points or len([s for s in scores if s is not None]) < 2:
            z, kind = lo + rng.random(len(dims)) * (hi - lo), "random"
        else:
            ok = [i for i, s in enumerate(scores) if s is not None]
            span = np.where(hi > lo, hi - lo, 1.0)
            x = np.array([(points[i] - lo) / span for i in ok])
            gp = GaussianProcess().fit(x, np.array([scores[i] for i in ok]))
            cand = rng.random((candidates, len(dims)))
            mean, sd = gp.predict(cand)
            ei = expected_improvement(mean, sd, max(scores[i] for i in ok))
            z, kind = lo + cand[int(np.argmax(ei))] * (hi - lo), "expected_improvement"
        params = {d.name: d.to_value(v) for d, v in zip(dims, z)}
        try:
            score = objective(params)
            score = None if score is None or not np.isfinite(score) else float(score)
        except (ValueError, ArithmeticError):
            score = None
        trials.append({"trial": t, "kind": kind, "params": json.dumps(params), "objective": score,
                       "bounds": json.dumps({d.name: [float(b[0]), float(b[1])]
                                             for d, b in zip(dims, bounds)})})
        if stop_delta is not None and points:
            width = np.where(bounds[:, 1] > bounds[:, 0], bounds[:, 1] - bounds[:, 0], 1.0)
            if np.linalg.norm((z - points[-1]) / width) < stop_delta:
                points.append(z)
                scores.append(score)
                break
        points.append(z)
        scores.append(score)
        if reducer is not None and any(s is not None for s in scores):
            best = points[int(np.nanargmax([s if s is not None else -np.inf for s in scores]))]
            bounds = reducer.update(best)
    return trials
