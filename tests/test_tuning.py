import json

import numpy as np

from casaflow.models.tuning import Dimension, DomainReducer, bayes_tune


def test_tuner_trials_stay_in_bounds_and_find_the_peak():
    dims = [Dimension("x", -2.0, 3.0), Dimension("n", 1, 10, integer=True)]
    trials = bayes_tune(dims, lambda p: -(p["x"] - 1.0) ** 2 - 0.1 * abs(p["n"] - 4),
                        init_points=3, n_iter=10)
    assert len(trials) == 13
    assert [t["kind"] for t in trials[:3]] == ["random"] * 3
    params = [json.loads(t["params"]) for t in trials]
    assert all(-2.0 <= p["x"] <= 3.0 and 1 <= p["n"] <= 10 for p in params)
    best = max(trials, key=lambda t: t["objective"])
    assert abs(json.loads(best["params"])["x"] - 1.0) < 0.5


def test_domain_reduction_shrinks_around_best():
    reducer = DomainReducer(np.array([[0.0, 10.0], [0.0, 1.0]]))
    b = reducer.update(np.array([2.0, 0.5]))
    b = reducer.update(np.array([2.0, 0.5]))
    assert (b[:, 1] - b[:, 0] < np.array([10.0, 1.0])).all()
    assert b[0, 0] <= 2.0 <= b[0, 1]
