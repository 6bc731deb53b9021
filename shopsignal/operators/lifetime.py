"""A model of customers who may leave unseen, for purchases counted by month.

In every month a customer first leaves for good with an own chance q, and else buys with an
own chance p. Both chances are beta-distributed over customers. A customer is known by
(months watched, months with a purchase, last of those), so the model is fitted on counts of
such triples."""

from __future__ import annotations

import numpy as np

#: Logarithms of the four parameters stay in this range; beyond it nothing changes.
LOWEST, HIGHEST = -7.0, 9.0


def _log_beta(a: float, b: float, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """log B(a + i, b + j) - log B(a, b) for arrays of small whole numbers."""
    most = int(max(i.max(initial=0), j.max(initial=0), (i + j).max(initial=0)))
    rising = lambda x: np.append(0.0, np.cumsum(np.log(x + np.arange(most))))
    return rising(a)[i] + rising(b)[j] - rising(a + b)[i + j]


def _chances(parameters: np.ndarray, months: np.ndarray, bought: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each customer's months, and its part in which the customer is active."""
    a, b, c, d = np.exp(parameters)
    active = np.exp(_log_beta(a, b, bought, months - bought) + _log_beta(c, d, np.zeros_like(months), months))
    i = np.arange(int((months - last).max(initial=0)))
    left = i < (months - last)[:, None]
    silent = np.where(left, last[:, None] + i, last[:, None])
    x = np.broadcast_to(bought[:, None], silent.shape)
    gone = np.exp(_log_beta(a, b, x, silent - x) + _log_beta(c, d, np.ones_like(silent), silent))
    return active + (gone * left).sum(axis=1), active


def _columns(counts: list[tuple]) -> np.ndarray:
    return np.array([c[:3] for c in counts], np.int64).reshape(-1, 3).T


def log_likelihood(parameters: np.ndarray, counts: list[tuple]) -> float:
    weight = np.array([c[3] for c in counts], float)
    return float((weight * np.log(_chances(parameters, *_columns(counts))[0])).sum())


def fit_months(counts: list[tuple], steps: int = 200) -> np.ndarray:
    """The logarithms of the likeliest parameters, from (months, bought, last, customers).

    Newton steps on a numeric gradient and Hessian, damped until each one is uphill."""
    at, size = np.zeros(4), max(1.0, float(sum(c[3] for c in counts)))
    value = lambda p: log_likelihood(p, counts) / size
    best, damping, h, unit = value(at), 1e-2, 1e-3, np.eye(4)
    for _ in range(steps):
        up, down = ([value(at + s * h * e) for e in unit] for s in (1, -1))
        slope = (np.array(up) - down) / (2 * h)
        bend = np.diag((np.array(up) + down - 2 * best) / h**2)
        for i in range(4):
            for j in range(i):
                both = value(at + h * (unit[i] + unit[j])) - up[i] - up[j] + best
                bend[i, j] = bend[j, i] = both / h**2
        flat, ways = np.linalg.eigh(bend)
        while damping < 1e9:
            step = ways @ ((ways.T @ slope) / (np.abs(flat) + damping))
            new = np.clip(at + np.clip(step, -1, 1), LOWEST, HIGHEST)
            if (found := value(new)) > best:
                break
            damping *= 8
        else:
            break
        done = found - best < 1e-13
        at, best, damping = new, found, max(damping / 20, 1e-9)
        if done:
            break
    return at


def outlook(parameters: np.ndarray, counts: list[tuple], ahead: int) -> list[tuple[float, float]]:
    """For each triple: the chance to be still active, and the expected number of the next
    `ahead` months with a purchase."""
    months, bought, last = _columns(counts)
    whole, active = _chances(parameters, months, bought, last)
    a, b, c, d = np.exp(parameters)
    buys = (a + bought) / (a + b + months)
    stays = np.cumprod([(d + months + j) / (c + d + months + j) for j in range(ahead)], axis=0).sum(axis=0)
    return list(zip((active / whole).tolist(), (active / whole * buys * stays).tolist()))
