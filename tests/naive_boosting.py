"""A deliberately plain boosting implementation, used only to check the fast kernel."""

from __future__ import annotations

import numpy as np

TOL = 1e-9


def _best(X, r, rows):
    cands = []
    for f in range(X.shape[1]):
        vals = sorted(set(X[rows, f]))
        for a, b in zip(vals[:-1], vals[1:]):
            t = (a + b) / 2.0
            if t == b:
                t = a
            left = [i for i in rows if X[i, f] <= t]
            right = [i for i in rows if X[i, f] > t]
            g = sum(r[left]) ** 2 / len(left) + sum(r[right]) ** 2 / len(right)
            cands.append((g, f, t))
    if not cands:
        return None
    top = max(c[0] for c in cands)
    near = [c for c in cands if c[0] >= top - TOL * abs(top)]
    near.sort(key=lambda c: (c[1], c[2]))
    return near[0][1], near[0][2]


def fit_predict(X, y, x_new, trees=100, depth=3, rate=0.1):
    X = np.asarray(X, float)
    y = np.asarray(y, float)
    pred = np.full(len(y), y.mean())
    out = y.mean()
    for _ in range(trees):
        r = y - pred
        nodes = [(list(range(len(y))), True)]
        for _d in range(depth):
            grown = []
            for rows, has_new in nodes:
                if len(rows) < 2 or np.ptp(r[rows]) == 0:
                    grown.append((rows, has_new))
                    continue
                s = _best(X, r, rows)
                if s is None:
                    grown.append((rows, has_new))
                    continue
                f, t = s
                grown.append(([i for i in rows if X[i, f] <= t], has_new and x_new[f] <= t))
                grown.append(([i for i in rows if X[i, f] > t], has_new and x_new[f] > t))
            nodes = grown
        for rows, has_new in nodes:
            v = r[rows].mean()
            pred[rows] += rate * v
            if has_new:
                out += rate * v
    return out
