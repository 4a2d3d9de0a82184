"""Plain-Python versions of the fold rules and statistical forecasters, written as
the literal recurrences, used to check the Spark closed forms."""

from __future__ import annotations

import datetime as dt

import numpy as np

SES_ALPHAS = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7)
GRID = (0.05, 0.1, 0.2, 0.3)
TEST_YEARS = (2023, 2024, 2025)


def folds(dates: list[dt.date]):
    first, last = dates[0], dates[-1]
    out = []
    for y in TEST_YEARS:
        ts_n, te_n = dt.date(y, 1, 1), min(dt.date(y, 12, 31), last)
        vs_n = ts_n - dt.timedelta(days=365)
        ve_n = ts_n - dt.timedelta(days=1)
        tre_n = vs_n - dt.timedelta(days=1)

        def b(s, e):
            s, e = max(s, first), min(e, last)
            return s, e, max((e - s).days + 1, 0)

        tr, va, te = b(first, tre_n), b(vs_n, ve_n), b(ts_n, te_n)
        if tr[2] >= 30 and va[2] >= 30 and te[2] >= 30:
            out.append((y, tr, va, te))
    return out


def naive(h, n_out):
    return [h[-1]] * n_out if len(h) else [0.0] * n_out


def seasonal(h, n_out, s=7):
    n = len(h)
    if n == 0:
        return [0.0] * n_out
    out = []
    for k in range(n_out):
        i = n - s + (k % s)
        out.append(h[i] if i >= 0 else h[-1])
    return out


def ma(h, w):
    return float(np.mean(h[-w:])) if len(h) else 0.0


def ses(h, a):
    if not len(h):
        return 0.0
    lvl = h[0]
    for v in h[1:]:
        lvl = a * v + (1 - a) * lvl
    return lvl


def tsb(h, a, b):
    if not len(h):
        return 0.0
    pos = [v for v in h if v > 0]
    z = pos[0] if pos else 0.0
    p = len(pos) / len(h)
    for v in h:
        p = p + b * ((1.0 if v > 0 else 0.0) - p)
        if v > 0:
            z = z + a * (v - z)
    return z * p


def croston(h, a, b):
    idx = [i for i, v in enumerate(h) if v > 0]
    if not idx:
        return 0.0
    z, q = h[idx[0]], 1.0
    for prev, cur in zip(idx, idx[1:]):
        z = z + a * (h[cur] - z)
        q = q + b * ((cur - prev) - q)
    return (1 - b / 2) * z / q


def wape(y, p):
    den = sum(abs(v) for v in y)
    return None if den == 0 else sum(abs(a - b) for a, b in zip(y, p)) / den


def argmin(scores):
    best, bi = None, 0
    for i, s in enumerate(scores):
        if s is None:
            continue
        s = round(s, 9)
        if best is None or s < best:
            best, bi = s, i
    return bi


def backtest_series(dates, ys):
    """Predictions {(model, test_year, split, date): y_pred} and tuning per fold."""
    pos = {d: i for i, d in enumerate(dates)}
    preds, tuned = {}, {}
    for y, tr, va, te in folds(dates):
        train = ys[pos[tr[0]] : pos[tr[1]] + 1]
        val = ys[pos[va[0]] : pos[va[1]] + 1]
        s_w = [wape(val, [ses(train, a)] * len(val)) for a in SES_ALPHAS]
        pairs = [(a, b) for a in GRID for b in GRID]
        t_w = [wape(val, [tsb(train, a, b)] * len(val)) for a, b in pairs]
        c_w = [wape(val, [croston(train, a, b)] * len(val)) for a, b in pairs]
        si, ti, ci = argmin(s_w), argmin(t_w), argmin(c_w)
        tuned[y] = (SES_ALPHAS[si], s_w[si], pairs[ti], t_w[ti], pairs[ci], c_w[ci])
        hv = train[: len(train) - len(val)] if len(train) > len(val) else train
        ht = ys[: pos[te[0]]]
        for split, hist, (s, e, n) in (("val", hv, va), ("test", ht, te)):
            days = dates[pos[s] : pos[e] + 1]
            fc = {
                "Naive": naive(hist, n),
                "Seasonal_Naive": seasonal(hist, n),
                "MA_7": [ma(hist, 7)] * n,
                "MA_14": [ma(hist, 14)] * n,
                "MA_30": [ma(hist, 30)] * n,
                "SES": [ses(hist, SES_ALPHAS[si])] * n,
                "TSB": [tsb(hist, *pairs[ti])] * n,
                "Croston_SBA": [croston(hist, *pairs[ci])] * n,
            }
            for model, vals in fc.items():
                for d, v in zip(days, vals):
                    preds[(model, y, split, d)] = v
    return preds, tuned
