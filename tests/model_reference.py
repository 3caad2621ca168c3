"""Plain NumPy versions of the model formulas and a Nelder-Mead search, for testing the Spark jobs."""

import math

import numpy as np

lgamma = np.vectorize(math.lgamma)


def bgnbd_ll(x, tx, T, r, alpha, a, b):
    x, tx, T = (np.asarray(v, dtype=float) for v in (x, tx, T))
    head = (lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) + math.lgamma(a + b) + lgamma(b + x)
            - math.lgamma(b) - lgamma(a + b + x))
    alive = -(r + x) * np.log(alpha + T)
    dropped = np.where(x > 0, math.log(a) - np.log(np.maximum(b + x - 1, 1e-300)) - (r + x) * np.log(alpha + tx),
                       -np.inf)
    return head + np.logaddexp(alive, dropped)


def gg_ll(x, m, p, q, v):
    x, m = np.asarray(x, dtype=float), np.asarray(m, dtype=float)
    px = p * x
    return (lgamma(px + q) - lgamma(px) - math.lgamma(q) + q * math.log(v) + (px - 1) * np.log(m)
            + px * np.log(x) - (px + q) * np.log(x * m + v))


def hyp2f1(A, B, C, z, tol=1e-18, max_terms=200000):
    term, total, j = 1.0, 1.0, 0
    while j < max_terms:
        term *= (A + j) * (B + j) / ((C + j) * (j + 1)) * z
        total += term
        j += 1
        if abs(term) < tol * abs(total) and j > 5:
            break
    return total


def expected_purchases(x, tx, T, t, r, alpha, a, b):
    """The paper's form with 2F1(r+x, b+x; a+b+x-1; z), an independent series from the library's."""
    if t == 0:
        return 0.0
    z = t / (alpha + T + t)
    c = a + b + x - 1
    bracket = 1 - ((alpha + T) / (alpha + T + t)) ** (r + x) * hyp2f1(r + x, b + x, c, z)
    denom = 1 + (a / (b + x - 1)) * ((alpha + T) / (alpha + tx)) ** (r + x) if x > 0 else 1.0
    return c / (a - 1) * bracket / denom


def expected_spend(x, m, p, q, v):
    d = p * x + q - 1
    return p * (v + x * m) / d if d > 0 else None


def clv(x, tx, T, m, bg, gg, months, d=0.01, w=4.345):
    s = expected_spend(x, m, *gg)
    if s is None:
        return None
    e = [expected_purchases(x, tx, T, w * i, *bg) for i in range(months + 1)]
    return sum(s * (e[i] - e[i - 1]) / (1 + d) ** i for i in range(1, months + 1))


def nelder_mead(f, x0, step=0.3, tol=1e-13, max_iter=20000):
    n = len(x0)
    pts = [np.array(x0, dtype=float)]
    for i in range(n):
        p = np.array(x0, dtype=float)
        p[i] += step
        pts.append(p)
    vals = [f(p) for p in pts]
    for _ in range(max_iter):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) < tol and np.max(np.abs(np.array(pts) - pts[0])) < 1e-9:
            break
        centroid = np.mean(pts[:-1], axis=0)
        refl = centroid + (centroid - pts[-1])
        fr = f(refl)
        if fr < vals[0]:
            exp = centroid + 2 * (centroid - pts[-1])
            fe = f(exp)
            pts[-1], vals[-1] = (exp, fe) if fe < fr else (refl, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = refl, fr
        else:
            con = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(con)
            if fc < vals[-1]:
                pts[-1], vals[-1] = con, fc
            else:
                pts = [pts[0] + 0.5 * (p - pts[0]) for p in pts]
                vals = [f(p) for p in pts]
    best = int(np.argmin(vals))
    return pts[best], vals[best]


def fit_bgnbd(x, tx, T, penalty=0.001):
    s = float(np.max(T))
    txs, Ts = np.asarray(tx) / s, np.asarray(T) / s

    def f(phi):
        r, al, a, b = np.exp(phi)
        val = -np.mean(bgnbd_ll(x, txs, Ts, r, al, a, b)) + penalty * float(np.sum(np.exp(2 * phi)))
        return val if np.isfinite(val) else 1e100

    phi, _ = nelder_mead(f, np.zeros(4))
    phi, _ = nelder_mead(f, phi, step=0.05)
    r, al, a, b = np.exp(phi)
    return r, al * s, a, b


def fit_gg(x, m, penalty=0.01):
    def f(phi):
        p, q, v = np.exp(phi)
        val = -np.mean(gg_ll(x, m, p, q, v)) + penalty * float(np.sum(np.exp(2 * phi)))
        return val if np.isfinite(val) else 1e100

    phi, _ = nelder_mead(f, np.zeros(3))
    phi, _ = nelder_mead(f, phi, step=0.05)
    return tuple(np.exp(phi))
