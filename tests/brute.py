"""Plain-Python statements of the stage rules, used as brute-force references in tests."""

import math

MARKER = -1


def is_gap(x):
    return x is None or x == MARKER


def round_half_even(x):
    return int(round(x))


def fill(a):
    """Stepwise fill: each rounded value anchors the next; flat at both ends."""
    known = [i for i, x in enumerate(a) if not is_gap(x)]
    if not known:
        return None
    out = list(a)
    for i, x in enumerate(a):
        if not is_gap(x):
            continue
        nxt = next((j for j in known if j > i), None)
        if i == 0 or all(j > i for j in known):
            out[i] = a[known[0]]
        elif nxt is None:
            out[i] = out[i - 1]
        else:
            out[i] = round_half_even(out[i - 1] + (a[nxt] - out[i - 1]) / (nxt - i + 1))
    return out


def diffs(f):
    return [float(f[k + 1] - f[k]) for k in range(len(f) - 1)]


def stage_one(a, min_readings=96):
    """(status, filled, consumption) of one raw series."""
    if a is None:
        return "missing", None, None
    if len(a) < min_readings:
        return "too_short", None, None
    f = fill(a)
    if f is None:
        return "all_missing", None, None
    c = diffs(f)
    if any(v < 0 for v in c):
        return "negative", f, None
    return "ok", f, c


def pearson(x, y):
    n = len(x)
    mx, my = sum(x) / n, sum(y) / n
    sxy = sum((a - mx) * (b - my) for a, b in zip(x, y))
    sxx = sum((a - mx) ** 2 for a in x)
    syy = sum((b - my) ** 2 for b in y)
    return sxy / math.sqrt(sxx * syy)


def t_two_sided_p(r, n, steps=200000):
    """Two-sided p-value of Pearson r by numerical integration of Student's t density."""
    v = n - 2
    t = abs(r) * math.sqrt(v / (1 - r * r))
    c = math.exp(math.lgamma((v + 1) / 2) - math.lgamma(v / 2)) / math.sqrt(v * math.pi)
    h = t / steps
    total = 0.0
    for k in range(steps + 1):
        x = k * h
        w = 1 if k in (0, steps) else (4 if k % 2 else 2)
        total += w * c * (1 + x * x / v) ** (-(v + 1) / 2)
    return 1 - 2 * total * h / 3
