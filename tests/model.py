"""A plain-Python statement of the estimator, used as a brute-force check.

It follows the definitions directly: records in file order, alternating
folds, counts per fold, held-out totals, counts of counts, deleted
estimation, lookup by whole-corpus count, split into words, and the
table's order.
"""

from __future__ import annotations

from collections import Counter, defaultdict

HEBREW_RANGES = ((32, 32), (0x05D0, 0x05EA))


def accepted(gram: str, ranges=HEBREW_RANGES) -> bool:
    return all(any(a <= ord(ch) <= b for a, b in ranges) for ch in gram)


def fields(gram: str) -> list[str]:
    if gram == "":
        return [""]
    parts = gram.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def records_of(rows):
    """Distinct records ``(file_id, row_key, gram)`` of raw ``(file_id, row_key, line)`` rows."""
    seen = {}
    for file_id, row_key, line in rows:
        seen[(file_id, row_key)] = line
    out = []
    for (file_id, row_key), line in seen.items():
        if line is None or (line != "" and set(line) == {"\t"}):
            continue
        out.append((file_id, row_key, line.split("\t", 1)[0]))
    return out


def estimate(records, ranges=HEBREW_RANGES):
    """Everything the estimator computes, from ``(split, order, gram)`` records."""
    acc = sorted((s, o, g) for s, o, g in records if accepted(g, ranges))
    fold_of = {}
    pos = defaultdict(int)
    for s, o, g in acc:
        pos[s] += 1
        fold_of[(s, o)] = 1 if pos[s] % 2 == 1 else 0
    c = {0: Counter(), 1: Counter()}
    for s, o, g in acc:
        c[fold_of[(s, o)]][g] += 1
    grams = set(c[0]) | set(c[1])
    r = {g: c[0][g] + c[1][g] for g in grams}
    n = len(acc)
    t_stats, n_stats = Counter(), Counter()
    for f in (0, 1):
        for g, k in c[f].items():
            t_stats[(f, k)] += r[g] - k
            n_stats[(f, k)] += 1
    ks = {k for _, k in t_stats} | {k for _, k in n_stats}
    stats = {
        k: (t_stats.get((0, k), 0), t_stats.get((1, k), 0), n_stats.get((0, k), 0), n_stats.get((1, k), 0))
        for k in ks
    }
    est = {k: (t01 + t10) / (float(n) * float(n0 + n1)) for k, (t01, t10, n0, n1) in stats.items()}
    scored = {g: est.get(r[g], 0.0) for g in grams}
    rows = []
    for g in grams:
        f = fields(g)
        if len(f) >= 3:
            rows.append((g, f[0], f[1], f[2], f[0] + f[1], scored[g]))
    rows.sort(key=lambda x: (x[4].encode("utf-8"), -x[5], x[0].encode("utf-8")))
    ranked = []
    prev, k = None, 0
    for row in rows:
        k = k + 1 if row[4] == prev else 1
        prev = row[4]
        ranked.append(row + (k,))
    return {
        "n": n,
        "counts": r,
        "folds": c,
        "stats": stats,
        "estimates": est,
        "scored": scored,
        "predictions": ranked,
    }
