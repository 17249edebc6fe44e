"""Brute-force, all-pairs versions of the ranking jobs in plain Python."""

import math
from collections import Counter, defaultdict

INT_MAX = 2147483647.0


def frequency_positions(counter):
    order = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))
    return {label: float(i) for i, (label, _) in enumerate(order)}


def also_viewed_rows(views, k=10, cap=INT_MAX):
    """views: list of (session, item). Returns {item: [(neighbor, session, click, score, rank)]}."""
    n = Counter((s, i) for s, i in views)
    items = Counter(i for _, i in views)
    sessions = Counter(s for s, _ in views)
    I, J = frequency_positions(items), frequency_positions(sessions)
    by_session = defaultdict(list)
    for (s, i), c in n.items():
        by_session[s].append((i, c))
    rows = defaultdict(list)
    for s, members in by_session.items():
        for a, na in members:
            for b, nb in members:
                if a == b:
                    continue
                c = float(na * nb)
                da = min(I[a] * I[a] + J[s] * J[s] + c * c, cap)
                db = min(I[b] * I[b] + J[s] * J[s] + c * c, cap)
                rows[a].append((b, s, c, c / (math.sqrt(db) * math.sqrt(da))))
    out = {}
    for a, rs in rows.items():
        kept = []
        for b, s, c, sc in rs:
            rank = 1 + sum(1 for r in rs if r[3] > sc)
            if rank <= k:
                kept.append((b, s, c, sc, rank))
        out[a] = kept
    return out


def also_viewed_lists(views, k=10, cap=INT_MAX):
    rows = also_viewed_rows(views, k, cap)
    return {a: [r[0] for r in sorted(rs, key=lambda r: (r[4], r[0]))] for a, rs in rows.items() if rs}


def also_viewed_distinct(views, k=10, cap=INT_MAX):
    rows = also_viewed_rows(views, 10**9, cap)
    out = {}
    for a, rs in rows.items():
        best = {}
        for b, s, c, sc, _ in rs:
            best[b] = max(best.get(b, -1.0), sc)
        ranked = [(b, 1 + sum(1 for v in best.values() if v > sc)) for b, sc in best.items()]
        kept = sorted([(r, b) for b, r in ranked if r <= k])
        out[a] = [b for _, b in kept]
    return out
