"""Plain-Python statement of fuzzy string grouping, for checking the Spark operator.

Quadratic in the strings of a scope: only for the small tables of the tests.
"""

from __future__ import annotations

import math
from collections import Counter

DROPPED = set(",./-")


def normalise(text: str) -> str:
    return "".join(ch for ch in text.lower() if not (ch.isspace() or ch in DROPPED))


def grams(text: str) -> list[str]:
    return [text[i : i + 3] for i in range(len(text) - 2)]


def vectors(strings: dict[str, int]) -> dict[str, dict[str, float]]:
    total = sum(strings.values())
    tf = {s: Counter(grams(normalise(s))) for s in strings}
    df: Counter = Counter()
    for s, counts in tf.items():
        for g in counts:
            df[g] += strings[s]
    out = {}
    for s, counts in tf.items():
        w = {g: n * (math.log((1 + total) / (1 + df[g])) + 1) for g, n in counts.items()}
        length = math.sqrt(sum(v * v for v in w.values()))
        out[s] = {g: v / length for g, v in w.items()} if length > 0 else {}
    return out


def pairs(strings: dict[str, int], threshold: float) -> dict[tuple[str, str], float]:
    vec = vectors(strings)
    keys = sorted(strings)
    out = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            dot = sum(w * vec[b].get(g, 0.0) for g, w in vec[a].items())
            cos = round(dot, 9)
            if cos > threshold:
                out[(a, b)] = cos
    return out


def groups(strings: dict[str, int], threshold: float) -> dict[str, tuple[str, int]]:
    """string -> (representative, index of the representative in the scope)."""
    similar = pairs(strings, threshold)
    parent = {s: s for s in strings}

    def find(x: str) -> str:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in similar:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    score = {s: float(m) for s, m in strings.items()}
    for (a, b), cos in similar.items():
        score[a] += strings[b] * cos
        score[b] += strings[a] * cos
    members: dict[str, list[str]] = {}
    for s in strings:
        members.setdefault(find(s), []).append(s)
    rep = {}
    for group in members.values():
        best = min(group, key=lambda s: (-round(score[s], 9), s))
        for s in group:
            rep[s] = best
    index = {r: i for i, r in enumerate(sorted(set(rep.values())))}
    return {s: (rep[s], index[rep[s]]) for s in strings}
