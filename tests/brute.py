"""Plain-Python versions of the graph computations, for checking the Spark jobs on small inputs."""

from __future__ import annotations

from collections import Counter, defaultdict


def union_find_labels(edges) -> dict:
    """{(graph, node): smallest node of its component} for (graph, src, dst) edges."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g, a, b in edges:
        for n in ((g, a), (g, b)):
            parent.setdefault(n, n)
        ra, rb = find((g, a)), find((g, b))
        if ra != rb:
            lo, hi = (ra, rb) if ra[1] < rb[1] else (rb, ra)
            parent[hi] = lo
    return {n: find(n)[1] for n in parent}


def ccf_trace(edges) -> list[tuple]:
    """[(graph, round, new_pairs, pairs)] by the round rule, run per graph."""
    by_graph = defaultdict(list)
    for g, a, b in edges:
        by_graph[g].append((a, b))
    out = []
    for g, bag in sorted(by_graph.items()):
        current = list(bag)
        rnd = 0
        while True:
            rnd += 1
            nbrs = defaultdict(list)
            for a, b in current:
                nbrs[a].append(b)
                nbrs[b].append(a)
            emitted = []
            counter = 0
            for k, ns in nbrs.items():
                m = min(ns)
                if m < k:
                    emitted.append((k, m))
                    rest = list(ns)
                    rest.remove(m)
                    emitted.extend((v, m) for v in rest)
                    counter += len(ns) - 1
            current = sorted(set(emitted))
            out.append((g, rnd, counter, len(current)))
            if counter == 0:
                break
    return out


def degrees(edges) -> Counter:
    c = Counter()
    for g, a, b in edges:
        c[(g, a)] += 1
        c[(g, b)] += 1
    return c
