"""Minimum-cost flow on small networks, such as one node for each source or shard."""

from __future__ import annotations

from heapq import heappop, heappush


class Network:
    """Directed arcs with whole capacities and non-negative costs."""

    def __init__(self):
        self.arcs: list[list] = []  # [head, free capacity, cost]; arc i ^ 1 is the reverse of arc i
        self.out: dict = {}

    def add(self, tail, head, capacity: int, cost: float = 0) -> int:
        """Add an arc; returns its number for ``flow``."""
        self.out.setdefault(tail, []).append(len(self.arcs))
        self.arcs.append([head, int(capacity), cost])
        self.out.setdefault(head, []).append(len(self.arcs))
        self.arcs.append([tail, 0, -cost])
        return len(self.arcs) - 2

    def flow(self, arc: int) -> int:
        return self.arcs[arc ^ 1][1]

    def solve(self, source, sink) -> None:
        """Send as much as possible from source to sink, always along the cheapest path left."""
        height = dict.fromkeys(self.out, 0.0)  # potentials keep reduced costs non-negative
        while True:
            far, via, heap = {source: 0.0}, {}, [(0.0, 0, source)]
            done, pushed = set(), 0
            while heap:
                dist, _, node = heappop(heap)
                if node in done:
                    continue
                done.add(node)
                for i in self.out.get(node, ()):
                    head, free, cost = self.arcs[i]
                    if free and head not in done:
                        there = dist + max(0.0, cost + height[node] - height[head])
                        if there < far.get(head, float("inf")):
                            far[head], via[head] = there, i
                            pushed += 1
                            heappush(heap, (there, pushed, head))
            if sink not in far:
                return
            longest = max(far.values())
            for node in height:
                height[node] += far.get(node, longest)
            path, node = [], sink
            while node != source:
                path.append(via[node])
                node = self.arcs[via[node] ^ 1][0]
            amount = min(self.arcs[i][1] for i in path)
            for i in path:
                self.arcs[i][1] -= amount
                self.arcs[i ^ 1][1] += amount
