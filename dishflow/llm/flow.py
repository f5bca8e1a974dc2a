"""Minimum-cost flow on small graphs."""

from __future__ import annotations

from collections import deque


class FlowGraph:
    """Directed graph with integer capacities and costs."""

    def __init__(self) -> None:
        self.arcs: dict[object, list[int]] = {}
        self.ends: list[tuple[object, object]] = []
        self.room: list[int] = []
        self.cost: list[int] = []

    def add(self, tail: object, head: object, capacity: int, cost: int = 0) -> int:
        """Add an arc and its reverse; returns the arc's number for ``flow``."""
        for a, b, room, price in ((tail, head, capacity, cost), (head, tail, 0, -cost)):
            self.arcs.setdefault(a, []).append(len(self.ends))
            self.arcs.setdefault(b, [])
            self.ends.append((a, b))
            self.room.append(room)
            self.cost.append(price)
        return len(self.ends) - 2

    def flow(self, arc: int) -> int:
        return self.room[arc ^ 1]

    def _distances(self, source: object) -> dict[object, int]:
        found, queue, queued = {source: 0}, deque([source]), {source}
        while queue:
            node = queue.popleft()
            queued.discard(node)
            for arc in self.arcs.get(node, ()):
                head, reach = self.ends[arc][1], found[node] + self.cost[arc]
                if self.room[arc] > 0 and reach < found.get(head, reach + 1):
                    found[head] = reach
                    if head not in queued:
                        queued.add(head)
                        queue.append(head)
        return found

    def send(self, source: object, sink: object) -> int:
        """Send as much as possible from ``source`` to ``sink`` at the least cost."""
        total = 0
        while True:
            near = self._distances(source)
            if sink not in near:
                return total
            turn = dict.fromkeys(self.arcs, 0)
            while True:  # paths of the least cost, until none of that cost is left
                path, at, on_path = [], source, {source}
                while at != sink:
                    arcs = self.arcs[at]
                    while turn[at] < len(arcs):
                        arc = arcs[turn[at]]
                        head = self.ends[arc][1]
                        if self.room[arc] > 0 and head not in on_path and near.get(head) == near[at] + self.cost[arc]:
                            break
                        turn[at] += 1
                    if turn[at] < len(arcs):
                        path.append(arc)
                        at = head
                        on_path.add(at)
                    elif path:
                        on_path.discard(at)
                        at = self.ends[path.pop()][0]
                        turn[at] += 1
                    else:
                        break
                if at != sink:
                    break
                amount = min(self.room[arc] for arc in path)
                for arc in path:
                    self.room[arc] -= amount
                    self.room[arc ^ 1] += amount
                total += amount
