"""Reference algorithms for small graphs, mostly based on breadth-first search."""

from collections import defaultdict

from ownerline.queries.history import YEARLY_LINKS_SQL


class Graph:
    def __init__(self, edges=()):
        self.onward, self.around = {}, defaultdict(set)
        for source, target in edges:
            self.onward.setdefault(source, set()).add(target)
            self.around[source].add(target)
            self.around[target].add(source)

    def depths(self, start, adjacency: dict | None = None) -> dict:
        """Return the shortest-path distance from ``start`` to every other reachable node."""
        adjacency = self.onward if adjacency is None else adjacency
        distances, queue = {start: 0}, [start]
        for node in queue:
            for neighbor in adjacency.get(node, ()):
                if neighbor not in distances:
                    distances[neighbor] = distances[node] + 1
                    queue.append(neighbor)
        del distances[start]
        return distances

    def components(self) -> list[set]:
        components, visited = [], set()
        for node in list(self.around):
            if node not in visited:
                components.append({node, *self.depths(node, self.around)})
                visited |= components[-1]
        return components

    def rings(self) -> set[frozenset]:
        reachable = {node: self.depths(node) for node in self.around}
        strong_components = (
            frozenset(
                [
                    node,
                    *(other for other in reachable[node] if node in reachable[other]),
                ]
            )
            for node in reachable
        )
        return {component for component in strong_components if len(component) > 1}

    def page_rank(self, iterations: int = 20, damping: float = 0.85) -> dict:
        num_nodes = len(self.around)
        scores = dict.fromkeys(self.around, 1 / num_nodes)
        for _ in range(iterations):
            contributions = dict.fromkeys(
                scores,
                sum(scores[node] for node in scores if node not in self.onward)
                / num_nodes,
            )
            for node, targets in self.onward.items():
                for target in targets:
                    contributions[target] += scores[node] / len(targets)
            scores = {
                node: (1 - damping) / num_nodes + damping * contribution
                for node, contribution in contributions.items()
            }
        return scores


def build_yearly_graphs(tables) -> dict[int, Graph]:
    edges_by_year = defaultdict(list)
    for link in tables.sql(YEARLY_LINKS_SQL):
        edges_by_year[link["year"]].append((link["bvd_id"], link["owner_id"]))
    return {year: Graph(edges) for year, edges in edges_by_year.items()}
