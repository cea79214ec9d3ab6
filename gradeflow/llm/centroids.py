"""In-memory part of the nearest-neighbour index: balanced centroids and a proximity graph for searching them."""

from dataclasses import dataclass

import numpy as np

from gradeflow.llm.matrices import normalize_rows

# Maximum neighbours per centroid, selected from its 4 * GRAPH_DEGREE nearest candidates.
GRAPH_DEGREE = 16
# Number of extra centroids the search expands beyond those it would return.
BEAM_WIDTH = 8

_BISECTION_STEPS = 6
_REFINEMENT_STEPS = 4
_ROWS_PER_BATCH = 128


def lift_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map vectors onto a sphere, reducing maximum inner product search to nearest-neighbour search (Bachrach, 2014)."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def lift_queries(queries: np.ndarray) -> np.ndarray:
    """Map queries onto the same sphere as `lift_vectors`."""
    return np.column_stack([normalize_rows(queries), np.zeros(len(queries))])


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each point's `k` nearest centroids, nearest first."""
    nearest_ids = np.empty((len(points), min(k, len(centroids))), np.int64)
    for start in range(0, len(points), _ROWS_PER_BATCH):
        batch_slice = slice(start, start + _ROWS_PER_BATCH)
        similarities = points[batch_slice] @ centroids.T
        for rank in range(nearest_ids.shape[1]):
            nearest_ids[batch_slice, rank] = similarities.argmax(axis=1)
            np.put_along_axis(
                similarities, nearest_ids[batch_slice, rank, None], -np.inf, axis=1
            )
    return nearest_ids


def _bisecting_kmeans(points: np.ndarray, k: int) -> list[np.ndarray]:
    """Return the means of `k` equal-sized clusters, using recursive 2-means splits at a fixed rank."""
    if k == 1:
        return [points.mean(axis=0)]
    split = len(points) * (k // 2) // k
    for _ in range(_BISECTION_STEPS):
        points = points[
            np.argsort(
                points @ (points[split:].mean(axis=0) - points[:split].mean(axis=0)),
                kind="stable",
            )
        ]
    return _bisecting_kmeans(points[:split], k // 2) + _bisecting_kmeans(
        points[split:], k - k // 2
    )


def _build_neighbour_graph(centroids: np.ndarray) -> np.ndarray:
    """Link each centroid to neighbours in diverse directions, plus a ring edge that keeps the graph connected."""
    links = np.repeat(
        np.roll(np.arange(len(centroids)), -1)[:, None], GRAPH_DEGREE + 1, axis=1
    )
    for node, nearest in enumerate(
        _find_nearest_centroids(centroids, centroids, 4 * GRAPH_DEGREE)
    ):
        nearest = nearest[nearest != node]
        for slot in range(GRAPH_DEGREE):
            if not len(nearest):
                break
            links[node, slot], nearest = nearest[0], nearest[1:]
            nearest = nearest[
                centroids[nearest] @ centroids[node]
                >= centroids[nearest] @ centroids[links[node, slot]]
            ]
    return links


@dataclass(frozen=True)
class CentroidGraph:
    """Unit-length `centroids`, one per posting list, with their adjacency lists in `links`."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, n_clusters: int) -> "CentroidGraph":
        """Split a sample of lifted vectors into `n_clusters` balanced clusters, then refine with k-means."""
        centroids = normalize_rows(
            np.array(_bisecting_kmeans(points, min(n_clusters, len(points))))
        )
        for _ in range(_REFINEMENT_STEPS):
            sums = centroids.copy()
            np.add.at(sums, _find_nearest_centroids(points, centroids, 1)[:, 0], points)
            centroids = normalize_rows(sums)
        return cls(centroids, _build_neighbour_graph(centroids))

    def boundary_ratio(self, points: np.ndarray, quantile: float) -> float:
        """Return the given quantile of the ratio of second-nearest to nearest centroid distance."""
        _, nearest_dist, second_dist = self._homes(points)
        return max(
            float(np.quantile(second_dist / np.maximum(nearest_dist, 1e-12), quantile)),
            1.0,
        )

    def assign(
        self, points: np.ndarray, max_replicas: int, boundary_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened posting list ids of all points (each point's nearest first) and the count per point.

        A point is replicated to lists whose centroid is within `boundary_ratio` times the nearest distance, unless
        that centroid is closer to an already selected one than to the point, since queries probe those together.
        """
        primary_ids, nearest_dist, second_dist = self._homes(points)
        on_boundary = second_dist <= boundary_ratio * nearest_dist
        candidate_ids, is_selected = self._replicas(
            points[on_boundary], max_replicas, boundary_ratio
        )
        counts = np.ones(len(points), np.int64)
        counts[on_boundary] = is_selected.sum(axis=1)
        list_ids = np.repeat(primary_ids, counts)
        list_ids[np.repeat(on_boundary, counts)] = candidate_ids[is_selected]
        return list_ids, counts

    def _homes(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's nearest centroid id and its distances to the two nearest centroids."""
        nearest = _find_nearest_centroids(points, self.centroids, 2)
        return nearest[:, 0], *(
            np.linalg.norm(self.centroids[nearest[:, rank]] - points, axis=1)
            for rank in (0, -1)
        )

    def _replicas(
        self, points: np.ndarray, max_replicas: int, boundary_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate centroid ids for boundary points and a mask of those each point is assigned to."""
        candidate_ids = _find_nearest_centroids(
            points, self.centroids, 2 * max_replicas
        )
        centroids = self.centroids[candidate_ids]
        distances = np.linalg.norm(centroids - points[:, None], axis=2)
        is_selected = distances <= boundary_ratio * distances[:, :1]
        for rank in range(1, candidate_ids.shape[1]):
            centroid_distances = np.linalg.norm(
                centroids[:, :rank] - centroids[:, rank, None], axis=2
            )
            is_covered = (
                is_selected[:, :rank] & (centroid_distances <= distances[:, rank, None])
            ).any(axis=1)
            is_selected[:, rank] &= ~is_covered & (
                is_selected[:, :rank].sum(axis=1) < max_replicas
            )
        return candidate_ids, is_selected

    def probe(
        self,
        query: np.ndarray,
        ratio: float,
        primary_counts: np.ndarray,
        min_vectors: int,
    ) -> np.ndarray:
        """Traverse the graph to find the posting lists to search for a lifted query.

        Start with the nearest lists whose primary assignments total at least `min_vectors`. An additional list
        is searched if its centroid is at most `ratio` times as far as the farthest of those.
        """
        is_seen, is_expanded = np.zeros((2, len(self.centroids)), bool)
        nodes = np.empty(0, int)
        distances = np.empty(0)
        new_nodes = np.zeros(1, int)
        while len(new_nodes):
            is_seen[new_nodes] = True
            nodes = np.concatenate([nodes, new_nodes])
            offsets = self.centroids.take(new_nodes, axis=0) - query
            distances = np.concatenate(
                [distances, np.sqrt(np.einsum("ij,ij->i", offsets, offsets))]
            )
            order = distances.argsort(kind="stable")
            nodes, distances = nodes[order], distances[order]
            cutoff_idx = min(
                primary_counts[nodes].cumsum().searchsorted(min_vectors), len(nodes) - 1
            )
            n_probes = distances.searchsorted(
                ratio * max(distances[cutoff_idx], 1e-6), side="right"
            )
            frontier = nodes[: n_probes + BEAM_WIDTH][
                ~is_expanded[nodes[: n_probes + BEAM_WIDTH]]
            ]
            is_expanded[frontier] = True
            is_reached = is_seen.copy()
            is_reached[self.links.take(frontier, axis=0)] = True
            (new_nodes,) = (is_reached ^ is_seen).nonzero()
        return nodes[:n_probes]
