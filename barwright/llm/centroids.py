"""Balanced clustering of unit vectors and graph-based approximate nearest-centroid search."""

from dataclasses import dataclass

import numpy as np

_SPLIT_STEPS = 4
_REFINEMENTS = 4
_MAX_IMBALANCE_RATIO = 2.5
_CELLS_PER_BATCH = 1 << 22
_CELLS_IN_CACHE = 1 << 15
_ENTRY_POINTS = 32
_EXPANSION_BATCH_SIZE = 8


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms, norms, 1)


def fit_balanced_centroids(
    sample: np.ndarray, num_clusters: int, seed: int = 0
) -> np.ndarray:
    """Fit ``num_clusters`` unit centroids that divide the sample into similarly sized clusters.

    The sample is recursively bisected, so dense regions get more centroids and centroids with
    nearby indices are close together. A few iterations towards each cluster's geometric median
    then refine the boundaries; a mean would let outliers pull a centroid out of a tight cluster.
    Each iteration also reassigns the smallest clusters' centroids to split oversized clusters.
    """
    rng = np.random.default_rng(seed)
    initial_sums = []
    stack = [(sample, num_clusters)]
    while stack:
        points, k = stack.pop()
        if k == 1:
            initial_sums.append(points.sum(axis=0))
        else:
            low, high = _bisect_cluster(points, len(points) * (k // 2) // k, rng)
            stack += [(high, k - k // 2), (low, k // 2)]
    centroids = unit(np.array(initial_sums))
    for _ in range(_REFINEMENTS):
        labels = _nearest_centroids(sample, centroids, 1)[:, 0]
        sums = 1e-3 * centroids
        distances = np.linalg.norm(sample - centroids[labels], axis=1, keepdims=True)
        np.add.at(sums, labels, sample / (distances + 1e-3))
        sizes = np.bincount(labels, minlength=num_clusters)
        by_size = np.argsort(sizes)
        for smallest, largest in zip(by_size, by_size[::-1], strict=True):
            if sizes[largest] <= _MAX_IMBALANCE_RATIO * sizes[smallest] + 1:
                break
            halves = _bisect_cluster(
                sample[labels == largest], sizes[largest] // 2, rng
            )
            sums[[smallest, largest]] = [np.median(half, axis=0) for half in halves]
        centroids = unit(sums)
    return centroids


def _bisect_cluster(
    points: np.ndarray, split_index: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run size-constrained 2-means, assigning ``split_index`` points to the first cluster."""
    direction = np.subtract(*points[rng.choice(len(points), 2, replace=False)])
    for _ in range(_SPLIT_STEPS):
        low, high = np.split(points[np.argsort(points @ direction)], [split_index])
        direction = high.mean(axis=0) - low.mean(axis=0)
    return [low, high]


@dataclass
class CentroidGraph:
    """A nearest-neighbour graph of centroids, with long-range links at power-of-two index offsets.

    The long-range links keep the graph connected and let a search escape a dense cluster.
    """

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, degree: int = 24) -> "CentroidGraph":
        """Build the graph from the given centroids."""
        count = len(centroids)
        near_links = _nearest_centroids(centroids, centroids, min(degree + 1, count))
        far_links = (
            np.arange(count)[:, None] + (1 << np.arange(0, count.bit_length(), 2))
        ) % count
        return cls(centroids, np.hstack([near_links, far_links]).astype(np.int32))

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Find the ``width`` approximate nearest centroids of each unit vector.

        Returns centroid indices and distances, sorted by ascending distance.
        """
        width = min(width, len(self.centroids))
        cells_per_query = (
            len(self.centroids)
            + _EXPANSION_BATCH_SIZE * self.links.shape[1] * vectors.shape[1]
        )
        batches = np.array_split(
            vectors, len(vectors) * cells_per_query // _CELLS_PER_BATCH + 1
        )
        beams, similarities = zip(
            *(self._beam(batch, width) for batch in batches), strict=True
        )
        distances = np.sqrt(np.maximum(2 - 2 * np.concatenate(similarities), 1e-12))
        return np.concatenate(beams), distances

    def _beam(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorised best-first beam search until every beam is fully expanded."""
        num_centroids = len(self.centroids)
        entry_positions = np.linspace(0, num_centroids - 1, max(width, _ENTRY_POINTS))
        entry_points = np.unique(entry_positions.round().astype(int))
        visited, expanded = np.zeros((2, len(vectors), num_centroids), bool)
        visited[:, entry_points] = True
        start_nodes = np.tile(entry_points, (len(vectors), 1))
        beam, scores = _top_k(
            start_nodes, vectors @ self.centroids[entry_points].T, width
        )
        rows = np.arange(len(vectors))[:, None]
        while len(rows := rows[~expanded[rows, beam[rows[:, 0]]].all(axis=1)]):
            active = rows[:, 0]
            expansion_order = np.argsort(
                expanded[rows, beam[active]], axis=1, kind="stable"
            )
            nodes = beam[rows, expansion_order[:, :_EXPANSION_BATCH_SIZE]]
            expanded[rows, nodes] = True
            neighbours = np.sort(self.links[nodes].reshape(len(rows), -1), axis=1)
            flat_idx = rows * num_centroids + neighbours
            is_new = ~visited.take(flat_idx)
            is_new[:, 1:] &= neighbours[:, 1:] != neighbours[:, :-1]
            new_idx = np.flatnonzero(is_new)
            new_flat_idx = flat_idx.take(new_idx)
            visited.put(new_flat_idx, True)
            new_scores = np.full(neighbours.shape, -np.inf, scores.dtype)
            new_scores.put(
                new_idx,
                self._similarities(
                    vectors, new_flat_idx // num_centroids, neighbours.take(new_idx)
                ),
            )
            merged = np.hstack([beam[active], neighbours]), np.hstack(
                [scores[active], new_scores]
            )
            beam[active], scores[active] = _top_k(*merged, width)
        return beam, scores

    def _similarities(
        self, vectors: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Compute each vector-centroid pair's dot product, in batches that fit the CPU cache."""
        scores = np.empty(len(rows))
        batch_size = _CELLS_IN_CACHE // vectors.shape[1] + 1
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            pairs = vectors.take(rows[batch], axis=0), self.centroids.take(
                nodes[batch], axis=0
            )
            scores[batch] = np.einsum("ij,ij->i", *pairs)
        return scores


def _top_k(
    nodes: np.ndarray, scores: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1)[:, :width]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    batches = np.array_split(
        vectors, len(vectors) * len(centroids) // _CELLS_PER_BATCH + 1
    )
    batch_scores = (batch @ centroids.T for batch in batches)
    if k == 1:
        return np.concatenate(
            [scores.argmax(axis=1, keepdims=True) for scores in batch_scores]
        )
    return np.concatenate(
        [np.argpartition(scores, -k)[:, -k:].copy() for scores in batch_scores]
    )
