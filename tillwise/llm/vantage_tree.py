"""A vantage-point tree for batched maximum inner product search.

The inner product is not a metric, so the tree is built on the Euclidean distance between unit
vectors, and each subtree also stores the range of its vectors' norms. The triangle inequality
bounds a subtree's cosine similarity to a query, which with the norms bounds its inner products.
"""

from dataclasses import dataclass

import numpy as np

from tillwise.llm.arrays import lengths_to_bounds, ranges, run_start_mask

# Upper bounds on the rounding error in a distance and in a dot product of unit vectors.
_DISTANCE_TOLERANCE = 1e-6
_DOT_PRODUCT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class _InternalNode:
    """A vantage point and its near and far subtrees, with their distance and norm ranges."""

    vantage: np.ndarray
    halves: tuple
    shells: np.ndarray
    lengths: np.ndarray


class VantagePointTree:
    """An index of vectors by id. Duplicate vectors share one point, so they add no search cost."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 64):
        id_order = np.argsort(ids)
        distinct = np.unique(
            vectors[id_order], axis=0, return_index=True, return_inverse=True
        )
        first_occurrence = distinct[1][distinct[2]]
        # Points are ordered by their smallest id, which breaks ties.
        first_indices, id_counts = np.unique(first_occurrence, return_counts=True)
        self._points = vectors[id_order[first_indices]]
        self._ids = ids[id_order[np.argsort(first_occurrence, kind="stable")]]
        self._id_bounds = lengths_to_bounds(id_counts)

        norms = np.linalg.norm(self._points, axis=1)
        self._longest = norms.max()
        self._root = _build_tree(
            self._points / norms[:, None], norms, np.arange(len(norms)), leaf_size
        )

    def search(
        self, queries: np.ndarray, k: int, relaxation: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Find the top ``k`` vectors by inner product for each query.

        Returns the query indices, ids and inner products, and the number of products computed.
        A subtree is pruned if it cannot match the current k-th best product once its minimum
        distance, from the triangle inequality, is multiplied by ``relaxation``.
        """
        top_k = _TopKAccumulator(queries, self._points, self._longest, k)
        all_query_indices = np.arange(len(queries))
        initial_leaves = np.empty(len(queries), np.int64)

        def compute_lower_bounds(
            node: _InternalNode, query_indices: np.ndarray
        ) -> np.ndarray:
            cosine = queries[query_indices] @ node.vantage / top_k.norms[query_indices]
            distance = np.sqrt((2 - 2 * cosine).clip(0))
            return np.maximum(
                node.shells[:, :1] - distance, distance - node.shells[:, 1:]
            )

        def search_initial_leaves(node, query_indices: np.ndarray) -> None:
            if not isinstance(node, _InternalNode):
                initial_leaves[query_indices] = node[0]
                top_k.offer(query_indices, node)
            elif len(query_indices):
                nearest_child = compute_lower_bounds(node, query_indices).argmin(axis=0)
                for child_index, child in enumerate(node.halves):
                    search_initial_leaves(
                        child, query_indices[nearest_child == child_index]
                    )

        def search_subtree(
            node, query_indices: np.ndarray, min_distance: np.ndarray
        ) -> None:
            if not isinstance(node, _InternalNode):
                top_k.offer(
                    query_indices[initial_leaves[query_indices] != node[0]], node
                )
            elif len(query_indices):
                distances = np.maximum(
                    min_distance,
                    compute_lower_bounds(node, query_indices) - _DISTANCE_TOLERANCE,
                )
                for child, distance, norm_range in zip(
                    node.halves, distances, node.lengths
                ):
                    should_visit = top_k.within_reach(
                        query_indices, distance * relaxation, norm_range
                    )
                    search_subtree(
                        child, query_indices[should_visit], distance[should_visit]
                    )

        # Search the leaf each query falls into first, to get an initial pruning bound.
        search_initial_leaves(self._root, all_query_indices)
        search_subtree(self._root, all_query_indices, np.zeros(len(queries)))

        query_indices, ranks = np.nonzero(top_k.products > -np.inf)
        point_indices = top_k.points[query_indices, ranks]
        id_counts = np.diff(self._id_bounds)[point_indices].clip(max=k)
        ids = self._ids[ranges(self._id_bounds[point_indices], id_counts)]
        products = np.repeat(top_k.products[query_indices, ranks], id_counts)
        query_indices = np.repeat(query_indices, id_counts)
        top_indices = _top_k_indices(query_indices, products, ids, k)
        return (
            query_indices[top_indices],
            ids[top_indices],
            products[top_indices],
            top_k.computed,
        )


class _TopKAccumulator:
    """Tracks the ``k`` points with the largest inner products seen so far for each query."""

    def __init__(
        self, queries: np.ndarray, vectors: np.ndarray, max_norm: float, k: int
    ):
        self._queries = queries
        self._vectors = vectors
        self._k = k
        self.norms = np.linalg.norm(queries, axis=1)
        self._slack = _DOT_PRODUCT_TOLERANCE * max_norm * self.norms
        self.products = np.full((len(queries), k), -np.inf)
        self.points = np.zeros((len(queries), k), np.int64)
        self.computed = 0

    def within_reach(
        self, query_indices: np.ndarray, distance: np.ndarray, norm_range: np.ndarray
    ) -> np.ndarray:
        """Check if a vector in ``norm_range`` at normalized ``distance`` could enter the top k."""
        projection = self.norms[query_indices] * (1 - distance**2 / 2)
        return np.outer(norm_range, projection).max(axis=0) >= self._floor(
            query_indices
        )

    def _floor(self, query_indices: np.ndarray) -> np.ndarray:
        return self.products[query_indices, -1] - self._slack[query_indices]

    def offer(self, query_indices: np.ndarray, point_indices: np.ndarray) -> None:
        self.computed += len(query_indices) * len(point_indices)
        approx_products = self._queries[query_indices] @ self._vectors[point_indices].T
        rows, columns = np.nonzero(
            approx_products >= self._floor(query_indices)[:, None]
        )
        query_indices = query_indices[rows]
        point_indices = point_indices[columns]
        # Sum left to right so that a product is identical regardless of which block computes it.
        products = (self._queries[query_indices] * self._vectors[point_indices]).cumsum(
            axis=1
        )[:, -1]

        updated_queries = query_indices[run_start_mask(query_indices)]
        query_indices = np.concatenate(
            (query_indices, np.repeat(updated_queries, self._k))
        )
        point_indices = np.concatenate(
            (point_indices, self.points[updated_queries].ravel())
        )
        products = np.concatenate((products, self.products[updated_queries].ravel()))
        top_indices = _top_k_indices(
            query_indices, products, point_indices, self._k
        ).reshape(-1, self._k)
        self.points[updated_queries], self.products[updated_queries] = (
            point_indices[top_indices],
            products[top_indices],
        )


def _build_tree(
    unit_vectors: np.ndarray,
    norms: np.ndarray,
    point_indices: np.ndarray,
    leaf_size: int,
) -> _InternalNode | np.ndarray:
    if len(point_indices) <= leaf_size:
        return point_indices
    node_vectors = unit_vectors[point_indices]
    # An outlying vantage point gives the widest spread of distances to the other points.
    vantage = node_vectors[np.argmin(node_vectors @ node_vectors.mean(axis=0))].copy()
    distances = np.linalg.norm(node_vectors - vantage, axis=1)
    halves = np.array_split(np.argsort(distances, kind="stable"), 2)
    return _InternalNode(
        vantage,
        tuple(
            _build_tree(unit_vectors, norms, point_indices[half], leaf_size)
            for half in halves
        ),
        np.array([distances[half[[0, -1]]] for half in halves]),
        np.array([np.sort(norms[point_indices[half]])[[0, -1]] for half in halves]),
    )


def _top_k_indices(
    query_indices: np.ndarray, products: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` products, by product descending and then id."""
    order = np.lexsort((ids, -products, query_indices))
    counts = np.diff(
        np.append(np.flatnonzero(run_start_mask(query_indices[order])), len(order))
    )
    return order[ranges(0, counts) < k]
