"""Candidate screening and exact verification for one tile of the embedding similarity search."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starmart.llm import vector_codes
from starmart.llm.ragged import lists_to_matrix
from starmart.llm.tiles import TILE_COLUMNS

# Allows for floating-point error when pairs are pruned by a bound rather than the exact cosine.
ROUNDING_TOLERANCE = 1e-6


class _Pairs(NamedTuple):
    """Candidate pairs. Pair ``i`` consists of tile rows ``left[row[i]]`` and ``right[column[i]]``."""

    left: np.ndarray
    right: np.ndarray
    row: np.ndarray
    column: np.ndarray

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        return self.left[self.row], self.right[self.column]

    def where(self, mask: np.ndarray) -> "_Pairs":
        return self._replace(row=self.row[mask], column=self.column[mask])


@dataclass(frozen=True)
class TileSearch:
    """Similarity search within a tile.

    ``masks`` holds the LSH band masks of each bundle. Buckets are compared in blocks of at most
    ``block_size`` rows per side, so memory use does not depend on the number of pairs in a tile.
    """

    threshold: float
    deviations: float
    masks: np.ndarray
    seed: int
    block_size: int

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the rows in at least one candidate pair that the binary codes cannot rule out."""
        is_candidate = np.zeros(len(tile), bool)
        for pairs in self._open_pairs(tile):
            is_candidate[np.concatenate(pairs.ends())] = True
        return tile.select(["node", "clique", "slice", *TILE_COLUMNS]).filter(
            is_candidate
        )

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs by exact cosine similarity.

        Returns, for each matched node, the number of vectors it matches (including copies) and
        the smallest node id in its connected component within the tile.
        """
        tile = tile.sort_by("node")
        vectors = vector_codes.rescale(lists_to_matrix(tile["embedding"]))
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        nodes = tile["node"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for pairs in self._open_pairs(tile):
            src, dst = pairs.ends()
            dot_products = (vectors[pairs.left] @ vectors[pairs.right].T)[
                pairs.row, pairs.column
            ]
            is_match = (
                dot_products / np.sqrt(squared_norms[src] * squared_norms[dst])
                >= self.threshold
            )
            src, dst = src[is_match], dst[is_match]
            np.add.at(link_counts, src, copy_counts[dst])
            np.add.at(link_counts, dst, copy_counts[src])
            _union_components(roots, src, dst)
        return pa.table(
            {"node": nodes, "links": link_counts, "root": nodes[roots]}
        ).filter(link_counts > 0)

    def _open_pairs(self, tile: pa.Table) -> Iterator[_Pairs]:
        """Yield the candidate pairs that this tile must verify exactly, without duplicates."""
        bundle, dimensions, _ = tile["group"][0].as_py().values()
        codes = lists_to_matrix(tile["code"])
        factors = lists_to_matrix(tile["factors"])
        nodes, cliques, slices = (
            tile[name].to_numpy() for name in ("node", "clique", "slice")
        )
        clique_order = np.argsort(cliques)
        rows_by_side = [
            clique_order[slices[clique_order] == tile[slice_column][0].as_py()]
            for slice_column in TILE_COLUMNS[1:]
        ]
        reconstructed = np.zeros((2, len(tile), dimensions), np.float32)
        for side, side_rows in enumerate(rows_by_side):
            for rows in self._cut(side_rows):
                encoded = codes[rows], factors[rows]
                reconstructed[side, rows] = vector_codes.reconstruct_vectors(
                    *encoded, side, dimensions, self.seed
                )

        def compute_cutoff(
            left_factors: np.ndarray, right_factors: np.ndarray
        ) -> np.ndarray:
            std_bound = vector_codes.estimate_std_bound(
                left_factors, right_factors, self.threshold, 32 * codes.shape[1]
            )
            return self.threshold - self.deviations * std_bound - ROUNDING_TOLERANCE

        # The tile's loosest cutoff prunes most pairs before per-pair cutoffs are computed.
        tile_cutoff = float(compute_cutoff(*factors.min(axis=0)))
        bucket_bits = codes[:, : self.masks.shape[2]]
        previous_masks = [mask for masks in self.masks[:bundle] for mask in masks]
        for mask in self.masks[bundle]:
            for left, right in self._blocks(bucket_bits & mask, rows_by_side, cliques):
                estimates = reconstructed[0, left] @ reconstructed[1, right].T
                row, column = np.divmod(
                    np.flatnonzero(estimates >= tile_cutoff), len(right)
                )
                src, dst = left[row], right[column]
                pair_cutoffs = compute_cutoff(factors[src, 0], factors[dst, 1])
                is_candidate = (estimates[row, column] >= pair_cutoffs) & (
                    cliques[src] != cliques[dst]
                )
                is_candidate &= (slices[src] != slices[dst]) | (nodes[src] < nodes[dst])
                pairs = _filter_unseen_pairs(
                    _Pairs(left, right, row, column).where(is_candidate),
                    bucket_bits,
                    previous_masks,
                )
                if len(pairs.row):
                    yield pairs
            previous_masks.append(mask)

    def _blocks(
        self, keys: np.ndarray, rows_by_side: list[np.ndarray], cliques: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield left and right row blocks with the same key, unless all rows are in one clique."""
        left_buckets, right_buckets = (
            _group_rows_by_key(keys, rows) for rows in rows_by_side
        )
        for key in left_buckets.keys() & right_buckets.keys():
            for left, right in product(
                self._cut(left_buckets[key]), self._cut(right_buckets[key])
            ):
                if (
                    len(
                        {
                            cliques[rows[index]]
                            for rows in (left, right)
                            for index in (0, -1)
                        }
                    )
                    > 1
                ):
                    yield left, right

    def _cut(self, rows: np.ndarray) -> list[np.ndarray]:
        return [
            rows[start : start + self.block_size]
            for start in range(0, len(rows), self.block_size)
        ]


def _group_rows_by_key(keys: np.ndarray, rows: np.ndarray) -> dict[bytes, np.ndarray]:
    """Group row indices by key, preserving input order within each group."""
    rows = rows[np.lexsort(keys[rows].T)]
    starts = 1 + np.flatnonzero(np.diff(keys[rows], axis=0).any(axis=1))
    return {
        keys[group[0]].tobytes(): group
        for group in np.split(rows, starts)
        if len(group)
    }


def _filter_unseen_pairs(
    pairs: _Pairs, bucket_bits: np.ndarray, masks: list[np.ndarray]
) -> _Pairs:
    """Drop the pairs that share a bucket under any of the given masks."""
    for mask in masks:
        if not len(pairs.row):
            break
        src, dst = pairs.ends()
        pairs = pairs.where(((bucket_bits[src] ^ bucket_bits[dst]) & mask).any(axis=1))
    return pairs


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union edges in place into ``roots``, which maps each row to its component's smallest row."""
    while ((src_roots := roots[src]) != (dst_roots := roots[dst])).any():
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
