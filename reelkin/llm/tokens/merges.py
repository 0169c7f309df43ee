"""Vectorized BPE merging for batches of pre-tokens."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from reelkin.llm.common.ragged import Ragged, bounds_of, concat_ranges

# Sentinel rank for pairs that cannot be merged.
_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeTable:
    """BPE lookup tables: byte to token id, id pair to merge rank, and rank to merged token id."""

    def __init__(
        self,
        byte_ids: Sequence[int],
        ranks: Mapping[tuple[int, int], int],
        merged_ids: Sequence[int],
    ) -> None:
        left, right = np.array(list(ranks), np.int64).reshape(-1, 2).T
        self._pairs = pd.Index(left << 32 | right)
        self._ranks = np.array([*ranks.values(), _NO_MERGE_RANK], np.int32)
        self._byte_ids = np.array(byte_ids, np.int32)
        self._made = np.array(merged_ids, np.int32)
        self._byte_ranks = self._rank_of(
            self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
        )

    def merge(self, pre_tokens: Ragged) -> Ragged:
        """Encode each row of bytes as token ids by merging the lowest-rank pairs, leftmost first.

        Pre-tokens with the same token count form a matrix, and each iteration merges one pair per
        row. Those rows are then one token shorter and are batched with the pre-tokens that started
        at that length.
        """
        byte_values = pre_tokens.values
        starts = pre_tokens.bounds[:-1]
        lengths = pre_tokens.lengths
        token_ids = self._byte_ids[byte_values]
        token_counts = lengths.copy()
        initial_ranks = self._byte_ranks[
            byte_values.astype(np.intp) << 8 | np.roll(byte_values, -1)
        ]
        initial_ranks[pre_tokens.lasts] = _NO_MERGE_RANK

        # The matrices are stored flattened. Each pair's rank is stored at its left token.
        rows, (ids, ranks) = np.empty(0, np.intp), np.empty((2, 0), np.int32)
        for width in range(lengths.max(initial=0), 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            columns = np.arange(width)
            rows = np.append(rows, new_rows)
            positions = starts[new_rows, None] + columns
            if not len(rows):
                continue
            ids, ranks = np.append(ids, token_ids[positions]), np.append(
                ranks, initial_ranks[positions]
            )
            merge_cols = ranks.reshape(-1, width).argmin(axis=1)
            is_done = (
                ranks[np.arange(0, len(ranks), width) + merge_cols] == _NO_MERGE_RANK
            )
            done_idx, active_idx = np.flatnonzero(is_done), np.flatnonzero(~is_done)
            token_ids[starts[rows[done_idx], None] + columns] = ids.reshape(
                -1, width
            ).take(done_idx, axis=0)
            token_counts[rows[done_idx]], rows = width, rows[active_idx]
            ids, ranks = (
                flat.reshape(-1, width).take(active_idx, axis=0)
                for flat in (ids, ranks)
            )
            ids, ranks = self._join(ids, ranks, merge_cols[active_idx])
        return Ragged(
            token_ids[concat_ranges(starts, token_counts)].astype("<u4"),
            bounds_of(token_counts),
        )

    def _join(
        self, ids: np.ndarray, ranks: np.ndarray, merge_cols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge the pair starting at ``merge_cols`` in each row and re-rank the adjacent pairs."""
        rows, width = np.arange(len(ids)), ids.shape[1]
        keep_mask = np.ones(ids.size, bool)
        keep_mask[rows * width + merge_cols + 1] = False
        merged_ids = self._made[ranks.take(rows * width + merge_cols)]
        merged_idx = rows * (width - 1) + merge_cols
        ids = ids.ravel()[keep_mask]
        ranks = ranks.ravel()[keep_mask]
        ids[merged_idx], ranks[merged_idx] = merged_ids, _NO_MERGE_RANK
        stale_idx = np.append(
            merged_idx[merge_cols > 0] - 1, merged_idx[merge_cols < width - 2]
        )
        ranks[stale_idx] = self._rank_of(ids[stale_idx], ids[stale_idx + 1])
        return ids, ranks

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left.astype(np.int64) << 32 | right)]
