"""Approximate passage search with the q-gram lemma (Rasmussen, Stoye and Myers, 2006).

If a passage of n characters is within k edits of a substring of a text, the two share at least
n + 1 - q * (k + 1) q-grams, all on k + 1 adjacent diagonals of the alignment matrix.
Shared q-grams are therefore counted in diagonal bands that overlap by k, and a passage is aligned
only within the bands that reach this threshold. The filter has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from snapledger.llm.arrays import (
    bounded_slices,
    expand_ranges,
    sizes_to_offsets,
    parent_indices,
)
from snapledger.llm.words import folded

_BAND_STEP = 32
_HITS_PER_STEP = 1 << 20
_ALIGNMENTS_PER_CHUNK = 1 << 12
_UINT32_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a text to an item. Lengths are in characters of normalised text.

    Each item is split into passages of `window` characters, one every `stride`, plus a final one
    aligned to its end. A shorter item is a single passage, and items under `min_chars` are ignored.
    A match may have edits in up to `error_rate` of the passage's characters, but fewer than one per
    `q` characters, beyond which the lemma no longer guarantees a shared q-gram.
    """

    window: int = 64
    stride: int = 8
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 24

    def __post_init__(self):
        if not (
            0 < self.q <= self.min_chars <= self.window
            and 0 < self.stride <= self.window
        ):
            raise ValueError(
                "need 0 < q <= min_chars <= window and 0 < stride <= window"
            )

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.minimum(
            np.floor(length * self.error_rate), length // self.q - 1
        ).astype(np.int64)


class PassageIndex:
    """An index of the q-grams and passages of a list of items, concatenated in `chars`."""

    def __init__(self, items: pa.Array, rule: MatchRule):
        self.rule = rule
        self.chars, offsets = folded(items)
        lengths = np.diff(offsets)
        window = np.minimum(lengths, rule.window)
        max_edits = rule.edit_budget(window)
        self.overlap = int(rule.edit_budget(rule.window))

        num_strides = -((window - lengths) // rule.stride)
        self.passage_counts = np.where(lengths >= rule.min_chars, num_strides + 1, 0)
        self.item, stride_idx = expand_ranges(
            np.zeros_like(lengths), self.passage_counts
        )
        relative_starts = np.minimum(
            stride_idx * rule.stride, (lengths - window)[self.item]
        )
        self.starts = offsets[self.item] + relative_starts
        self.ends = self.starts + window[self.item]
        self.budgets = max_edits[self.item]
        self.needed_at = (window + 1 - rule.q * (max_edits + 1)).astype(np.int32)[
            parent_indices(offsets)
        ]

        gram_counts = np.where(lengths >= rule.min_chars, lengths - rule.q + 1, 0)
        _, positions = expand_ranges(offsets[:-1], gram_counts)
        hashes = _hash_qgrams(self.chars, rule.q)[positions]
        grams, counts = np.unique(hashes, return_counts=True)
        self.grams = pd.Index(grams)
        self.first_place = sizes_to_offsets(counts)
        self.places = positions[np.argsort(hashes, kind="stable")].astype(np.int32)

    def search(self, texts: pa.Array) -> pd.DataFrame:
        """Return (text, item, edits, share): minimum edit distance and fraction of passages matched."""
        chars, offsets = folded(texts)
        # Pad between texts so that no alignment can span two of them.
        gap = self.rule.window + _BAND_STEP + self.overlap
        chars = np.insert(chars, np.repeat(offsets, gap), 0)
        gap_starts = offsets + gap * np.arange(len(offsets))

        match_chunks = [np.empty((0, 3), np.int64)]
        for band, passage_idx in self._regions(chars):
            band_starts = band * _BAND_STEP + self.starts[passage_idx]
            edits = self._align(chars, band_starts, passage_idx)
            text_idx = np.searchsorted(gap_starts, band_starts, side="right") - 1
            match_chunks.append(
                np.column_stack([text_idx, passage_idx, edits])[
                    edits <= self.budgets[passage_idx]
                ]
            )
        matches = pd.DataFrame(
            np.concatenate(match_chunks), columns=["text", "passage", "edits"]
        )
        grouped = matches.assign(item=self.item[matches["passage"]]).groupby(
            ["text", "item"]
        )
        best_matches = grouped["edits"].min().reset_index()
        matched_counts = grouped["passage"].nunique().to_numpy()
        return best_matches.assign(
            share=matched_counts / self.passage_counts[best_matches["item"]]
        )

    def _hits(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (text positions, item positions) of shared q-grams, in overlapping chunks."""
        gram_idx = self.grams.get_indexer(_hash_qgrams(chars, self.rule.q))
        text_pos = np.flatnonzero(gram_idx >= 0)
        posting_starts = self.first_place[gram_idx[text_pos]]
        counts = self.first_place[gram_idx[text_pos] + 1] - posting_starts
        for chunk in bounded_slices(counts, _HITS_PER_STEP):
            end_pos = text_pos[chunk.stop - 1] + self.rule.window + self.overlap
            extended_chunk = slice(chunk.start, np.searchsorted(text_pos, end_pos))
            parent_idx, posting_idx = expand_ranges(
                posting_starts[extended_chunk], counts[extended_chunk]
            )
            yield text_pos[extended_chunk][parent_idx], self.places[posting_idx]

    def _regions(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (band, passage) candidates where the band meets the passage's q-gram threshold."""
        for text_pos, item_pos in self._hits(chars):
            band, band_offset = np.divmod(text_pos - item_pos, _BAND_STEP)
            hits = band << 32 | item_pos
            hits = np.sort(
                np.concatenate([hits, hits[band_offset < self.overlap] - (1 << 32)])
            )
            last_hit_idx = (
                np.arange(len(hits)) + self.needed_at[hits & _UINT32_MASK] - 1
            )
            span = hits.take(last_hit_idx, mode="clip") - hits + self.rule.q
            is_dense = (last_hit_idx < len(hits)) & (span <= self.rule.window)
            band = hits[is_dense] >> 32
            run_starts = hits[is_dense] & _UINT32_MASK
            # Find the passages that contain the entire run of hits.
            start_idx = np.searchsorted(self.ends, run_starts + span[is_dense])
            stop_idx = np.searchsorted(self.starts, run_starts, side="right")
            parent_idx, passage_idx = expand_ranges(
                start_idx, np.maximum(stop_idx - start_idx, 0)
            )
            regions = np.unique(band[parent_idx] << 32 | passage_idx)
            for start in range(0, len(regions), _ALIGNMENTS_PER_CHUNK):
                chunk = regions[start : start + _ALIGNMENTS_PER_CHUNK]
                yield chunk >> 32, chunk & _UINT32_MASK

    def _align(
        self, chars: np.ndarray, band_starts: np.ndarray, passage_idx: np.ndarray
    ) -> np.ndarray:
        """Return each passage's edit distance within the diagonal band starting at `band_starts`.

        Values above the edit budget are not exact. Most candidates share only a few words by chance
        and costs never decrease, so an alignment stops early once its whole band is over budget.
        """
        band_width = _BAND_STEP + self.overlap
        max_edits = self.budgets[passage_idx]
        starts = self.starts[passage_idx]
        lengths = self.ends[passage_idx] - self.starts[passage_idx]
        text = chars.take(
            np.arange(lengths.max() + band_width)[:, None] + band_starts, mode="clip"
        )
        costs = np.zeros(
            (band_width, len(passage_idx)), np.min_scalar_type(2 * self.rule.window)
        )
        edits = max_edits + 1
        active = np.arange(len(passage_idx))
        for row in range(lengths.max()):
            passage_chars = self.chars.take(starts[active] + row, mode="clip")
            costs = _update_edit_costs(
                costs, text[:band_width] != passage_chars, self.overlap
            )
            text = text[1:]
            min_costs = costs.min(axis=0)
            remaining = lengths[active] - row - 1
            edits[active[remaining == 0]] = min_costs[remaining == 0]
            keep_idx = np.flatnonzero(
                (remaining > 0) & (min_costs <= max_edits[active])
            )
            if not len(keep_idx):
                break
            # Compaction copies the arrays, so defer it until it at least halves their size.
            if 2 * len(keep_idx) <= len(active):
                active = active[keep_idx]
                costs = costs.take(keep_idx, axis=1)
                text = text.take(keep_idx, axis=1)
        return edits


def _update_edit_costs(
    costs: np.ndarray, mismatches: np.ndarray, max_edits: int
) -> np.ndarray:
    """Advance the per-diagonal costs by one passage character. Exact up to `max_edits`."""
    new_costs = costs + mismatches
    np.minimum(new_costs[:-1], costs[1:] + 1, out=new_costs[:-1])
    # Insertion runs of length 1, 2, 4, ... combine to cover every length up to `max_edits`. Unlike
    # `np.minimum.accumulate`, each of these steps is vectorised.
    for power in range(max_edits.bit_length()):
        run_length = 2**power
        np.minimum(
            new_costs[run_length:],
            new_costs[:-run_length] + run_length,
            out=new_costs[run_length:],
        )
    return new_costs


def _hash_qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only add candidate regions to align."""
    count = max(len(chars) - q + 1, 0)
    hashes = np.zeros(count, np.uint32)
    for offset in range(q):
        hashes += chars[offset : offset + count]
        hashes *= 0x9E3779B1
    return hashes ^ (hashes >> 15)
