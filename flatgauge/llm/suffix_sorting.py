"""Depth-limited two-stage suffix sorting (Itoh and Tanaka, 1999) for a single shard.

Only S-type suffixes (those smaller than their successor) are sorted by comparison. Every other suffix is L-type: its
first byte is followed by a smaller suffix, so its position can be induced in one scan over the first-byte buckets.
"""

from __future__ import annotations

import numpy as np

from flatgauge.llm.arrays import expand_ranges, find_run_starts, repeat_run_values

WORD_BYTES = 8


def word_view(data: np.ndarray, dtype: str = ">u8") -> np.ndarray:
    """Return a zero-copy view of the 8-byte word at every position. Big-endian words sort in lexicographic order."""
    return np.ndarray(max(0, len(data) - WORD_BYTES + 1), dtype, data, strides=(1,))


def word_offsets(length: int) -> list[int]:
    """Return the offsets of the words covering exactly `length` bytes (at least 8). The last two may overlap."""
    return [*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES]


def sort_suffixes(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes at ascending `positions` by their first `depth` bytes, which must all lie within `data`."""
    # Append an ascending sentinel so that every suffix is eventually followed by an S-type suffix.
    text = np.concatenate([data, np.zeros(depth, np.uint8), np.ones(1, np.uint8)])
    run_starts = find_run_starts(text)
    is_s_type = repeat_run_values(
        np.append(text[run_starts[:-1]] < text[run_starts[1:]], False),
        run_starts,
        len(text),
    )
    is_requested = np.zeros(len(text), bool)
    is_requested[positions] = True

    # A suffix is induced from its successor, so extend each range of requested suffixes to the next S-type suffix.
    s_positions = np.flatnonzero(is_s_type)
    range_ends = positions[~is_requested[positions + 1]]
    needs_sort = is_requested.copy()
    needs_sort[
        expand_ranges(
            range_ends,
            s_positions[np.searchsorted(s_positions, range_ends)] - range_ends + 1,
        )
    ] = True

    sorted_s_suffixes = _sort_directly(
        text, s_positions[needs_sort[s_positions]], depth
    )
    suffixes = _induced_sort(text, sorted_s_suffixes, needs_sort & ~is_s_type)
    return suffixes[is_requested[suffixes]]


def _sort_directly(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first word, breaking ties with each subsequent word."""
    words = word_view(text)
    tied = np.arange(len(suffixes))
    groups = np.zeros(len(suffixes), np.int64)
    for offset in word_offsets(depth):
        keys = words[suffixes[tied] + offset].astype(np.uint64)
        order = np.lexsort((keys, groups)) if offset else np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        starts = find_run_starts(groups, keys[order])
        sizes = np.diff(starts, append=len(tied))
        tied = tied[np.repeat(sizes > 1, sizes)]
        groups = np.repeat(starts[sizes > 1], sizes[sizes > 1])
    return suffixes


def _induced_sort(
    text: np.ndarray, sorted_s_suffixes: np.ndarray, is_induced: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes in one bucket scan, appending each suffix's predecessor to the same or a later bucket."""
    # Predecessors with the same first byte form a chain within the bucket, which is placed in a single step.
    chain_positions = np.flatnonzero(is_induced[:-1] & (text[:-1] == text[1:])) + 1
    chain_starts = find_run_starts(chain_positions - np.arange(len(chain_positions)))
    chain_length = np.zeros(len(text), np.int32)
    chain_length[chain_positions] = (
        chain_positions
        - repeat_run_values(
            chain_positions[chain_starts], chain_starts, len(chain_positions)
        )
        + 1
    )

    bucket_queues = [[sorted_s_suffixes[:0]] for _ in range(256)]
    buckets = []
    for byte, sorted_part in enumerate(
        np.split(
            sorted_s_suffixes,
            np.searchsorted(text[sorted_s_suffixes], np.arange(1, 256)),
        )
    ):
        queued = np.concatenate(bucket_queues[byte])
        counts = chain_length[queued] + 1
        steps = expand_ranges(np.zeros_like(queued), counts)
        bucket = np.concatenate(
            [
                (np.repeat(queued, counts) - steps)[np.argsort(steps, kind="stable")],
                sorted_part,
            ]
        )
        buckets.append(bucket)

        predecessors = bucket[is_induced[bucket - 1] & (text[bucket - 1] > byte)] - 1
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        starts = find_run_starts(text[predecessors])
        for target_byte, part in zip(
            text[predecessors[starts]], np.split(predecessors, starts[1:])
        ):
            bucket_queues[target_byte].append(part)
    return np.concatenate(buckets)


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, capped at `depth`. The first entry is 0."""
    words = word_view(data)
    lcp = np.full(len(suffixes), depth)
    lcp[:1] = 0
    tied = np.arange(1, len(suffixes))
    place_values = np.uint64(256) ** np.arange(WORD_BYTES, dtype=np.uint64)
    for offset in word_offsets(depth):
        diff_bits = words[suffixes[tied] + offset] ^ words[suffixes[tied - 1] + offset]
        is_mismatch = diff_bits != 0
        lcp[tied[is_mismatch]] = (
            offset
            + WORD_BYTES
            - np.searchsorted(place_values, diff_bits[is_mismatch], "right")
        )
        tied = tied[~is_mismatch]
    return lcp
