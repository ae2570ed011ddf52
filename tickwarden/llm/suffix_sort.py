"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) on 8-byte words.

Multikey quicksort orders all suffixes by their leading bytes. It is slow on the long common
prefixes of repeated text, so each group still tied at the shallow depth limit is sorted with a
blind trie, which branches only at the positions where its members differ.
"""

import numpy as np

from tickwarden.llm.arrays import concat_ranges

SHALLOW_BYTES = 40


def sort_suffixes(suffixes: np.ndarray, shallow_bytes: int = SHALLOW_BYTES):
    """Return the suffix array and LCP array for the rows of a byte matrix.

    The suffix array lists the row indices in lexicographic order. The LCP array holds the length
    in bytes of each sorted row's common prefix with the previous row; its first entry is 0.
    """
    n_rows, width = suffixes.shape
    padded = np.zeros((n_rows, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = suffixes
    words = padded.view(">u8").astype(np.uint64)
    shallow_depth = min(shallow_bytes // 8, words.shape[1])

    order, tied_groups = _multikey_quicksort(words, shallow_depth)
    if shallow_depth < words.shape[1]:
        for start, size in tied_groups:
            group = order[start : start + size]
            group[:] = group[_blind_trie_order(words[group, shallow_depth:].tolist())]

    mismatches = np.ones((n_rows, width + 1), bool)
    mismatches[1:, :width] = suffixes[order[1:]] != suffixes[order[:-1]]
    return order, mismatches.argmax(axis=1)


def _multikey_quicksort(words: np.ndarray, max_depth: int):
    """Return the row order by the first ``max_depth`` words, and each tied group's start and size.

    Each pass does a three-way partition of all active groups, pivoting on a random member's word
    at the group's depth. Only the partition equal to the pivot advances to the next word.
    """
    rng = np.random.default_rng(0)
    order, tied_groups = np.arange(len(words)), []
    starts = np.array([0])
    sizes = np.array([len(words)])
    depths = np.array([0])
    while True:
        is_tied = (sizes > 1) & (depths == max_depth)
        tied_groups += zip(starts[is_tied].tolist(), sizes[is_tied].tolist())
        is_active = (sizes > 1) & ~is_tied
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        if not len(starts):
            return order, tied_groups

        indices = concat_ranges(starts, sizes)
        keys = words[order[indices], np.repeat(depths, sizes)]
        pivot = np.repeat(words[order[starts + rng.integers(sizes)], depths], sizes)
        partition_ids = (
            np.repeat(3 * np.arange(len(starts)), sizes)
            + (keys >= pivot)
            + (keys > pivot)
        )
        order[indices] = order[indices[np.argsort(partition_ids, kind="stable")]]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()


def _blind_trie_order(strings: list[list[int]]) -> list[int]:
    """Return the indices that sort equal-length ``strings`` in ascending order.

    A leaf lists the indices of equal strings. An internal node holds a position and a mapping from
    the word at that position to a subtree; skipped words are not stored. Insertion descends to a
    leaf, compares the new string with that leaf's string only, and branches at the first mismatch.
    """
    sentinel = {None: [0]}
    for index in range(1, len(strings)):
        string, node = strings[index], sentinel[None]
        while isinstance(node, tuple):
            position, children = node
            node = children.get(string[position]) or next(iter(children.values()))
        leaf_string = strings[node[0]]
        if string == leaf_string:
            node.append(index)
            continue

        split_pos = next(i for i, word in enumerate(string) if word != leaf_string[i])
        parent, edge = sentinel, None
        while isinstance(node := parent[edge], tuple) and node[0] < split_pos:
            parent, edge = node[1], string[node[0]]
        if isinstance(node, tuple) and node[0] == split_pos:
            node[1][string[split_pos]] = [index]
        else:
            parent[edge] = (
                split_pos,
                {leaf_string[split_pos]: node, string[split_pos]: [index]},
            )

    order, stack = [], [sentinel[None]]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += (node[1][word] for word in sorted(node[1], reverse=True))
        else:
            order += node
    return order
