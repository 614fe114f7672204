"""A segment tree of character and token counts over the pre-tokens of one text."""

import numpy as np

# Initial number of pre-token chunks per leaf. A leaf may grow to four times this size.
LEAF_CHUNKS = 16

CHARACTERS, TOKENS = range(2)


class SegmentTree:
    """An array-backed segment tree with one row of character sums and one row of token sums.

    Node 1 is the root, node i has children 2i and 2i + 1, and the second half of the array holds the leaves.
    Chunks are passed as prefix sums: one (characters, tokens) column before the first chunk and one after each chunk.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, prefix_sums: np.ndarray) -> "SegmentTree":
        """Build a tree from the prefix sums of a text's chunks."""
        return cls(_build_node_sums(_build_leaves(prefix_sums)))

    @property
    def tokens(self) -> int:
        """The total number of tokens in the text."""
        return int(self.sums[TOKENS, 1])

    def leaf_at(self, char_offset: int) -> tuple[int, int, int]:
        """Return the index, start and end offset of the leaf containing ``char_offset``, clamped to the text."""
        char_counts = self.sums[CHARACTERS]
        width = self.sums.shape[1] // 2
        char_offset = min(max(char_offset, 0), char_counts[1] - 1)
        node, start = 1, 0
        while node < width:
            node *= 2
            if char_offset >= start + char_counts[node]:
                start, node = start + char_counts[node], node + 1
        return node - width, int(start), int(start + char_counts[node])

    def replace(self, first: int, last: int, prefix_sums: np.ndarray) -> None:
        """Replace leaves ``first`` through ``last`` with new chunks and update the sums. Later leaves may shift."""
        width = self.sums.shape[1] // 2
        num_slots = last - first + 1
        if prefix_sums.shape[1] > 4 * LEAF_CHUNKS * num_slots:
            leaves = self.sums[:, width:]
            trailing = leaves[:, last + 1 :]
            self.sums = _build_node_sums(
                np.hstack(
                    [
                        leaves[:, :first],
                        _build_leaves(prefix_sums),
                        trailing[:, trailing[CHARACTERS] > 0],
                    ]
                )
            )
            return
        for leaf, new_sums in enumerate(
            _build_leaves(prefix_sums, num_slots).T, width + first
        ):
            path = leaf >> np.arange(leaf.bit_length())
            self.sums[:, path] += (new_sums - self.sums[:, leaf])[:, None]


def _build_leaves(prefix_sums: np.ndarray, count: int | None = None) -> np.ndarray:
    num_chunks = prefix_sums.shape[1] - 1
    count = count or max(1, -(-num_chunks // LEAF_CHUNKS))
    boundaries = prefix_sums[:, np.arange(count + 1) * num_chunks // count]
    return boundaries[:, 1:] - boundaries[:, :-1]


def _build_node_sums(leaves: np.ndarray) -> np.ndarray:
    width = 1 << (leaves.shape[1] - 1).bit_length()
    sums = np.zeros((2, 2 * width), np.int32)
    sums[:, width : width + leaves.shape[1]] = leaves
    while width > 1:
        sums[:, width // 2 : width] = (
            sums[:, width : 2 * width : 2] + sums[:, width + 1 : 2 * width : 2]
        )
        width //= 2
    return sums
