"""Store an aligned Merkle subtree in van Emde Boas layout (Prokop, 1999).

The tree is split at half its height. The top subtree is stored first, followed by each bottom subtree, all laid out
recursively. A leaf-to-root path therefore touches few pages for any page size, and nodes need no pointers.
"""

from collections.abc import Sequence
from hashlib import sha256

import numpy as np

_DIGEST = np.dtype("V32")
_HEX_DIGITS = 2 * _DIGEST.itemsize


def address(height: int, level: int, index: np.ndarray) -> np.ndarray:
    """Map node indices at ``level`` (0 for leaves) to storage offsets in a complete tree of the given height."""
    n_levels = height + 1
    depth = height - level
    offset = np.zeros_like(index)
    while n_levels > 1:
        n_top_levels = n_levels // 2
        if depth < n_top_levels:
            n_levels = n_top_levels
        else:
            n_levels = n_levels - n_top_levels
            depth = depth - n_top_levels
            bottom_tree, index = np.divmod(index, 2**depth)
            offset = offset + (2**n_top_levels - 1) + bottom_tree * (2**n_levels - 1)
    return offset


def build_block(leaves: Sequence[str], height: int) -> bytes:
    """Build a block of 32-byte node digests, root first, from up to ``2 ** height`` hex-encoded leaves.

    Each parent is the SHA-256 of the concatenated hex digests of its one or two children. Empty subtrees stay zeroed.
    """
    nodes = np.zeros(2 ** (height + 1) - 1, _DIGEST)
    width = len(leaves)
    nodes[address(height, 0, np.arange(width))] = np.frombuffer(
        bytes.fromhex("".join(leaves)), _DIGEST
    )
    for level in range(height):
        level_hex = (
            nodes[address(height, level, np.arange(width))].tobytes().hex().encode()
        )
        pairs = (
            level_hex[start : start + 2 * _HEX_DIGITS]
            for start in range(0, len(level_hex), 2 * _HEX_DIGITS)
        )
        parents = np.frombuffer(
            b"".join(sha256(pair).digest() for pair in pairs), _DIGEST
        )
        width = len(parents)
        nodes[address(height, level + 1, np.arange(width))] = parents
    return nodes.tobytes()


def get_siblings(
    block: bytes, n_leaves: int, leaf_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hex digests of the left and right siblings along each given leaf's path to the root.

    Both arrays have one row per leaf index and one column per level, from the leaves up. Missing siblings are empty.
    """
    nodes = np.frombuffer(block.hex().encode(), f"S{_HEX_DIGITS}")
    height = len(nodes).bit_length() - 1
    left, right = np.zeros((2, len(leaf_indices), height), nodes.dtype)
    for level in range(height):
        ancestors = leaf_indices >> level
        siblings = ancestors ^ 1
        digests = nodes[address(height, level, siblings)]
        left[:, level] = np.where(siblings < ancestors, digests, b"")
        right[:, level] = np.where(
            (siblings > ancestors) & (siblings << level < n_leaves), digests, b""
        )
    return left, right
