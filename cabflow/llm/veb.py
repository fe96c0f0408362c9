"""One block of a Merkle tree, stored in van Emde Boas layout.

The tree is split at half its height. The top subtree is stored first, followed by the bottom
subtrees from left to right, each laid out recursively. The layout is cache-oblivious: a path and
its siblings touch few memory ranges for any cache line or page size. There are no pointers; both
building and reading compute a node's address from its level and index. Leaves fill the tree from
the left, so only the last subtree of a split can be incomplete, and the layout has no gaps.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

DIGEST_BYTES = 32
_HEX_DIGITS = 2 * DIGEST_BYTES

IntOrArray = int | np.ndarray


@dataclass(frozen=True)
class VebLayout:
    """Computes node addresses for a tree whose root is ``height`` levels above its ``leaves``."""

    leaves: int
    height: int
    fan_out: int

    def __len__(self) -> int:
        return self._nodes(self.height + 1, self.leaves)

    def width(self, level: int) -> int:
        """Return the number of nodes at a level. The leaves are level 0."""
        return _ceil_div(self.leaves, self.fan_out**level)

    def address(self, level: int, index: np.ndarray) -> np.ndarray:
        """Return the storage addresses of the given nodes at a level. The root is at address 0."""
        address = np.zeros_like(index)
        depth = self.height - level
        num_levels = self.height + 1
        num_leaves = self.leaves
        while num_levels > 1:
            top = num_levels // 2
            bottom = num_levels - num_levels // 2
            top_leaves = _ceil_div(num_leaves, self.fan_out**bottom)
            span = self.fan_out ** (bottom - 1)
            if depth < top:
                num_levels, num_leaves = top, top_leaves
            else:
                depth -= top
                subtree, index = np.divmod(index, self.fan_out**depth)
                address += self._nodes(top, top_leaves) + subtree * self._nodes(
                    bottom, span
                )
                num_levels = bottom
                num_leaves = np.minimum(span, num_leaves - subtree * span)
        return address

    def _nodes(self, num_levels: int, num_leaves: IntOrArray) -> IntOrArray:
        return sum(
            _ceil_div(num_leaves, self.fan_out**level) for level in range(num_levels)
        )


class VebBlock:
    """The digests of a tree. Each parent is the SHA-256 of its children's concatenated hex digests."""

    def __init__(self, layout: VebLayout, buffer: bytes | bytearray) -> None:
        self._layout = layout
        self._nodes = np.frombuffer(buffer, np.uint8).reshape(len(layout), DIGEST_BYTES)

    @classmethod
    def build(cls, layout: VebLayout, leaves: bytes) -> VebBlock:
        """Build the tree bottom-up and in place from concatenated leaf digests."""
        block = cls(layout, bytearray(len(layout) * DIGEST_BYTES))
        block._write(0, leaves)
        chunk_size = layout.fan_out * _HEX_DIGITS
        for level in range(layout.height):
            digests = block.digits(level, np.arange(layout.width(level))).encode()
            chunks = (
                digests[start : start + chunk_size]
                for start in range(0, len(digests), chunk_size)
            )
            block._write(
                level + 1, b"".join(hashlib.sha256(chunk).digest() for chunk in chunks)
            )
        return block

    def __bytes__(self) -> bytes:
        return self._nodes.tobytes()

    def digits(self, level: int, index: np.ndarray) -> str:
        """Return the concatenated hex digests of the given nodes at a level."""
        return self._nodes[self._layout.address(level, index)].tobytes().hex()

    def leaves(self, indices: np.ndarray) -> list[str]:
        """Return the hex digest of each given leaf."""
        digests = self.digits(0, indices)
        return [
            digests[i : i + _HEX_DIGITS] for i in range(0, len(digests), _HEX_DIGITS)
        ]

    def siblings(self, indices: np.ndarray) -> list[list[tuple[str, str]]]:
        """Return each leaf's Merkle path: the left and right siblings' hex digests at every level."""
        fan_out = self._layout.fan_out
        paths = [[] for _ in indices]
        for level in range(self._layout.height):
            parent, child_pos = np.divmod(indices // fan_out**level, fan_out)
            parents, inverse = np.unique(parent, return_inverse=True)
            children = (parents[:, None] * fan_out + np.arange(fan_out)).ravel()
            digests = self.digits(level, children[children < self._layout.width(level)])
            offsets = (
                inverse * fan_out + n for n in (0, child_pos, child_pos + 1, fan_out)
            )
            for path, a, b, c, d in zip(
                paths, *((offset * _HEX_DIGITS).tolist() for offset in offsets)
            ):
                path.append((digests[a:b], digests[c:d]))
        return paths

    def _write(self, level: int, digests: bytes) -> None:
        nodes = np.frombuffer(digests, np.uint8).reshape(-1, DIGEST_BYTES)
        self._nodes[self._layout.address(level, np.arange(len(nodes)))] = nodes


def _ceil_div(dividend: IntOrArray, divisor: int) -> IntOrArray:
    return -(-dividend // divisor)
