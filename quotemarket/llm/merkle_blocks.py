"""Merkle subtrees stored as flat arrays of digests in van Emde Boas layout.

The tree is split at half its height. The top half is stored first, followed by each bottom subtree, and every part is
laid out recursively. A path and its siblings therefore touch only a few cache lines or pages, whatever their size, and
a node's offset is computed from its depth and index without pointers (Prokop, "Cache-Oblivious Algorithms").
"""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import Self

import numpy as np
import pyarrow as pa

_DIGEST_BYTES = 32
_DIGEST_HEX_CHARS = 2 * _DIGEST_BYTES


def node_count(arity: int, levels: int) -> int:
    """Return the number of nodes in a complete tree."""
    return (arity**levels - 1) // (arity - 1)


def address(arity: int, levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Map left-to-right node indices at ``depth`` in a complete tree to their array offsets."""
    if levels == 1:
        return np.zeros_like(index)
    top_levels = levels // 2
    if depth < top_levels:
        return address(arity, top_levels, depth, index)
    subtree, local_index = np.divmod(index, arity ** (depth - top_levels))
    start = node_count(arity, top_levels) + subtree * node_count(
        arity, levels - top_levels
    )
    return start + address(arity, levels - top_levels, depth - top_levels, local_index)


@dataclass(frozen=True)
class Block:
    """A subtree with ``width`` leaves and ``height`` levels above them. Unused node slots are zero-filled."""

    arity: int
    height: int
    width: int
    nodes: np.ndarray

    @classmethod
    def build(cls, arity: int, height: int, leaves: Sequence[str]) -> Self:
        """Build a block. Each parent is the SHA-256 of its children's concatenated hex digests, even with one child."""
        block = cls(
            arity,
            height,
            len(leaves),
            np.zeros((node_count(arity, height + 1), _DIGEST_BYTES), np.uint8),
        )
        block._put(height, bytes.fromhex("".join(leaves)))
        for depth in range(height, 0, -1):
            children, stride = (
                block._get(depth, np.arange(block._count(depth))).encode(),
                arity * _DIGEST_HEX_CHARS,
            )
            parents = (
                sha256(children[start : start + stride]).digest()
                for start in range(0, len(children), stride)
            )
            block._put(depth - 1, b"".join(parents))
        return block

    @classmethod
    def from_bytes(cls, arity: int, height: int, width: int, nodes: bytes) -> Self:
        return cls(
            arity,
            height,
            width,
            np.frombuffer(nodes, np.uint8).reshape(-1, _DIGEST_BYTES),
        )

    @property
    def root(self) -> str:
        return self.nodes[0].tobytes().hex()

    def proofs(
        self, leaf_indices: np.ndarray, root_proof: pa.StructArray
    ) -> pa.ListArray:
        """Return each leaf's proof: the ``before`` and ``after`` siblings at each level, followed by ``root_proof``."""
        steps, step_indices = [], []
        for depth in range(self.height, 0, -1):
            nodes, inverse = np.unique(
                leaf_indices // self.arity ** (self.height - depth), return_inverse=True
            )
            step_indices.append(len(steps) + inverse)
            steps += self._siblings(depth, nodes)
        step_indices += [
            np.full(len(leaf_indices), len(steps) + level)
            for level in range(len(root_proof))
        ]
        flat_steps = pa.concat_arrays(
            [pa.array(steps, root_proof.type), root_proof]
        ).take(np.array(step_indices, np.int64).T.ravel())
        return pa.ListArray.from_arrays(
            np.arange(len(leaf_indices) + 1, dtype=np.int32) * len(step_indices),
            flat_steps,
        )

    def _siblings(self, depth: int, nodes: np.ndarray) -> list[tuple[str, str]]:
        first_siblings = nodes - nodes % self.arity
        digests = self._get(depth, first_siblings[:, None] + np.arange(self.arity))
        starts = np.arange(len(nodes)) * self.arity
        bounds = _DIGEST_HEX_CHARS * (
            starts
            + [
                0 * nodes,
                nodes - first_siblings,
                np.minimum(self._count(depth) - first_siblings, self.arity),
            ]
        )
        return [
            (digests[start:offset], digests[offset + _DIGEST_HEX_CHARS : end])
            for start, offset, end in bounds.T.tolist()
        ]

    def _count(self, depth: int) -> int:
        return -(-self.width // self.arity ** (self.height - depth))

    def _get(self, depth: int, index: np.ndarray) -> str:
        return (
            self.nodes[address(self.arity, self.height + 1, depth, index)]
            .tobytes()
            .hex()
        )

    def _put(self, depth: int, digests: bytes) -> None:
        offsets = address(
            self.arity, self.height + 1, depth, np.arange(self._count(depth))
        )
        self.nodes[offsets] = np.frombuffer(digests, np.uint8).reshape(
            -1, _DIGEST_BYTES
        )
