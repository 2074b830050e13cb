"""Word classes for a language model's hierarchical softmax.

Each word is reached by a short path through a 16-ary tree: first its shape, such as "short and ends
a sentence", then frequency classes within that shape, down to the word itself. Frequent words have
their own leaves. Rare and out-of-vocabulary words are hashed into pools by shape and prefix, and
share their pool's probability in proportion to their counts.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.words import flat_bytes, mix_bits, group_offsets

BRANCHES = 16
POOLS_PER_SHAPE = 64
POOLS = BRANCHES * POOLS_PER_SHAPE

# Class of a word's last byte: 0 alphanumeric, 1 sentence terminator, 2 clause punctuation, 3 other.
_ENDING = np.full(256, 3)
_ENDING[[byte for byte in range(256) if byte >= 0x80 or chr(byte).isalnum()]] = 0
_ENDING[list(b".!?")] = 1
_ENDING[list(b",;:")] = 2


def assign_pools(words: pa.Array) -> np.ndarray:
    """Return each word's pool id. Integer division by ``POOLS_PER_SHAPE`` gives its shape."""
    data, offsets = flat_bytes(pc.binary_join_element_wise("", words, "", " "))
    data = np.append(data, np.uint8(0))
    first = data[offsets[:-1] + 1]
    second = data[offsets[:-1] + 2]
    last = data[offsets[1:] - 2]
    second = np.where(np.diff(offsets) > 2, second, 0)
    is_ascii = pc.string_is_ascii(words).to_numpy(zero_copy_only=False)
    starts_with_letter = (first >= ord("a")) & (first <= ord("z"))
    is_short = np.diff(offsets) - 2 - (_ENDING[last] > 0) <= 3
    word_type = np.select([~is_ascii, ~starts_with_letter, is_short], [3, 2, 1], 0)
    prefix_bucket = mix_bits(first.astype(np.uint64) << 8 | second) % POOLS_PER_SHAPE
    return (word_type * 4 + _ENDING[last]) * POOLS_PER_SHAPE + prefix_bucket.astype(
        np.int64
    )


@dataclass(frozen=True)
class ClassTree:
    """A hierarchical softmax tree, stored as flattened root-to-leaf paths.

    Attributes:
        priors: Log prior probability of each branch, indexed by node and branch.
        paths: Start offset of each leaf's path in ``nodes`` and ``branches``, plus the end offset.
        nodes: The node visited at each step.
        branches: The branch taken at each step.
    """

    priors: np.ndarray
    paths: np.ndarray
    nodes: np.ndarray
    branches: np.ndarray

    @classmethod
    def of(cls, leaf_weights: np.ndarray, shapes: np.ndarray) -> "ClassTree":
        """Build a Huffman subtree per shape, giving the most frequent leaves the shortest paths."""
        n_leaves = len(leaf_weights)
        weights = leaf_weights.tolist()
        children = []

        def add_node(child_ids: list[int]) -> int:
            children.append(child_ids)
            weights.append(sum(weights[child_id] for child_id in child_ids))
            return len(weights) - 1

        def build_tree(leaves: list[int]) -> int:
            heap = sorted((weights[leaf], leaf) for leaf in leaves)
            while len(heap) > 1:
                # Only the first merged node may have fewer than BRANCHES children.
                n_children = (len(heap) - 2) % (BRANCHES - 1) + 2
                node = add_node([heapq.heappop(heap)[1] for _ in range(n_children)])
                heapq.heappush(heap, (weights[node], node))
            return heap[0][1]

        root = add_node(
            [build_tree(np.flatnonzero(shapes == s).tolist()) for s in range(BRANCHES)]
        )
        priors = np.full((len(children), BRANCHES), -np.inf, np.float32)
        path_by_node = {root: []}
        for node in reversed(range(len(children))):
            for branch, child in enumerate(children[node]):
                priors[node, branch] = np.log(weights[child] / weights[n_leaves + node])
                path_by_node[child] = [*path_by_node[n_leaves + node], (node, branch)]
        paths = [path_by_node[leaf] for leaf in range(n_leaves)]
        nodes, branches = np.array([step for path in paths for step in path]).T.copy()
        return cls(
            priors, group_offsets(np.array(list(map(len, paths)))), nodes, branches
        )
