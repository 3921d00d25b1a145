"""Multi-hop routing of packed shuffle blocks with a bounded fan-out per task.

If each of n senders wrote a block for each of n buckets, the block count would grow quadratically with the corpus and
blocks would shrink to single entries. Instead, blocks are routed through a butterfly network: each hop resolves one
digit of the bucket id, and intermediate nodes (*stations*) merge the blocks they receive. Up to ``FAN_OUT`` buckets
need one hop, and up to ``FAN_OUT**2`` need two.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

FAN_OUT = 512


@dataclass(frozen=True)
class Hop:
    """A shuffle stage into ``stations`` nodes that each cover ``span`` buckets. The final hop has a ``span`` of 1."""

    stations: int
    span: int

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        """Map uniformly distributed 64-bit hashes to their final buckets, monotonically in the upper 32 bits."""
        return ((hashes >> 32) * np.uint64(self.stations) >> 32).astype(np.int64)

    def station(self, buckets: np.ndarray, sender: int) -> np.ndarray:
        """Return the node that receives the sender's entries for each bucket on this hop."""
        return buckets // self.span * self.span + sender % self.span


def plan_hops(n_buckets: int) -> list[Hop]:
    """Return the shortest sequence of hops that reaches at least ``n_buckets`` buckets."""
    n_hops = next(n for n in count(1) if FAN_OUT**n >= n_buckets)
    fan_out = math.ceil(n_buckets ** (1 / n_hops))
    return [
        Hop(fan_out**n_hops, fan_out**remaining_hops)
        for remaining_hops in reversed(range(n_hops))
    ]
