"""Connected components of links within one task."""

from __future__ import annotations

import numpy as np


class Groups:
    """Union-find over 0..n-1 that takes whole arrays of links at once.

    ``label`` holds each member's group, named by its smallest member.
    """

    def __init__(self, n: int):
        self.label = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        label = self.label
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while True:
                shorter = label[label]
                if np.array_equal(shorter, label):
                    break
                label[:] = shorter
