"""An indexable skip list (Pugh, 1990) that tracks link widths in several dimensions."""

import numpy as np

# One in every STRIDE nodes of a level is promoted to the level above.
STRIDE = 8


class SkipList:
    """A static skip list built from positive node ``widths``, with one row per dimension.

    A link on a higher level stores the total width of the nodes it skips. Since there are no
    inserts, nodes are promoted at a fixed stride rather than at random, so a search follows at most
    ``STRIDE`` links per level.
    """

    def __init__(self, widths: np.ndarray):
        self.lanes = [widths]
        while (num_links := self.lanes[-1].shape[1]) > STRIDE:
            self.lanes.append(
                np.add.reduceat(self.lanes[-1], np.arange(0, num_links, STRIDE), axis=1)
            )

    def descend(self, dimension: int, targets: np.ndarray) -> np.ndarray:
        """Return the total widths of the longest prefix that fits each target in ``dimension``.

        The result has one row per dimension. Each search advances along a level while the next
        link fits, then drops to the level below.
        """
        prefix_widths = np.zeros((len(self.lanes[0]), len(targets)), np.int64)
        link_idx = np.zeros(len(targets), np.intp)
        for level in reversed(self.lanes):
            link_idx *= STRIDE
            active = np.flatnonzero(link_idx < level.shape[1])
            while len(active):
                next_widths = (
                    prefix_widths[dimension, active]
                    + level[dimension, link_idx[active]]
                )
                active = active[next_widths <= targets[active]]
                prefix_widths[:, active] += level[:, link_idx[active]]
                link_idx[active] += 1
                active = active[link_idx[active] < level.shape[1]]
        return prefix_widths
