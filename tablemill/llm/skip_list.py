"""An indexable skip list over the bytes of a text, for looking up the offset of a unit by its rank (Pugh, 1990)."""

from typing import NamedTuple

import numpy as np

# The list is immutable, so every sixteenth node is promoted deterministically rather than at random.
_STRIDE = 16


class Lane(NamedTuple):
    """One skip list level: the number of units and code points that start between each node and the next."""

    units: np.ndarray
    code_points: np.ndarray

    def express(self) -> "Lane":
        """Build the next level up."""
        return Lane(*map(_stride_sums, self))


class TextOffsets(NamedTuple):
    """The start offsets of units, in bytes and in code points."""

    bytes: np.ndarray
    code_points: np.ndarray


class SkipList:
    """A skip list whose bottom level has one node per byte, flagging whether it starts a unit and a code point."""

    def __init__(self, is_unit_start: np.ndarray, is_code_point_start: np.ndarray):
        # A sentinel node starts one extra unit, so the rank after the last has an offset and searches stay in bounds.
        self.lanes = [
            Lane(
                *(
                    np.append(mask, True).view(np.uint8)
                    for mask in (is_unit_start, is_code_point_start)
                )
            )
        ]
        while len(self.lanes[-1].units) > _STRIDE:
            self.lanes.append(self.lanes[-1].express())

    def find(self, ranks: np.ndarray) -> TextOffsets:
        """Return the start offsets of the units with the given ranks. The search is vectorised over all ranks.

        At each level, a search advances as long as its cumulative unit count does not exceed its rank, then descends.
        """
        nodes, units, code_points = np.zeros((3, len(ranks)), np.int64)
        for lane in reversed(self.lanes):
            nodes *= _STRIDE
            active = np.arange(len(ranks))
            while len(
                active := active[
                    units[active] + lane.units[nodes[active]] <= ranks[active]
                ]
            ):
                units[active] += lane.units[nodes[active]]
                code_points[active] += lane.code_points[nodes[active]]
                nodes[active] += 1
        return TextOffsets(nodes, code_points)

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Count the units that start before each byte offset, following the search path of ``find`` bottom-up."""
        units = np.zeros(len(offsets), np.int64)
        steps = np.arange(_STRIDE)
        for lane in self.lanes:
            offsets, remainders = np.divmod(offsets, _STRIDE)
            widths = lane.units.take(_STRIDE * offsets[:, None] + steps, mode="clip")
            units += widths.sum(
                axis=1, where=steps < remainders[:, None], dtype=np.int64
            )
        return units


def _stride_sums(widths: np.ndarray) -> np.ndarray:
    aligned_length = len(widths) - len(widths) % _STRIDE
    sums = np.einsum("ij->i", widths[:aligned_length].reshape(-1, _STRIDE)).astype(
        np.int64
    )
    return (
        sums
        if aligned_length == len(widths)
        else np.append(sums, widths[aligned_length:].sum(dtype=np.int64))
    )
