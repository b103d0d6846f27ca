"""Binning of numeric values into ordered, labelled bands."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import when


@dataclass(frozen=True)
class Bands:
    """Half-open intervals between consecutive edges. ``includes`` selects the inclusive edge.

    Null and out-of-range values are not assigned to a band.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    includes: Literal["lower", "upper"] = "upper"

    def __post_init__(self) -> None:
        if not self.labels or len(self.edges) != len(self.labels) + 1:
            raise ValueError("bands need one label for each pair of neighbouring edges")
        if any(lower >= upper for lower, upper in pairwise(self.edges)):
            raise ValueError(f"band edges must rise: {self.edges}")
        if self.includes not in ("lower", "upper"):
            raise ValueError(
                f"a band includes its 'lower' or its 'upper' edge, not {self.includes!r}"
            )

    @classmethod
    def from_edges(cls, *edges: float) -> "Bands":
        """Build ``[lower, upper)`` bands with labels such as ' <25', '25 - 35', ... '>58'.

        The leading space makes the first label sort first in a spreadsheet.
        """
        if len(edges) < 3:
            raise ValueError("generated labels need at least three edges")
        inner_edges = edges[1:-1]
        middle_labels = (f"{lower} - {upper}" for lower, upper in pairwise(inner_edges))
        return cls(
            edges,
            (f" <{inner_edges[0]}", *middle_labels, f">{inner_edges[-1]}"),
            includes="lower",
        )

    def number(self, value: Column) -> Column:
        """Return the zero-based index of the band containing ``value``."""
        return self._pick(value, range(len(self.labels)))

    def label(self, value: Column) -> Column:
        """Return the label of the band containing ``value``."""
        return self._pick(value, self.labels)

    def _pick(self, value: Column, results: range | tuple[str, ...]) -> Column:
        below_edge = [
            value <= edge if self.includes == "upper" else value < edge
            for edge in self.edges
        ]
        band = when(below_edge[0], None)
        for condition, result in zip(below_edge[1:], results):
            band = band.when(condition, result)
        return band
