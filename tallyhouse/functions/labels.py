"""Indicator flags, binning and dictionary lookups."""

from collections.abc import Mapping, Sequence
from itertools import chain, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column


def flag(condition: Column) -> Column:
    """Cast a condition to an integer flag: 1 for true, 0 for false and null for null."""
    return condition.cast("int")


def bin_labels(
    col: ColumnOrName, edges: Sequence[float], labels: Sequence, closed: str = "right"
) -> Column:
    """Bin a value by consecutive ``edges`` and return the bin's label, or null if it is out of range.

    Bins are ``(low, high]`` if ``closed`` is ``"right"`` and ``[low, high)`` if it is ``"left"``.
    """
    if closed not in ("left", "right"):
        raise ValueError(f"closed must be 'left' or 'right', not {closed!r}")
    if (
        not labels
        or len(edges) != len(labels) + 1
        or any(low >= high for low, high in pairwise(edges))
    ):
        raise ValueError(
            "edges must rise, and there must be one label between each two"
        )
    value = column(col)

    def is_in_bin(low: float, high: float) -> Column:
        return (
            (value > low) & (value <= high)
            if closed == "right"
            else (value >= low) & (value < high)
        )

    return F.coalesce(
        *(
            F.when(is_in_bin(*bounds), label)
            for bounds, label in zip(pairwise(edges), labels)
        )
    )


def map_values(col: ColumnOrName, mapping: Mapping) -> Column:
    """Look up each value in ``mapping``, returning null for missing keys."""
    if not mapping:
        return F.lit(None).cast("string")
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.try_element_at(lookup_map, column(col))
