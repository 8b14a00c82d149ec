"""Categorical variables of the sensor network and the bins that define them."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wallwalk.functions.numeric import known


class BinEdge(NamedTuple):
    """The upper bound of a bin: inclusive if ``closed``, otherwise exclusive."""

    value: float
    closed: bool


@dataclass(frozen=True)
class CategoricalVariable:
    """A column with a fixed, ordered set of values, and its header in exported tables."""

    column: str
    values: tuple[str, ...] | tuple[bool, ...]
    heading: str = ""

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(str(value) for value in self.values)

    @property
    def sql_type(self) -> str:
        return "boolean" if isinstance(self.values[0], bool) else "string"

    def label(self) -> Column:
        """Cast the column to string, formatting booleans as ``False`` and ``True``."""
        text = F.col(self.column).cast("string")
        return F.initcap(text) if self.sql_type == "boolean" else text


# Class labels and headers as they appear in exported tables, and the bin edges between classes.
DOOR = CategoricalVariable("door", (False, True), "Door Detected")
BUMP = CategoricalVariable("bump_cat", ("0", "1", "2", "More than 2"), "Bumps Category")
IR = CategoricalVariable("ir_cat", ("Low", "Medium", "High"), "IR Value Category")
WALL = CategoricalVariable(
    "wall_cat",
    ("Very Close (0-500)", "Close (500-1500)", "Moderate (1500-3000)", "Far (>3000)"),
    "Wall Distance Category",
)
BUMP_EDGES = (BinEdge(0, closed=True), BinEdge(1, closed=True), BinEdge(2, closed=True))
IR_EDGES = (BinEdge(500, closed=False), BinEdge(1500, closed=True))
WALL_EDGES = (
    BinEdge(500, closed=False),
    BinEdge(1500, closed=True),
    BinEdge(3000, closed=True),
)

VARIABLES = (DOOR, BUMP, IR, WALL)

# Columns that hold a probability distribution over the wall classes, in class order.
WALL_PROBABILITY_COLUMNS = ("p_very_close", "p_close", "p_moderate", "p_far")


def discretize(
    value: Column, edges: Sequence[BinEdge], labels: Sequence[object]
) -> Column:
    """Return the label of the bin containing ``value``, or null for null and NaN. The last bin has no upper bound."""
    result = F.when(~known(value), F.lit(None))
    for edge, label in zip(edges, labels[:-1], strict=True):
        result = result.when(
            value <= edge.value if edge.closed else value < edge.value, label
        )
    return result.otherwise(labels[-1])


def bump_class(new_bumps: Column) -> Column:
    return discretize(new_bumps, BUMP_EDGES, BUMP.values)


def ir_class(ir: Column) -> Column:
    """Return the class of an IR reading, or null for a negative reading, which indicates a sensor fault."""
    return F.when(ir >= 0, discretize(ir, IR_EDGES, IR.values))


def wall_class(distance: Column) -> Column:
    return discretize(distance, WALL_EDGES, WALL.values)


def surface_label(surface: Column) -> Column:
    """Trim and lowercase a manually entered surface name. Return null if the result is empty."""
    return F.nullif(F.lower(F.trim(surface)), F.lit(""))
