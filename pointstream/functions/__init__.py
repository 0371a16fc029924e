"""Column expressions and small DataFrame helpers shared by the operators."""

from pointstream.functions.geometry import cell_side, euclidean, floor_index
from pointstream.functions.numbers import (
    is_finite,
    parse_decimal,
    parse_integer,
    strip_space,
)
from pointstream.functions.positions import exclusive_prefix_sum, number_rows

__all__ = [
    "cell_side",
    "euclidean",
    "exclusive_prefix_sum",
    "floor_index",
    "is_finite",
    "number_rows",
    "parse_decimal",
    "parse_integer",
    "strip_space",
]
