"""Text formats for vectors and labelled points.

    dense vector     [1.5,0,-3.0E-4]
    sparse vector    (3,[0,2],[1.5,-3.0E-4])     dimension, ascending indices, values
    labelled point   (2, [1.5,0,-3.0E-4])        label, then a dense or sparse vector

Spaces are allowed around any number, bracket or comma.
"""

from pyspark.sql import Column, functions as F

# All quantifiers are possessive so that matching takes linear time and constant stack space,
# even on a line with thousands of coordinates.
_NUMBER = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
_DIGITS = r" *+[0-9]++ *+"
_NUMBERS = rf"{_NUMBER}(?:,{_NUMBER})*+"
_INDICES = rf"{_DIGITS}(?:,{_DIGITS})*+"

# The dense pattern's only capture group is its list of numbers.
DENSE_PATTERN = rf" *+\[({_NUMBERS})\] *+"
SPARSE_PATTERN = (
    rf" *+\({_DIGITS}, *+\[(?:{_INDICES}| *+)\] *+, *+\[(?:{_NUMBERS}| *+)\] *+\) *+"
)


def line_pattern(vector_pattern: str, labelled: bool) -> str:
    """Build a regex matching a whole line that holds a vector or, if `labelled`, a labelled point."""
    return (
        rf"\A *+\({_NUMBER},{vector_pattern}\) *+\z"
        if labelled
        else rf"\A{vector_pattern}\z"
    )


def vector_line(vector: Column) -> Column:
    """Format a dense vector as text, with enough precision to round-trip its doubles."""
    return F.concat(
        F.lit("["), F.array_join(vector.cast("array<string>"), ","), F.lit("]")
    )


def point_line(label: Column, vector_text: Column) -> Column:
    """Format a label and a serialized vector as a labelled point."""
    return F.concat(
        F.lit("("), label.cast("string"), F.lit(", "), vector_text, F.lit(")")
    )
