"""Parse vectors and labelled points from text. See `functions.vector_text` for the grammar."""

from pyspark.sql import DataFrame, functions as F

from streamlearn.functions.algebra import is_finite_vector
from streamlearn.functions.vector_text import (
    DENSE_PATTERN,
    SPARSE_PATTERN,
    line_pattern,
)
from streamlearn.operators.quarantine import first_rejection_reason, is_invalid_label

# A short sparse line can declare any dimension, so vectors above this limit are not densified.
MAX_DIMENSION = 1 << 20

# Field extraction expressions. The line already matches the grammar, so substring searches
# suffice. `_dense` is a dense line's list of numbers; `_sparse` is a sparse line without spaces.
_LABEL = "substring_index(substring_index(line, ',', 1), '(', -1)"
_SPARSE_SIZE = "substring_index(substring_index(_sparse, '(', -1), ',', 1)"
_SPARSE_INDICES = (
    "split(substring_index(substring_index(_sparse, ']', 1), '[', -1), ',')"
)
_SPARSE_VALUES = (
    "split(substring_index(substring_index(_sparse, '[', -1), ']', 1), ',')"
)
_VALUES = f"IF(_dense = '', array_remove({_SPARSE_VALUES}, ''), split(_dense, ','))"

# Check for errors the regexes cannot detect: double overflow and invalid sparse indices.
_IS_WELL_FORMED = """
    _values IS NOT NULL
    AND greatest(0D, abs(_label), array_max(_values), -array_min(_values)) < double('Infinity')
    AND (_indices IS NULL
         OR size(_indices) = size(_values)
            AND _indices = sort_array(array_distinct(_indices))
            AND (array_max(_indices) >= _sparse_size) IS NOT TRUE)
"""
_SIZE = "IF(_indices IS NULL, size(_values), try_cast(_sparse_size AS int))"
# Densify a sparse vector by zero-filling the gap before each value, then appending trailing zeros.
_FEATURES = """CASE
    WHEN reason IS NOT NULL THEN NULL
    WHEN _indices IS NULL THEN _values
    ELSE concat(
        flatten(transform(_values, (value, n) -> array_append(
            array_repeat(0D, int(_indices[n]) - nvl(int(get(_indices, n - 1)), -1) - 1), value))),
        array_repeat(0D, int(_sparse_size) - nvl(int(array_max(_indices)), -1) - 1))
    END"""


def check_vectors(lines: DataFrame, dimension: int | None = None) -> DataFrame:
    """Validate the dense or sparse vector in each `line` and parse it into dense `features`.

    Rejection reasons are `malformed` and `wrong_dimension`. If `dimension` is None, any size from
    1 to `MAX_DIMENSION` is valid. `line` is retained only for rejected rows.
    """
    return _validate_lines(lines, dimension, classes=None, labelled=False).drop(
        "_label"
    )


def check_points(
    lines: DataFrame, dimension: int | None = None, classes: int | None = None
) -> DataFrame:
    """Parse and validate labelled points as in `check_vectors`, adding a `label` column.

    If `classes` is given, labels other than 0 to `classes - 1` are rejected as `bad_label`.
    """
    return _validate_lines(lines, dimension, classes, labelled=True).withColumnRenamed(
        "_label", "label"
    )


def check_features(df: DataFrame, dimension: int) -> DataFrame:
    """Validate an existing `features` column, using the rejection reasons of `check_vectors`."""
    features = F.col("features")
    reason = first_rejection_reason(
        malformed=~is_finite_vector(features),
        wrong_dimension=F.size(features) != dimension,
    )
    return df.select("*", reason)


def _parse_line_fields(lines: DataFrame, labelled: bool) -> DataFrame:
    dense = F.regexp_extract("line", line_pattern(DENSE_PATTERN, labelled), 1)
    is_sparse = F.col("line").rlike(line_pattern(SPARSE_PATTERN, labelled))
    sparse = F.when((F.col("_dense") == "") & is_sparse, F.expr("replace(line, ' ')"))
    extracted_df = lines.withColumn("_dense", dense).withColumn("_sparse", sparse)
    return extracted_df.selectExpr(
        "*",
        f"try_cast({_LABEL if labelled else 'NULL'} AS double) AS _label",
        f"CAST({_VALUES} AS array<double>) AS _values",
        f"try_cast(array_remove({_SPARSE_INDICES}, '') AS array<decimal(38)>) AS _indices",
        f"try_cast({_SPARSE_SIZE} AS decimal(38)) AS _sparse_size",
    )


def _validate_lines(
    lines: DataFrame, dimension: int | None, classes: int | None, labelled: bool
) -> DataFrame:
    parsed_df = _parse_line_fields(lines, labelled)
    size_condition = (
        f"BETWEEN 1 AND {MAX_DIMENSION}" if dimension is None else f"= {dimension}"
    )
    reason = first_rejection_reason(
        malformed=F.expr(f"({_IS_WELL_FORMED}) IS NOT TRUE"),
        wrong_dimension=F.expr(f"({_SIZE} {size_condition}) IS NOT TRUE"),
        bad_label=is_invalid_label(F.col("_label"), classes),
    )
    # Predicate pushdown copies a projected column's expression into the filter, which would
    # parse each line many times. Using a generator such as `inline` blocks the pushdown.
    return parsed_df.select("*", reason).selectExpr(
        *(f"`{name}`" for name in lines.columns if name != "line"),
        f"""inline(array(struct(
            IF(reason IS NULL, NULL, line) AS line, _label, {_FEATURES} AS features, reason)))""",
    )
