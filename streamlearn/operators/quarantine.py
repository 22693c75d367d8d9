"""Helpers for separating valid rows from rejected rows.

Parsers and validators never drop a row or raise on an invalid one. They return every input row
with a `reason` column that is null for valid rows and holds the rejection reason otherwise.
"""

from pyspark.sql import Column, DataFrame, functions as F


def first_rejection_reason(**conditions: Column) -> Column:
    """Build the `reason` column: the name of the first matching condition, or null."""
    (name, condition), *remaining = conditions.items()
    reason = F.when(condition, name)
    for name, condition in remaining:
        reason = reason.when(condition, name)
    return reason.alias("reason")


def is_invalid_label(label: Column, classes: int | None) -> Column:
    """Return whether `label` is not in `range(classes)`. Always false if `classes` is None."""
    return F.lit(False) if classes is None else ~label.isin(list(range(classes)))


def filter_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the `reason` column."""
    return checked_df.filter("reason IS NULL").drop("reason")


def rejected(checked_df: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their rejection reasons."""
    return checked_df.filter("reason IS NOT NULL")
