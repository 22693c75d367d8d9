"""Decoding and tokenizing text."""

from pyspark.sql import Column, functions as F

# ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\v\f\r"
_BLANK = r"\A\s++\z"
# Fast path: most texts have no whitespace other than spaces, and no trailing space.
# Splitting on a single character is a third faster.
_PLAIN = r"\A[^\t-\r]*+(?<! )\z"


def decode_utf8(column: str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD. Nulls are preserved."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def tokens_sql(column: str) -> str:
    """Return the `tokens` expression as SQL, so it can be stored in a saved pipeline stage."""
    quoted_col = f"`{column}`"
    return (
        f"CASE WHEN {quoted_col} RLIKE r'{_PLAIN}' THEN split(lower({quoted_col}), ' ') "
        f"WHEN {quoted_col} RLIKE r'{_BLANK}' THEN CAST(array() AS array<string>) "
        rf"ELSE split(lower(trim(TRAILING '{WHITE_SPACE}' FROM {quoted_col})), r'\s') END"
    )


def tokens(column: str) -> Column:
    """Lowercase text and split it on each ASCII whitespace character.

    Only trailing empty tokens are dropped. An empty string yields one empty token, and
    whitespace-only text yields none. This follows `pyspark.ml.feature.Tokenizer`, but as a
    generated expression that preserves nulls and uses standard Unicode lowercasing.
    """
    return F.expr(tokens_sql(column))
