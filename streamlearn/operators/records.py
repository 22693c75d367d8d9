"""Decode broker records into texts and training rows, and encode training rows as records."""

from pyspark.sql import DataFrame, functions as F

from streamlearn.functions.text import decode_utf8
from streamlearn.operators.quarantine import first_rejection_reason, is_invalid_label
from streamlearn.schemas import RECORD_KEY

# Separates the integer label from the text in a labelled line.
SEPARATOR = ";"
_LABEL_PATTERN = r"\A\s*+([+-]?[0-9]++)\s*+\z"


def decode_records(records: DataFrame) -> DataFrame:
    """Decode each record's key as `sender` and its value as `words`, preserving nulls."""
    return records.select(
        *RECORD_KEY,
        decode_utf8("msg_key").alias("sender"),
        decode_utf8("msg_value").alias("words"),
        "msg_ts",
    )


def check_messages(records: DataFrame) -> DataFrame:
    """Decode and validate messages for scoring. The only rejection reason is `null_value`."""
    texts = decode_records(records).drop("sender")
    return texts.select("*", first_rejection_reason(null_value=F.isnull("words")))


def check_labelled_lines(records: DataFrame, classes: int | None = None) -> DataFrame:
    """Parse and validate `label;words` records as training rows with `label` and `words` columns.

    Whitespace around the label and anything after a second separator are ignored. Rejection
    reasons are `null_value`, `no_separator`, `bad_label` (not a 32-bit integer), `negative_label`
    and, if `classes` is given, `unexpected_label`. `msg_value` is retained only for rejected rows.
    """
    # The separator is ASCII, so the bytes can be split first and only the text needs UTF-8 repair.
    line = F.col("msg_value").cast("string")
    label_text = F.regexp_extract(
        F.substring_index(line, SEPARATOR, 1), _LABEL_PATTERN, 1
    )
    words = F.substring_index(F.substring_index(line, SEPARATOR, 2), SEPARATOR, -1)
    label = F.col("label")
    reason = first_rejection_reason(
        null_value=F.isnull("msg_value"),
        no_separator=~line.contains(SEPARATOR),
        bad_label=label.isNull(),
        negative_label=label < 0,
        unexpected_label=is_invalid_label(label, classes),
    )
    checked_df = records.withColumn("label", label_text.try_cast("int")).select(
        "*", reason
    )
    return checked_df.select(
        *RECORD_KEY,
        "msg_ts",
        "label",
        F.make_valid_utf8(words).alias("words"),
        "reason",
        F.when(F.isnotnull("reason"), F.col("msg_value")).alias("msg_value"),
    )


def check_labelled_texts(df: DataFrame, classes: int | None = None) -> DataFrame:
    """Validate existing `label` and `words` columns, adding a `reason` column."""
    label = F.col("label")
    reason = first_rejection_reason(
        null_label=label.isNull(),
        negative_label=label < 0,
        unexpected_label=is_invalid_label(label, classes),
        null_words=F.isnull("words"),
    )
    return df.select("*", reason)


def encode_labelled_lines(df: DataFrame, key: str) -> DataFrame:
    """Encode training rows as broker records with `msg_key` and `msg_value` columns.

    Separators in `words` are replaced with spaces, since the parser would truncate the text there.
    """
    words = F.replace("words", F.lit(SEPARATOR), F.lit(" "))
    line = F.concat(F.col("label").cast("int").cast("string"), F.lit(SEPARATOR), words)
    return df.select(
        F.col(key).cast("string").cast("binary").alias("msg_key"),
        line.cast("binary").alias("msg_value"),
    )


def summarize_partitions(records: DataFrame) -> DataFrame:
    """Return the offset range and record, validity and label counts per training topic partition."""
    return (
        check_labelled_lines(records)
        .groupBy("topic", "msg_partition")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("records"),
            F.expr("count_if(reason = 'null_value')").alias("null_values"),
            F.expr("count_if(reason IS NULL)").alias("valid_lines"),
            F.expr("count_if(reason IS NULL AND label = 0)").alias("label_0_lines"),
            F.expr("count_if(reason IS NULL AND label = 1)").alias("label_1_lines"),
        )
    )
