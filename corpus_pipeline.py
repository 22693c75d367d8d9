"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of corpus tables. All but
the last preserve the columns of `docs`. Tokenizer files are loaded from `TOKENIZER_DIR`.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession, functions as F

from streamlearn.llm.jobs import fit_toxicity, pack_documents
from streamlearn.llm.near_duplicates import drop_near_duplicates
from streamlearn.llm.packing import write_buckets
from streamlearn.llm.repeats import strip_repeats
from streamlearn.llm.secrets import redact_secrets
from streamlearn.llm.tables import read_labels
from streamlearn.storage.locations import create_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop documents scoring 0.3 or more.

    Null text is scored as an empty string. If there are no labels, all rows are kept.
    """
    return fit_toxicity(docs, read_labels(spark, sf_dir)).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingles, 0.8 similarity), keeping each cluster's lowest id.

    Rows that share an id are compared by their own text, and exact duplicate rows are reduced to
    one. Rows with no words or a null id are never clustered.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 35-word span that occurs more than once.

    Documents that lose all their words are dropped. Null and blank texts are left unchanged.
    """
    return _refresh_n_chars(strip_repeats(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. All rows are kept, and null text stays null."""
    return _refresh_n_chars(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and split it into sequences with power-of-two lengths, up to 1024.

    Null or empty text produces one sequence containing only the end token.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("substring_dedup", cut_repeats),
    ("secrets", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each one's output to a new shared storage folder."""
    run_folder = create_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = (run_folder / name).path
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column, if present, from the current text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = ArgumentParser(description="Clean, deduplicate and pack a corpus.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new table for the sequences, with a folder per bucket"
    )
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    write_buckets(run(session, arguments.data_dir), arguments.output)
