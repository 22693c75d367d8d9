"""Small corpora that are made up for the tests, with every kind of odd row."""

import hashlib
import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  words ",
    "no break spaces \x1c \x85 stay\x00inside",
    "ÉCOLE école İstanbul 漢字 かな 🙂🙂 é",
    "it's 3.14, we'll\r\n\r\n  see   \n",
    "<|endoftext|> is plain text",
]


def generate_text(seed, num_words):
    """Generate random pseudo-words, varied enough that two texts share no word trigram."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^ \x09-\x0D]+", text or "")


def lowered(text):
    return (text or "").encode().lower().decode()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def create_df(spark, rows, schema=DOCS_SCHEMA, partitions=3):
    return spark.createDataFrame(list(rows), schema).coalesce(partitions)


def write_corpus(data_dir, docs, labels=()):
    """Write (doc_id, text) and (doc_id, toxic) rows to the documents and labels Parquet tables."""
    doc_rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": None,
            "source": "web",
            "n_chars": len(text or ""),
        }
        for n, text in docs
    ]
    string_fields = {name: pa.string() for name in ("text", "lang", "source")}
    schema = pa.schema({"doc_id": pa.int64(), **string_fields, "n_chars": pa.int64()})
    pq.write_table(
        pa.Table.from_pylist(doc_rows, schema), data_dir / "documents.parquet"
    )
    label_rows = [{"doc_id": n, "toxic": toxic} for n, toxic in labels]
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.Table.from_pylist(label_rows, schema), data_dir / "labels.parquet"
    )
    return str(data_dir)


def get_test_data_folder(name="sf0.01"):
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def read_test_rows(table_name, *columns, name="sf0.01"):
    table = pq.read_table(
        f"{get_test_data_folder(name)}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]
