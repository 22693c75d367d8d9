import struct
import zlib
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from streamlearn.llm.arrays import to_list_array
from streamlearn.llm.jobs import TOKENIZER_FILE, packed_sequences, tokenizer_path
from streamlearn.llm.packing import TextTokenizer, pack, write_buckets
from streamlearn.llm.texts import Texts
from tests.brute_force import group_by_key
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_test_data_folder,
    read_test_rows,
    generate_text,
)
from tests.llm.test_bpe import generate_random_texts

CHUNK_FIELDS = "doc_id", "start", "length", "ids_crc32", "doc_tokens"


def reference_packing(docs, tokenizer_file, max_length, special_tokens_as_text=False):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(tokenizer_file)))
    tokenizer.encode_special_tokens = special_tokens_as_text
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        start = 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            chunk = ids[start : start + length]
            checksum = zlib.crc32(struct.pack(f"<{length}I", *chunk))
            yield doc_id, start, length, checksum, len(ids), chunk
            start += length


@pytest.mark.parametrize(
    "file, as_text",
    [(TOKENIZER_FILE, False), (TOKENIZER_FILE, True), ("word_bpe_49k.json", False)],
)
def test_each_token_belongs_to_exactly_one_chunk(spark, file, as_text):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(500),
        generate_text(0, 50_000),
        *(" a" * n for n in (62, 63, 64, 127)),
    ]
    docs = [
        *enumerate(texts),
        (3, "one"),
        (None, "no id \n\n <|endoftext|>  <b> a<|endoftext|> "),
    ]
    df = create_df(spark, docs).selectExpr("*", "1 AS ids", "2 AS start")
    chunks_df = pack(df, TextTokenizer(tokenizer_path(file), as_text), max_length=64)
    assert_rows(
        chunks_df.select(*CHUNK_FIELDS, "ids"),
        reference_packing(docs, file, 64, as_text),
    )


def test_batches_have_uniform_length_and_are_full_except_last_per_bucket(
    spark, tmp_path
):
    docs_df = create_df(
        spark, [(n, generate_text(n, n)) for n in range(200)], partitions=1
    )
    tokenizer = TextTokenizer(tokenizer_path(TOKENIZER_FILE))
    write_buckets(
        pack(docs_df, tokenizer, max_length=16, batch_tokens=64),
        str(tmp_path / "packed"),
    )
    assert len(list((tmp_path / "packed").glob("bucket=*"))) == 5

    rows = spark.read.parquet(str(tmp_path / "packed")).collect()
    batches = group_by_key(rows, lambda row: row.batch_id).values()
    assert all(
        {row.length for row in batch} == {2 ** batch[0].bucket} for batch in batches
    )
    sizes = [sum(row.length for row in batch) for batch in batches]
    assert max(sizes) == 64
    assert sum(size < 64 for size in sizes) <= 5


@pytest.mark.parametrize("settings", [{"max_length": 1000}, {"batch_tokens": 1500}])
def test_rejects_invalid_lengths(spark, settings):
    with pytest.raises(ValueError):
        pack(
            create_df(spark, []),
            TextTokenizer(tokenizer_path(TOKENIZER_FILE)),
            **settings,
        )


def test_packed_sequences(spark):
    expected = reference_packing(
        read_test_rows("documents", "doc_id", "text"), TOKENIZER_FILE, 1024
    )
    result = packed_sequences(spark, get_test_data_folder())
    assert_rows(
        result.select(*CHUNK_FIELDS, "offset"),
        [(*metadata, 0) for *metadata, _ in expected],
    )
    assert result.groupBy("sequence_id").count().filter("count > 1").collect() == []


def test_tokenizes_each_word_once_regardless_of_adjacent_punctuation(monkeypatch):
    tokenizer = TextTokenizer(tokenizer_path(TOKENIZER_FILE))
    recorded_inputs = []
    original_tokenize = tokenizer._ids
    monkeypatch.setattr(
        tokenizer,
        "_ids",
        lambda texts: recorded_inputs.extend(texts) or original_tokenize(texts),
    )
    text = "So one two, one two.\nSo one? two! one: two; one"
    ids, _ = tokenizer.encode(Texts.of(pa.array([text])))
    assert ids.tolist() == original_tokenize(text)
    assert recorded_inputs == ["So one two", ",", ".", "\n", "?", "!", ":", ";"]


def test_splitting_short_strings_preserves_token_ids():
    parts = ["a", "s", "'", "1", ".", " ", "\n", "\r", "é", " ", "<|endoftext|>"]
    texts = ["".join(combination) for combination in product(parts, repeat=4)]
    tokenizer = TextTokenizer(tokenizer_path(TOKENIZER_FILE))
    actual = to_list_array(*tokenizer.encode(Texts.of(pa.array(texts))))
    assert actual.to_pylist() == [tokenizer._ids(text) for text in texts]
