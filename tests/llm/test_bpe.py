import base64
import random

import pyarrow as pa
import pytest
import tiktoken

from streamlearn.llm.bpe import SPLIT_PATTERN, Vocabulary, decode, encode
from streamlearn.llm.jobs import RANK_FILE, bpe_round_trip, tokenizer_path
from streamlearn.llm.texts import Texts
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    read_test_rows,
    generate_text,
    sha256,
    write_corpus,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(ranks):
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoder.encode_ordinary


def generate_random_texts(count):
    rng = random.Random(0)
    fragments = [*" \n\t\r\x1c\x85  　 'aeé漢かЖ🙂0٣.¡…\x00", "  ", "'s", "'ll", "the"]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


def test_encode_handles_ties_and_unreachable_tokens_across_lengths():
    rng = random.Random(0)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 7))) for _ in range(60)
    )
    ranks = BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
    texts = [token.decode() for token in tokens] + ["a" * n for n in range(70)]
    texts += [
        "".join(rng.choices("ab", k=n)) for n in [*range(300), 511, 512, 513, 5000]
    ]
    vocabulary = Vocabulary(ranks)
    expected = list(map(build_reference_encoder(ranks), texts))
    for _ in ("new", "remembered"):
        assert vocabulary.encode(Texts.of(pa.array(texts))).to_pylist() == expected


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})


def test_invalid_token_ids_decode_to_null(spark):
    token_ids = [[104, 105], [], None, [104, None], [256], [-1]]
    df = create_df(spark, enumerate(token_ids), "doc_id long, ids array<int>")
    decoded_df = decode(df, Vocabulary(BYTE_RANKS)).drop("ids")
    assert_rows(decoded_df, enumerate([b"hi", b"", None, None, None, None]))


def test_preserves_other_columns_and_overwrites_conflicting_ones(spark):
    df = create_df(spark, [(1, "hi"), (2, None)]).selectExpr("*", "'old' AS ids")
    encoded_df = encode(df, Vocabulary(BYTE_RANKS))
    assert_rows(encoded_df, [(1, "hi", [104, 105]), (2, None, [])])
    assert_rows(
        decode(encoded_df, Vocabulary(BYTE_RANKS)).select("decoded"), [(b"hi",), (b"",)]
    )


def test_bpe_round_trip(spark, tmp_path):
    lines = map(bytes.split, tokenizer_path(RANK_FILE).read_bytes().splitlines())
    encoder = build_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(2000),
        "=" * 20_000,
        generate_text(0, 5000).replace(" ", ""),
    ]
    docs = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs += read_test_rows("documents", "doc_id", "text")
    encoded = [(n, text or "", encoder(text or "")) for n, text in docs]
    expected = [
        (n, len(ids), sha256(",".join(map(str, ids))), sha256(t))
        for n, t, ids in encoded
    ]
    assert_rows(bpe_round_trip(spark, write_corpus(tmp_path, docs)), expected)
