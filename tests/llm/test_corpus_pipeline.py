"""The insults and the token in this corpus are made up for the tests."""

import zlib

import pytest

import corpus_pipeline
from streamlearn.llm import jobs
from streamlearn.storage.locations import get_shared_folder
from tests.compare import assert_rows
from tests.llm.corpus import replace_random_words, generate_text, write_corpus
from tests.llm.test_packing import CHUNK_FIELDS, reference_packing


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = {n: generate_text(n, 60) for n in range(100)} | {
        100: None,
        101: "",
        None: generate_text("no id", 60),
    }
    toxic = {n: generate_text(n, 60) + " zorp quux" for n in range(200, 230)}
    original = generate_text("original", 300)
    passage = generate_text("passage", 55)
    duplicates = {
        300: original,
        301: original,
        302: replace_random_words(original, 0, 2),
    }
    with_repeats = {n: f"{generate_text(n, 80)}\n{passage}" for n in (400, 401)} | {
        402: passage
    }
    with_secrets = {500: "só token=0123456789abcdefXYZ here"}
    docs = clean | toxic | duplicates | with_repeats | with_secrets
    labels = [(n, int(n in toxic)) for n in [*range(90), *range(200, 225)]]
    data_dir = write_corpus(tmp_path, [*docs.items(), (7, docs[7])], labels)

    expected_changes = {
        "toxicity": (toxic, {}),
        "near_duplicates": ([301, 302], {}),
        "substring_dedup": (
            [402],
            {n: generate_text(n, 80) + "\n" for n in (400, 401)},
        ),
        "secrets": ([], {500: "só token=[REDACTED] here"}),
    }
    extra_cols = ["1 AS score", "2 AS kept", "3 AS n_words", "4 AS row", "5 AS secrets"]
    df = spark.read.parquet(f"{data_dir}/documents.parquet").selectExpr(
        "*", *extra_cols
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, df, data_dir)
        assert result_df.dtypes == df.dtypes
        result_df.write.parquet(f"{data_dir}/{name}")
        df = spark.read.parquet(f"{data_dir}/{name}")
        dropped_ids, rewritten_docs = expected_changes[name]
        docs = {
            n: text for n, text in docs.items() if n not in dropped_ids
        } | rewritten_docs
        assert dict(df.select("doc_id", "text").collect()) == docs
    assert_rows(df.filter("n_chars != length(text) OR n_words != 3"), [])

    chunks_df = corpus_pipeline.STAGES[-1][1](spark, df, data_dir)
    assert_rows(
        chunks_df.select(*CHUNK_FIELDS, "ids"),
        reference_packing(docs.items(), jobs.TOKENIZER_FILE, 1024),
    )


def test_toxicity_stage_trains_on_all_labels(spark, tmp_path):
    # The toxic phrase appears only in the 25% holdout split used by `toxicity_scores`.
    toxic_ids = {n for n in range(200) if zlib.crc32(str(n).encode()) % 4 == 2}
    docs = [
        (n, generate_text(n, 40) + " zorp quux" * (n in toxic_ids)) for n in range(200)
    ]
    data_dir = write_corpus(
        tmp_path, docs, [(n, int(n in toxic_ids)) for n in range(160)]
    )
    df = spark.read.parquet(f"{data_dir}/documents.parquet")
    non_toxic_df = corpus_pipeline.drop_toxic(spark, df, data_dir).select("doc_id")
    assert_rows(non_toxic_df, [(n,) for n in range(200) if n not in toxic_ids])


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.secret_spans,
        jobs.bpe_round_trip,
        jobs.language_model_scores,
    ],
)
def test_empty_corpus_returns_no_rows_and_leaves_no_temp_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [])).collect() == []
    temp_prefixes = ("toxicity-", "near-duplicates-", "repeats-")
    assert not [
        name
        for name in get_shared_folder(spark).names()
        if name.startswith(temp_prefixes)
    ]
