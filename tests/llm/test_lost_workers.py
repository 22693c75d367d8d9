"""The insults in this corpus are nonsense words, made up for the tests."""

import corpus_pipeline
from streamlearn.llm.jobs import TOKENIZER_FILE, language_model_scores
from tests.compare import assert_rows
from tests.failures import losing_workers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    write_corpus,
)
from tests.llm.test_packing import CHUNK_FIELDS, reference_packing


def test_pipeline_output_is_correct_after_worker_failures(spark, tmp_path):
    clean_docs = {n: generate_text(n, 120) for n in range(100)}
    toxic_docs = {n: generate_text(n, 60) + " zorp quux" for n in range(200, 230)}
    duplicate_docs = {
        300: clean_docs[0],
        301: replace_random_words(clean_docs[1], 0, 1),
    }
    shared_passage_docs = {
        n: f"{generate_text('passage', 55)} {clean_docs[n]}" for n in (98, 99)
    }
    labels = [(n, int(n in toxic_docs)) for n in [*range(90), *range(200, 225)]]
    folder = write_corpus(
        tmp_path,
        (clean_docs | toxic_docs | duplicate_docs | shared_passage_docs).items(),
        labels,
    )
    with losing_workers(spark):
        chunks_df = corpus_pipeline.run(spark, folder).select(*CHUNK_FIELDS, "ids")
        assert_rows(
            chunks_df, reference_packing(clean_docs.items(), TOKENIZER_FILE, 1024)
        )


def test_worker_failures_do_not_double_count_texts(spark, tmp_path):
    folder = write_corpus(
        tmp_path,
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, 80) for n in range(50))]),
    )
    expected = language_model_scores(spark, folder).collect()
    with losing_workers(spark):
        assert_rows(language_model_scores(spark, folder), expected)
