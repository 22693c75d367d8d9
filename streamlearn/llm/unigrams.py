"""A unigram model with exact counts, used as a baseline for language-model scores.

The vocabulary grows with the corpus, so it stays in a table and only the most frequent words are
broadcast. These resolve nearly all tokens map-side. The remaining tokens are joined to the table;
since they are rare, none of them is a hot key. Words are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from streamlearn.llm.arrays import to_list_array, lengths_to_group_ids, to_struct_array
from streamlearn.llm.frames import (
    apply_text_kernel,
    iter_text_chunks,
    temp_column_name,
    with_struct_fields,
    left_join_as_struct,
)
from streamlearn.llm.scratch import Scratch
from streamlearn.llm.texts import Texts
from streamlearn.storage.locations import checkpoint_to_shared_folder

# Pseudocount added to every token, and to one extra token that represents all unknown ones.
SMOOTHING = 0.5
# A word is frequent if its relative frequency exceeds 1 / FREQUENT_WORDS. This caps the number of
# frequent words, which take 16 bytes each. The value does not affect the results.
FREQUENT_WORDS = 1 << 21

# Sentinel for the end-of-text token.
_END_TOKEN = 0


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model over ASCII-lowercased words, split on ASCII whitespace, plus an end token."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text") -> "UnigramModel":
        """Count tokens in the full text of every document. Null text adds only an end token."""
        texts = docs.select(F.col(text).cast("string").alias("text"))
        partial_counts = texts.mapInArrow(_count_tokens, "token long, n long")
        with Scratch(docs.sparkSession, "words") as scratch:
            totals = partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
            counts = checkpoint_to_shared_folder(scratch.table(totals))
        num_tokens, distinct_tokens = counts.agg(F.sum("n"), F.count("*")).first()
        return cls(counts, num_tokens or 0, distinct_tokens)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Score each row, dropping the text column and adding or replacing these columns:

        - `n_tokens`, `n_known`: the total and in-vocabulary token counts;
        - `base_score`: the sum of the tokens' log10 probabilities.
        """
        frequent_counts = self.counts.where(
            F.col("n") > self.tokens // FREQUENT_WORDS
        ).toArrow()
        columns = [column.to_numpy() for column in frequent_counts.columns]
        frequent_tokens = _FrequentTokens(
            docs.sparkSession.sparkContext.broadcast(columns)
        )

        row_id_col = temp_column_name()
        lookup_col = temp_column_name()
        rare_col = temp_column_name()
        schema = "tokens long, gain double, rare array<long>"
        df = docs.withColumn(
            lookup_col, apply_text_kernel(frequent_tokens.look_up, text, schema)
        ).drop(text)
        df = checkpoint_to_shared_folder(
            df.withColumn(row_id_col, F.monotonically_increasing_id())
        )
        rare_sums = (
            df.select(
                F.col(row_id_col).alias("row"),
                F.explode(f"{lookup_col}.rare").alias("token"),
            )
            .join(self.counts, "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("known"),
                F.sum(_log_prob_gain(F.col("n"), F.log10)).alias("gain"),
            )
        )
        num_tokens = F.col(f"{lookup_col}.tokens")
        unknown_prob = SMOOTHING / (
            self.tokens + SMOOTHING * (self.distinct_tokens + 1)
        )
        gain = F.col(f"{lookup_col}.gain") + F.zeroifnull(f"{rare_col}.gain")
        scores = F.struct(
            num_tokens.alias("n_tokens"),
            (
                num_tokens
                - F.size(f"{lookup_col}.rare")
                + F.zeroifnull(f"{rare_col}.known")
            ).alias("n_known"),
            (num_tokens * math.log10(unknown_prob) + gain).alias("base_score"),
        )
        df = left_join_as_struct(df, rare_sums, rare_col, row=F.col(row_id_col))
        return with_struct_fields(df, scores).drop(row_id_col, lookup_col, rare_col)


class _FrequentTokens:
    def __init__(self, tokens_and_counts: Broadcast):
        self._broadcast = tokens_and_counts

    @cached_property
    def _table(self) -> tuple[pd.Index, np.ndarray]:
        tokens, counts = self._broadcast.value
        return pd.Index(tokens), np.append(_log_prob_gain(counts, np.log10), 0)

    def look_up(self, texts: Texts) -> pa.StructArray:
        """Return each text's token count, frequent-token `_log_prob_gain` sum and rare tokens."""
        index, gains = self._table
        tokens, offsets = _tokens(texts)
        vocab_indices = index.get_indexer(tokens)
        counts = np.diff(offsets)
        rare_positions = np.flatnonzero(vocab_indices < 0)
        return to_struct_array(
            tokens=counts,
            gain=np.bincount(lengths_to_group_ids(counts), gains[vocab_indices]),
            rare=to_list_array(
                tokens[rare_positions], np.searchsorted(rare_positions, offsets)
            ),
        )


def _log_prob_gain(count, log10):
    """Return a token's log probability minus that of an unknown token."""
    return log10(1 + count / SMOOTHING)


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = texts.lowered().words()
    tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN)
    return tokens, words.offsets + np.arange(len(words.offsets))


def _count_tokens(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, rows):
        tokens = np.concatenate(
            [_tokens(texts)[0] for _, texts in iter_text_chunks([batch])]
        )
        yield pa.record_batch(
            dict(zip(("token", "n"), np.unique(tokens, return_counts=True)))
        )
