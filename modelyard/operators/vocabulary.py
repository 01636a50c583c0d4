"""Build a frequency-ranked vocabulary from a corpus and encode texts as arrays of token IDs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from modelyard.functions.strings import tokenize
from modelyard.operators.joins import Lookup
from modelyard.operators.ordering import running_sum, value_order
from modelyard.operators.reshaping import to_named_columns
from modelyard.storage import materialize_with_metric


@dataclass(frozen=True)
class Texts:
    """Configuration for encoding a table's text columns as model input."""

    key: str
    """A unique integer column that also defines the row order."""
    columns: Mapping[str, str]
    """Maps each text column to its output column of token IDs."""
    filler: str
    """The placeholder for null text. It is counted like any other word."""
    num_words: int
    """Token IDs at or above this limit are dropped."""
    length: int
    """The model's input sequence length."""
    is_later: str | None = "is_test"
    """A boolean column that flags rows to be ordered last in the corpus."""


def stack_corpus(df: DataFrame, texts: Texts) -> DataFrame:
    """Return one row per text, with its tokenized ``words`` and a numeric sort key, ``start``.

    Adding a word's position to ``start`` gives a global word order. Unlike an equivalent struct, a single number
    supports ``min`` in a hash aggregation, so counting words requires no sort.
    """
    is_later = col(texts.is_later) if texts.is_later else lit(False)
    row_order = col(texts.key).cast("decimal(19)") + when(
        is_later, lit(Decimal(2**64))
    ).otherwise(0)
    text_array = array(*(coalesce(name, lit(texts.filler)) for name in texts.columns))
    stacked = df.select(
        row_order.alias("row"), posexplode(text_array).alias("column_no", "text")
    )
    start = (col("row") * len(texts.columns) + col("column_no")) * lit(Decimal(2**31))
    return stacked.select(tokenize("text").alias("words"), start.alias("start"))


def count_words(corpus: DataFrame) -> DataFrame:
    """Return each ``word`` with its count ``n`` and ``first``, the sort key of its first occurrence."""
    # With an inner explode, Spark would tokenize every text again just to filter out empty arrays early.
    words = corpus.select("start", posexplode_outer("words").alias("position", "word"))
    first_occurrence = F.min(col("start") + col("position")).alias("first")
    return (
        words.groupBy("word")
        .agg(count("*").alias("n"), first_occurrence)
        .filter(col("first").isNotNull())
    )


def fit_vocabulary(corpus: DataFrame, num_words: int | None = None) -> DataFrame:
    """Build a vocabulary table of ``word``, ``token_id`` and count ``n``.

    IDs start at 1 in descending order of frequency, with ties broken by first occurrence. With ``num_words``,
    only IDs below that limit are returned, and the long tail is never sorted.
    """
    counts, row_count = materialize_with_metric(count_words(corpus))
    order = value_order(counts, [-col("n"), "first"], rows=row_count)
    bucket_filter = None if num_words is None else f"{{low}} < {num_words}"
    ranked = running_sum(counts, lit(1), order, wanted=bucket_filter)
    entries = ranked.select("word", (col("sum_before") + 1).alias("token_id"), "n")
    return entries if num_words is None else entries.filter(col("token_id") < num_words)


@dataclass(frozen=True)
class Vocabulary:
    """A model's mapping from words to token IDs."""

    texts: Texts
    entries: Lookup

    @classmethod
    def fit(cls, df: DataFrame, texts: Texts) -> Vocabulary:
        return cls.from_table(
            fit_vocabulary(stack_corpus(df, texts), texts.num_words), texts
        )

    @classmethod
    def from_table(cls, table: DataFrame, texts: Texts) -> Vocabulary:
        top_words = table.filter(col("token_id") < texts.num_words)
        return cls(
            texts, Lookup.of(top_words.select("word", col("token_id").cast("int")))
        )

    @property
    def table(self) -> DataFrame:
        return self.entries.table

    def encode(self, df: DataFrame) -> DataFrame:
        """Add each text's untruncated token IDs in word order. Out-of-vocabulary words are dropped."""
        return (
            self._encode_in_place(df)
            if self.entries.is_small
            else self._encode_by_join(df)
        )

    def _encode_in_place(self, df: DataFrame) -> DataFrame:
        """Encode with a broadcast vocabulary to avoid shuffling every word in the corpus."""
        broadcast_vocab = df.sparkSession.sparkContext.broadcast(
            self.table.toArrow().combine_chunks()
        )

        @arrow_udf("array<int>")
        def encode_words(words: pa.Array) -> pa.Array:
            indices = pc.index_in(
                words.flatten(), value_set=broadcast_vocab.value["word"]
            )
            token_ids = (
                broadcast_vocab.value["token_id"]
                .take(indices.drop_null())
                .combine_chunks()
            )
            in_vocab_flags = pa.concat_arrays(
                [pa.array([0], pa.int32()), indices.is_valid().cast(pa.int32())]
            )
            offsets = pc.cumulative_sum(in_vocab_flags).take(
                pc.subtract(words.offsets, words.offsets[0])
            )
            return pa.ListArray.from_arrays(offsets, token_ids)

        fill_value = lit(self.texts.filler)
        return df.withColumns(
            {
                ids_col: encode_words(tokenize(coalesce(text_col, fill_value)))
                for text_col, ids_col in self.texts.columns.items()
            }
        )

    def _encode_by_join(self, df: DataFrame) -> DataFrame:
        key, columns = self.texts.key, self.texts.columns
        unpivoted = df.unpivot([key], list(columns), "column_name", "text").fillna(
            {"text": self.texts.filler}
        )
        words = unpivoted.select(
            key, "column_name", posexplode(tokenize("text")).alias("position", "word")
        )
        matched_words = self.entries.attach(words, ["word"]).filter(
            col("token_id").isNotNull()
        )
        indexed_token = struct("position", "token_id")
        aggregates = {
            ids_col: sort_array(
                collect_list(when(col("column_name") == text_col, indexed_token))
            )["token_id"]
            for text_col, ids_col in columns.items()
        }
        encoded = df.join(
            matched_words.groupBy(key).agg(*to_named_columns(aggregates)), key, "left"
        )
        return encoded.withColumns(
            {
                ids_col: coalesce(ids_col, array().cast("array<int>"))
                for ids_col in aggregates
            }
        )
