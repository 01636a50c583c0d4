"""Collocation mining on sorted count streams: find phrases whose words occur together far more often than apart.

Each word in the corpus produces one key: its language and the longest phrase starting at that word. Once sorted, these
keys also yield the counts of all shorter phrases. The stream of frequent phrases contains all of their subphrases,
since a subphrase is at least as frequent as the full phrase.

The stream is scanned twice, merge-joining all phrase lengths at once. Prefix order joins a phrase to its prefixes and
right extensions; suffix order joins it to its suffixes and left extensions. No lookups are needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    make_valid_utf8,
    reverse,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    unhex,
)

from modelyard.functions import quoted
from modelyard.llm import arrays
from modelyard.llm.corpus import text_or_empty
from modelyard.llm.count_streams import count_prefixes, merge_join_prefixes
from modelyard.llm.languages import UNDETERMINED
from modelyard.llm.words import WordIndex
from modelyard.operators.ordering import running_sum, sampled_order
from modelyard.storage import materialize_with_metric

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class CollocationExtractor:
    """Extracts candidate phrases of two to ``max_words`` words that occur at least ``min_count`` times in a language.

    A candidate is marked ``absorbed`` if a longer candidate containing it has at least ``absorb_percent`` of its count.
    """

    max_words: int = 3
    min_count: int = 10
    absorb_percent: int = 50

    def candidates(
        self, docs: DataFrame, text: str = "text", by: str = "lang"
    ) -> DataFrame:
        """Return each candidate's ``lang``, ``phrase``, count ``a``, ``score`` and ``absorbed`` flag.

        Splitting a phrase after ``cut`` words gives two parts with counts ``l`` and ``r``, and a score of
        ``a * a / (l * r)`` in integer millionths. The lowest-scoring split is used, with ties going to the earliest.
        ``n`` is the language's total word count.

        Only ASCII letters are lowercased, and occurrences may overlap. Null text is treated as empty and a null
        language as ``und``. Duplicate rows are all counted. Input with no candidates, including empty input, gives an
        empty result. No other columns are read.
        """
        # Hex-encode the language so that any value forms a single key field.
        language = F.hex(coalesce(col(quoted(by)).cast("string"), lit(UNDETERMINED)))
        texts = docs.select(
            language.alias("lang"), make_valid_utf8(text_or_empty(text)).alias("text")
        )
        stream = count_prefixes(
            texts, partial(_build_phrase_keys, max_words=self.max_words), self.min_count
        )
        for prefixes_col, extension_col in (
            ("lefts", "to_right"),
            ("rights", "to_left"),
        ):
            joined = merge_join_prefixes(stream).withColumnsRenamed(
                {"prefixes": prefixes_col, "extension": extension_col}
            )
            reversed_key = concat_ws(
                " ", _language_from_key(), reverse(_words()), lit("")
            )
            stream = joined.withColumn("key", reversed_key.cast("binary"))

        split_scores = transform(sequence(lit(1), col("fields") - 2), _score_split)
        scored = stream.filter("fields > 2").select(
            unhex(_language_from_key()).cast("string").alias("lang"),
            array_join(_words(), " ").alias("phrase"),
            col("n").alias("a"),
            array_min(split_scores).alias("weakest"),
            col("lefts")[0].alias("n"),
            (
                100 * greatest("to_right", "to_left") >= self.absorb_percent * col("n")
            ).alias("absorbed"),
        )
        return scored.select("lang", "phrase", "a", "weakest.*", "n", "absorbed")

    def strongest(
        self, docs: DataFrame, limit: int = 2000, text: str = "text", by: str = "lang"
    ) -> DataFrame:
        """Return the top ``limit`` non-absorbed candidates per language, with a 1-based ``rank``.

        Candidates are ranked by descending score, then descending count, then the byte order of the phrase.
        """
        eligible, n_rows = materialize_with_metric(
            self.candidates(docs, text, by).filter("NOT absorbed").drop("absorbed")
        )
        order = sampled_order(
            eligible, [-col("score"), -col("a"), "phrase"], ["lang"], n_rows
        )
        ranked = running_sum(
            eligible, lit(1), order, ["lang"], wanted=f"{{low}} < {limit}"
        )
        top_phrases = ranked.filter(col("sum_before") < limit)
        return top_phrases.select(
            "lang",
            (col("sum_before") + 1).alias("rank"),
            "phrase",
            "a",
            "l",
            "r",
            "n",
            "score",
        )


def cohesion_score(joint: Column, left: Column, right: Column) -> Column:
    """Compute ``joint * joint / (left * right)`` in integer millionths. Decimals keep it exact up to 16-digit counts."""
    joint, left, right = (count.cast("decimal(19)") for count in (joint, left, right))
    return call_function("div", joint * joint * SCORE_SCALE, left * right)


def _build_phrase_keys(block: pa.RecordBatch, max_words: int) -> pa.LargeBinaryArray:
    """Build one key per word: its language and the phrase starting there, up to a delimiter or ``max_words`` words."""
    data, text_offsets = arrays.get_data_and_offsets(
        arrays.to_binary_array(block["text"])
    )
    is_delimiter = np.isin(data, list(PHRASE_DELIMITERS))
    segment_offsets = np.sort(np.append(text_offsets, np.flatnonzero(is_delimiter)))
    words = WordIndex(
        arrays.binary_array_from_buffers(
            np.where(is_delimiter, np.uint8(ord(" ")), data), segment_offsets
        ),
        lower_case=True,
    )

    starts = np.arange(len(words))
    lengths = np.minimum(words.bounds[words.text_of + 1] - starts, max_words)
    phrases = arrays.concatenate_segments(
        words.spaced.take(arrays.concatenate_ranges(starts, lengths)),
        arrays.lengths_to_offsets(lengths),
    )
    segment_to_text = np.searchsorted(text_offsets, segment_offsets[:-1], "right") - 1
    languages = arrays.to_binary_array(block["lang"]).take(
        segment_to_text[words.text_of]
    )
    return pc.binary_join_element_wise(
        languages, phrases, pa.scalar(b" ", pa.large_binary())
    )


def _score_split(words_before: Column) -> Column:
    left = col("lefts")[words_before]
    right = col("rights")[col("fields") - 1 - words_before]
    score = cohesion_score(col("n"), left, right)
    return struct(
        score.alias("score"),
        words_before.alias("cut"),
        left.alias("l"),
        right.alias("r"),
    )


def _language_from_key() -> Column:
    return substring_index(col("key").cast("string"), " ", 1)


def _words() -> Column:
    return F.slice(split(col("key").cast("string"), " "), 2, col("fields") - 1)
