"""Quality filters, applied as a cascade that short-circuits at the first rule a document fails.

Rule order affects only the cost, not which documents are kept. Each rule is therefore profiled on a sample first,
and the rules are then ordered by the number of additional documents they reject per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from modelyard.llm import arrays
from modelyard.llm.corpus import (
    add_arrow_columns,
    block_bytes,
    sample_texts,
    text_or_empty,
)
from modelyard.llm.words import WordIndex

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
_MAX_RULES = 63


class TextMetrics:
    """Per-text counts for a batch of texts. Each metric is computed lazily and cached."""

    COUNTS = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_digits",
        "n_capitals",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )

    def __init__(self, texts: pa.LargeBinaryArray) -> None:
        self.texts = texts
        self._data, self._bounds = arrays.get_data_and_offsets(texts)

    def only(self, mask: np.ndarray) -> TextMetrics:
        """Return the metrics for the texts selected by ``mask``, preserving any cached counts."""
        subset = TextMetrics(self.texts.filter(mask))
        vars(subset).update(
            {
                name: cached[mask]
                for name, cached in vars(self).items()
                if name in self.COUNTS
            }
        )
        return subset

    @cached_property
    def n_words(self) -> np.ndarray:
        return self._words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points in words."""
        words = self._words
        return arrays.segment_sums(
            words.in_word & (words.data & 0xC0 != 0x80), words.byte_bounds
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._count(
            np.logical_or.reduce([self._data == symbol for symbol in SYMBOLS])
        )

    @cached_property
    def n_digits(self) -> np.ndarray:
        return self._count((self._data >= ord("0")) & (self._data <= ord("9")))

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self._count((self._data >= ord("A")) & (self._data <= ord("Z")))

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        return np.bincount(self._lines[1], minlength=len(self.texts))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line in the same text."""
        lines, text_ids = self._lines
        distinct_keys = np.unique(
            text_ids.astype(np.int64) << 32
            | lines.dictionary_encode().indices.to_numpy()
        )
        return self.n_lines - np.bincount(
            distinct_keys >> 32, minlength=len(self.texts)
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by 5-grams that repeat within the same text, including the first occurrence."""
        words = self._words
        windows, run_offsets = words.equal_windows(REPEAT_WINDOW, within_text=True)
        repeated = windows[np.repeat(np.diff(run_offsets) > 1, np.diff(run_offsets))]
        return arrays.segment_sums(
            arrays.range_coverage_mask(repeated, repeated + REPEAT_WINDOW, len(words)),
            words.bounds,
        )

    @cached_property
    def _words(self) -> WordIndex:
        return WordIndex(self.texts)

    @cached_property
    def _lines(self) -> tuple[pa.Array, np.ndarray]:
        lines, offsets = arrays.flatten_lists(pc.split_pattern(self.texts, "\n"))
        non_blank = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(
            zero_copy_only=False
        )
        return (
            lines.filter(non_blank),
            arrays.offsets_to_segment_ids(offsets)[non_blank],
        )

    def _count(self, byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), self._bounds))


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that flags the texts to reject."""

    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

DEFAULT_RULES = (
    QualityRule("few_words", lambda m: m.n_words < MIN_WORDS),
    QualityRule(
        "repeated_phrases",
        lambda m: 100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words,
    ),
    QualityRule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    QualityRule("many_symbols", lambda m: 10 * m.n_symbols > m.n_words),
    QualityRule(
        "odd_word_length",
        lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 20 * m.n_words),
    ),
    QualityRule("mostly_capitals", lambda m: 2 * m.n_capitals > m.word_chars),
    QualityRule("mostly_digits", lambda m: 2 * m.n_digits > m.word_chars),
)


@dataclass(frozen=True)
class RuleCascade:
    """Quality rules in evaluation order."""

    rules: Sequence[QualityRule]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rules: Sequence[QualityRule] = DEFAULT_RULES,
        text_col: str = "text",
        sample_rows: int = 2000,
        report: Sequence[str] = (),
    ) -> RuleCascade:
        """Order the rules by profiling them on about ``sample_rows`` texts. Empty input leaves the order unchanged.

        ``apply`` computes the metrics in ``report`` regardless, so their cost is not attributed to any rule.
        """
        if len(rules) > _MAX_RULES:
            raise ValueError(f"a cascade holds at most {_MAX_RULES} rules")
        max_bytes = block_bytes(docs.sparkSession)

        def profile_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = arrays.to_binary_array(batch["text"])
                for rows in arrays.iter_segment_batches(
                    arrays.get_data_and_offsets(texts)[1], max_bytes
                ):
                    yield _profile_rules(rules, texts[rows], report)

        sample = sample_texts(
            docs.select(text_or_empty(text_col).alias("text")), sample_rows
        )
        profiles = sample.mapInArrow(
            profile_batches, "broken long, seconds array<double>"
        )
        costs = array(*(F.sum(col("seconds")[i]) for i in range(len(rules))))
        stats = (
            profiles.groupBy("broken")
            .agg(F.count("*").alias("texts"), costs.alias("seconds"))
            .collect()
        )
        rule_seconds = [sum(row.seconds[i] for row in stats) for i in range(len(rules))]
        order = order_by_rejection_per_cost(
            {row.broken: row.texts for row in stats}, rule_seconds
        )
        return cls([rules[i] for i in order])

    def apply(
        self, docs: DataFrame, text_col: str = "text", report: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``kept``, ``rejected_by`` (the first failed rule, or null), and the ``TextMetrics`` named in ``report``.

        Each row is evaluated independently on its full text, so duplicate rows get the same result and empty input
        gives empty output. Null text is treated as empty, with all counts 0. Existing columns with the same names as
        the output columns are overwritten.
        """
        rules = self.rules
        rule_names = pa.array([rule.name for rule in self.rules] + [None], pa.string())

        def evaluate_rules(texts: pa.LargeBinaryArray) -> dict[str, np.ndarray]:
            metrics = TextMetrics(texts)
            reported = {name: getattr(metrics, name) for name in report}
            first_failed = find_first_failed_rule(rules, metrics)
            return {
                **reported,
                "kept": first_failed == len(rules),
                "rejected_by": rule_names.take(first_failed),
            }

        schema = ", ".join(
            [*(f"{name} long" for name in report), "kept boolean, rejected_by string"]
        )
        return add_arrow_columns(docs, evaluate_rules, schema, text_or_empty(text_col))


def find_first_failed_rule(
    rules: Sequence[QualityRule], metrics: TextMetrics
) -> np.ndarray:
    """Return the index of each text's first failed rule, or ``len(rules)`` if none. Rejected texts skip later rules."""
    first_failed = np.full(len(metrics.texts), len(rules))
    remaining = np.arange(len(metrics.texts))
    for rule_index, rule in enumerate(rules):
        if not len(remaining):
            break
        rejected = rule.rejects(metrics)
        if rejected.any():
            first_failed[remaining[rejected]] = rule_index
            remaining = remaining[~rejected]
            metrics = metrics.only(~rejected)
    return first_failed


def order_by_rejection_per_cost(
    counts_by_mask: Mapping[int, int], rule_seconds: Sequence[float]
) -> list[int]:
    """Return rule indices, greedily ordered by rejections per second, highest first.

    ``counts_by_mask`` maps each bitmask of failed rules to its text count. A rule is scored only on texts that no
    earlier rule rejects, so one of two overlapping rules is deprioritized.
    """
    order = []
    remaining = list(range(len(rule_seconds)))

    def score_rule(rule_index: int) -> tuple[float, float]:
        n_rejected = sum(
            count for mask, count in counts_by_mask.items() if mask >> rule_index & 1
        )
        return (
            n_rejected / max(rule_seconds[rule_index], 1e-9),
            -rule_seconds[rule_index],
        )

    while remaining:
        order.append(best := max(remaining, key=score_rule))
        remaining.remove(best)
        counts_by_mask = {
            mask: count
            for mask, count in counts_by_mask.items()
            if not mask >> best & 1
        }
    return order


def _profile_rules(
    rules: Sequence[QualityRule], texts: pa.LargeBinaryArray, report: Sequence[str]
) -> pa.RecordBatch:
    """Return each text's bitmask of failed rules, along with each rule's mean CPU time per text."""
    failure_masks = np.zeros(len(texts), np.int64)
    seconds = []
    base_metrics = TextMetrics(texts)
    for name in report:
        getattr(base_metrics, name)
    for rule_index, rule in enumerate(rules):
        metrics = base_metrics.only(np.ones(len(texts), bool))
        start_time = time.thread_time()
        failure_masks |= rule.rejects(metrics).astype(np.int64) << rule_index
        seconds.append((time.thread_time() - start_time) / len(texts))
    return pa.record_batch(
        {
            "broken": failure_masks,
            "seconds": pa.array([seconds] * len(texts), pa.list_(pa.float64())),
        }
    )
