"""Compression-based language identification.

A text compresses best with a dictionary in the same language. Each language's model is just a sample of its texts,
used as a Zstandard raw-content dictionary. Case, digits and ASCII punctuation carry no language signal, so both
dictionaries and input texts are first normalized to lowercase words.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, make_valid_utf8, substring

from modelyard.functions import quoted
from modelyard.llm import arrays
from modelyard.llm.corpus import add_arrow_columns, sample_texts, text_or_empty
from modelyard.storage import Folder, create_small_table

UNDETERMINED = "und"
EXCERPT_CHARS = 512

_LETTER_PATTERN = r"\p{L}"
_MAX_MODEL_BYTES = 64 << 20
# A long text would act as its own dictionary, so it is compressed in parts and the compressed sizes are summed.
_PART_BYTES = 4096
_ZSTD_PARAMS = {
    "window_log": 18,
    "hash_log": 17,
    "chain_log": 16,
    "min_match": 4,
    "strategy": zstandard.STRATEGY_DFAST,
}


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language, ordered by descending language frequency."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        label: str = "lang",
        dictionary_bytes: int = 128 << 10,
        excerpt_chars: int | None = EXCERPT_CHARS,
    ) -> LanguageModel:
        """Build a dictionary of at most ``dictionary_bytes`` per language from a sample of distinct texts.

        Each text contributes a random excerpt of ``excerpt_chars`` characters, so that many texts are represented.
        With ``None``, whole texts are added until the dictionary is full.

        Rows with a null label or no letters add no training text; if no other rows exist, the model has no languages.
        Row order and duplicate rows do not affect the sample.
        """
        labelled = docs.select(
            col(quoted(label)).cast("string"), make_valid_utf8(text_or_empty(text))
        )
        labelled = labelled.toDF("lang", "text").filter(col("lang").isNotNull())
        max_languages = _MAX_MODEL_BYTES // dictionary_bytes
        languages = (
            labelled.groupBy("lang")
            .count()
            .orderBy(desc("count"), "lang")
            .take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(
                f"{label} has over {max_languages} values; their dictionaries would be too large to broadcast"
            )

        excerpts = {row.lang: [] for row in languages}
        training_df = labelled.filter(col("text").rlike(_LETTER_PATTERN))
        for _, language, content in sorted(
            _sample_training_texts(
                training_df, 2 * dictionary_bytes, excerpt_chars
            ).collect()
        ):
            excerpts[language].append(content)
        normalized = _normalize_texts(
            pa.array(
                [b" ".join(texts) for texts in excerpts.values()], pa.large_binary()
            )
        ).to_pylist()
        return cls(
            {
                language: words[:dictionary_bytes]
                for language, words in zip(excerpts, normalized)
                if words.strip()
            }
        )

    def predict(
        self, docs: DataFrame, text: str = "text", min_margin: float = 0.01
    ) -> DataFrame:
        """Add ``lang_pred`` (the language whose dictionary best compresses the whole text), ``score`` and ``rejected``.

        The score is the margin: the fraction of bytes saved relative to the second-best language, or to no dictionary
        if the model has only one language. A text is rejected if its margin is below ``min_margin``. Ties go to the
        more frequent language, with score 0. If the text is null or has no letters, or the model has no languages, the
        row is rejected as ``und`` with score 0. Rows are classified independently, so duplicates get the same result
        and empty input gives empty output. Input columns with the same names as the output columns are overwritten.
        """
        labels = pa.array([*self.dictionaries, UNDETERMINED], pa.string())
        broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
            list(self.dictionaries.values())
        )

        def classify(texts: pa.LargeBinaryArray) -> dict[str, np.ndarray]:
            num_languages = len(broadcast_dicts.value)
            sizes = _compressed_sizes(
                _normalize_texts(texts),
                broadcast_dicts.value + [b""] * max(0, 2 - num_languages),
            )
            best_indices = sizes[: max(num_languages, 1)].argmin(axis=0)
            second_best_sizes = np.where(
                np.arange(len(sizes))[:, None] == best_indices, np.inf, sizes
            ).min(axis=0)
            margin = 1 - sizes[best_indices, np.arange(len(texts))] / np.maximum(
                second_best_sizes, 1
            )
            has_letters = pc.match_substring_regex(
                texts.view(pa.large_string()), _LETTER_PATTERN
            )
            is_classifiable = has_letters.to_numpy(zero_copy_only=False) & (
                num_languages > 0
            )
            return {
                "lang_pred": labels.take(
                    np.where(is_classifiable, best_indices, num_languages)
                ),
                "score": np.where(is_classifiable, np.maximum(margin, 0), 0),
                "rejected": ~is_classifiable | (margin < min_margin),
            }

        utf8_text = make_valid_utf8(text_or_empty(text))
        return add_arrow_columns(
            docs,
            classify,
            "lang_pred string, score double, rejected boolean",
            utf8_text,
        )

    def save(self, folder: Folder) -> None:
        rows = [
            {"place": index, "lang": language, "dictionary": content}
            for index, (language, content) in enumerate(self.dictionaries.items())
        ]
        folder.write(
            "dictionaries",
            create_small_table(
                folder.spark, rows, "place int, lang string, dictionary binary"
            ),
        )

    @classmethod
    def load(cls, folder: Folder) -> LanguageModel:
        return cls(
            {
                row.lang: bytes(row.dictionary)
                for row in sorted(folder.read("dictionaries").collect())
            }
        )


def _sample_training_texts(
    labelled: DataFrame, target_chars: int, excerpt_chars: int | None
) -> DataFrame:
    """Sample about ``target_chars`` characters of excerpts or whole texts per language.

    Each row holds the sampling key (``ticket``), the language and the text as bytes.
    """
    sample = sample_texts(
        labelled, 1 + target_chars // (excerpt_chars or EXCERPT_CHARS), ["lang"]
    )
    if excerpt_chars is None:
        preceding_chars = F.sum(F.length("text")).over(
            Window.partitionBy("lang").orderBy("ticket")
        ) - F.length("text")
        sample = sample.withColumn("room", target_chars - preceding_chars).filter(
            "room > 0"
        )
        start = lit(1)
        length = col("room")
    else:
        start = 1 + col("ticket") % greatest(
            F.length("text") - excerpt_chars + 1, lit(1)
        )
        length = excerpt_chars
    excerpt = substring("text", start.cast("int"), lit(length).cast("int"))
    return sample.select("ticket", "lang", excerpt.cast("binary"))


def _normalize_texts(texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
    """Lowercase the texts and replace each run of non-letter ASCII characters with a single space."""
    data, offsets = arrays.get_data_and_offsets(
        pc.utf8_lower(texts.view(pa.large_string()))
    )
    is_letter = (data - np.uint8(ord("a")) < 26) | (data >= 0x80)
    follows_letter = np.append(False, is_letter)
    follows_letter[offsets] = False
    drop_indices = np.flatnonzero(~(is_letter | follows_letter[:-1]))
    normalized = np.delete(np.maximum(data * is_letter, ord(" ")), drop_indices)
    return arrays.binary_array_from_buffers(
        normalized, offsets - np.searchsorted(drop_indices, offsets)
    )


def _compressed_sizes(
    texts: pa.LargeBinaryArray, dictionaries: list[bytes]
) -> np.ndarray:
    """Return a matrix of compressed sizes with one row per dictionary and one column per text."""
    data, offsets = arrays.get_data_and_offsets(texts)
    part_counts = -(-np.diff(offsets) // _PART_BYTES)
    starts = np.repeat(
        offsets[:-1], part_counts
    ) + _PART_BYTES * arrays.concatenate_ranges(np.zeros_like(part_counts), part_counts)
    parts = arrays.binary_array_from_buffers(
        data, np.append(starts, offsets[-1])
    ).to_pylist()
    parameters = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
    sizes = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        ).compress
        part_sizes = np.fromiter(
            (len(compress(part)) for part in parts), np.int64, len(parts)
        )
        sizes.append(
            arrays.segment_sums(part_sizes, arrays.lengths_to_offsets(part_counts))
        )
    return np.array(sizes)
