"""Main-text extraction from web pages with a recurrent block labeller, based on Leonhardt, Anand and Khosla (2020).

A bidirectional LSTM reads a page's leaf blocks in order and classifies each in the context of all the others. Training
is weakly supervised: labels come from pages whose markup identifies the article, and from synthetic layouts that reuse
their words. Markers are absent or masked in most training examples, so the model generalizes to pages without them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from modelyard.llm import arrays
from modelyard.llm.block_features import (
    ARTICLE_MARKER_SLICE,
    BOILERPLATE_MARKER_SLICE,
    NAME_SLICE,
    NUM_FEATURES,
    WORD_SLICE,
    PageBatch,
)
from modelyard.llm.corpus import add_arrow_columns, sample_texts, text_or_empty
from modelyard.llm.layouts import generate_random_layout
from modelyard.llm.markup import Block, parse_leaf_blocks
from modelyard.llm.recurrent import BiLstm
from modelyard.storage import Folder, create_small_table

_TRAIN_BATCH_SIZE = 24
_MAX_BLOCKS_PER_BATCH = 20_000

TrainingExample = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BlockLabeller:
    network: BiLstm

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        html: str = "html",
        sample_pages: int = 256,
        steps: int = 250,
        hidden_size: int = 16,
        lesson_blocks: int | None = 48,
        lesson_words: int = 128,
        word_chars: int | None = 32,
    ) -> BlockLabeller:
        """Train on at most ``sample_pages`` distinct pages and about twice as many synthetic layouts of their words.

        Executors reduce each page to one training example of at most ``lesson_blocks`` consecutive blocks, and sample
        ``lesson_words`` of its words, truncated to ``word_chars``, for the synthetic layouts. This bounds the data
        collected to the driver regardless of page length; ``None`` disables a limit. Row order and duplicate rows do
        not affect the result. If no page has any text, the network is returned untrained.
        """
        sample_df = sample_texts(
            pages.select(text_or_empty(html).alias("text")), sample_pages
        )
        sample_fn = partial(
            _sample_examples,
            lesson_blocks=lesson_blocks,
            lesson_words=lesson_words,
            word_chars=word_chars,
        )
        samples = sample_df.mapInArrow(
            sample_fn, "ticket long, vectors binary, labels binary, words array<string>"
        )
        samples = samples.orderBy("ticket").limit(sample_pages).toArrow().to_pylist()
        examples = [
            (
                np.frombuffer(row["vectors"], np.float32).reshape(-1, NUM_FEATURES),
                np.frombuffer(row["labels"], np.float32),
            )
            for row in samples
        ]
        rng = np.random.default_rng(0)
        network = BiLstm.random(NUM_FEATURES, hidden_size, rng)
        if not examples:
            return cls(network)
        layouts = (
            generate_random_layout(samples[seed % len(samples)]["words"], seed)
            for seed in range(2 * sample_pages)
        )
        examples += _build_examples(*zip(*layouts))
        return cls(
            network.trained(
                _iter_training_batches(examples, rng),
                np.linspace(0.03, 0.002, steps, dtype=np.float32),
            )
        )

    def extract(self, pages: DataFrame, html: str = "html") -> DataFrame:
        """Add ``text`` (the article's blocks in page order, newline-separated) and ``n_blocks`` (the page's total).

        Character references are decoded and whitespace within a block collapses to one space; ``<br>`` ends a block.
        The whole page is parsed, however long or malformed. A null page, or one without an article, yields an empty
        string. Rows are processed independently, so duplicates get the same result and empty input gives empty output.
        Input columns with the same names as the output columns are overwritten.
        """
        return add_arrow_columns(
            pages,
            partial(_extract_articles, self.network),
            "text string, n_blocks long",
            text_or_empty(html),
        )

    def save(self, folder: Folder) -> None:
        rows = [
            {"name": name, "shape": weights.shape, "weights": weights.ravel()}
            for name, weights in self.network._asdict().items()
        ]
        folder.write(
            "network",
            create_small_table(
                folder.spark,
                rows,
                "name string, shape array<int>, weights array<float>",
            ),
        )

    @classmethod
    def load(cls, folder: Folder) -> BlockLabeller:
        rows = folder.read("network").collect()
        return cls(
            BiLstm(
                **{
                    row.name: np.array(row.weights, np.float32).reshape(row.shape)
                    for row in rows
                }
            )
        )


def _extract_articles(
    network: BiLstm, sources: pa.LargeBinaryArray
) -> dict[str, pa.Array | np.ndarray]:
    blocks = [_parse_blocks(source) for source in sources.to_pylist()]
    articles = []
    block_counts = np.array([len(page) for page in blocks], np.int64)
    for batch_slice in arrays.iter_segment_batches(
        arrays.lengths_to_offsets(block_counts), _MAX_BLOCKS_PER_BATCH
    ):
        pages = PageBatch(blocks[batch_slice])
        is_article = network.logits(pages.vectors(), pages.bounds) > 0
        lines = pa.LargeListArray.from_arrays(
            arrays.lengths_to_offsets(is_article)[pages.bounds],
            pages.texts.filter(is_article),
        )
        articles.append(pc.binary_join(lines, pa.scalar("\n", pa.large_string())))
    return {"text": pa.concat_arrays(articles), "n_blocks": block_counts}


def _parse_blocks(source: bytes) -> list[Block]:
    return parse_leaf_blocks(source.decode("utf-8-sig", errors="replace"))


def _build_examples(
    blocks: Sequence[list[Block]], labels: Sequence[list[bool]]
) -> list[TrainingExample]:
    pages = PageBatch(blocks)
    return list(
        zip(
            np.split(pages.vectors(), pages.bounds[1:-1]),
            (np.array(page_labels, np.float32) for page_labels in labels),
        )
    )


def _sample_examples(
    batches: Iterator[pa.RecordBatch],
    lesson_blocks: int | None,
    lesson_words: int,
    word_chars: int | None,
) -> Iterator[pa.RecordBatch]:
    """Yield a training example (a random window of blocks) and a bounded word sample for each page that has text."""
    for batch in batches:
        for sample_key, source in zip(
            batch["ticket"].to_pylist(), arrays.to_binary_array(batch["text"])
        ):
            if blocks := _parse_blocks(source.as_py()):
                rng, page = np.random.default_rng(sample_key), PageBatch([blocks])
                vectors = page.vectors()
                labels = page.weak_labels().astype(np.float32)
                length = lesson_blocks or len(blocks)
                start = rng.integers(max(1, len(blocks) - length + 1))
                words = [word for block in blocks for word in block.text.split()]
                yield pa.record_batch(
                    {
                        "ticket": [sample_key],
                        "vectors": [vectors[start : start + length].tobytes()],
                        "labels": [labels[start : start + length].tobytes()],
                        "words": [
                            [
                                words[index][:word_chars]
                                for index in rng.integers(len(words), size=lesson_words)
                            ]
                        ],
                    }
                )


def _iter_training_batches(
    examples: list[TrainingExample], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield random batches indefinitely, with per-example dropout of the name, marker and word features."""
    while True:
        vectors, labels = zip(
            *(
                examples[index]
                for index in rng.integers(len(examples), size=_TRAIN_BATCH_SIZE)
            )
        )
        lengths = np.array([len(example_labels) for example_labels in labels])
        inputs, (markup_rand, word_rand) = np.concatenate(vectors), np.repeat(
            rng.random((2, len(lengths))), lengths, axis=1
        )
        inputs[markup_rand < 0.75, NAME_SLICE] = inputs[
            markup_rand < 0.5, ARTICLE_MARKER_SLICE
        ] = inputs[markup_rand < 0.3, BOILERPLATE_MARKER_SLICE] = 0
        inputs[word_rand < 0.3, WORD_SLICE] = 0
        yield inputs, arrays.lengths_to_offsets(lengths), np.concatenate(labels)
