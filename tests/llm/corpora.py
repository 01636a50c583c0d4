"""Synthetic texts and reference implementations of the corpus operators."""

import random
import re
import string
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit


def prose(n_words, seed, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(number_to_word(rng.randrange(vocabulary)) for _ in range(n_words))


def number_to_word(number):
    return "".join(
        "ba de fi go ku la me ni po ru".split()[int(digit)] for digit in str(number)
    )


def replace_random_words(text, n_edits, seed):
    """Replace ``n_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "two words",
    "12345 !!! 678",
    "no break em \u0085next\x1cfile \x00nul 　 wide    x",
    "Ünïcödé ÄRGER ärger 日本語のテキスト 🙂🙃 é � ﻿",
    "it's they're I'M we'll don't ''s 's' <|endoftext|> x\n\n\ny \n z  \n",
    "a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a",
    "same line\nsame line\n\n\nother # * $ % & | < >\nsame line\r\nsame line",
    "x" * 20_000 + " " + "x" * 19_999 + "y " + "-" * 3000 + " " * 3000,
    prose(40, 1),
    prose(40, 1),
    prose(40, 1).replace(" ", "\n  "),
    prose(150_000, 2),
]


def documents(spark, rows):
    """Create a three-partition DataFrame from ``(doc_id, text)`` pairs."""
    ids, texts = list(zip(*rows)) or ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(docs, *names):
    """Add columns whose names collide with output and internal columns, or require quoting."""
    internal = "_computed __computed _hash _salt _owner _spans _row _placed _value block bucket ticket rank a.b".split()
    return docs.select("*", *(lit("extra").alias(name) for name in [*names, *internal]))


def read_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def collect_multiset(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words_of(text):
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def deduplicate_word_spans(texts, width=13):
    """Return each document's words after removing n-grams that also occur in a document with a smaller ID."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = sliding_windows(words, width)
        duplicates = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(width)
        }
        deduplicated[doc_id] = [
            word for index, word in enumerate(words) if index not in duplicates
        ]
        seen.update(ngrams)
    return deduplicated


def build_shingle_set(text, width=5):
    words = lower_words_of(text)
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def build_similarity_graph(texts, width=5, threshold_pct=75):
    """Build an adjacency list of documents that meet the Jaccard similarity threshold, comparing all pairs."""
    shingles = {
        doc_id: set(map(hash, build_shingle_set(text, width)))
        for doc_id, text in texts.items()
    }

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    return {
        a: [b for b in shingles if a != b and is_similar(shingles[a], shingles[b])]
        for a in shingles
    }


def reference_connected_components(graph):
    components = {}
    for start in sorted(graph):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = start
                stack += graph[node]
    return components
