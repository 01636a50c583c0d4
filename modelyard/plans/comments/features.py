"""Token ID and word embedding features for forum comments. The vocabulary covers the training and test sets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, least, lit, size

from modelyard.functions.arrays import pad_sequences
from modelyard.functions.strings import text_length
from modelyard.operators.embeddings import embed_sequences, embedding_table
from modelyard.operators.joins import Lookup
from modelyard.operators.sampling import split_random
from modelyard.operators.vocabulary import Texts, Vocabulary
from modelyard.plans.texts import TextEncoder
from modelyard.sources.tables import read_table, train_rows
from modelyard.sources.word_vectors import PRETRAINED_DIM
from modelyard.storage import Folder

COMMENTS = Texts(
    "comment_id", {"comment_text": "ids"}, filler="fillna", num_words=30_000, length=200
)
LABELS = ("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate")
FIT_FRACTION = 0.95


def read_comments(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    return read_table(spark, data_dir, "forum_comments", spread)


def comment_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each comment as 200 token IDs, with total and in-vocabulary word counts before truncation."""
    comments = read_comments(spark, data_dir)
    n_words = text_length(coalesce("comment_text", lit(COMMENTS.filler)), "words")
    encoded_df = Vocabulary.fit(comments, COMMENTS).encode(comments)
    padded_ids = pad_sequences("ids", COMMENTS.length)
    return encoded_df.select(
        "comment_id",
        n_words.alias("n_words"),
        size("ids").alias("n_ids"),
        padded_ids.alias("ids"),
    )


def comment_embedding_table(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write one pretrained embedding per token ID in the comment vocabulary, for initializing networks."""
    encoder = TextEncoder.pretrained(read_comments(spark, data_dir), COMMENTS, data_dir)
    embeddings = embedding_table(encoder.vocabulary.table, encoder.vectors, encoder.dim)
    return Folder.for_job(spark, "comment_embedding_table", out_dir).write(
        "embeddings", embeddings
    )


def comment_embedded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up pretrained embeddings for each comment's 200 positions, excluding padding, for sequence models."""
    comments = read_comments(spark, data_dir)
    encoder = TextEncoder.pretrained(comments, COMMENTS, data_dir)
    encoded_df = encoder.vocabulary.encode(comments)
    padded_ids = pad_sequences("ids", COMMENTS.length)
    embedded_df = embed_sequences(
        encoded_df,
        "comment_id",
        padded_ids,
        Lookup.of(encoder.vectors),
        encoder.dim,
        by_word=True,
    )
    return embedded_df.select("comment_id", "position", "token_id", "vector")


def comment_pooled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each comment's mean-pooled and max-pooled pretrained embeddings, in that order."""
    comments = read_comments(spark, data_dir)
    encoder = TextEncoder.pretrained(comments, COMMENTS, data_dir)
    df, pooled = encoder.pool(encoder.vocabulary.encode(comments))
    mean_max_pooled = pooled.then(lambda block: np.roll(block, PRETRAINED_DIM, axis=1))
    n_kept = least(size("ids"), lit(COMMENTS.length))
    return df.select(
        "comment_id",
        n_kept.alias("n_kept"),
        mean_max_pooled.to_column().alias("pooled"),
    )


def comment_random_split(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Randomly split the training comments into exactly 95% for fitting and 5% for validation."""
    comments = train_rows(read_comments(spark, data_dir, spread=False)).select(
        "comment_id"
    )
    return split_random(comments, FIT_FRACTION, "comment_id", seed)
