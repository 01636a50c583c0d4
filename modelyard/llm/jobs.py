"""Jobs that run each corpus operator on a full table with production settings, replacing long values with digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    length,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from modelyard.llm import bpe
from modelyard.llm.backoff import score_corpus
from modelyard.llm.collocations import CollocationExtractor
from modelyard.llm.corpus import read_documents, read_pages, text_or_empty
from modelyard.llm.exact import mark_exact_duplicates, without_white_space
from modelyard.llm.extraction import BlockLabeller
from modelyard.llm.jaccard import JaccardJoin
from modelyard.llm.languages import LanguageModel
from modelyard.llm.manifest import MerkleManifest, proof_digest
from modelyard.llm.packing import split_into_pieces, pack
from modelyard.llm.quality import MAX_REPEAT_PERCENT, MIN_WORDS, RuleCascade
from modelyard.llm.sharding import ShardTree
from modelyard.llm.simhash import SimHash
from modelyard.llm.substrings import remove_repeated_passages
from modelyard.llm.tokens import ID_TYPE, tokenize
from modelyard.storage import Folder, materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 0

# DuckDB SQL equivalent of ``find_exact_duplicates``.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS original, regexp_replace(original, '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT
    doc_id,
    first(doc_id) OVER (PARTITION BY content ORDER BY length(original) DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM texts
"""


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rule cascade to every document and report its basic counts.

    ``base_failed`` flags documents that fail either basic rule: too few words, or too many words in repeated phrases.
    """
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    cascade = RuleCascade.fit(read_documents(spark, data_dir), report=count_cols)
    evaluated = cascade.apply(
        read_documents(spark, data_dir, spread=True), report=count_cols
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def round_trip_tokens(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE; return its token count and digests of both outputs."""
    return bpe.round_trip(
        read_documents(spark, data_dir, spread=True), ranks_file
    ).select(
        "doc_id",
        expr(f"octet_length(token_ids) div {ID_TYPE.itemsize}").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every web page."""
    labeller = BlockLabeller.fit(read_pages(spark, data_dir))
    extracted = labeller.extract(read_pages(spark, data_dir, spread=True))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document; return counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir, spread=True)
    )
    normalized_text = trim(regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def score_document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a stupid-backoff trigram model trained on all other documents."""
    return score_corpus(read_documents(spark, data_dir))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences; return each piece's position and a checksum of its token ids."""
    tokenized = tokenize(read_documents(spark, data_dir, spread=True), tokenizer_file)
    pieces = split_into_pieces(tokenized, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    digests = pieces.select(
        "doc_id", "start", "length", crc32("token_ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack(digests, SEQUENCE_TOKENS)


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the ``held_out`` quarter of the documents."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = LanguageModel.fit(read_documents(spark, data_dir).filter(~held_out))
    predictions = model.predict(read_documents(spark, data_dir, spread=True))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and report which one each group keeps."""
    digest = sha2(without_white_space(text_or_empty("text")), 256)
    marked = mark_exact_duplicates(read_documents(spark, data_dir))
    return marked.select(
        "doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256")
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return JaccardJoin().components(read_documents(spark, data_dir))


def assign_document_shards(
    spark: SparkSession, data_dir: str, shards: int = 16
) -> DataFrame:
    """Range-partition documents by language, source and length into shards of nearly equal byte size."""
    dimensions = ["lang", "source", "n_chars"]
    text = text_or_empty("text")
    size = (octet_length(text).cast("long") + 1).alias("size")
    checksum = crc32(text).alias("text_crc32")
    doc_metadata = materialize(
        read_documents(spark, data_dir).select("doc_id", size, checksum, *dimensions)
    )
    assignments = ShardTree.fit(doc_metadata, "size", dimensions, shards=shards).assign(
        doc_metadata
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def find_simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles differ in at most three bits."""
    grouped = SimHash().components(read_documents(spark, data_dir, spread=True))
    return grouped.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the Merkle ``manifest`` with a proof for each document; return it with the proofs replaced by digests."""
    manifest = MerkleManifest().build(read_documents(spark, data_dir))
    stored = Folder.for_job(spark, "document_manifest", out_dir).write(
        "manifest", manifest
    )
    return stored.withColumn("proof_sha256", proof_digest(col("proof"))).drop("proof")


def strongest_phrases(
    spark: SparkSession, data_dir: str, limit: int = 2000
) -> DataFrame:
    """Return each language's top two- and three-word collocations, with the counts used to score them."""
    return CollocationExtractor().strongest(
        read_documents(spark, data_dir, spread=True), limit
    )
