"""Convert raw documents to packed training sequences in five stages, materializing the output of each.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but the last stage
return the ``documents`` schema and drop any extra columns. Every stage returns empty output for empty input, processes
texts without truncation, and preserves nulls in ``lang``, ``source`` and ``n_chars``.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUT
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from modelyard.llm.corpus import read_documents
from modelyard.llm.exact import mark_exact_duplicates
from modelyard.llm.jaccard import JaccardJoin
from modelyard.llm.jobs import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
from modelyard.llm.languages import LanguageModel
from modelyard.llm.packing import split_into_pieces, pack
from modelyard.llm.substrings import remove_repeated_passages
from modelyard.llm.tokens import tokenize
from modelyard.session import build_session
from modelyard.storage import Folder

log = logging.getLogger(__name__)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents it cannot classify.

    Null texts, texts with no letters and tied predictions are dropped. Unlabelled documents are classified like any
    other, and duplicate rows get the same result. If no document has a label, there is no training data: a warning is
    logged and all texts containing a letter are kept.
    """
    model = LanguageModel.fit(docs)
    if not model.dictionaries:
        log.warning(
            "no document has a language label, so none is dropped for its language"
        )
        return docs.select(COLUMNS).filter(col("text").rlike(r"\p{L}"))
    return model.predict(docs.select(COLUMNS)).filter(~col("rejected")).select(COLUMNS)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace differences, keeping the longest and breaking ties by smallest id.

    Null and blank texts form one group. Null ids sort last, and identical rows are reduced to one.
    """
    return mark_exact_duplicates(docs.select(COLUMNS)).filter("kept").select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by shingle similarity and keep the one with the smallest id in each cluster.

    Rows with no words or a null id never match and are kept. Rows that share an id are kept or dropped together.
    """
    return JaccardJoin().drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and drop documents that lose all their words.

    ``n_chars`` is recomputed for modified texts. Rows with nothing removed, such as those with a null text or id, are
    unchanged. Duplicate rows get the same result.
    """
    deduped_df = remove_repeated_passages(docs.select(COLUMNS))
    is_unchanged = col("n_removed") == 0
    updates = {
        "text": when(is_unchanged, col("text")).otherwise(col("kept_text")),
        "n_chars": when(is_unchanged, col("n_chars")).otherwise(
            length("kept_text").cast("long")
        ),
    }
    return (
        deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
        .withColumns(updates)
        .select(COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ``token_ids`` and its position in a 1,024-token sequence.

    Every row is packed, including duplicates and null ids. A null or empty text yields only the end-of-document token.
    """
    chunks = split_into_pieces(
        tokenize(docs.select("doc_id", "text")), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    packed = pack(chunks, SEQUENCE_TOKENS).withColumn("ids_crc32", crc32("token_ids"))
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final output.

    Each stage is written under its name to ``out_dir``, which defaults to a new directory in ``spark.checkpoint.dir``.
    """
    output = Folder.for_job(spark, "corpus_pipeline", out_dir)
    docs = read_documents(spark, sf_dir, spread=True)
    for name, stage in STAGES:
        docs = output.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables, arguments.out)
