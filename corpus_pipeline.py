"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)``: the documents that its predecessor kept, and the folder with the other tables.
All but the last return the columns of ``documents``. :func:`run` writes every stage's result to the shared checkpoint folder,
so that a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm import bpe, decontamination, line_dedup, quality, simhash
from custlens.llm.jobs import word_tokenizer
from custlens.llm.shared import held_out, table
from custlens.sources.storage import scratch_folder


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject; its held-out labels stay unseen."""
    return quality.keep_good(docs, table(spark, sf_dir, "labels").where(~held_out("doc_id", 5, 0)))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; a document of which nothing is left goes."""
    left = line_dedup.drop_repeated_lines(docs).where("text <> ''")
    return left.withColumn("n_chars", F.length("text").cast("long"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, words=4, radius=4)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode_texts(docs, word_tokenizer())


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", new_lines),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", without_benchmarks),
    ("BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a corpus folder."""
    docs, folder = table(spark, sf_dir, "documents"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
