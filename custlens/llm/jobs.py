"""Ready-to-run corpus jobs of ``(spark, folder)`` over a folder with the corpus tables as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm import (
    bpe, decontamination, language, line_dedup, merkle, packing, page_text, phrases, quality, sharding, simhash, url_rules, vector_graph,
)
from custlens.llm.shared import held_out, table

URL_RULES = (
    url_rules.Rule("allow", "org"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
)
SHARDS = 40
SEQUENCE_TOKENS = 2048


def _tokenizer(folder: str | None, name: str) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def word_tokenizer(folder: str | None = None) -> str:
    """JSON text of the word-level BPE tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return _tokenizer(folder, "word_bpe_49k.json")


def byte_tokenizer(folder: str | None = None) -> str:
    """JSON text of the byte-level BPE tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return _tokenizer(folder, "byte_bpe_50k.json")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length in code points."""
    found = page_text.extract_main_text(table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it, along a Hilbert curve through language, source and length."""
    docs = table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    slim = docs.select(
        "doc_id", "lang", "source", "n_chars",
        (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = sharding.shard_rows(slim, ("lang", "source", "n_chars"), "doc_id", SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    encoded = bpe.encode_texts(table(spark, folder, "documents"), word_tokenizer())
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by its own rule or by that of its aliases."""
    pages = table(spark, folder, "pages")
    judged = url_rules.judge_urls(pages.select("page_id", "url"), url_rules.page_links(pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding with a cosine of 0.98 or more within its label."""
    return vector_graph.link_vectors(table(spark, folder, "embeddings"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), words=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark passage that a document holds, with the share of its words found there."""
    marked = decontamination.mark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"), ["doc_id"])
    return marked.select("doc_id", F.explode("passages").alias("found")).select("doc_id", "found.*")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier line of the corpus."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that saw the labels of four fifths of them."""
    docs = table(spark, folder, "documents")
    test = held_out("doc_id", 5, 0)
    model = quality.fit(docs, table(spark, folder, "labels").where(~test))
    scored = quality.score(docs, model, ["doc_id"])
    predicted = (F.col("score") >= quality.LEAST_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", test.alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, by a model that saw three quarters of them."""
    docs = table(spark, folder, "documents")
    test = held_out("doc_id", 4, 2)
    found = language.label(docs, language.fit(docs.where(~test)), ["doc_id"])
    return found.select("doc_id", test.alias("held_out"), "lang_pred", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return phrases.collocations(table(spark, folder, "documents"), support=10, longest=3, absorb_percent=50, most=2000)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document, or piece of a long one, in training sequences of 2,048 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), byte_tokenizer(), SEQUENCE_TOKENS)
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(slim, SEQUENCE_TOKENS)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, checked against the root.

    To show that the check works, it sees one document in seven with a wrong ``n_chars``.
    """
    docs = table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    record = lambda n_chars: merkle.record_digest("doc_id", "source", "lang", n_chars, "text")
    seen = F.when(changed, record(F.col("n_chars").cast("decimal(20,0)") + 1))
    leaves = docs.select("doc_id", "lang", record("n_chars").alias("leaf"), seen.alias("seen"))
    found = merkle.manifest(leaves, "doc_id", "lang").withColumn("seen", F.coalesce("seen", "leaf"))
    checked = found.withColumns({"proof_sha256": merkle.digest(merkle.proof_text("path")), "folded_root": merkle.folded("seen", "path")})
    return checked.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
