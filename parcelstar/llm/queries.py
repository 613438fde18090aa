"""The text operators applied to the tables of one folder: each function takes ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm import (
    byte_pairs,
    contamination,
    language_model,
    lines,
    secrets,
    sentence_pieces,
    simhash,
    sketches,
    token_counts,
    toxicity,
    warc,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fold(column: str = "doc_id") -> F.Column:
    """A document's fold, 0 to 4, from its id alone; rows without an id are in fold 2."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 5, F.lit(2))


def _joined(spans: F.Column) -> F.Column:
    part = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.concat_ws(",", F.transform(spans, part))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the unconfirmed kinds, a digest of their spans, and all spans."""
    found = secrets.find_secrets(_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a trigram model of four fifths of them."""
    documents = _table(spark, root, "documents")
    model = language_model.fit(documents.where(_fold() != 1))
    return model.score(documents).select(
        "doc_id",
        (_fold() == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back, and return each record's type and payload digest."""
    pages = _table(spark, root, "pages")
    records = warc.read_records(warc.index_archives(warc.write_archives(pages)))
    return records.select(
        F.col("id").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"), shingle=3, distance=2)
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", text.alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document, and how near it is to an edited copy and to the next document."""
    return sketches.compare_with_edits(_table(spark, root, "documents"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again, and return digests of both."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decode(byte_pairs.encode(_table(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with SentencePiece BPE, decode it again, and return digests of both."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = sentence_pieces.pack(sentence_pieces.encode(_table(spark, root, "documents"), model))
    return sentence_pieces.decode(encoded, model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The exact token count of every document, and whether it exceeds a context of 2,048 tokens."""
    counts = token_counts.count_tokens(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), limit=2048)
    over = (F.col("n_tokens") > 2048).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over, "letters_within", "letters_by_limit")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the edits needed and where it stands."""
    return contamination.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels of four fifths of them."""
    documents = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(documents, _table(spark, root, "labels").where(~held_out))
    return model.score(documents).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its lines repeat an earlier line of the corpus, or nearly do."""
    return lines.repeated_lines(_table(spark, root, "documents"))
