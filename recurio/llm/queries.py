"""Corpus jobs over a folder of tables; each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurio.llm import (alignment, byte_bpe, corpus, exact_dedup, minhash, packing, quality, repeats, simhash, toxicity,
                         url_filter, warc, whitening)
from recurio.sources import sinks


def tokenizer_file(name: str) -> str:
    """The vocabulary file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: one row per piece with its place."""
    pieces = packing.token_pieces(corpus.read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces, ["doc_id", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, by a new digest index."""
    documents = corpus.read(spark, data_dir, "documents")
    index = exact_dedup.DigestIndex(spark, f"{sinks.shared_dir(spark).rstrip('/')}/digests-{uuid.uuid4().hex}",
                                    exact_dedup.buckets_for(documents))
    return index.add(documents, "documents")


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text encoded by byte-level BPE and decoded again: token count and digests of both."""
    tokens = byte_bpe.encode(corpus.read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                             decoded=True)
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints over four-word shingles, and the group that each document belongs to."""
    found = simhash.near_duplicates(corpus.read(spark, data_dir, "documents"), shingle=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text without the passages that earlier documents have."""
    cut = repeats.remove_repeats(corpus.read(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every text, and whether the base rules and the proven cutoffs keep it."""
    judged = quality.judge(corpus.read(spark, data_dir, "documents"), corpus.read(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed: by the longest rule that fits it, else by the model."""
    return url_filter.filter_urls(corpus.read(spark, data_dir, "pages"), URL_RULES)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity probabilities of every text and whether it is rejected, learned from the labelled documents."""
    documents = corpus.read(spark, data_dir, "documents")
    return toxicity.classify(documents, toxicity.train(documents, corpus.read(spark, data_dir, "labels")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and found again through their merged index."""
    path = f"{sinks.shared_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    warc.write_archives(corpus.read(spark, data_dir, "pages"), path)
    return warc.capture_index(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their eight strongest components, with unit variance: one row per vector and component."""
    vectors = corpus.read(spark, data_dir, "embeddings")
    fitted = whitening.fit(vectors)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    whitened = whitening.transform(vectors, fitted)
    error = whitening.identity_error(whitened, fitted)
    explained = F.lit(fitted.explained.tolist())
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "entry")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation",
        F.col("entry").alias("whitened"), explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with a Jaccard similarity of 0.85 or more over three-word shingles; the first of each stays."""
    found = minhash.near_duplicates(corpus.read(spark, data_dir, "documents"), shingle=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document, and how common its linked ids are."""
    return alignment.align_tokenizers(corpus.read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                      tokenizer_file("piece_bpe_32k.model"))
