"""A training corpus from raw documents: filter, de-duplicate three ways, and pack.

Every stage works on what its predecessor kept.  Stages but the last return the columns
of ``documents``; the last one returns the packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurio.llm import corpus, exact_dedup, packing, queries, repeats, simhash, toxicity
from recurio.sources import sinks


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity chain, trained on the labelled ones, rejects."""
    return toxicity.without_toxic(docs, toxicity.train(docs, corpus.read(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    index = exact_dedup.DigestIndex(spark, f"{sinks.shared_dir(spark).rstrip('/')}/digests-{uuid.uuid4().hex}",
                                    exact_dedup.buckets_for(docs))
    kept = index.add(docs, "documents").where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    kept = simhash.near_duplicates(docs, shingle=4).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document left without text stays, as an empty one."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = repeats.remove_repeats(docs, whole_characters=True, carry=others)
    text = F.col("kept").cast("string")
    return (cut.select("doc_id", text.alias("text"), F.length(text).cast("long").alias("n_chars"), *["carried.*"] * bool(others))
            .select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(docs, queries.tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces, ["doc_id", "piece"])


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``, each to the stored result of the one before."""
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = corpus.stored(stage(spark, docs, sf_dir))
    return docs
