"""Preparing a document corpus for training: filter, deduplicate, redact, mix and tokenize.

``STAGES`` are run in order; each takes the documents that the one before
has kept and returns a table with their columns. Mixing adds ``position``,
by which the order that it decides can be restored from any table, and the
last stage returns it with the token ids.

A null text counts as empty: it is judged, compared and encoded like one.
Rows that repeat a ``doc_id`` are documents of their own until near copies
are removed. An empty table gives empty results. Other columns are passed
on as they are up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline.llm import mixing, ngram_join, quality_classifier, secret_scan
from finishline.llm.byte_bpe import encode_texts
from finishline.llm.frames import checkpoint, read_documents
from finishline.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on all labels, takes for bad."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    return quality_classifier.keep_good(docs, quality_classifier.fit(docs.select("doc_id", "text").join(labels, "doc_id")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: 5-word shingle sets at least 80% alike."""
    return ngram_join.keep_one(docs, size=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts; ``n_chars``, if there, follows."""
    return secret_scan.redact_secrets(docs, length_column="n_chars" if "n_chars" in docs.columns else None)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents so that each source has its share throughout; ``position`` grows in this order, with gaps, and replaces a column of that name."""
    mixed = mixing.mix_sources(docs, mixing.tempered_weights(docs))
    return mixed.select(*[c for c in docs.columns if c.lower() != "position"], F.monotonically_increasing_id().alias("position"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its position in the training order."""
    encoded = encode_texts(docs.select(F.struct("doc_id", "position").alias("doc_id"), "text"))
    return encoded.select("doc_id.doc_id", "ids", "doc_id.position")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each result written to the shared checkpoint folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
