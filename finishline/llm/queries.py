"""The operators of this package over whole tables: functions of ``(spark, data_dir)``.

Each one runs an operator with its production settings and derives digests
of long outputs, so that two runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline.llm import (byte_bpe, host_rules, importance, language_id, mixing, ngram_join, positional_index, quality_classifier,
                            secret_scan, source_audit, substring_dedup)
from finishline.llm.frames import read_documents
from finishline.sources.tables import read_table

#: A document is predicted as good from this score on.
GOOD = 0.7


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of all documents, by id, that no model is trained on."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose 3-word shingle sets are at least 90% alike, as components."""
    found = ngram_join.ngram_join(read_documents(spark, data_dir), size=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model trained on those that are not held out."""
    documents = read_documents(spark, data_dir)
    model = language_id.fit(documents.where(~held_out()))
    return language_id.identify(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, by a model trained on the labels of those that are not held out."""
    documents = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality_classifier.fit(documents.where(~held_out()).select("doc_id", "text").join(labels, "doc_id"))
    return quality_classifier.score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def documents_by_host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is kept, its source being its host."""
    return host_rules.host_rules(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failed")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.scan_secrets(read_documents(spark, data_dir))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in an order that gives each source a share of the text by the root of its size."""
    documents = read_documents(spark, data_dir)
    return mixing.mix_sources(documents, mixing.tempered_weights(documents))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that the corpus has more than once."""
    found = substring_dedup.remove_repeated_strings(read_documents(spark, data_dir), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def id_digests(documents: DataFrame) -> DataFrame:
    """Encode and decode every document: the number of ids, and digests of the ids and of the decoded bytes."""
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(documents))
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by the vocabulary for many languages, and decoded again."""
    return id_digests(read_documents(spark, data_dir))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents of 20 words or more, drawn towards the benchmark's words."""
    found = importance.resample(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, in runs of 10 words; also items whose words are up to one place off."""
    found = positional_index.find_contamination(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), length=10, slack=1)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("bigint").alias("n_near_items"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and what each has more of than the language."""
    return source_audit.audit_sources(read_documents(spark, data_dir))
