"""Quality rules judged by host: where most of a host's documents fail, the rest of them goes too.

Every document is checked against fixed rules. Failures are counted by host
and the share that fails is shrunk towards that of all hosts, by a beta
prior fitted to the hosts' own shares (method of moments). A host with few
documents so needs much worse ones than a large host to be rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.llm.frames import checkpoint
from finishline.llm.statistics import COUNTS_SCHEMA, counts_of

#: The prior counts as this many documents at most.
MOST_PRIOR = 10_000.0


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated phrases."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def form_failed() -> Column:
    """The base rules, or many symbols, repeated lines, or words of unusual length."""
    return (base_failed() | (10 * F.col("n_symbols") > F.col("n_words")) | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))
            | ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Alpha and beta of the prior for ``hosts(documents, failed)``, by the mean and spread of their shares."""
    share = F.col("failed") / F.col("documents")
    total = hosts.agg(F.sum("documents").alias("n"), F.sum("failed").alias("f"), F.count("*").alias("hosts"),
                      F.sum(F.col("documents") * share * share).alias("squares")).first()
    if not total.n:
        return 1.0, 1.0
    mean = (total.f + 0.5) / (total.n + 1)
    chance = mean * (1 - mean)
    spread = total.squares / total.n - (total.f / total.n) ** 2 - total.hosts * chance / total.n
    strength = min(MOST_PRIOR, max(1.0, chance / spread - 1)) if spread > 0 else MOST_PRIOR
    return mean * strength, (1 - mean) * strength


def host_rules(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               host_column: str = "source", most_failed: float = 0.5) -> DataFrame:
    """Rule counts of every document, whether it fails by itself, and whether it is kept.

    Returns one row per input row: ``doc_id``, ``host``, the counts of
    ``statistics.COUNTS``, ``base_failed``, ``host_failed`` (the shrunk share
    of the host's documents that fail a rule) and ``kept``: false if
    ``base_failed``, or if ``host_failed`` is above ``most_failed``. A null
    or empty text has no words and fails. Without a host, only the
    document's own rules count and ``host_failed`` is null.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(host_column).alias("host"), F.col(text_column).alias("text"))
    kinds = dict(rows.dtypes)
    rows = checkpoint(rows.mapInArrow(counts_of(2), f"doc_id {kinds['doc_id']}, host {kinds['host']}, {COUNTS_SCHEMA}"))
    hosts = rows.where("host is not null").groupBy("host").agg(
        F.count("*").alias("documents"), F.count_if(form_failed()).alias("failed"))
    alpha, beta = beta_prior(hosts)
    rates = hosts.select("host", ((F.col("failed") + alpha) / (F.col("documents") + alpha + beta)).alias("host_failed"))
    return rows.join(rates, "host", "left").select(
        *rows.columns, base_failed().alias("base_failed"), "host_failed",
        (~base_failed() & (F.coalesce("host_failed", F.lit(0.0)) <= most_failed)).alias("kept"))
