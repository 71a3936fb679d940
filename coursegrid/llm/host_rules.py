"""Quality rules for documents, judged together with the record of the host they come from.

Every document is measured once: words, symbols, repeated lines and repeated passages. The share
of a host's documents that fail a rule says how far its other documents can be trusted, but a host
with few documents says little. So each share is shrunk towards the corpus: the prior is a beta
distribution fitted to the shares of all hosts by their mean and variance, and a host's rate is the
posterior mean. Its verdict is joined back to its documents.

All of it is built from Spark's own functions. Only one row of counts per host is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegrid.llm.tables import stored, texts, unused_name

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def _neighbours_equal(i: Column) -> Column:
    at = F.col("windows")
    here = at[i]["h"]
    before = F.when(i > 0, at[i - 1]["h"] == here)
    after = F.when(i < F.size(at) - 1, at[i + 1]["h"] == here)
    return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))


def text_measures(docs: DataFrame, *columns: str) -> DataFrame:
    """Counts over each whole text, beside doc_id and the named columns; a NULL text has no words.

    n_words, word_chars (code points in words), n_symbols, n_lines and n_dup_lines (lines with a
    word, and those of them equal to an earlier one), n_repeat_words (words within a window of
    three words that occurs again in the text).
    """
    split = texts(docs, *columns).select(
        "doc_id",
        *columns,
        F.array_remove(F.split("text", SPACES), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    counted = split.select(
        "doc_id",
        *columns,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    n = F.col("n_words").cast("int")
    pairs = F.zip_with(F.slice("hashes", 1, F.greatest(n - 2, F.lit(0))), F.slice("hashes", 2, F.greatest(n - 2, F.lit(0))), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, F.slice("hashes", 3, F.greatest(n - 2, F.lit(0))), lambda a, b: F.xxhash64(a, b))
    counted = counted.withColumn("keys", windows).drop("hashes")
    repeats = F.size(F.array_distinct("keys")) < F.size("keys")
    placed = F.sort_array(F.transform("keys", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    counted = counted.withColumn("windows", F.when(repeats, placed)).drop("keys")
    again = F.filter(F.col("windows"), lambda w, i: _neighbours_equal(i))
    counted = counted.withColumn("starts", F.when(F.size("windows") > 0, F.sort_array(F.transform(again, lambda w: w["i"])))).drop("windows")
    # Each repeated window covers three words, less those that the next one covers as well.
    covered = F.zip_with("starts", F.slice("starts", 2, F.greatest(F.size("starts"), F.lit(1))), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)))
    total = F.aggregate(covered, F.lit(0), lambda s, x: s + x)
    return counted.withColumn("n_repeat_words", F.coalesce(F.when(F.size("starts") > 0, total), F.lit(0)).cast("long")).drop("starts")


def host_rates(measured: DataFrame) -> DataFrame:
    """One row per host: documents, failing ones, and the failure rate shrunk by a beta prior.

    The prior's mean m and variance v are those of the hosts' shares; its strength a + b is
    m (1 - m) / v - 1, held between 1 and 10,000 documents, which also settles a single host
    and hosts that all have the same share.
    """
    hosts = measured.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failing"))
    share = F.col("failing") / F.col("n")
    prior = hosts.agg(F.avg(share).alias("m"), F.coalesce(F.var_samp(share), F.lit(0.0)).alias("v"))
    m, v = F.col("m"), F.col("v")
    strength = F.least(F.greatest(F.when(v > 0, m * (1 - m) / v - 1).otherwise(F.lit(1e4)), F.lit(1.0)), F.lit(1e4))
    shrunk = (F.col("failing") + strength * m) / (F.col("n") + strength)
    return hosts.join(F.broadcast(prior), F.lit(True)).select("host", "n", "failing", shrunk.alias("host_rate"))


def quality_verdicts(docs: DataFrame, rejected_rate: float = 0.5, trusted_rate: float = 0.02) -> DataFrame:
    """One row per row of ``docs``: its measures, its host's failure rate and whether it is kept.

    A document with fewer than 50 words, or over half of them in repeated windows, is out
    (``base_failed``). One with symbols for over 30 % of its words, or over 30 % repeated lines,
    is out unless its host's rate is under ``trusted_rate``. Where the rate is above
    ``rejected_rate``, the whole host is out. Documents without a source form a host of their own.
    """
    measured = text_measures(docs, "source").withColumnRenamed("source", "host")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    doubtful = (100 * F.col("n_symbols") > 30 * F.col("n_words")) | (100 * F.col("n_dup_lines") > 30 * F.col("n_lines"))
    measured = measured.withColumns({"base_failed": base_failed, "doubtful": doubtful})
    measured = stored(measured.withColumn("failed", F.col("base_failed") | F.col("doubtful")), "text-measures")
    rates = host_rates(measured).select(F.col("host").alias("of_host"), "host_rate")
    judged = measured.join(rates, F.col("host").eqNullSafe(F.col("of_host")), "left").drop("of_host")
    host_failed = F.col("host_rate") > rejected_rate
    pardoned = ~F.col("doubtful") | (F.col("host_rate") < trusted_rate)
    return judged.withColumn("kept", ~F.col("base_failed") & ~host_failed & pardoned).drop("failed")


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns.

    Rows are told apart by doc_id and source. Where rows share both, they go only if all of them do.
    """
    own, host = unused_name(docs, "judged_id"), unused_name(docs, "judged_host")
    verdicts = quality_verdicts(docs).groupBy(F.col("doc_id").alias(own), F.col("host").alias(host))
    rejected = verdicts.agg(F.max("kept").alias("stays")).where("not stays").drop("stays")
    return docs.join(rejected, F.col("doc_id").eqNullSafe(F.col(own)) & F.col("source").eqNullSafe(F.col(host)), "left_anti")
