"""Exact copies of documents, with frequent texts handled apart from the shuffle.

Texts are equal when their SHA-256 digests are, after lower-casing A-Z. A text that makes up a
large share of the corpus would send all its rows to one task, so a Misra-Gries summary of every
partition finds the frequent digests first. Their exact counts and winners are a table of at most
``COUNTERS`` rows, which is broadcast and settles their documents where they lie. Only the other
digests are shuffled; each of them holds less than one in ``COUNTERS`` of the rows.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from coursegrid.llm.tables import slices, stored, texts, unused_name

COUNTERS = 1000


def with_digest(docs: DataFrame, name: str = "digest", keep_text: bool = True) -> DataFrame:
    """``docs`` with the SHA-256 digest of each text, lower-cased in A-Z; NULL counts as empty."""
    at = docs.columns.index("text")
    columns = [i for i in range(len(docs.columns)) if keep_text or i != at]
    schema = StructType([*(docs.schema[i] for i in columns), StructField(name, BinaryType())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [hashlib.sha256(t.encode().lower() if t else b"").digest() for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in columns), pa.array(found, pa.binary())], schema.names)

    return docs.mapInArrow(digests, schema)


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them each one held by over 1 in ``counters + 1`` rows."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(batch.column(0).to_pylist())
            if len(counts) > counters:
                less = sorted(counts.values(), reverse=True)[counters]
                counts = Counter({k: n - less for k, n in counts.items() if n > less})
        yield pa.RecordBatch.from_pydict(
            {"digest": pa.array(list(counts), pa.binary()), "least": pa.array(list(counts.values()), pa.int64())}
        )

    summaries = digests.select("digest").mapInArrow(summarize, "digest binary, least long")
    merged = summaries.groupBy("digest").agg(F.sum("least").alias("least"))
    return merged.orderBy(F.desc("least"), "digest").limit(counters).select("digest")


def copy_groups(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """For every row of ``docs``, the document of its text that stays.

    Columns: doc_id, keep_id (the largest doc_id with that text), group_size (rows with it), kept,
    text_sha256. Exactly one row of a text is kept, also when a row is repeated; rows without a
    doc_id lose to those with one. An empty table gives an empty result.
    """
    rows = with_digest(texts(docs), keep_text=False).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "text-digests")

    best = F.max(F.struct("doc_id", "row")).alias("best")
    frequent = F.broadcast(frequent_digests(rows, counters))
    winners = rows.join(frequent, "digest").groupBy("digest").agg(best, F.count("*").alias("group_size"))
    winners = stored(winners, "frequent-texts")
    settled = rows.join(F.broadcast(winners), "digest")

    group = Window.partitionBy("digest")
    others = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    others = others.select("*", F.max(F.struct("doc_id", "row")).over(group).alias("best"), F.count("*").over(group).alias("group_size"))
    return settled.unionByName(others).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each text, with all their columns."""
    mark, own, text = (unused_name(docs, name) for name in ("digest", "kept_id", "kept_text"))
    groups = stored(copy_groups(docs), "copy-groups")
    known = groups.groupBy(F.col("doc_id").alias(own), F.unhex("text_sha256").alias(text))
    known = known.agg(F.max("kept").alias("stays"), F.count("*").alias("times"))
    leave = known.where("not stays or times > 1").select(own, text)
    twice = known.where("stays and times > 1").select(own, text)
    rows = with_digest(docs, mark)
    same = F.col("doc_id").eqNullSafe(F.col(own)) & (F.col(mark) == F.col(text))
    once = rows.join(leave, same, "left_anti")
    if not twice.isEmpty():
        once = once.unionByName(rows.join(twice, same, "left_semi").dropDuplicates(["doc_id", mark]))
    return once.drop(mark)
