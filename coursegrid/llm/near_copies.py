"""Documents that share most of their word sequences, found by a grouped prefix join.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles is 0.75
or more; linked documents, directly or through others, form a class. If each set is put in one
common order, rare shingles first, then linked sets share a shingle within the first quarter of
each. So only those prefixes are joined.

* Documents with equal sets have equal prefixes and sizes. They form one group, which is joined
  once and takes its members along.
* A shingle that many groups share would pair all of them. The frequent shingles, a table of bounded
  size, are therefore counted first. All others are counted together with those that share a counter. They come last in the order, and where one still falls into
  prefixes, its groups are compared with a few leaders only. Most copies of a text are linked that
  way; groups that are still in different classes afterwards are compared in full.
* Most pairs that are left share a passage and little else. The sets' shingles, counted by a few bits
  of their hashes, bound what two sets can have in common, which rules such pairs out on an eighth of
  the data. The others are verified on the whole sets.

Sets are compared by 64-bit hashes of their shingles, and groups are told apart by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegrid.llm.hashing import BASE, mixed, shingle_sets
from coursegrid.llm.tables import slices, stored, texts
from coursegrid.operators.graph import connected_components

SHINGLE_WORDS = 5
PERCENT = 75
#: Frequent shingles that are told apart from the rest, and the documents that make one frequent.
FREQUENT = 100_000
HOT = 32
LEADERS = 4

#: Groups of a frequent shingle that are still apart from the others are first compared with so many more.
MORE_LEADERS = 24
#: Pairs that a task holds to merge equal ones; a bound on memory, not on the result.
PAIRS_HELD = 2_000_000
#: Counters that all shingles share, by the low bits of their hashes, and the stretches they are sent in.
COUNTERS, STRETCH = 1 << 24, 1 << 19

SURVEY = "doc_id long, n_shingles long, set_key long, shingle long, times long, stretch long, counters binary"
POSTING = "shingle long, set_key long, size int, place int"


def set_key(shingles: np.ndarray) -> int:
    """One hash for a whole set."""
    total = mixed(shingles + np.uint64(BASE)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mixed(np.array([total]))[0].astype(np.int64))


def counted(known: np.ndarray, times: np.ndarray, seen: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The counts with those in ``seen`` added; the rarest are forgotten when there are too many."""
    values = np.concatenate([known, *seen])
    weights = np.ones(len(values), np.int64)
    weights[: len(known)] = times
    if not len(values):
        return known, times
    order = np.argsort(values)
    values, weights = values[order], weights[order]
    first = np.flatnonzero(np.diff(values, prepend=~values[:1]) != 0)
    values, weights = values[first], np.add.reduceat(weights, first)
    if len(values) > 10 * FREQUENT:
        more = weights >= max(2, np.partition(weights, -5 * FREQUENT)[-5 * FREQUENT])
        values, weights = values[more], weights[more]
    return values, weights


def surveyed(docs: DataFrame) -> DataFrame:
    """A row per document with its set, rows with the shingles that repeat within a partition, and counters."""

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times, seen = np.zeros(0, np.uint64), np.zeros(0, np.int64), []
        counters = np.zeros(COUNTERS, np.uint8)
        for batch in slices(batches):
            ids, sizes, keys = batch.column(0), [], []
            for shingles in shingle_sets(batch.column(1).to_pylist(), SHINGLE_WORDS):
                sizes.append(len(shingles))
                keys.append(set_key(shingles))
                seen.append(shingles)
            if sum(map(len, seen)) > 5 * FREQUENT:
                count_in(counters, seen)
                known, times, seen = *counted(known, times, seen), []
            none = pa.nulls(len(ids), pa.int64())
            yield row_batch([ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), none, none, none, pa.nulls(len(ids), pa.binary())])
        count_in(counters, seen)
        known, times = counted(known, times, seen)
        best = np.argsort(-times, kind="stable")[:FREQUENT]
        best = best[times[best] > 1]
        none = pa.nulls(len(best), pa.int64())
        yield row_batch([none, none, none, pa.array(known[best].astype(np.int64)), pa.array(times[best]), none, pa.nulls(len(best), pa.binary())])
        for at in range(0, COUNTERS, STRETCH):
            if counters[at : at + STRETCH].any():
                packed = compress(counters[at : at + STRETCH].tobytes(), 1)
                yield row_batch([*[pa.nulls(1, pa.int64())] * 5, pa.array([at]), pa.array([packed])])

    def row_batch(columns: list[pa.Array]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "shingle", "times", "stretch", "counters"])

    return stored(texts(docs).mapInArrow(survey, SURVEY), "shingle-survey")


def count_in(counters: np.ndarray, seen: list[np.ndarray]) -> None:
    """Adds shingles to their counters, which stop at 255."""
    if seen:
        at, n = np.unique(np.concatenate(seen) & np.uint64(COUNTERS - 1), return_counts=True)
        counters[at] = np.minimum(counters[at] + n, 255)


def summed_counters(survey: DataFrame) -> np.ndarray:
    """The counters of all partitions together, in steps of 6 %; their number, and so the size, is fixed."""

    def summed(table: pa.Table) -> pa.Table:
        total = np.zeros(STRETCH, np.uint32)
        for packed in table.column("counters"):
            total += np.frombuffer(decompress(packed.as_py()), np.uint8)
        return pa.table({"stretch": table.column("stretch")[:1], "counters": [np.minimum(12 * np.log2(total + 1.0), 255).astype(np.uint8).tobytes()]})

    found = np.zeros(COUNTERS, np.uint8)
    sent = survey.where("stretch is not null").select("stretch", "counters")
    for at, counters in sent.groupBy("stretch").applyInArrow(summed, "stretch long, counters binary").collect():
        found[at : at + STRETCH] = np.frombuffer(counters, np.uint8)
    return found


def prefix_postings(docs: DataFrame, frequent: Broadcast, hot: bool) -> DataFrame:
    """Each document's prefix, a row per shingle with its place in the order, rare ones first.

    ``hot`` chooses between the shingles that ``HOT`` or more documents are known to have, and the others.
    """
    least = HOT

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times, counters = frequent.value
        for batch in slices(batches):
            parts: list[tuple[np.ndarray, ...]] = []
            for shingles in shingle_sets(batch.column(0).to_pylist(), SHINGLE_WORDS):
                size = len(shingles)
                if not size:
                    continue
                count = np.zeros(size, np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    count = np.where(known[at] == shingles, times[at], 0)
                length = size - -(-PERCENT * size // 100) + 1
                # Any order will do if it is the same for all sets; the rarer the first, the fewer pairs.
                order = np.lexsort((shingles, counters[shingles & np.uint64(COUNTERS - 1)], count))[:length]
                place = np.flatnonzero((count[order] >= least) == hot).astype(np.int32)
                chosen = shingles[order[place]].astype(np.int64)
                parts.append((chosen, np.full(len(place), set_key(shingles)), np.full(len(place), size, np.int32), place))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], ["shingle", "set_key", "size", "place"])

    return texts(docs).select("text").mapInArrow(prefixes, POSTING)


def may_link(size_a, place_a, size_b, place_b):
    """Whether two sets can be similar enough if these are their first common shingles."""
    enough = PERCENT * (size_a + size_b)
    left_a, left_b = (100 + PERCENT) * (size_a - place_a), (100 + PERCENT) * (size_b - place_b)
    return (left_a >= enough) & (left_b >= enough)


def pairs_in_lists(postings: DataFrame) -> DataFrame:
    """Pairs of groups that share a shingle and may be linked.

    Similar sets share many shingles of their prefixes. Each task merges the pairs it finds before it
    passes them on.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4
        found = [np.zeros((0, 2), np.int64)]

        def different() -> np.ndarray:
            every = np.concatenate(found)
            every = every[np.lexsort(every.T)]
            return every[np.append(True, (every[1:] != every[:-1]).any(axis=1))[: len(every)]]

        def joined(columns: list[np.ndarray]) -> None:
            shingle, key, size, place = columns
            for step in range(1, len(shingle)):
                same = np.flatnonzero(shingle[step:] == shingle[:-step])
                if not len(same):
                    return
                a, b = same, same + step
                fit = (key[a] != key[b]) & may_link(size[a], place[a], size[b], place[b])
                found.append(np.sort(np.stack([key[a], key[b]], axis=1)[fit], axis=1))

        for batch in batches:
            held = [np.concatenate([h, c.to_numpy(zero_copy_only=False).astype(np.int64)]) for h, c in zip(held, batch.columns, strict=True)]
            last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            joined([h[:last] for h in held])
            held = [h[last:] for h in held]
            if sum(map(len, found)) > PAIRS_HELD:
                found[:] = [different()]
                if len(found[0]) > PAIRS_HELD // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.pop().T], ["a", "b"])
                    found.append(np.zeros((0, 2), np.int64))
        joined(held)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in different().T], ["a", "b"])

    dealt = postings.repartition("shingle").sortWithinPartitions("shingle")
    return dealt.mapInArrow(pairs, "a long, b long").distinct()


def ordered_pair(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def pairs_with_leaders(hot: DataFrame) -> DataFrame:
    """Each group that has a frequent shingle in its prefix, with a few leaders among those that share it."""
    chosen = [F.min(F.struct(F.xxhash64("set_key", F.lit(i)).alias("h"), "set_key", "size", "place")) for i in range(LEADERS)]
    leaders = hot.groupBy("shingle").agg(F.array(*chosen).alias("leaders"))
    pairs = hot.join(leaders, "shingle").select("set_key", "size", "place", F.explode("leaders").alias("leader"))
    fit = may_link(F.col("size"), F.col("place"), F.col("leader.size"), F.col("leader.place"))
    pairs = pairs.where(fit & (F.col("set_key") != F.col("leader.set_key")))
    return pairs.select(*ordered_pair(F.col("set_key"), F.col("leader.set_key"))).distinct()


def pairs_with_more_leaders(hot: DataFrame, classes: DataFrame) -> DataFrame:
    """Groups outside the main class of a frequent shingle, with further leaders from that class."""
    placed = hot.join(classes, "set_key", "left").withColumn("class", F.coalesce("class", "set_key"))
    main = placed.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.mode("class").alias("main"))
    placed = placed.join(main.where("low != high").select("shingle", "main"), "shingle")
    draws = [F.min(F.struct(F.xxhash64("set_key", F.lit(LEADERS + i)).alias("h"), "set_key", "size", "place")) for i in range(MORE_LEADERS)]
    leaders = placed.where("class = main").groupBy("shingle").agg(F.array_distinct(F.array(*draws)).alias("leaders"))
    pairs = placed.where("class != main").join(leaders, "shingle").select("set_key", "size", "place", F.explode("leaders").alias("leader"))
    fit = may_link(F.col("size"), F.col("place"), F.col("leader.size"), F.col("leader.place"))
    return pairs.where(fit).select(*ordered_pair(F.col("set_key"), F.col("leader.set_key"))).distinct()


def pairs_between_classes(hot: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs that share a frequent shingle and may be linked, of groups that are not in one class yet."""
    placed = hot.join(classes, "set_key", "left").withColumn("class", F.coalesce("class", "set_key"))
    split = placed.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.mode("class").alias("main"))
    left = placed.join(split.where("low != high").select("shingle", "main"), "shingle")
    one, other = left.where("class != main").alias("x"), left.alias("y")
    fit = may_link(F.col("x.size"), F.col("x.place"), F.col("y.size"), F.col("y.place"))
    both = one.join(other, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.class") != F.col("y.class")) & fit)
    return both.select(*ordered_pair(F.col("x.set_key"), F.col("y.set_key"))).distinct()


def bucket_counts(shingles: np.ndarray) -> bytes:
    """How many of the shingles fall into each bucket, by the low bits of their hashes; about one each."""
    buckets = 1 << max(len(shingles) - 1, 0).bit_length()
    found = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.minimum(found, 255).astype(np.uint8).tobytes()


def most_common(a: bytes, b: bytes) -> int:
    """An upper bound of the shingles that two sets with these bucket counts have in common."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    if max(x.max(), y.max()) == 255:
        return 1 << 62
    return int(np.minimum(x, y.reshape(-1, len(x)).sum(axis=0)).sum())


def candidate_sets(pairs: DataFrame, docs: DataFrame, members: DataFrame) -> DataFrame:
    """The whole set of every group in ``pairs``, computed again from one of its texts."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, found = batch.column(0).to_pylist(), list(shingle_sets(batch.column(1).to_pylist(), SHINGLE_WORDS))
            # Another text may bear the same doc_id.
            own = [(k, s.astype(np.int64)) for k, s in zip(keys, found, strict=True) if k == set_key(s)]
            counts = pa.array([bucket_counts(s.view(np.uint64)) for _, s in own], pa.binary())
            columns = [pa.array([k for k, _ in own], pa.int64()), pa.array([len(s) for _, s in own], pa.int32()), counts, pa.array([s for _, s in own], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["set_key", "size", "counts", "shingles"])

    used = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    wanted = members.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")).join(used, "set_key")
    known = texts(docs).join(wanted, "doc_id").select("set_key", "text")
    return stored(known.mapInArrow(sets, "set_key long, size int, counts binary, shingles array<long>"), "candidate-sets")


def possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that are similar enough if they have all in common that their bucket counts allow."""

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, x, y = (batch.column(i).to_pylist() for i in (2, 3, 4))
            fit = [(100 + PERCENT) * most_common(a, b) >= PERCENT * n for n, a, b in zip(sizes, x, y, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(fit, pa.bool_()))

    first = sets.select(F.col("set_key").alias("a"), F.col("size").alias("m"), F.col("counts").alias("x"))
    second = sets.select(F.col("set_key").alias("b"), F.col("size").alias("n"), F.col("counts").alias("y"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", (F.col("m") + F.col("n")).alias("sizes"), "x", "y")
    return stored(both.mapInArrow(passing, "a long, b long"), "possible-pairs")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough, as edges."""
    first = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    similar = 100 * common >= PERCENT * (F.size("x") + F.size("y") - common)
    edges = possible(pairs, sets).join(first, "a").join(second, "b").where(similar)
    return stored(edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct(), "links")


def classes_of(edges: DataFrame) -> DataFrame:
    components = connected_components(edges)
    return stored(components.select(F.col("node").alias("set_key"), F.col("component").alias("class")), "classes")


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """The class of every row of ``docs``: doc_id, n_shingles (size of its set), component_id.

    component_id is the smallest doc_id that links lead to, the row's own included. A text without
    words, or NULL, has an empty set and is linked with nothing; one with fewer than five words is a
    single shingle. An empty table gives an empty result.
    """
    survey = surveyed(docs)
    members = survey.where("n_shingles is not null").select("doc_id", "n_shingles", "set_key")
    counts = survey.where("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
    table = counts.orderBy(F.desc("times"), "shingle").limit(FREQUENT).toPandas()
    order = np.argsort(table["shingle"].to_numpy(np.int64).astype(np.uint64))
    known = (table["shingle"].to_numpy(np.int64).astype(np.uint64)[order], table["times"].to_numpy(np.int64)[order])
    frequent = docs.sparkSession.sparkContext.broadcast((*known, summed_counters(survey)))

    hot = stored(prefix_postings(docs, frequent, hot=True).distinct(), "frequent-prefixes")
    pairs = pairs_in_lists(prefix_postings(docs, frequent, hot=False)).union(pairs_with_leaders(hot)).distinct()
    pairs = stored(pairs, "pairs")
    edges = verified(pairs, candidate_sets(pairs, docs, members))
    classes = classes_of(edges)
    for further in (pairs_with_more_leaders, pairs_between_classes):
        more = stored(further(hot, classes).join(pairs, ["a", "b"], "left_anti"), "open-pairs")
        if not more.isEmpty():
            edges = edges.union(verified(more, candidate_sets(more, docs, members)))
            classes = classes_of(edges)
            pairs = pairs.union(more)

    placed = members.where("n_shingles > 0").join(classes, "set_key", "left").withColumn("class", F.coalesce("class", "set_key"))
    smallest = placed.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    linked = placed.join(smallest, "class").select("doc_id", "n_shingles", "component_id")
    return linked.union(members.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: of each class, those with the smallest doc_id."""
    classes = near_copy_classes(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(classes, "doc_id", "left_anti")
