"""Hard negatives: for an anchor and a row like it, the rows of other labels that score nearly as high.

Vectors are turned into whole numbers first, so scores are exact and the same on every machine. All rows
are dealt to the leaves of a tree of split points. An anchor looks into its own leaf first, which tells
how good the best rows are at least, and then into every other leaf that may hold better ones. Rows of a
leaf and the anchors that visit it meet in blocks, and each block is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursegrid.llm.tables import stored
from coursegrid.llm.vector_tree import VectorTree, grown

#: Vectors the split points are chosen from; all rows are indexed whatever this is.
SAMPLE = 20_000
#: Rows aimed at in a leaf, rows of a leaf that one task holds, and rows or anchors of one block.
LEAF_ROWS, CELL_ROWS, BLOCK = 2_000, 50_000, 512
LEAST, MOST = -(1 << 62), 1 << 62
PACK = "cell long, ids binary, labels binary, width long, kind string, vectors binary"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows with a label and a complete vector, each component as floor(scale * component)."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~broken).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
    )


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    found = np.zeros((len(column), max(width, sizes.max(initial=0))), np.int64)
    found[np.arange(found.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return found


def _packed(cell: int, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list:
    kind = np.result_type(np.min_scalar_type(vectors.min(initial=-1)), np.min_scalar_type(vectors.max(initial=0)))
    kind = kind if kind.kind == "i" else np.dtype(np.int64)
    return [cell, ids.tobytes(), labels.tobytes(), vectors.shape[1], kind.str, vectors.astype(kind).tobytes()]


def _rows(columns: list[list], names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*columns)], names.split())


def fitted_tree(points: DataFrame) -> tuple[VectorTree, np.ndarray]:
    """The tree over all ``points``, and the first cell of each leaf; large leaves have several cells."""
    size = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = size[1] or 1
    sample = points.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    sample = _matrix(sample, width).astype(float) if len(sample) else np.zeros((1, width))
    tree = grown(sample, max(16, len(sample) * LEAF_ROWS // max(size[0], 1)))
    sent = points.sparkSession.sparkContext.broadcast(tree)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, _, found, branch in sent.value.walk(_matrix(batch.column("vector"), width).astype(float)):
                rows = [[node, int(j), own.min(axis=0).tolist(), own.max(axis=0).tolist(), len(own)] for j in np.unique(branch) for own in [found[branch == j]]]
                if rows:
                    yield _rows(rows, "node branch near far n")

    spans = points.mapInArrow(measured, "node long, branch long, near array<double>, far array<double>, n long")
    spans = spans.select("node", "branch", "n", F.posexplode(F.arrays_zip("near", "far")).alias("split", "span"))
    sizes = np.zeros(tree.leaves, np.int64)
    for node in tree.nodes:
        node.near = np.full((len(node.centres), len(node.children)), np.inf)
        node.far = np.full((len(node.centres), len(node.children)), -np.inf)
    for number, branch, split, near, far, n in spans.groupBy("node", "branch", "split").agg(F.min("span.near"), F.max("span.far"), F.sum("n")).collect():
        node = tree.nodes[number]
        node.near[split, branch], node.far[split, branch] = near, far
        if node.children[branch] < 0:
            sizes[-1 - node.children[branch]] = n
    longest = tree.nodes[0].far[-1].max()
    tree.slack = 1e-6 * max(1.0, longest)
    return tree, np.concatenate([[0], np.cumsum(np.maximum(1, -(-sizes // CELL_ROWS)))])


class Searcher:
    """All rows of a table of whole-number vectors, dealt to the leaves of a tree and packed in blocks."""

    def __init__(self, points: DataFrame):
        tree, cells = fitted_tree(points)
        self.tree = points.sparkSession.sparkContext.broadcast((tree, cells))
        sent = self.tree

        def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree, cells = sent.value
            for batch in batches:
                leaf = tree.leaf_of(_matrix(batch.column("vector"), tree.nodes[0].centres.shape[1]).astype(float))
                cell = cells[leaf] + batch.column("vec_id").to_numpy() % (cells[leaf + 1] - cells[leaf])
                yield pa.RecordBatch.from_arrays([pa.array(cell), *batch.columns], ["cell", *batch.schema.names])

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell = batch.column("cell").to_numpy()
                ids, labels, vectors = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), _matrix(batch.column("vector"))
                for run in np.split(np.arange(len(cell)), np.flatnonzero(np.diff(cell)) + 1):
                    blocks = [run[i : i + BLOCK] for i in range(0, len(run), BLOCK)]
                    if blocks:
                        yield _rows([_packed(int(cell[b[0]]), ids[b], labels[b], vectors[b]) for b in blocks], "cell ids labels width kind vectors")

        rows = points.mapInArrow(dealt, "cell long, vec_id long, label long, vector array<long>")
        self.blocks = stored(rows.repartition("cell").sortWithinPartitions("cell", "vec_id").mapInArrow(packed, PACK), "vector-blocks")

    def best(self, queries: DataFrame, most: int, same_label: bool, own_leaf: bool = False) -> DataFrame:
        """The ``most`` highest-scoring rows in each window of each query: (anchor_id, slot, vec_id, score, place).

        Queries are rows (vec_id, label, vector, lows, highs); window i takes scores from lows[i] to highs[i]. Ties
        go to the smaller id. With ``own_leaf``, only the leaf that the query itself belongs to is read.
        """
        sent = self.tree

        def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree, cells = sent.value
            for batch in batches:
                ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
                vectors = _matrix(batch.column("vector"), tree.nodes[0].centres.shape[1])
                # A query with fewer windows than others gets empty ones in place of the missing.
                sizes = np.diff(batch.column("lows").offsets.to_numpy())
                lows, highs = (_matrix(batch.column(name)) for name in ("lows", "highs"))
                lows[np.arange(lows.shape[1]) >= sizes[:, None]] = MOST
                if own_leaf:
                    leaf = tree.leaf_of(vectors.astype(float))
                    visits = [(at, np.flatnonzero(leaf == at)) for at in np.unique(leaf).tolist()]
                else:
                    visits = tree.reached(vectors.astype(float), lows.astype(float), highs.astype(float))
                for leaf, rows in visits:
                    for own in (rows[i : i + BLOCK] for i in range(0, len(rows), BLOCK)):
                        windows = [lows.shape[1], lows[own].tobytes(), highs[own].tobytes()]
                        packs = [[*_packed(cell, ids[own], labels[own], vectors[own]), *windows] for cell in range(cells[leaf], cells[leaf + 1])]
                        yield _rows(packs, "cell ids labels width kind vectors windows lows highs")

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pair in batch.to_pylist():
                    yield _best_of_block(pair, most, same_label)

        visits = queries.mapInArrow(routed, f"{PACK}, windows long, lows binary, highs binary")
        visits = visits.select("cell", *(F.col(c).alias(f"q_{c}") for c in visits.columns[1:]))
        found = self.blocks.join(visits, "cell").mapInArrow(scored, "anchor_id long, slot int, vec_id long, score long")
        order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)


def _best_of_block(pair: dict, most: int, same_label: bool) -> pa.RecordBatch:
    """The best rows of one block for each window of the queries that visit it."""

    def opened(prefix: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = np.frombuffer(pair[prefix + "vectors"], pair[prefix + "kind"]).reshape(-1, pair[prefix + "width"])
        return np.frombuffer(pair[prefix + "ids"], np.int64), np.frombuffer(pair[prefix + "labels"], np.int64), vectors

    (ids, labels, rows), (anchors, own_labels, queries) = opened(""), opened("q_")
    lows, highs = (np.frombuffer(pair[name], np.int64).reshape(len(anchors), -1) for name in ("q_lows", "q_highs"))
    width = min(rows.shape[1], queries.shape[1])
    # Sums below 2^53 are exact in floating point, where products of matrices are fast.
    exact = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(width, 1) < 2**53
    kind = np.float64 if exact else np.int64
    scores = (queries[:, :width].astype(kind) @ rows[:, :width].astype(kind).T).astype(np.int64)
    fits = ((own_labels[:, None] == labels) == same_label) & (anchors[:, None] != ids)
    found = []
    for slot in range(lows.shape[1]):
        query, row = np.nonzero(fits & (scores >= lows[:, slot, None]) & (scores <= highs[:, slot, None]))
        score = scores[query, row]
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        first = np.searchsorted(query, query)
        top = np.arange(len(query)) - first < most
        found.append([anchors[query[top]], np.full(top.sum(), slot, np.int32), ids[row[top]], score[top]])
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "vec_id", "score"])


def _raised(queries: DataFrame, found: DataFrame, most: int) -> DataFrame:
    """Queries whose windows start at the score of the last of ``most`` rows already found in them."""
    last = found.filter(F.col("place") == most).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("known"))
    lows = F.transform("lows", lambda low, i: F.greatest(low, F.coalesce(F.try_element_at("known", i), F.lit(LEAST))))
    return queries.join(last, queries.vec_id == last.anchor_id, "left").withColumn("lows", F.coalesce(lows, "lows")).select(queries.columns)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels below it.

    ``vectors`` has vec_id (distinct), embedding and label; ``anchors`` is a condition on vec_id. A score is the
    inner product of two vectors of whole numbers, floor(``scale`` * component), and must fit 64 bits. Negatives
    score between ``least_percent`` of the positive's score and that score; ties go to the smaller id. Rows
    without a label or with an incomplete vector take no part. An empty table gives an empty result.
    """
    points = stored(whole_vectors(vectors, scale), "whole-vectors")
    search = Searcher(points)

    def all_best(queries: DataFrame, most: int, same_label: bool) -> DataFrame:
        near = stored(search.best(queries, most, same_label, own_leaf=True), "near-rows")
        return stored(search.best(_raised(queries, near, most), most, same_label), "best-rows")

    asked = points.filter(anchors)
    open_window = asked.withColumn("lows", F.array(F.lit(LEAST))).withColumn("highs", F.array(F.lit(MOST)))
    alike = all_best(open_window, positives, True)
    scores = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("place", "score"))).getField("score").alias("highs"))
    # The smallest whole number that is at least the percentage of the score.
    share = F.expr(f"transform(highs, s -> ({least_percent} * s + pmod(-{least_percent} * s, 100)) div 100)")
    below = all_best(asked.join(scores.withColumn("lows", share), "vec_id"), negatives, False)
    return (
        alike.select("anchor_id", (F.col("place") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        .join(below.select("anchor_id", "slot", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")), ["anchor_id", "slot"])
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
