"""Ranked lexical search: the documents that match each query text best, by term frequency and rarity.

One pass over the texts keeps, for each document, only the terms that some query has. These short vectors
then go into frequency-pattern trees: terms are ordered by document frequency, rarest first, and documents that begin
with the same terms share a path. The largest frequencies and the smallest length norm below a node bound the
score of every document there, so a depth-first search leaves out a subtree for each query whose best scores it can't reach.
All queries walk a tree together, as columns of one array. Rare terms come first because they weigh
most: bounds fall quickly where a query's rare terms are missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.words import distinct, join_texts, small_batches, split_words
from adpulse.session import stored

SLICE_BYTES = 4 << 20
#: Text bytes and queries that are searched for together: their terms and weights are held by every task.
BLOCK_BYTES, BLOCK_QUERIES = 256 << 10, 256
#: Documents of a tree, and the size from which a subtree is scored document by document.
TREE_ROWS, LEAF_ROWS = 20_000, 4
LAST_ID = (1 << 63) - 1
#: Bytes that part terms: all of ASCII but digits and letters.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
VECTORS = "doc_id long, n long, terms binary, times binary"


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed terms of some texts, the text of each, and the number of terms in each text."""
    words = split_words(join_texts(column, lower=True), _BREAKS)
    return words.hashes(), words.text, words.counts


def _counted(text: np.ndarray, term: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, term) pairs in order, and how often each occurs."""
    pair, times = np.unique(text.astype(np.int64) * terms + term, return_counts=True)
    return *np.divmod(pair, terms), times


class QueryBlock:
    """Some query texts: their distinct terms and how often each query has each term."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        hashes, text, _ = _terms(pa.array(texts, pa.string()))
        self.ids = ids
        self.terms = distinct(hashes)
        text, term, times = _counted(text, np.searchsorted(self.terms, hashes), max(len(self.terms), 1))
        self.times = np.zeros((len(self.terms), len(ids)), np.int64)
        self.times[term, text] = times

    def vectors(self, column: pa.Array) -> tuple[np.ndarray, list[bytes], list[bytes]]:
        """Each text's number of terms, and which of the queries' terms it has how often."""
        hashes, text, counts = _terms(column)
        place = np.searchsorted(self.terms, hashes)
        known = place < len(self.terms)
        known[known] = self.terms[place[known]] == hashes[known]
        text, term, times = _counted(text[known], place[known], max(len(self.terms), 1))
        cuts = np.searchsorted(text, np.arange(len(column) + 1))
        term, times = term.astype(np.int32), times.astype(np.int32)
        return counts, *([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for x in (term, times))


class Search:
    """The best documents so far for each query, filled tree by tree."""

    def __init__(self, weights: np.ndarray, rank: np.ndarray, documents: int, all_terms: int, most: int):
        """``weights`` (term by rank, query) are weights times repeats; ``rank`` gives each term's place, rarest first."""
        self.weights, self.rank, self.documents, self.all_terms, self.most = weights, rank, documents, all_terms, most
        self.best: list[list[tuple[int, int]]] = [[] for _ in range(weights.shape[1])]
        self.least = np.ones(weights.shape[1], np.int64)

    def norms(self, sizes: np.ndarray) -> np.ndarray:
        return 75 + 25 * sizes * self.documents // max(self.all_terms, 1)

    @staticmethod
    def gain(times: np.ndarray, norm: np.ndarray | int) -> np.ndarray:
        """What a term adds for each unit of weight: it grows with its frequency and falls with the norm."""
        return 1_000_000_000 * times // (1000 * times + 12 * norm)

    def add_tree(self, ids: np.ndarray, sizes: np.ndarray, terms: list[bytes], times: list[bytes]) -> None:
        """Search the documents ``ids``, given their sizes and vectors; one without a query's term scores 0."""
        ranked = []
        for i, (a, b) in enumerate(zip(terms, times)):
            if a:
                place = self.rank[np.frombuffer(a, np.int32)]
                order = np.argsort(place)
                # Big-endian bytes sort as the sequence of terms does.
                ranked.append((place[order].astype(">i4").tobytes(), i, np.frombuffer(b, np.int32)[order].astype(np.int64)))
        if not ranked:
            return
        ranked.sort(key=lambda x: x[:2])
        paths = [np.frombuffer(x[0], ">i4").astype(np.int64) for x in ranked]
        rows = np.array([x[1] for x in ranked])
        often = [x[2] for x in ranked]
        ids, norms = ids[rows], self.norms(sizes[rows])
        shared = np.zeros(len(paths), np.int64)
        for i in range(1, len(paths)):
            n = min(len(paths[i - 1]), len(paths[i]))
            differ = paths[i - 1][:n] != paths[i][:n]
            shared[i] = differ.argmax() if differ.any() else n
        # The most that the terms from each rank on can add in this tree.
        peak = np.zeros(len(self.weights), np.int64)
        for path, x in zip(paths, often):
            peak[path] = np.maximum(peak[path], x)
        rest = np.zeros((len(self.weights) + 1, self.weights.shape[1]), np.int64)
        rest[:-1] = np.cumsum((self.weights * self.gain(peak, norms.min())[:, None])[::-1], axis=0)[::-1]

        # Subtrees as (first document, end, terms on the path so far, bound of these terms, queries still in the race).
        stack = [(0, len(paths), 0, np.zeros(self.weights.shape[1], np.int64), np.arange(self.weights.shape[1]))]
        while stack:
            low, high, depth, bound, queries = stack.pop()
            common = len(paths[low]) if high == low + 1 else int(shared[low + 1 : high].min())
            if common > depth:
                new = paths[low][depth:common]
                most = np.max([x[depth:common] for x in often[low:high]], axis=0)
                bound = bound + self.gain(most, norms[low:high].min()) @ self.weights[new][:, queries]
            after = paths[low][common - 1] + 1 if common else 0
            alive = bound + rest[after, queries] >= self.least[queries]
            if not alive.any():
                continue
            bound, queries = bound[alive], queries[alive]
            if high - low <= LEAF_ROWS or common == len(paths[high - 1]):
                for i in range(low, high):
                    scores = self.gain(often[i], norms[i]) @ self.weights[paths[i]][:, queries]
                    for k in np.flatnonzero(scores >= self.least[queries]):
                        self._offer(int(queries[k]), int(scores[k]), int(ids[i]))
            else:
                cuts = [low, *(low + 1 + np.flatnonzero(shared[low + 1 : high] == common)).tolist(), high]
                stack += [(a, b, common, bound, queries) for a, b in zip(cuts, cuts[1:])]

    def _offer(self, query: int, score: int, doc_id: int) -> None:
        best = self.best[query]
        if len(best) < self.most:
            heappush(best, (score, -doc_id))
        else:
            heappushpop(best, (score, -doc_id))
        if len(best) == self.most:
            self.least[query] = max(best[0][0], 1)


def _query_blocks(queries: DataFrame) -> Iterator[QueryBlock]:
    """``queries`` (item_id, text) in blocks of about ``BLOCK_BYTES``, so that neither the driver nor a task holds all."""
    items = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    n, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(-(-n // BLOCK_QUERIES), -(-size // BLOCK_BYTES))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            yield QueryBlock([r[0] for r in rows], [r[1] for r in rows])


def _search_block(docs: DataFrame, block: QueryBlock, most: int) -> DataFrame:
    """(item, doc_id, score): at least the ``most`` best documents of each query of ``block``, by its place in it."""

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, SLICE_BYTES):
            counts, terms, times = block.vectors(batch.column("text"))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(terms, pa.binary()), pa.array(times, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    vectors = stored(docs.mapInArrow(restrict, VECTORS), "term_vectors")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(block.terms), np.int64)
        for batch in batches:
            for terms in batch.column("terms").to_pylist():
                found[np.frombuffer(terms, np.int32)] += 1
        term = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(found[term])], ["term", "df"])

    documents, all_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(block.terms), np.int64)
    for term, n in vectors.select("terms").mapInArrow(holders, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        df[term] = n
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
    order = np.lexsort((block.terms, df))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    weights = (weight[:, None] * block.times)[order]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(weights, rank, documents, all_terms, most)
        for batch in batches:
            for low in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(low, TREE_ROWS)
                ids, sizes = (part.column(c).fill_null(LAST_ID).to_numpy(zero_copy_only=False) for c in ("doc_id", "n"))
                found.add_tree(ids, sizes, part.column("terms").to_pylist(), part.column("times").to_pylist())
        rows = [(i, -doc, score) for i, best in enumerate(found.best) for score, doc in best]
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])

    return vectors.mapInArrow(search, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best ``docs`` (doc_id, text) for each of ``queries`` (item_id, text): (item_id, rank, doc_id, score).

    Terms are runs of ASCII letters (case ignored), digits and characters beyond ASCII. A query's repeated terms count each time. Rank 1 is
    best and equal scores go by ``doc_id``, rows without one last. Documents that share no term with a query, and queries
    without terms (null or empty texts), have no rows. Repeated query rows count once; repeated documents each count.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _query_blocks(queries):
        # One row a query of the block, which has BLOCK_QUERIES of them or so.
        names = docs.sparkSession.createDataFrame(list(enumerate(block.ids)), "item long, item_id long")
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
        ranked = _search_block(docs, block, most).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        doc_id = F.when(F.col("doc_id") != LAST_ID, F.col("doc_id")).alias("doc_id")
        found = found.unionByName(ranked.join(F.broadcast(names), "item").select("item_id", "rank", doc_id, "score"))
    return found


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best ``documents`` for each ``benchmark`` item; see ``best_documents``."""
    return best_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
