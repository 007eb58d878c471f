"""Near-duplicate documents by word shingles, found with chosen-path trees.

Each document's set of shingles gets 128 minwise tokens. A tree branches documents
by tokens: every node picks two of the 128 positions, and a document goes on
to the child named by its own token at each. Two documents of similarity s agree
on a position with probability s, so similar ones share a leaf of a tree almost
surely, and independent trees close the gap. Leaves propose pairs; full sets confirm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import stored
from adpulse.llm.words import Rolling, distinct, join_texts, mix, small_batches, split_words, windows_within
from adpulse.operators.graph import connected_components

SLICE_BYTES = 512 << 10
TOKENS = 128
CELL = ["place", "ask", "answer"]
MEMBER = ["doc_id", "component", "asks", "n_shingles"]
_SCALES = np.random.default_rng(11).integers(1, 1 << 62, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PICKS = np.random.default_rng(12).integers(1, 1 << 62, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted 64-bit hashes, end to end, and the size of each set.

    A-Z are lower-cased. A text with fewer words is one shingle, a text without words has none.
    """
    words = split_words(join_texts(column, lower=True))
    hashes, firsts = words.hashes(), words.first_word()
    keys, at = windows_within(hashes, words.counts, width)
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    whole = mix(Rolling(hashes).of(firsts[short], firsts[short + 1]) + words.counts[short].astype(np.uint64))
    text = np.concatenate([words.text[at], short])
    order = np.argsort(text, kind="stable")
    text, keys = text[order], np.concatenate([keys, whole])[order]
    ends = np.cumsum(np.bincount(text, minlength=len(column)))
    for low, high in zip(np.append(0, ends[:-1]).tolist(), ends.tolist()):
        keys[low:high].sort()
    new = np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))[: len(keys)]
    return keys[new], np.bincount(text[new], minlength=len(column))


def minwise_tokens(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The low bits of every hash function's least value over each set that is not empty: one row for each."""
    heads = (np.cumsum(sizes) - sizes)[sizes > 0]
    if not len(heads):
        return np.zeros((0, TOKENS), np.uint16)
    return np.stack([np.minimum.reduceat((keys * a) >> np.uint64(32), heads).astype(np.uint16) for a in _SCALES], axis=1)


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, SLICE_BYTES):
            keys, sizes = shingle_sets(batch.column("text"), width)
            heads = np.cumsum(sizes) - sizes
            full = sizes > 0
            tokens: list[bytes | None] = [None] * len(sizes)
            for i, row in zip(np.flatnonzero(full), minwise_tokens(keys, sizes)):
                tokens[i] = row.tobytes()
            sums = np.zeros((2, len(sizes)), np.uint64)
            if full.any():
                sums[0, full] = np.add.reduceat(keys, heads[full])
                sums[1, full] = np.bitwise_xor.reduceat(mix(keys), heads[full])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), pa.array(tokens, pa.binary())],
                ["doc_id", "n_shingles", "set_sum", "set_xor", "tokens"],
            )

    return run


def leaves(tokens: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """The leaf keys that each row of minwise tokens reaches: ``trees * 2**depth`` for each."""
    row = np.arange(len(tokens))[:, None]
    node = np.broadcast_to(mix(np.arange(1, trees + 1).astype(np.uint64)), (len(tokens), trees))
    for _ in range(depth):
        one = (mix(node * _PICKS[0]) % np.uint64(TOKENS)).astype(np.int64)
        two = (one + 1 + (mix(node * _PICKS[1]) % np.uint64(TOKENS - 1)).astype(np.int64)) % TOKENS
        node = np.concatenate([mix(node + mix(tokens[row, i].astype(np.uint64) * np.uint64(TOKENS) + i.astype(np.uint64))) for i in (one, two)], axis=1)
    return node


def _tokens(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, TOKENS)


def _branch(trees: int, depth: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = leaves(_tokens(batch.column("tokens")), trees, depth)
            ids, sizes = (pa.array(np.repeat(batch.column(c).to_numpy(zero_copy_only=False), found.shape[1]), pa.int64()) for c in ("doc_id", "n_shingles"))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64).ravel()), ids, sizes], ["leaf", "doc_id", "n_shingles"])

    return run


def _alike(least: int):
    """Keep pairs whose minwise tokens agree in ``least`` positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = (_tokens(batch.column("tokens")) == _tokens(batch.column("root_tokens"))).sum(axis=1)
            yield batch.select(["root", "doc_id"]).filter(pa.array(same >= least))

    return run


def _confirm(docs: DataFrame, pairs: DataFrame, width: int, percent: int, at_once: int = 500) -> DataFrame:
    """Of distinct ``pairs`` (root, doc_id), those whose full shingle sets are similar enough.

    A root's partners are dealt out in groups of about ``at_once``, each with its own copy of the root.
    """
    groups = pairs.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / at_once).alias("groups"))
    partners = pairs.join(groups, "root").select("root", F.pmod(F.xxhash64("doc_id"), "groups").alias("batch"), F.col("doc_id").alias("member"))
    roots = groups.select("root", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("batch"), F.col("root").alias("member"))
    wanted = partners.unionByName(roots)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, SLICE_BYTES):
            keys, sizes = shingle_sets(batch.column("text"), width)
            ends = np.cumsum(sizes)
            sets = [keys[b - n : b].tobytes() for b, n in zip(ends, sizes)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("root", "batch", "member")), pa.array(sets, pa.binary())], ["root", "batch", "member", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for root, group, member, packed in zip(*(batch.column(i).to_pylist() for i in range(4))):
                keys = np.frombuffer(packed, np.uint64)
                if member == root:
                    at, own = (root, group), keys
                elif at == (root, group):
                    common = len(own) + len(keys) - len(distinct(np.concatenate([own, keys])))
                    if 100 * common >= percent * (len(own) + len(keys) - common):
                        found.append((root, member))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["root", "doc_id"])

    sets = docs.join(wanted, docs["doc_id"] == wanted["member"]).select("root", "batch", "member", "text").mapInArrow(pack, "root long, batch long, member long, shingles binary")
    return (
        sets.repartition("root", "batch")
        .sortWithinPartitions("root", "batch", F.col("member") != F.col("root"))
        .mapInArrow(compare, "root long, doc_id long")
    )


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell as one table, from batches sorted by cell."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in CELL])
        cuts = (np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()
        for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
            piece = batch.slice(low, high - low)
            if held and any(held[0].column(c)[0] != piece.column(c)[0] for c in CELL):
                yield pa.Table.from_batches(held)
                held = []
            if piece.num_rows:
                held.append(piece)
    if held:
        yield pa.Table.from_batches(held)


def _screen(least: int, trees: int, depth: int):
    """Keep a cell's rows that may have a link to another component.

    Minwise tokens of such a pair agree in ``least`` positions. A pair counts only in the first leaf that it shares.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            leaf = cell["place"][0].as_py() & (1 << 64) - 1
            asks, component, tokens = cell["asks"].to_numpy(), cell["component"].to_numpy(), _tokens(cell["tokens"])
            reached = None
            wanted = np.zeros(len(asks), bool)
            others = np.flatnonzero(~asks)
            for i in np.flatnonzero(asks):
                near = others[component[others] != component[i]]
                near = near[(tokens[near] == tokens[i]).sum(axis=1) >= least]
                if len(near):
                    reached = leaves(tokens, trees, depth) if reached is None else reached
                    shared = (reached[near] == reached[i]).argmax(axis=1)
                    near = near[reached[i][shared] == np.uint64(leaf)]
                    wanted[near] = True
                    wanted[i] |= len(near) > 0
            if wanted.any():
                yield from cell.select(["main", *MEMBER]).filter(pa.array(wanted)).combine_chunks().to_batches()

    return run


def _settle(percent: int):
    """Links that join a cell's components, by full shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            asks, component, doc = (cell[c].to_numpy().copy() for c in ("asks", "component", "doc_id"))
            sets = [np.frombuffer(x, np.uint64) for x in cell["shingles"].to_pylist()]
            sizes = np.array([len(x) for x in sets])
            others = np.flatnonzero(~asks & (sizes > 0))
            if not len(others):
                continue
            known, keys = np.unique(np.concatenate([sets[j] for j in others]), return_inverse=True)
            heads = np.cumsum(sizes[others]) - sizes[others]
            links = []
            for i in np.flatnonzero(asks & (sizes > 0)):
                if (component[others] == component[i]).all():
                    continue
                own = np.zeros(len(known) + 1, np.int32)
                at = np.searchsorted(known, sets[i])
                own[at[known[np.minimum(at, len(known) - 1)] == sets[i]]] = 1
                common = np.add.reduceat(own[keys], heads)
                alike = others[100 * common >= percent * (sizes[others] + sizes[i] - common)]
                for j in alike:
                    if component[j] != component[i]:
                        links.append((min(doc[i], doc[j]), max(doc[i], doc[j])))
                        component[component == component[j]] = component[i]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["root", "doc_id"])

    return run


def _packed_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, SLICE_BYTES):
            keys, sizes = shingle_sets(batch.column("text"), width)
            sets = [keys[b - n : b].tobytes() for b, n in zip(np.cumsum(sizes), sizes)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return run


def _in_cells(rows: DataFrame, more: DataFrame, block: int) -> DataFrame:
    """Deal each place's asking and answering members out in blocks, one of each to a cell, with the columns of ``more`` by doc_id."""
    count = lambda kind: F.ceil(F.greatest(F.count_if(kind) / block, F.sum(F.when(kind, F.col("n_shingles"))) / (block * 1024)))
    asks = F.col("asks")
    blocks = stored(rows.groupBy("place").agg(count(asks).alias("asking"), count(~asks).alias("answering")), "cells")
    own = F.pmod(F.xxhash64("doc_id"), F.when(asks, F.col("asking")).otherwise(F.col("answering")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.when(asks, F.col("answering")).otherwise(F.col("asking")) - 1))
    dealt = rows.join(blocks, "place").withColumn("own", own).withColumn("other", other)
    dealt = dealt.withColumn("ask", F.when(asks, F.col("own")).otherwise(F.col("other"))).withColumn("answer", F.when(asks, F.col("other")).otherwise(F.col("own")))
    return dealt.drop("own", "other", "asking", "answering").join(more, "doc_id").repartition(*CELL).sortWithinPartitions(*CELL)


def _links_across(docs: DataFrame, tokens: DataFrame, members: DataFrame, labels: DataFrame, width: int, percent: int, trees: int, depth: int, block: int) -> DataFrame:
    """Links between the components that leaves still hold, found by comparing their members exhaustively.

    Every pair across components has a member outside the leaf's largest component. Those members ask and all members
    answer: first by minwise tokens in each leaf, then those left by full sets, gathered once for all leaves that
    have the same largest component. No pairs are written out, only links that join two components of a cell.
    """
    named = members.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    named = stored(named, "named-members")
    sizes = named.groupBy("leaf", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("leaf").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("components")).where("components > 1")
    named = named.join(stored(mixed.select("leaf", "main"), "mixed-leaves"), "leaf").withColumnRenamed("leaf", "place")
    both = F.when(F.col("component") != F.col("main"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    named = named.withColumn("asks", F.explode(both))

    screened = _in_cells(named, tokens.select("doc_id", "tokens"), block).mapInArrow(_screen(least_agreement(percent), trees, depth), "main long, doc_id long, component long, asks boolean, n_shingles long")
    wanted = stored(screened.withColumnRenamed("main", "place").distinct(), "screened-members")
    sets = docs.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "text").mapInArrow(_packed_sets(width), "doc_id long, shingles binary")
    return stored(_in_cells(wanted, sets, block).mapInArrow(_settle(percent), "root long, doc_id long"), "links-across")


def least_agreement(percent: int) -> int:
    """In how many minwise tokens two sets of that similarity agree at least, but for one pair in some 30,000."""
    share = percent / 100
    return int(TOKENS * (share - 4 * (share * (1 - share) / TOKENS) ** 0.5))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 85, trees: int = 3, depth: int = 4, block: int = 1024) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns (doc_id, n_shingles, component_id, kept), one row for each input row: component_id is the smallest id
    reachable over links, kept marks the document that bears it. Texts without words link with nothing.
    Rows without an id are kept, with no component. Rows that share an id count as one document. Other columns are ignored.

    Equal sets collapse first. Each document is then compared with one other, the smallest of the leaves that it shares
    most often; those links give first components. Leaves that still hold several components are compared exhaustively
    between those, in blocks of ``block`` members.
    With the defaults a pair at the threshold meets in a leaf with a probability above 0.999.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(docs.mapInArrow(_describe(width), "doc_id long, n_shingles long, set_sum long, set_xor long, tokens binary"), "shingle-tokens")
    same = ["n_shingles", "set_sum", "set_xor"]
    linkable = described.where("doc_id is not null and n_shingles > 0")
    firsts = stored(linkable.groupBy(*same).agg(F.min("doc_id").alias("doc_id")), "distinct-sets")
    tokens = linkable.join(firsts, ["doc_id", *same], "left_semi").select("doc_id", "n_shingles", "tokens").dropDuplicates(["doc_id"])
    tokens = stored(tokens, "distinct-tokens")

    reached = tokens.mapInArrow(_branch(trees, depth), "leaf long, doc_id long, n_shingles long")
    roots = stored(reached.groupBy("leaf").agg(F.min("doc_id").alias("root"), F.count(F.lit(1)).alias("members")).where("members > 1").select("leaf", "root"), "leaf-roots")
    members = stored(reached.join(roots, "leaf"), "leaf-members")

    # All texts are shuffled once, to find those that share a leaf; both comparisons read only these. Their ids grow
    # with the documents, so they are merged at every size, never broadcast.
    texts = stored(docs.join(members.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"), "leaf-texts")

    shared = members.where("doc_id != root").groupBy("doc_id", "root").agg(F.count(F.lit(1)).alias("leaves"))
    stars = shared.groupBy("doc_id").agg((-F.max(F.struct("leaves", -F.col("root")))["col2"]).alias("root"))
    stars = stars.join(tokens.select("doc_id", "tokens"), "doc_id").join(tokens.select(F.col("doc_id").alias("root"), F.col("tokens").alias("root_tokens")), "root")
    stars = stored(stars.mapInArrow(_alike(least_agreement(percent)), "root long, doc_id long"), "star-pairs")
    links = stored(_confirm(texts, stars, width, percent), "star-links")
    labels = stored(connected_components(None, links, "root", "doc_id"), "first-components")

    more = _links_across(texts, tokens, members.drop("root"), labels, width, percent, trees, depth, block)
    if not more.isEmpty():
        labels = stored(connected_components(None, links.unionByName(more), "root", "doc_id"), "components")

    # Components by set, stored before the join, so that a set that very many documents share can be split over tasks.
    sets = firsts.join(labels, firsts["doc_id"] == labels["id"], "left").select(*same, F.coalesce("component", "doc_id").alias("component_id"))
    sets = stored(sets, "set-components")
    found = described.drop("tokens").join(sets, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the first by id, of each group of near duplicates. All columns stay.

    Texts are near duplicates from a similarity of ``percent`` on; see ``near_duplicates``. Of rows that share an id one stays. Rows without an id all stay.
    """
    dropped = stored(near_duplicates(docs, percent=percent).where("not kept").select("doc_id").distinct(), "near-copies")
    left = docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(*docs.columns)
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return left
    again = left.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(again)


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` at 85 percent of five-word shingles; see ``near_duplicates``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
