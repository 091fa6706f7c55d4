"""Exact similarity join of n-gram sets over prefix trees, and the groups that its links form.

Shingles are ordered from rare to frequent. Two sets that are alike share a shingle among the first few of
each, so every set enters the tree of each of its first shingles, with the shingles that follow. A walk down a
tree carries the overlap of a set with the path, which all sets below share, and leaves a subtree as soon as the
lengths that remain can't make the set alike to any of them. Sets that are linked already need no further link,
so a first round links sets to the plainest one of their tree, and the walk only looks for links between
different groups. Nothing is capped: each link between two groups is found, or one that connects them as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm import hashing
from jobsift.llm.components import connected_components
from jobsift.storage import arrow_batches, run_dir, ship_package, write_parquet

TEXTS_AT_ONCE = 1000
DEPTH = 8  # levels of a tree below its root
TREE_SETS = 20_000  # a larger tree is cut into parts, each pair of which is walked by a task of its own
WALKS_AT_ONCE = 1_000_000  # pairs of a set and a node, at most, of a block of sets
_END = np.iinfo(np.int64).max


def _least_shared(n: Column, percent: int) -> Column:
    """Shingles that a set of ``n`` shares with any set alike."""
    return F.ceil(n * percent / 100).cast("int")


def _spare(n: Column) -> Column:
    """Shingles that two sets share in their samples, beyond the one they share at least."""
    return F.floor(n / 20).cast("int")


def _sets(words: int, percent: int):
    """Set id, size and sample of each text: the smallest hashes, of which sets alike share a known number."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = hashing.encode(batch.text)
            for a, b in hashing.blocks(texts):
                values, at = hashing.shingle_sets(texts[a:b], words)
                sizes = np.diff(at)
                samples = sizes + (-sizes * percent // 100) + 1 + sizes // 20
                yield pd.DataFrame({
                    "doc_id": batch.doc_id.iloc[a:b].array, "text_key": batch.text_key.iloc[a:b].array,
                    "n_shingles": sizes,
                    "set_id": hashing.set_ids(values, at),
                    "sample": [values[i: i + n].view(np.int64) for i, n in zip(at[:-1], np.minimum(samples, sizes))]})
    return run


def _whole_sets(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = hashing.encode(batch.text)
            for a, b in hashing.blocks(texts):
                values, at = hashing.shingle_sets(texts[a:b], words)
                own = pd.DataFrame({"set_id": hashing.set_ids(values, at), "n": np.diff(at), "shingles": [
                    values[i:j].view(np.int64) for i, j in zip(at[:-1], at[1:])]})
                yield own[own.set_id.to_numpy() == batch.set_id.to_numpy()[a:b]]
    return run


def _with_partners(classes: DataFrame, percent: int) -> DataFrame:
    """The sets that share enough of their sample with others to be alike to one."""
    sampled = classes.select("set_id", "n", F.explode("sample").alias("shingle"))
    common = sampled.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1").select("shingle")
    return (sampled.join(common, "shingle", "left_semi").groupBy("set_id", "n").agg(F.count("*").alias("common"))
            .where(F.col("common") > _spare(_least_shared(F.col("n"), percent))).select("set_id"))


def _ordered(sets: DataFrame, percent: int) -> DataFrame:
    """``(set_id, n, shingles)``: those shingles of each set that others have too, from rare to frequent.

    Frequencies count by powers of two; their number leads the hash, so that plain numbers give the order.
    """
    each = sets.select("set_id", "n", F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    rank = F.floor(F.log2("sets")).cast("long")
    token = F.shiftleft(rank, 57).bitwiseOR(F.shiftrightunsigned("shingle", 7))
    return (each.join(counts, "shingle").groupBy("set_id", "n").agg(F.sort_array(F.collect_list(token)).alias("shingles"))
            .where(F.size("shingles") >= _least_shared(F.col("n"), percent)))


def _trees(sets: DataFrame, percent: int) -> DataFrame:
    """A row for every set and tree it stands in, without trees whose sets another tree holds as well.

    ``left`` counts the shingles from the root on. Of trees with the same sets the first one stays: its root is
    the first shingle that any two of them share.
    """
    first = F.size("shingles") - _least_shared(F.col("n"), percent) + 1
    rows = (sets.select("set_id", "n", "shingles", F.posexplode(F.slice("shingles", F.lit(1), first)).alias("i", "root"))
            .select("root", "set_id", "n", (F.size("shingles") - F.col("i")).alias("left"),
                    F.slice("shingles", F.col("i") + 2, F.lit(DEPTH)).alias("path")))
    plainest = F.min(F.struct((F.col("n") - F.col("left")).alias("lost"), "set_id", "n", "left"))
    trees = (rows.groupBy("root").agg(F.count("*").alias("sets"), F.bit_xor(F.xxhash64("set_id")).alias("same"),
                                      plainest.alias("plain")).where("sets > 1")
             .groupBy("sets", "same").agg(F.min(F.struct("root", "plain")).alias("tree"))
             .select("tree.root", "sets", "tree.plain"))
    return rows.join(trees, "root")


def _alike(shared: Column, n: Column, m: Column, percent: int) -> Column:
    return shared * (100 + percent) >= (n + m) * percent


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets are alike."""
    x, y = (sets.select(F.col("set_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("shingles").alias(f"of_{c}"))
            for c in "ab")
    return (pairs.join(x, "a").join(y, "b")
            .where(_alike(F.size(F.array_intersect("of_a", "of_b")), F.col("n_a"), F.col("n_b"), percent))
            .select("a", "b"))


def walk(tree: np.ndarray, n: np.ndarray, left: np.ndarray, path: np.ndarray, group: np.ndarray, side: np.ndarray,
         percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that can be alike, found by walking every set down the tree it stands in.

    All arrays have a row for each set of each tree; ``path`` holds the shingles after the root, filled up with
    the largest number. Pairs of one ``group`` are left out, and those of one ``side`` unless it is 0.
    """
    depth = path.shape[1]
    order = np.lexsort((*path.T[::-1], tree))
    tree, n, left, path, group, side = (x[order] for x in (tree, n, left, path, group, side))
    same = np.ones(len(tree), dtype=bool)  # as the row before, down to the level
    same[0] = False
    same[1:] = tree[1:] == tree[:-1]
    levels = []
    for d in range(depth + 1):
        if d:
            same = same & np.append(False, path[1:, d - 1] == path[:-1, d - 1])
        start = np.flatnonzero(~same)
        groups = np.minimum.reduceat(group, start), np.maximum.reduceat(group, start)
        levels.append((start, np.append(start[1:], len(tree)), np.minimum.reduceat(n, start),
                       np.maximum.reduceat(left, start), np.where(groups[0] == groups[1], groups[0], -1)))
    roots = np.searchsorted(levels[0][0], np.arange(len(tree)), side="right") - 1
    weight = np.cumsum(levels[0][1][roots] - levels[0][0][roots]) // WALKS_AT_ONCE
    for block in np.split(np.arange(len(tree)), np.flatnonzero(np.diff(weight)) + 1):
        q, node = block, roots[block]
        shared = lost = lost_below = np.zeros(len(q), dtype=np.int64)
        for d in range(depth + 1):
            start, end, least_n, most_left, only = levels[d]
            can = np.minimum(left[q] - lost, most_left[node] - lost_below)
            keep = ((end[node] > q + 1) & (only[node] != group[q])
                    & (can * (100 + percent) >= (n[q] + least_n[node]) * percent))
            q, node, shared, lost, lost_below = (x[keep] for x in (q, node, shared, lost, lost_below))
            last = np.full(len(q), d == depth) | (end[node] - start[node] == 1)
            a = np.maximum(start[node[last]], q[last] + 1)
            count = end[node[last]] - a
            x, below = np.repeat(q[last], count), np.repeat(lost_below[last], count)
            y = np.repeat(a - np.cumsum(count) + count, count) + np.arange(count.sum())
            can = np.minimum(left[x] - np.repeat(lost[last], count), left[y] - below)
            hit = ((group[x] != group[y]) & ((side[x] == 0) | (side[x] != side[y]))
                   & (can * (100 + percent) >= (n[x] + n[y]) * percent))
            yield order[x[hit]], order[y[hit]]
            if d == depth:
                break
            q, node, shared, lost, lost_below = (v[~last] for v in (q, node, shared, lost, lost_below))
            child = np.searchsorted(levels[d + 1][0], start[node])
            count = np.searchsorted(levels[d + 1][0], end[node]) - child
            q, shared, lost_below = (np.repeat(v, count) for v in (q, shared, lost_below))
            node = np.repeat(child - np.cumsum(count) + count, count) + np.arange(count.sum())
            token = path[levels[d + 1][0][node], d]
            own = path[q]
            before = (own < token[:, None]).sum(axis=1)
            found = (own == token[:, None]).any(axis=1) & (token != _END)
            known = (before < depth) | (left[q] <= depth + 1)  # else the set's path ends before the token
            lost, lost_below = before - shared, lost_below + (known & ~found & (token != _END))
            shared = shared + found


def _walks(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def pairs() -> Iterator[pd.DataFrame]:
            rows = pd.concat(held)
            path = np.full((len(rows), DEPTH), _END, dtype=np.int64)
            sizes = rows.path.map(len).to_numpy()
            path[np.arange(DEPTH) < sizes[:, None]] = np.concatenate([np.zeros(0, np.int64), *rows.path])
            ids = rows.set_id.to_numpy()
            tree = np.unique(rows.part.to_numpy(), return_inverse=True)[1]
            group = np.unique(rows.of.to_numpy(), return_inverse=True)[1]
            for x, y in walk(tree, rows.n.to_numpy(), rows.left.to_numpy(), path, group, rows.side.to_numpy(), percent):
                yield pd.DataFrame({"a": ids[x], "b": ids[y]})

        for batch in batches:
            if held and len(batch) and sum(map(len, held)) > TREE_SETS:
                new = np.flatnonzero(batch.part.to_numpy() != held[-1].part.iloc[-1])
                if len(new):
                    held.append(batch.iloc[: new[0]])
                    yield from pairs()
                    held, batch = [], batch.iloc[new[0]:]
            if len(batch):
                held.append(batch)
        if held:
            yield from pairs()
    return run


def links_between(sets: DataFrame, trees: DataFrame, label: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links between sets of different groups; ``label(node, component)`` tells the groups known so far."""
    rows = (trees.drop("plain").join(label.toDF("set_id", "of"), "set_id", "left")
            .withColumn("of", F.coalesce("of", "set_id")))
    open_trees = (rows.groupBy("root").agg(F.min("of").alias("x"), F.max("of").alias("y"), F.min("n").alias("least_n"))
                  .where("x <> y").select("root", "least_n"))
    parts = F.ceil(F.col("sets") / TREE_SETS).cast("int")
    own = F.pmod(F.xxhash64("set_id"), parts).cast("int")
    rows = (rows.join(open_trees, "root").where(_alike(F.col("left"), F.col("n"), F.col("least_n"), percent))
            .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .select(F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("part"),
                    F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
                    .alias("side"), "set_id", "of", "n", "left", "path"))
    # the part of a tree that meets itself stands in no other pair of parts
    pairs = (rows.repartition("part").sortWithinPartitions("part")
             .mapInPandas(_walks(percent), "a binary, b binary")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return write_parquet(_linked(write_parquet(pairs, f"{folder}/pairs"), sets, percent), f"{folder}/links")


@dataclass
class Sets:
    """What the join keeps of a table: its rows, and the sets that share enough shingles with others.

    ``rows`` has ``(doc_id, text_key, n_shingles, set_id)``, ``whole`` all shingles of a set, ``ordered`` those
    that others have too, and ``trees`` the trees in which each set stands.
    """

    rows: DataFrame
    whole: DataFrame
    ordered: DataFrame
    trees: DataFrame
    percent: int
    folder: str


def collect_sets(documents: DataFrame, shingle_words: int, percent: int) -> Sets:
    """Read ``documents(doc_id, text)`` and prepare the join of their shingle sets."""
    spark = documents.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "ngram_join")
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    with arrow_batches(spark, TEXTS_AT_ONCE):
        rows = write_parquet(documents.mapInPandas(_sets(shingle_words, percent), (
            f"doc_id {id_type}, text_key bigint, n_shingles bigint, set_id binary, sample array<bigint>")),
            f"{folder}/rows")
    some = rows.where("n_shingles > 0")
    classes = some.groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first("sample").alias("sample"))
    partnered = write_parquet(_with_partners(classes, percent), f"{folder}/partnered")
    wanted = (some.join(partnered, "set_id", "left_semi").groupBy("set_id")
              .agg(F.min(F.struct("doc_id", "text_key")).alias("row")))
    same = [documents[c].eqNullSafe(wanted.row[c]) for c in ("doc_id", "text_key")]
    with arrow_batches(spark, TEXTS_AT_ONCE):
        whole = write_parquet(
            documents.join(wanted, same[0] & same[1]).select("set_id", "text")
            .mapInPandas(_whole_sets(shingle_words), "set_id binary, n bigint, shingles array<bigint>")
            .dropDuplicates(["set_id"]), f"{folder}/whole")
    ordered = write_parquet(_ordered(whole, percent), f"{folder}/ordered")
    trees = write_parquet(_trees(ordered, percent), f"{folder}/trees")
    return Sets(rows.drop("sample"), whole, ordered, trees, percent, folder)


def connect(sets: Sets, near: DataFrame) -> DataFrame:
    """``(set_id, component, first)`` for every set that is not empty.

    The pairs ``near(a, b)`` are confirmed first; the trees then give the links between the groups that these
    form. ``first`` tells the row of the set with the smallest id, a null id only where there is no other.
    """
    label = connected_components(_linked(near, sets.ordered, sets.percent))
    found = links_between(sets.ordered, sets.trees, label, sets.percent, sets.folder)
    of = label.toDF("node", "of")
    between = (found.join(of.toDF("a", "of_a"), "a", "left").join(of.toDF("b", "of_b"), "b", "left")
               .select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")))
    joined = connected_components(between).toDF("of", "component")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))
    return write_parquet(
        sets.rows.where("n_shingles > 0").groupBy("set_id").agg(first.alias("first"))
        .join(label.toDF("set_id", "of"), "set_id", "left").withColumn("of", F.coalesce("of", "set_id"))
        .join(joined, "of", "left").select("set_id", F.coalesce("component", "of").alias("component"), "first"),
        f"{sets.folder}/named")


def name_groups(rows: DataFrame, named: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for all rows; a group is named by its smallest id."""
    groups = named.groupBy("component").agg(F.min("first").alias("smallest"))
    names = named.join(groups, "component").select("set_id", F.col("smallest.doc_id").alias("component_id"))
    return (rows.where("n_shingles > 0").join(names, "set_id").select("doc_id", "n_shingles", "component_id")
            .union(rows.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")))


def similar_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents(doc_id, text)``.

    Two documents are linked if their sets of distinct ``shingle_words``-word shingles share at least ``percent``
    per cent of their union; a shorter text is one shingle as a whole. ``component_id`` is the smallest ``doc_id``
    reachable over links. Texts without words (null and empty ones too) have an empty set and are linked with
    nothing. Rows with a null id take part, but name a group only if no other row does. Equal rows get equal
    results, other columns are ignored, and no documents give no rows.
    """
    sets = collect_sets(documents, shingle_words, percent)
    near = sets.trees.where((F.col("set_id") != F.col("plain.set_id")) & _alike(
        F.least("left", "plain.left"), F.col("n"), F.col("plain.n"), percent))
    near = near.select(F.col("set_id").alias("a"), F.col("plain.set_id").alias("b")).distinct()
    return name_groups(sets.rows, connect(sets, near))
