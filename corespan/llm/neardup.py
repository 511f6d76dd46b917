"""Near-duplicate documents by a chosen-path join over minwise samples.

Texts with equal shingle sets are one class.  Each tree starts with all
classes and branches them by a minwise token that it selects: classes stay
together while they agree on the tokens chosen so far.  A node that has become
small is compared exhaustively on short sketches; larger ones branch on.  Two
sets of similarity s stay together through d branchings with probability s^d,
so as many independent trees are grown as a pair at the threshold needs to
meet with probability ``RECALL`` in the deepest nodes, the worst case.
Sketches that look close enough make up families, whose members are compared
on their full shingle sets, and confirmed links are joined into components.

A node that stays large down to the last branching is as a rule one family of
near copies.  Its members first meet some representatives and a part of the
others, which links such a family at a cost in proportion to its size.  Only
members that are then still apart from the node's largest component are
compared with everyone else, so no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corespan.llm.components import connected_components
from corespan.llm.shingles import draws, minwise, mix, shingle_sets, text_blocks
from corespan.session import write_job_table

MINIMA = 128
RECALL = 0.999
DEPTH = 5
LEAF = 192
# A sketch compares one byte of each minimum.  Its estimate has a standard
# deviation of 0.036 at a similarity of 0.8; pairs up to four of them below the
# threshold are compared in full.
SLACK = 0.14
# Rows of the filter of ids, with 64 bits each: at most a million small rows are broadcast.
FILTER_WORDS = 1 << 20


def _features(width: int):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, keys, minima, sketches = [], [], [], []
            for data, bounds in text_blocks(texts):
                values, counts = shingle_sets(data, bounds, width)
                found = minwise(values, counts, MINIMA)
                starts = (np.cumsum(counts) - counts)[counts > 0]
                if len(starts):
                    sums = [np.add.reduceat(mix(values ^ seed), starts) for seed in draws(2, 6)]
                    key = np.stack(sums, axis=1)
                row = iter(range(len(starts)))
                for n in counts.tolist():
                    i = next(row) if n else None
                    sizes.append(n)
                    keys.append(None if i is None else key[i].tobytes())
                    minima.append(None if i is None else found[i].view(np.int32))
                    sketches.append(None if i is None else found[i].astype(np.uint8).tobytes())
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(minima, pa.list_(pa.int32())), pa.array(sketches, pa.binary())],
                names=["n_shingles", "set_key", "minima", "sketch"])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "n_shingles long, set_key binary, minima array<int>, sketch binary")


def _sets(width: int):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shingle_sets(data, bounds, width) for data, bounds in text_blocks(texts)]
            sizes = np.concatenate([[0], *[counts for _, counts in parts]])
            values = np.concatenate([np.zeros(0, np.uint64), *[v for v, _ in parts]])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)),
                                           pa.array(values.view(np.int64)))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<long>")


def _branched(classes: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """``node`` and ``member`` of the nodes small enough to compare, and of those still large after ``DEPTH`` branchings.

    The large ones come with the number of their members, ``count``.
    """
    trees = math.ceil(math.log(1 - RECALL) / math.log1p(-min(least, 0.99) ** DEPTH))
    order = np.resize(np.argsort(draws(MINIMA, 100)), (trees, DEPTH)).tolist()
    tokens = [F.struct(F.lit(tree).alias("tree"),
                       F.array(*[F.col("minima")[p] for p in places]).alias("tokens"))
              for tree, places in enumerate(order)]
    paths = classes.select("member", F.explode(F.array(*tokens)).alias("path")).select("member", "path.*")
    rows = paths.select("member", "tree", F.xxhash64("tree", F.col("tokens")[0]).alias("node"))
    found = []
    for depth in range(1, DEPTH + 1):
        sizes = rows.groupBy("node").count().where("count > 1")
        shared = write_job_table(rows.join(sizes, "node"), "path-nodes")
        found.append(shared.where(F.col("count") <= LEAF).select("node", "member"))
        large = shared.where(F.col("count") > LEAF)
        if depth == DEPTH or large.isEmpty():
            break
        if depth == 1:
            large = large.join(paths, ["member", "tree"])
        rows = large.select("member", "tree", "tokens",
                            F.xxhash64("node", F.col("tokens")[depth]).alias("node"))
    small = found[0]
    for leaves in found[1:]:
        small = small.union(leaves)
    return small, large.select("node", "member", "count")


def _with_representatives(large: DataFrame) -> DataFrame:
    """Large nodes dealt into parts of about half a leaf, with a quarter of a leaf of representatives in every part.

    The smallest member is always one of them.  Groups are linked to their
    smallest member, so the parts, and mostly the trees, repeat the same links
    of a family instead of each adding its own.
    """
    smallest = large.groupBy("node").agg(F.min("member").alias("smallest"))
    large = large.join(smallest, "node")
    parts = F.ceil(F.col("count") / (LEAF // 2)).cast("int")
    draw = F.xxhash64("member", "node")
    chosen = (F.col("member") == F.col("smallest")) | (F.pmod(draw, F.col("count")) < LEAF // 4)
    part = F.when(chosen, F.sequence(F.lit(0), parts - 1)).otherwise(
        F.array(F.pmod(F.xxhash64(draw), parts).cast("int")))
    return large.select("node", "member", F.explode(part).alias("part")).select(
        F.xxhash64("node", "part").alias("node"), "member")


def _still_apart(large: DataFrame, components: DataFrame) -> DataFrame:
    """Nodes in which all members outside a large node's main component meet each other and that component.

    Both sides are cut into blocks of half a leaf; pairs of blocks that lie
    within the main component are left out.
    """
    placed = write_job_table(
        large.join(components.withColumnRenamed("node", "member"), "member", "left")
        .select("node", "member", "count", F.coalesce("component", "member").alias("component")), "placed-members")
    sizes = placed.groupBy("node", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("node").agg(F.max(F.struct("size", "component")).alias("main"))
    open_ = placed.join(main, "node").where(F.col("main.size") < F.col("count"))
    half = LEAF // 2
    apart = F.ceil((F.col("count") - F.col("main.size")) / half).cast("int")
    joined = F.ceil(F.col("main.size") / half).cast("int")
    is_main = F.col("component") == F.col("main.component")
    draw = F.xxhash64("member", "node")
    own = F.when(is_main, apart + F.pmod(draw, joined)).otherwise(F.pmod(draw, apart)).cast("int")
    others = F.sequence(F.lit(0), F.when(is_main, apart).otherwise(apart + joined) - 1)
    return open_.select("node", "member", own.alias("own"), F.explode(others).alias("other")).select(
        F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "member")


Adjacency = Callable[[pa.Table], Callable[[int, int], np.ndarray]]


def _sketches_close(least: float) -> Adjacency:
    """Which members of a node may reach the similarity ``least``, by their sketches."""
    def read(rows: pa.Table) -> Callable[[int, int], np.ndarray]:
        sizes = rows["n_shingles"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, MINIMA)

        def close(a: int, b: int) -> np.ndarray:
            same = np.stack([(sketches[a:b] == own).mean(axis=1) for own in sketches[a:b]])
            ratio = np.minimum.outer(sizes[a:b], sizes[a:b]) / np.maximum.outer(sizes[a:b], sizes[a:b])
            return ((same - 1 / 256) / (1 - 1 / 256) >= least - SLACK) & (ratio >= least)

        return close

    return read


def _sets_close(least: float) -> Adjacency:
    """Which members of a group have full sets of similarity ``least`` or more."""
    def read(rows: pa.Table) -> Callable[[int, int], np.ndarray]:
        sets = rows["shingles"].combine_chunks()
        values, bounds = sets.values.to_numpy(), sets.offsets.to_numpy()

        def close(a: int, b: int) -> np.ndarray:
            sizes = np.diff(bounds[a:b + 1])
            _, place, count = np.unique(values[bounds[a]:bounds[b]], return_inverse=True, return_counts=True)
            owner = np.repeat(np.arange(b - a), sizes)[count[place] > 1]
            place = (np.cumsum(count > 1) - 1)[place[count[place] > 1]]
            order = np.argsort(place, kind="stable")
            owner, place = owner[order], place[order]
            shared = np.zeros((b - a, b - a), np.float32)
            columns = int(place[-1]) + 1 if len(place) else 0
            for at in range(0, columns, 4096):
                low, high = np.searchsorted(place, (at, at + 4096))
                holds = np.zeros((b - a, min(4096, columns - at)), np.float32)
                holds[owner[low:high], place[low:high] - at] = 1
                shared += holds @ holds.T
            return shared >= least * (np.add.outer(sizes, sizes) - shared) - 1e-6

        return close

    return read


def _links(rows: DataFrame, adjacency: Adjacency) -> DataFrame:
    """Links ``a``, ``b`` that hold the close members of each ``node`` together.

    All pairs of a node are compared, but a group of n members that are close
    directly or through each other gives n - 1 links to its smallest member,
    not all its pairs.  Nodes that repeat a group repeat its links, which count once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compare(table: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
            ids, close, found = table["member"].to_numpy(), adjacency(table), []
            for a, b in zip([0, *ends[:-1]], ends):
                if b - a < 2:
                    continue
                near, left = close(a, b), np.ones(b - a, bool)
                for root in range(b - a):
                    reached = [root] if left[root] else []
                    left[root] = False
                    for i in reached:
                        new = np.flatnonzero(near[i] & left)
                        left[new] = False
                        reached += new.tolist()
                    if len(reached) > 1:
                        group = np.sort(ids[a + np.array(reached)])
                        found += [(group[0], other) for other in group[1:]]
            pairs = np.sort(np.array(found, np.int64).reshape(-1, 2), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            node = table["node"].to_numpy()
            ends = np.flatnonzero(node[1:] != node[:-1]) + 1
            if len(ends):
                yield compare(table.slice(0, ends[-1]), ends)
                table = table.slice(ends[-1])
            rest = table
        if rest is not None and len(rest):
            yield compare(rest, np.array([len(rest)]))

    together = rows.repartition("node").sortWithinPartitions("node")
    return together.mapInArrow(run, "a long, b long").distinct()


def _confirmed(docs: DataFrame, leaves: DataFrame, families: DataFrame, width: int, least: float) -> DataFrame:
    """Links between members of a family whose full sets are close enough.

    A family small enough to be a leaf is compared as a whole, once.  Members
    of larger ones meet again in the leaves of all trees.
    """
    sizes = families.groupBy("component").count()
    sized = write_job_table(families.join(sizes, "component"), "family-members")
    small = sized.where(F.col("count") <= LEAF).select(F.col("component").alias("node"), F.col("node").alias("member"))
    large = sized.where(F.col("count") > LEAF).select(F.col("node").alias("member"))
    groups = small.union(leaves.join(large, "member").select("node", "member"))
    sets = write_job_table(
        docs.select(F.col("doc_id").alias("member"), "text").join(families.select(F.col("node").alias("member")), "member")
        .select("member", _sets(width)("text").alias("shingles")), "shingle-sets")
    return _links(groups.join(sets, "member").select("node", "member", "shingles"), _sets_close(least))


def _compared(docs: DataFrame, classes: DataFrame, nodes: DataFrame, width: int, least: float) -> DataFrame:
    """Confirmed links between classes that meet in ``nodes``."""
    nodes = write_job_table(nodes, "path-leaves")
    possible = _links(nodes.join(classes.select("member", "n_shingles", "sketch"), "member"), _sketches_close(least))
    return _confirmed(docs, nodes, connected_components(possible), width, least)


def near_duplicates(docs: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Words are runs without ASCII white space, A-Z lower-cased.  Documents are
    linked when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``least``.  ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks the documents that carry it.

    Null texts and texts without words have no shingles and stand alone.  Rows
    that repeat an id count as one document.  A row without an id is kept,
    stands for itself and has no component.  Further columns are ignored.
    """
    features = write_job_table(
        docs.select("doc_id", _features(width)("text").alias("f")).select("doc_id", "f.*"), "shingle-features")
    named = features.where("doc_id is not null and n_shingles > 0")
    first = named.groupBy("set_key").agg(F.min("doc_id").alias("member"))
    classes = write_job_table(
        named.withColumnRenamed("doc_id", "member").join(first, ["set_key", "member"])
        .dropDuplicates(["member", "set_key"]), "shingle-classes")
    small, large = _branched(classes, least)
    links = write_job_table(_compared(docs, classes, small.union(_with_representatives(large)), width, least), "confirmed-links")
    found = connected_components(links)
    if not large.isEmpty():
        apart = write_job_table(_still_apart(large, found), "members-apart")
        if not apart.isEmpty():
            found = connected_components(links.union(_compared(docs, classes, apart, width, least)))
    found = found.withColumnRenamed("node", "member")
    named_classes = first.join(found, "member", "left").select(
        "set_key", F.coalesce("component", "member").alias("component_id"))
    rows = features.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("set_key")).alias("set_key"))
    component = F.coalesce("component_id", "doc_id")
    return (rows.join(named_classes, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("doc_id")).alias("kept")))


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` is not in ``gone``, moving few of the texts that stay.

    A bit filter of bounded size, built from ``gone``, clears most documents
    where they are read.  Only those whose bit is set are joined by id.
    """
    def place(ids):
        hashed = F.xxhash64(ids)
        return F.pmod(hashed, F.lit(FILTER_WORDS)), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int")

    word, bit = place(F.col("doc_id"))
    words = gone.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    word, bit = place(docs["doc_id"])
    marked = docs.join(F.broadcast(words), word == words["word"], "left")
    is_set = F.coalesce(F.getbit(words["bits"], bit), F.lit(0)) == 1
    columns = [docs[f"`{c}`"] for c in docs.columns]
    doubtful = marked.where(is_set).select(columns)
    return marked.where(~is_set).select(columns).union(
        doubtful.join(gone, "doc_id", "left_anti").select([F.col(f"`{c}`") for c in docs.columns]))


def keep_one(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that a kept one stands for; same columns.

    Of rows that repeat an id, one stays; rows without an id all stay.
    """
    judged = write_job_table(near_duplicates(docs, **options), "near-duplicates")
    left = _without(docs, judged.where("not kept").select("doc_id").distinct())
    repeated = write_job_table(judged.where("kept and doc_id is not null").groupBy("doc_id").count()
                               .where("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.isEmpty():
        left = left.join(repeated, "doc_id", "left_anti").union(
            left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return left.select([F.col(f"`{c}`") for c in docs.columns])
