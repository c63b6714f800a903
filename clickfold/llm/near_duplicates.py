"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Documents are branched down independent trees. In each tree a document goes
to the child that its smallest shingle under the node's hash function names,
so similar documents tend to stay together and others part. Nodes with few
documents are compared exhaustively, by sketches; links are then confirmed on
the full shingle sets and joined to groups. Where a likely link fails, all
documents that it stood for are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.llm.common import WordHashes, hash_bitmap, may_hold, stored, texts
from clickfold.llm.components import connected_components
from clickfold.session import ship_library
from clickfold.sources.tables import read_table

SIMILARITY = 0.8
#: Hash functions of a sketch. At a similarity of 0.8 an estimate has a standard error of 0.035.
MINIMA = 128
#: Independent trees. A pair at 0.8 stays together in one tree with a chance of 0.74 or more, and parts in all eight once in 50,000.
TREES = 8
#: Documents that are compared exhaustively.
NODE = 48
#: Documents compared exhaustively below the roots. Large leaves keep the trees shallow, and each further level parts some pairs.
LEAF = 256
#: Levels on which a document goes to two children of a large node.
WIDE_LEVELS = 2
#: Estimates below this are no candidates; from the upper one on a link is as good as sure.
CANDIDATE, SURE = 0.66, 0.9
#: Shingles by which full sets are compared at a time.
COLUMNS = 8192

numbers = np.random.default_rng(7)
FACTORS = (numbers.integers(0, 1 << 32, MINIMA, np.uint64) | np.uint64(1)).astype(np.uint32)[:, None]
OFFSETS = numbers.integers(0, 1 << 32, MINIMA, np.uint64).astype(np.uint32)[:, None]
PRIME = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, size: int, table: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is one run."""
    words = table.of(text.lower().split())
    size = min(size, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, np.uint64)
    for offset in range(size):
        total = (total ^ (total >> np.uint64(31))) * PRIME + words[offset:offset + len(total)]
    total ^= total >> np.uint64(29)
    return np.unique(total * PRIME)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    short, best = (hashes >> np.uint64(32)).astype(np.uint32), np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1024):
        best = np.minimum(best, (FACTORS * short[None, at:at + 1024] + OFFSETS).min(axis=1))
    return best


def described(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordHashes()
        for batch in batches:
            counts, keys, minima = [], [], []
            for text in texts(batch, 1):
                own = shingles(text, size, table)
                counts.append(len(own))
                keys.append(xxhash.xxh3_128_digest(own.tobytes()))
                minima.append(sketch(own))
            flat = np.concatenate(minima).view(np.int32) if minima else np.empty(0, np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * MINIMA), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), lists],
                                             names=["id", "n_shingles", "set_key", "minima"])

    return run


def spanning_links(ids: np.ndarray, minima: np.ndarray) -> list[tuple[int, int, int]]:
    """Links (cluster, a, b) that join all documents of a node that candidate pairs join, likeliest first.

    A cluster is named by a hash of its documents. If all its links hold, its
    other pairs can't join anything more; if one fails, they may. Sure links
    count alike and go to the document with the smallest hash, so that
    different nodes give the same ones.
    """
    order = np.argsort(ids.astype(np.uint64) * PRIME, kind="stable")
    ids, minima = ids[order], minima[order]
    alike = np.array([(minima[i] == minima[i + 1:]).mean(axis=1) for i in range(len(ids) - 1)], dtype=object) if len(ids) > 2 else [(minima[:1] == minima[1:]).mean(axis=1)]
    first = np.repeat(np.arange(len(ids) - 1), np.arange(len(ids) - 1, 0, -1))
    second = np.concatenate([np.arange(i + 1, len(ids)) for i in range(len(ids) - 1)])
    value = np.minimum(np.concatenate(alike).astype(np.float64), SURE)
    kept = np.flatnonzero(value >= CANDIDATE)
    kept = kept[np.lexsort((second[kept], first[kept], -value[kept]))]
    group, links = list(range(len(ids))), []
    for a, b in zip(first[kept].tolist(), second[kept].tolist()):
        if group[a] != group[b]:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
            links.append((a, b))
            if len(links) == len(ids) - 1:
                break
    owner = np.array(group)
    names = {g: cluster_name(ids[owner == g]) for g in {group[a] for a, _ in links}}
    return [(names[group[a]], int(ids[a]), int(ids[b])) for a, b in links]


def cluster_name(ids: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(np.sort(ids).tobytes())).view(np.int64))


def link_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = set()
        for row in range(batch.num_rows):
            members = batch.column(0)[row].values
            ids, first = np.unique(members.field("id").to_numpy(zero_copy_only=False), return_index=True)
            minima = members.field("minima").flatten().to_numpy(zero_copy_only=False).reshape(-1, MINIMA)[first]
            if len(ids) > 1:
                found.update(spanning_links(ids, minima))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)], names=["cluster", "a", "b"])


def children(count: str) -> Column:
    """The children of a node that a document goes to. The node and the branch choose the hash function."""
    return F.explode(F.expr(f"transform(sequence(1, {count}), b -> xxhash64(node, b, element_at(minima, 1 + cast(pmod(xxhash64(node, b), {MINIMA}) as int))))"))


def candidate_links(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Likely links (cluster, a, b) between distinct sets (id, minima) in the trees' roots, and the members (node, id) of large ones.

    Documents of a large node are linked within random blocks. If they are much
    alike, this joins most of them, and the node needn't be branched.
    """
    roots = F.array(*(F.struct(F.xxhash64(F.lit(tree), F.col("minima")[tree * (MINIMA // TREES)]).alias("node")) for tree in range(TREES)))
    members = stored(sets.select("id", F.explode(roots).alias("r")).select("r.node", "id"), "tree-members")
    rank = F.struct(F.xxhash64("id"), "id")
    sizes = stored(members.groupBy("node").agg(F.count("*").alias("size"), F.min(rank)["id"].alias("low"), F.max(rank)["id"].alias("high"))
                   .where("size > 1"), "tree-nodes")
    grown = members.join(sizes, "node")
    large = grown.where(F.col("size") > NODE)
    # Two documents meet every other one, the rest meet by chance, anew in each tree.
    blocks = F.ceil(F.col("size") / (NODE - 2)).cast("int")
    own = F.when(F.col("id").isin(F.col("low"), F.col("high")), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("node", "id"), blocks).cast("int")))
    nodes = grown.where(F.col("size") <= NODE).select("node", F.lit(0).alias("block"), "id").unionAll(large.select("node", F.explode(own).alias("block"), "id"))
    full = nodes.join(sets, "id").groupBy("node", "block").agg(F.collect_list(F.struct("id", "minima")).alias("members"))
    return full.select("members").mapInArrow(link_nodes, "cluster long, a long, b long").distinct(), stored(large.select("node", "id"), "large-nodes")


def open_members(leaf: pa.Table) -> pa.Table:
    """(cluster, id) of a leaf's documents that may be linked with a document of another component."""
    leaf = leaf.combine_chunks()
    ids, component = leaf["id"].to_numpy(), leaf["component"].to_numpy()
    minima = np.concatenate([c.flatten().to_numpy() for c in leaf["minima"].chunks]).reshape(-1, MINIMA)
    kept = np.array([((minima[i] == minima).mean(axis=1) >= CANDIDATE)[component != component[i]].any() for i in range(len(ids))], bool)
    ids = np.unique(ids[kept])
    return pa.table({"cluster": pa.array(np.full(len(ids), cluster_name(ids)), pa.int64()), "id": pa.array(ids, pa.int64())})


def branched_clusters(members: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """(cluster, id): documents of large nodes (node, id) that further branching leaves together and that may join components.

    A node whose documents are all joined is done. One in which few documents
    are outside its main component is cut into blocks that each hold those few,
    which loses nothing. All others branch on. After ``WIDE_LEVELS`` levels with two
    children each, a document goes to 1.25 on average: a pair at 0.8 then keeps one common child a level, while the
    members of nodes with less similar documents don't grow in number.
    """
    leaves, level = [], 0
    while not members.isEmpty():
        named = members.join(groups, "id", "left").select("node", "id", F.coalesce("component", "id").alias("component"))
        sizes = named.groupBy("node", "component").agg(F.count("*").alias("n")).groupBy("node").agg(F.sum("n").alias("size"), F.max(F.struct("n", "component")).alias("main"))
        sizes = stored(sizes.where("main.n < size").select("node", "size", (F.col("size") - F.col("main.n")).alias("others"), F.col("main.component").alias("main")), "tree-nodes")
        grown = named.join(sizes, "node")
        fits = (F.col("size") <= LEAF) | (F.col("others") <= LEAF // 2)
        blocks = F.when(F.col("size") <= LEAF, 1).otherwise(F.ceil((F.col("size") - F.col("others")) / (LEAF - F.col("others")))).cast("int")
        own = F.when(F.col("component") == F.col("main"), F.array(F.pmod(F.xxhash64("node", "id"), blocks).cast("int"))).otherwise(F.sequence(F.lit(0), blocks - 1))
        leaves.append(grown.where(fits).select("node", F.explode(own).alias("block"), "id", "component"))
        count = "2" if level < WIDE_LEVELS else "if(pmod(xxhash64(node), 4) = 0, 2, 1)"
        members = stored(grown.where(~fits).select("node", "id").join(sets, "id").select(children(count).alias("node"), "id"), "tree-members")
        level += 1
    if not leaves:
        return members.select(F.col("node").alias("cluster"), "id")
    return reduce(DataFrame.unionAll, leaves).join(sets, "id").groupBy("node", "block").applyInArrow(open_members, "cluster long, id long").distinct()


def confirm(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = ([np.frombuffer(v, np.uint64) for v in batch.column(i).to_pylist()] for i in (2, 3))
            shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)], np.int64)
            total = np.array([len(x) + len(y) for x, y in zip(a, b)], np.int64) - shared
            kept = pa.array(100 * shared >= round(100 * similarity) * total)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(kept), batch.column(1).filter(kept)], names=["a", "b"])

    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two sets have in common."""
    shared = np.zeros((len(sets), len(sets)))
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(copies > 1, np.cumsum(copies > 1) - 1, -1)[place]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        shared += held @ held.T
    return shared


def join_components(similarity: float):
    """Links (a, b) between the components of a cluster's documents, from all pairs of full sets."""
    def run(cluster: pa.Table) -> pa.Table:
        sets = [np.frombuffer(v, np.uint64) for v in cluster["hashes"].to_pylist()]
        component, sizes, shared = cluster["component"].to_numpy(), np.array([len(s) for s in sets]), shared_counts(sets)
        linked = 100 * shared >= round(100 * similarity) * (sizes[:, None] + sizes - shared)
        a, b = np.nonzero(linked & (component[:, None] < component))
        links = np.unique(np.stack([component[a], component[b]]), axis=1)
        return pa.table({"a": pa.array(links[0], pa.int64()), "b": pa.array(links[1], pa.int64())})

    return run


def open_clusters(found: DataFrame, groups: DataFrame) -> DataFrame:
    """(cluster, id) of the clusters in which a likely link failed, so that other pairs may join documents."""
    at = lambda side: groups.select(F.col("id").alias(side), F.col("component").alias(f"{side}_component"))
    parted = ~F.coalesce(F.col("a_component") == F.col("b_component"), F.lit(False))
    failed = found.join(at("a"), "a", "left").join(at("b"), "b", "left").groupBy("cluster").agg(F.count("*").alias("links"), F.max(parted).alias("parted"))
    left = found.join(failed.where("parted and links > 1"), "cluster", "left_semi")
    return left.select("cluster", F.explode(F.array("a", "b")).alias("id")).distinct()


def full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordHashes()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([shingles(t, size, table).tobytes() for t in texts(batch, 1)], pa.binary())], names=["id", "hashes"])

    return run


def sets_of(source: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(id, hashes): the full shingle sets of some of the documents (id, text)."""
    wanted = stored(ids.withColumn("id_key", F.xxhash64("id")), "linked-ids")
    likely = may_hold(source.withColumn("id_key", F.xxhash64("id")), "id_key", hash_bitmap(wanted, "id_key"), "maybe").where("maybe")
    return stored(likely.select("id", "text").mapInArrow(full_sets(size), "id long, hashes binary").join(wanted, "id", "left_semi").dropDuplicates(["id"]), "linked-sets")


def rejoined(groups: DataFrame, clusters: DataFrame, hashes: DataFrame, similarity: float) -> DataFrame:
    """``groups`` (id, component) after all pairs of documents of each cluster (cluster, id) are compared on their full sets."""
    members = clusters.join(groups, "id", "left").select("cluster", "id", F.coalesce("component", "id").alias("component")).join(hashes, "id")
    links = stored(members.groupBy("cluster").applyInArrow(join_components(similarity), "a long, b long").distinct(), "component-links")
    merged = connected_components(links).select(F.col("id").alias("component"), F.col("component").alias("to"))
    alone = merged.select(F.col("component").alias("id"), "component").join(groups, "id", "left_anti")
    return stored(groups.unionByName(alone).join(merged, "component", "left").select("id", F.coalesce("to", "component").alias("component")), "joined-groups")


def near_duplicate_groups(docs: DataFrame, size: int = 5, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked if their sets of ``size``-word shingles have at
    least ``similarity`` of their union in common. ``component_id`` is the
    smallest id that links lead to and ``kept`` marks its row. ASCII letters
    count as lower case. Null and empty texts have no shingles and are linked
    with nothing. Rows that share an id share a group; a row
    without an id names the group it belongs to but isn't kept in it, and
    stays kept if it is alone. Without rows the result is empty. Other columns are ignored.
    """
    ship_library(docs.sparkSession)
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = stored(source.mapInArrow(described(size), "id long, n_shingles long, set_key binary, minima array<int>"), "document-sketches")
    classes = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first"))
    classes = stored(classes.where("first is not null"), "distinct-sets")
    sets = stored(rows.select("id", "minima", "set_key").join(classes.select(F.col("first").alias("id"), "set_key"), ["id", "set_key"])
                  .dropDuplicates(["id"]).select("id", "minima"), "set-sketches")
    likely, large = candidate_links(sets)
    likely = stored(likely, "candidate-links")
    pairs = likely.select("a", "b").distinct()
    hashes = sets_of(source, pairs.select(F.col("a").alias("id")).unionAll(pairs.select("b")).distinct(), size)
    both = pairs.join(hashes.select(F.col("id").alias("a"), F.col("hashes").alias("a_hashes")), "a").join(
        hashes.select(F.col("id").alias("b"), F.col("hashes").alias("b_hashes")), "b")
    links = both.select("a", "b", "a_hashes", "b_hashes").mapInArrow(confirm(similarity), "a long, b long")
    groups = connected_components(links)
    clusters = open_clusters(likely, groups)
    if not large.isEmpty():
        branched = stored(branched_clusters(large, sets, groups), "branched-clusters")
        clusters = clusters.unionAll(branched).distinct()
        hashes = hashes.unionAll(sets_of(source, branched.select("id").distinct().join(hashes, "id", "left_anti"), size))
    groups = rejoined(groups, stored(clusters, "open-clusters"), hashes, similarity)
    named = stored(classes.join(groups, classes["first"] == groups["id"], "left").select("set_key", F.coalesce("component", "first").alias("component_id")), "set-groups")
    found = rows.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.coalesce("component_id", "id"))
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), size=4)
