"""Exact Jaccard join of documents by their word shingles, reported as groups.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least ``SIMILARITY``. The result names each document's group,
the smallest id that links lead to.

1. *Candidates.* With all shingles in one order, two sets that link share one of
   their first fifths, and ``k`` of their first fifths and ``k`` more. Shingles
   that many documents hold come last in that order. Documents that share fewer
   shingles there are certain not to link, so a passage in common doesn't make
   candidates of long documents that differ otherwise.
2. *Regions.* Candidates are joined as points of a metric space (the Jaccard
   distance is one). Pivots divide a set of documents into Voronoi regions. By
   the triangle inequality, a document can link into another region only if it
   is at most twice the threshold farther from that pivot than from its own, so
   such boundary documents are copied there. Regions are joined recursively,
   until all documents of a region are known to be in one group.

Sets are known by a hash (``node``), so that equal ones count once however many
documents hold them, and only one text of each is compared.
Null and blank texts have no shingles and link with nothing. Documents without
an id are groups of their own, without a group id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.components import connected_components
from lakeward.llm.words import hash_words, lower_words, mix, shingle_hashes
from lakeward.session import run_dir

SIMILARITY = 0.8
SHINGLE = 5
FLUSH_KEYS = 4_000_000
PART_SHINGLES = 4_500_000
PIVOTS = 8
ENTRY = np.dtype([("node", "<i8"), ("size", "<u4"), ("at", "<u4")])  # size of the set, place of the key in it
PAIRED = 32  # sets of one key that are compared in pairs; more are tied in a chain
FREQUENT = 200_000  # shingles whose frequency is told to all tasks


def links(common: int | np.ndarray, one: int | np.ndarray, other: int | np.ndarray):
    """Whether sets of two sizes with so many common elements are similar enough (whole numbers, no rounding)."""
    return 100 * common >= round(100 * SIMILARITY) * (one + other - common)


def text_set(text: pa.Scalar) -> tuple[int | None, np.ndarray]:
    """Node and shingles of a text given as binary; a text without words has no node."""
    import xxhash

    shingles = shingle_hashes(hash_words(lower_words(text.as_py())), SHINGLE)
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64)) if len(shingles) else None, shingles


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text"))


def shingle_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A stored table with ``doc, size, node`` for every text, and ``shingle, n`` for what occurs in several sets of a task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen, waiting = [], set(), 0

        def rows(*columns) -> pa.RecordBatch:
            filled = max(map(len, columns))
            arrays = [pa.array(c, pa.int64()) if len(c) else pa.nulls(filled, pa.int64()) for c in columns]
            return pa.record_batch(arrays, names=["doc", "size", "node", "shingle", "n"])

        def flush() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
            held.clear()
            seen.clear()
            return rows([], [], [], found[n > 1].view(np.int64), n[n > 1])

        for batch in batches:
            sizes, nodes = [], []
            for text in batch.column(1):
                node, shingles = text_set(text)
                sizes.append(len(shingles))
                nodes.append(node)
                if node is not None and node not in seen:
                    seen.add(node)
                    held.append(shingles)
                    waiting += len(shingles)
            yield rows(batch.column(0), sizes, nodes, [], [])
            if waiting >= FLUSH_KEYS:
                yield flush()
                waiting = 0
        yield flush()

    path = run_dir(docs.sparkSession, "shingle-sets")
    _texts(docs, id_col, text_col).mapInArrow(read, "doc long, size long, node long, shingle long, n long").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def frequent_shingles(sets: DataFrame, limit: int) -> np.ndarray:
    """The ``limit`` commonest shingles, rarest first."""
    counts = sets.filter("n IS NOT NULL").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(limit).select("shingle").toArrow()
    return np.array(top.column(0), np.int64).view(np.uint64)[::-1]


def needed_keys(size: int | np.ndarray):
    """How many keys a set of some size must share with one that is at least as large to be its candidate."""
    return 1 + size // 20


def prefix_keys(shingles: np.ndarray, frequent: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The first fifth of a set and the needed keys more; ``frequent`` is sorted and ``rank`` orders its shingles."""
    many = len(shingles) - -(-4 * len(shingles) // 5) + needed_keys(len(shingles))
    if not len(frequent):
        return np.sort(mix(shingles))[:many]
    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
    known = frequent[at] == shingles
    rare = np.sort(mix(shingles[~known]))
    if len(rare) < many:
        rare = np.r_[rare, mix(shingles[known][np.argsort(rank[at[known]])])]
    return rare[:many]


def _find_keys(parts: int, common):
    """Keys of the distinct sets, by part. ``common``: the broadcast frequent shingles."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, keys, size = {}, [], 0  # sets: node and size
        rank = np.argsort(common.value)
        frequent = common.value[rank]

        def flush() -> pa.RecordBatch:
            nonlocal size
            rows = []
            if keys:
                counts, key = [len(k) for k in keys], np.concatenate(keys)
                owner = np.repeat(np.array([(node, n, 0) for node, n in sets.items()], ENTRY), counts)
                owner["at"] = np.concatenate([np.arange(n) for n in counts])
                part = (key % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                part, owner, key = part[order], owner[order], (key[order] >> np.uint64(24)).astype("<u4")
                cuts = [*np.flatnonzero(np.r_[True, part[1:] != part[:-1]]).tolist(), len(part)]
                rows = [(int(part[a]), key[a:b].tobytes(), owner[a:b].tobytes()) for a, b in zip(cuts, cuts[1:], strict=False)]
            size = 0
            sets.clear()
            keys.clear()
            return _rows(rows)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                node, shingles = text_set(text)
                if doc is None or node is None or node in sets:
                    continue
                sets[node] = len(shingles)
                keys.append(prefix_keys(shingles, frequent, rank))
                size += len(keys[-1])
            if size >= FLUSH_KEYS:
                yield flush()
        yield flush()

    return find


def _rows(rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    part, keys, sets = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.record_batch([pa.array(part, pa.int64()), pa.array(keys, pa.binary()), pa.array(sets, pa.binary())], names=["part", "keys", "sets"])


def _shared_keys(table: pa.Table) -> pa.Table:
    """Pairs of sets that may still link, with the number of common keys found here and the number needed.

    Pairs that are tied in any case need none. What stands before the first
    common key of two sets is in one of them only, and two sets that link differ
    in at most a ninth of their joint size, so later keys can't be among the
    needed ones.
    """
    key = np.concatenate([np.zeros(0, "<u4"), *(np.frombuffer(k.as_buffer(), "<u4") for k in table["keys"])])
    entry = np.concatenate([np.zeros(0, ENTRY), *(np.frombuffer(s.as_buffer(), ENTRY) for s in table["sets"])])
    order = np.lexsort((entry["node"], entry["size"], key))
    key, entry = key[order], entry[order]
    new = np.r_[True, (key[1:] != key[:-1]) | (entry[1:] != entry[:-1])][: len(key)]  # several tasks may have met one set
    key, entry = key[new], entry[new]
    node, size, at = entry["node"], entry["size"].astype(np.int64), entry["at"].astype(np.int64)
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, int)
    many = np.repeat(np.diff(np.r_[starts, len(key)]), np.diff(np.r_[starts, len(key)])) > PAIRED
    chained = np.flatnonzero((key[1:] == key[:-1]) & (5 * size[:-1] >= 4 * size[1:]) & many[1:])
    pairs = np.stack([node[chained], node[chained + 1]], axis=1)
    certain = np.unique(np.sort(pairs, axis=1), axis=0)
    pairs, found, needed = [certain], [np.zeros(len(certain), int)], [np.zeros(len(certain), int)]
    few = ~many
    key, node, size, at = key[few], node[few], size[few], at[few]
    held = [np.zeros((0, 3), "<i8")]
    for gap in range(1, PAIRED):
        least = needed_keys(size[:-gap])
        close = (key[gap:] == key[:-gap]) & (5 * size[:-gap] >= 4 * size[gap:])
        rows = np.flatnonzero(close & (9 * (at[gap:] + at[:-gap] - 2 * (least - 1)) <= size[gap:] + size[:-gap]))
        held.append(np.stack([node[rows], node[rows + gap], least[rows]], axis=1))
    held = np.concatenate(held)
    held[:, :2].sort(axis=1)
    held = held[np.lexsort((held[:, 2], held[:, 1], held[:, 0]))]
    new = np.flatnonzero(np.r_[True, (held[1:, :2] != held[:-1, :2]).any(axis=1)]) if len(held) else np.zeros(0, int)
    pairs.append(held[new, :2])
    found.append(np.diff(np.r_[new, len(held)]))
    needed.append(held[new, 2])
    pairs = np.concatenate(pairs)
    columns = (pairs[:, 0], pairs[:, 1], np.concatenate(found), np.concatenate(needed))
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["a", "b", "found", "needed"])


def join_regions(sets: list[np.ndarray], groups: np.ndarray) -> np.ndarray:
    """Merge ``groups`` (a group number per set) along all links between the sets.

    A region whose documents are in one group is done. Otherwise its pivots, from
    the smallest groups, are compared with all its documents, and the others go on
    in the pivots' Voronoi regions, or together where the windows overlap too much.
    A set that has too few elements in common with all others together links with none.
    """
    groups = groups.copy()
    sizes = np.array([len(s) for s in sets])
    elements = np.concatenate(sets)
    elements.sort()
    elements = np.unique(elements[1:][elements[1:] == elements[:-1]])  # those of several sets
    if not len(elements):
        return groups
    codes = []
    for s in sets:
        at = np.minimum(np.searchsorted(elements, s), len(elements) - 1)
        codes.append(at[elements[at] == s].astype(np.uint32))
    marked, shared = np.zeros(len(elements), bool), np.array([len(c) for c in codes])
    waiting = [np.flatnonzero(links(shared, sizes, shared))]
    while waiting:
        region = waiting.pop()
        _, own, members = np.unique(groups[region], return_inverse=True, return_counts=True)
        if len(members) < 2:
            continue
        order = np.argsort(members[own], kind="stable")
        pivots, rest = region[order[:PIVOTS]], region[order[PIVOTS:]]
        elements, starts = np.concatenate([codes[i] for i in region]), np.cumsum(shared[region]) - shared[region]
        distances = np.empty((len(pivots), len(region)))
        for k, pivot in enumerate(pivots):
            marked[codes[pivot]] = True
            common = np.add.reduceat(marked[elements], starts, dtype=np.int64)
            marked[codes[pivot]] = False
            linked = np.append(groups[region[links(common, sizes[pivot], sizes[region])]], groups[pivot])
            groups[np.isin(groups, linked)] = linked.min()
            distances[k] = 1 - common / (sizes[pivot] + sizes[region] - common)
        if len(rest) > 1:
            distances = distances[:, order[PIVOTS:]]
            near = distances <= distances.min(axis=0) + 2 * (1 - SIMILARITY) + 1e-9
            waiting += [rest[w] for w in near] if near.sum() <= 1.5 * len(rest) else [rest]
    return groups


def _join_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least document in the group of each set in some candidate components.

    Rows name a document of a set (``node``) or bring the text of one. Texts pass
    by in a stream; what stays in memory is each distinct set, once.
    """
    components = {}
    for batch in batches:
        component, doc, node = (batch.column(name).to_pylist() for name in ("component", "doc", "node"))
        for row, text in enumerate(batch.column("text")):
            sets, owners = components.setdefault(component[row], ({}, []))
            if node[row] is not None:
                owners.append((doc[row], node[row]))
            elif text.is_valid:
                found, shingles = text_set(text)
                if found is not None:
                    sets.setdefault(found, shingles)
    batch, text = None, None  # regions need the memory
    while components:
        sets, owners = components.popitem()[1]
        places = {node: place for place, node in enumerate(sets)}
        ids, own = np.unique([doc for doc, _ in owners], return_inverse=True)
        place = np.array([places[node] for _, node in owners])
        # a document and its set are one node each way; sets start in the group of their least document
        start = np.full(len(places), len(ids))
        np.minimum.at(start, place, own)
        merged = join_regions(list(sets.values()), start)
        while True:  # documents with several texts tie their sets together
            least = np.full(len(ids), len(ids))
            np.minimum.at(least, own, merged[place])
            tied = merged.copy()
            np.minimum.at(tied, place, least[own])
            names = np.arange(len(ids) + 1)
            np.minimum.at(names, merged, tied)
            if (names[merged] == merged).all():
                break
            merged = names[merged]
        yield pa.record_batch([pa.array(list(sets), pa.int64()), pa.array(ids[merged], pa.int64())], names=["node", "group"])


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sets: DataFrame | None = None) -> DataFrame:
    """``doc, component`` for every document that may link with another; ``id_col`` must hold integers.

    Documents that aren't listed are groups of their own. ``sets``: the documents' ``shingle_sets``, if they are at hand.
    """
    texts = _texts(docs, id_col, text_col)
    sets = shingle_sets(docs, id_col, text_col) if sets is None else sets
    parts = 2 * ((sets.agg(F.sum("size")).first()[0] or 0) // PART_SHINGLES // 2) + 3
    common = docs.sparkSession.sparkContext.broadcast(frequent_shingles(sets, FREQUENT))
    keys = texts.mapInArrow(_find_keys(parts, common), "part long, keys binary, sets binary")
    shared = keys.groupBy("part").applyInArrow(_shared_keys, "a long, b long, found long, needed long")
    edges = shared.groupBy("a", "b").agg(F.sum("found").alias("found"), F.min("needed").alias("needed")).filter("found >= needed")
    held = sets.filter("doc IS NOT NULL AND node IS NOT NULL").select("doc", "node")
    several = held.groupBy("doc").agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a < b").select("doc", "a")
    ties = held.join(several, "doc")  # documents with several texts
    regions = connected_components(edges.select("a", "b").union(ties.select("a", "node")))
    firsts = held.groupBy("node").agg(F.min("doc").alias("doc"), F.count("*").alias("docs"))
    owners = firsts.select("doc", "node").union(ties.select("doc", "node")).join(regions, "node").select("component", "doc", "node")
    compared = texts.join(owners.select("component", "doc").distinct(), "doc").select("component", "doc", F.lit(None).cast("long").alias("node"), "text")
    members = owners.withColumn("text", F.lit(None).cast("binary")).union(compared)
    bucket = F.pmod(F.xxhash64("component"), F.lit(4 * parts)).alias("part")
    joined = members.groupBy(bucket).applyInArrow(_join_components, "node long, group long")
    named = firsts.join(joined, "node", "left").filter("group IS NOT NULL OR docs > 1").select("node", F.coalesce("group", "doc").alias("component"))
    return held.join(named, "node").groupBy("doc").agg(F.min("component").alias("component"))
