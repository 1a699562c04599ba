"""Prefix trie of conversations: which openings they share, and how many words sharing saves.

Conversations are cut into blocks of a few turns, each named by a digest of
everything up to its end. Blocks are grouped first. Only where conversations with
the same past go on differently is a block taken apart into turns, so most of
the work is on a fraction of the rows.

Totals over a subtree need no walk through it: what a conversation saves is the
opening that it shares with a conversation of smaller id, so a node adds that up
over its members.

Null roles and texts count as empty. Turns come by number, null first, then by
role and by a digest of role and text. Equal rows are turns of their own. A null
conversation id is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.session import run_dir

WORDS = r"[^\x20\x09-\x0D]+"
IDS_APART = 4096  # ids of conversations are joined to text this many at a time


def _blocks(turns: DataFrame, size: int) -> DataFrame:
    """Blocks of up to ``size`` turns: digests up to each turn and running word counts, the count before the block first."""
    kind = "conv_id long, depth int, past binary, nodes array<binary>, words array<long>, ends boolean"
    types = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.bool_()]
    names = ["conv_id", "depth", "past", "nodes", "words", "ends"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, depth, past, nodes, words = None, 0, b"", [], [0]
        for batch in batches:
            made = []
            for row in batch.to_pylist():
                if row["conv_id"] != conv:
                    if nodes:
                        made.append((conv, depth, past, nodes, words, True))
                    conv, depth, past, nodes, words = row["conv_id"], 0, b"", [], [0]
                elif len(nodes) == size:
                    made.append((conv, depth, past, nodes, words, False))
                    depth, past, nodes, words = depth + size, nodes[-1], [], words[-1:]
                nodes.append(hashlib.blake2b((nodes[-1] if nodes else past) + row["said"], digest_size=16).digest())
                words.append(words[-1] + row["n_words"])
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*made, strict=True), types, strict=True)] if made else [pa.array([], t) for t in types], names=names)
        if nodes:
            yield pa.record_batch([pa.array([v], t) for v, t in zip((conv, depth, past, nodes, words, True), types, strict=True)], names=names)

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    thin = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), said.alias("said"), F.regexp_count(text, F.lit(WORDS)).cast("long").alias("n_words"))
    return thin.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "said").mapInArrow(run, kind)


def _steps(blocks: DataFrame) -> DataFrame:
    """Blocks as they are where all conversations with the same past share them, else one row per turn.

    ``node`` names the step's last turn, ``first`` and ``last`` are its depths.
    """
    here = F.element_at("nodes", -1)
    split = blocks.groupBy("past").agg((F.min(here) != F.max(here)).alias("split")).filter("split")
    known = blocks.join(split, "past", "left")
    whole = known.filter("split IS NULL").select(
        "conv_id", here.alias("node"), (F.col("depth") + 1).alias("first"), (F.col("depth") + F.size("nodes")).alias("last"), "words", "ends"
    )
    turn = known.filter("split").select("*", F.posexplode("nodes").alias("at", "node"))
    depth = F.col("depth") + F.col("at") + 1
    ends = F.col("ends") & (F.col("at") == F.size("nodes") - 1)
    return whole.union(turn.select("conv_id", "node", depth, depth, F.slice("words", F.col("at") + 1, 2), ends))


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``conv_id``, in order and comma-joined; a long list is hashed piece by piece."""
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    pieces = ends.groupBy("node", F.expr(f"conv_id div {IDS_APART}").alias("piece")).agg(F.array_join(ids, ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            nodes, digests = [], []
            for row in batch.to_pylist():
                if row["node"] != node:
                    if digest:
                        nodes.append(node)
                        digests.append(digest.hexdigest())
                    node, digest = row["node"], hashlib.sha256(row["ids"].encode())
                else:
                    digest.update(b"," + row["ids"].encode())
            yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])
        if digest:
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    return pieces.repartition("node").sortWithinPartitions("node", "piece").mapInArrow(run, "node binary, ends_sha256 string")


def build(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4) -> DataFrame:
    """One row per node, the textless root included.

    ``turns`` holds ``conv_id, turn, role, text``; ``conversations`` may add ids
    without turns. A node is named by its smallest member ``conv_id`` and its
    ``depth``. ``n_leaves`` and ``saved_tokens`` cover the subtree; ``ends_sha256``
    digests the ids of the conversations that end at the node.
    """
    spark, path = turns.sparkSession, run_dir(turns.sparkSession, "trie")
    stored = lambda df, name: df.write.parquet(f"{path}/{name}") or spark.read.parquet(f"{path}/{name}")
    turns = turns.filter("conv_id IS NOT NULL")
    steps = stored(_steps(stored(_blocks(turns, block), "blocks")), "steps")

    shared = steps.groupBy("node").agg(F.count("*").alias("n"), F.min("conv_id").alias("least"), F.bool_or(~F.col("ends")).alias("goes_on")).filter("n > 1")
    placed = steps.join(shared, "node", "left").withColumns(
        {"n": F.coalesce("n", F.lit(1)), "least": F.coalesce("least", "conv_id"), "goes_on": F.coalesce("goes_on", ~F.col("ends"))}
    )
    placed = stored(placed, "placed")

    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id").filter("conv_id IS NOT NULL"))
    smallest = ids.agg(F.min("conv_id")).first()[0]
    opening = F.struct(F.col("last").alias("depth"), F.element_at("words", -1).alias("words"), F.col("least").alias("with"))
    root = F.struct(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("words"), F.lit(smallest).cast("long").alias("with"))
    joined = ids.distinct().join(
        placed.groupBy("conv_id").agg(
            F.max(F.when(F.col("least") != F.col("conv_id"), opening)).alias("opening"),
            F.bool_or(F.col("ends") & (F.col("least") == F.col("conv_id")) & ~F.col("goes_on")).cast("long").alias("leaf"),
        ),
        "conv_id",
        "left",
    )
    members = stored(joined.select("conv_id", F.coalesce("opening", root).alias("opening"), "leaf"), "members")

    other, goes_on = F.col("conv_id") != F.col("least"), ~F.col("ends")
    branches = goes_on & (~other | (F.col("opening.depth") == F.col("last")))
    several = placed.filter("n > 1").join(members, "conv_id").groupBy("node", "n", "least", "first", "last", "words").agg(
        F.sum(F.when(other, F.col("opening.words")).otherwise(0)).alias("shared"), F.sum("leaf").alias("n_leaves"), F.count_if(branches).alias("n_children")
    )
    alone = placed.filter("n = 1").select("node", "n", "least", "first", "last", "words", F.lit(0), F.lit(1), F.col("goes_on").cast("long"))
    groups = several.union(alone).join(members.select(F.col("conv_id").alias("least"), "opening"), "least")
    groups = groups.join(_id_digests(steps.filter("ends").select("node", "conv_id")), "node", "left")

    nodes = groups.select("*", F.posexplode(F.slice("words", 1, F.size("words") - 1)).alias("at", "before"))
    depth, final, nobody = F.col("first") + F.col("at"), F.col("first") + F.col("at") == F.col("last"), F.sha2(F.lit("").cast("binary"), 256)
    above = F.when((F.col("at") == 0) & (F.col("opening.depth") == F.col("first") - 1), F.col("opening.with")).otherwise(F.col("least"))
    below = nodes.select(
        F.col("least").alias("conv_id"),
        depth.cast("long").alias("depth"),
        above.alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.when(final, F.col("n_children")).otherwise(1).alias("n_children"),
        "n_leaves",
        (F.col("shared") - (F.col("n") - 1) * F.col("before")).alias("saved_tokens"),
        F.when(final, F.coalesce("ends_sha256", nobody)).otherwise(nobody).alias("ends_sha256"),
    )

    silent = _id_digests(members.filter("leaf IS NULL").select(F.lit(b"").alias("node"), "conv_id"))
    top = members.groupBy(F.lit(b"").alias("node")).agg(
        F.min("conv_id").alias("conv_id"),
        F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if(F.col("leaf").isNotNull() & (F.col("opening.depth") == 0)).alias("n_children"),
        F.greatest(F.sum("leaf"), F.lit(1)).alias("n_leaves"),
        F.sum("opening.words").alias("saved_tokens"),
    )
    return top.join(silent, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)).drop("node").union(below)
