"""Phrases of two to four words that stand together more often than their parts explain.

Two passes count phrases. The first hashes every phrase to one of many
partitions and merges Misra-Gries summaries there. A summary has room for more
counters than the partition's phrases divided by the least frequency, so no
frequent phrase is lost. What survives becomes a filter of fixed size, and the
second pass counts exactly the phrases that it lets through.

Words are lower-case (A-Z only) and separated by blanks and tabs; phrases never
cross punctuation or line ends. Counts are kept apart by language. Null texts
are empty, a null language is ``und``, equal texts count each time, and invalid
UTF-8 is replaced.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.words import FACTOR, LOWER, WordHashes, mix
from lakeward.session import run_dir

ENDS = b".,;:!?\n\x0b\x0c\r"  # no phrase crosses these
END = b"\xff"  # stands for them; valid UTF-8 never has this byte
TO_WORDS = LOWER.translate(bytes.maketrans(ENDS, END * len(ENDS)))
CHUNK = 2_000_000  # bytes of text whose phrases are hashed at once
LOW_HALF, HALF = np.uint64(0xFFFFFFFF), np.uint64(32)


def _blobs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language, joined up to about ``CHUNK`` bytes."""
    waiting, sizes = defaultdict(list), defaultdict(int)
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text"), strict=True):
            lang, text = lang.as_py(), text.as_py()
            waiting[lang].append(text)
            sizes[lang] += len(text)
            if sizes[lang] >= CHUNK or len(waiting) > 64:  # many languages don't pile up
                for full in [lang] if sizes[lang] >= CHUNK else list(waiting):
                    yield full, END.join(waiting.pop(full))
                    del sizes[full]
    for lang, texts in waiting.items():
        yield lang, END.join(texts)


def _phrases(batches: Iterable[pa.RecordBatch], longest: int) -> Iterator[tuple[str, list[bytes], list[np.ndarray], list[np.ndarray]]]:
    """Per piece of text: language, words, and for each phrase length where phrases end and their hashes."""
    cache = WordHashes()
    end = np.uint64(cache[END])
    for lang, blob in _blobs(batches):
        blob = blob.translate(TO_WORDS).replace(b"\t", b" ").replace(END, b" " + END + b" ")
        salt, at, words = np.uint64(cache[b"\xfe" + lang.encode()]), 0, []
        while at < len(blob):
            cut = blob.find(b" ", at + CHUNK)
            cut = len(blob) if cut < 0 else cut
            before = words[max(0, len(words) - longest + 1) :]  # a long text's phrases go on in its next piece
            words, at = before + blob[at:cut].split(), cut
            hashes, places = cache.of(words), np.arange(len(words))
            run = places - np.maximum.accumulate(np.where(hashes == end, places, -1))
            rolled, ends, found = hashes + salt, [], []
            with np.errstate(over="ignore"):
                for size in range(1, longest + 1):
                    if size > 1:
                        rolled = np.concatenate([rolled[:1], rolled[:-1] * FACTOR + hashes[1:]])
                    new = np.flatnonzero((run >= size) & (places >= len(before)))
                    ends.append(new)
                    found.append(mix(rolled[new] + np.uint64(size)))
            yield lang, words, ends, found


def _cells(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Hash partition (upper half) and counter (lower half) of every phrase."""
    return ((hashes >> HALF) * np.uint64(parts) >> HALF) << HALF | hashes & LOW_HALF


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with summed counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


class Summary:
    """Misra-Gries summary with ``capacity`` counters; ``error`` is the most that any count lacks."""

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.counts = _summed(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        if len(self.keys) > self.capacity:
            lost = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            left = self.counts > lost
            self.keys, self.counts, self.error = self.keys[left], self.counts[left] - lost, self.error + int(lost)

    def frequent(self, least: int) -> np.ndarray:
        """Every key seen ``least`` times, if fewer than ``capacity * least`` keys came in; perhaps others."""
        return self.keys[self.counts + self.error >= least]


SUMMARY = pa.schema([("part", pa.int32()), ("mass", pa.int64()), ("once", pa.binary()), ("more", pa.binary()), ("counts", pa.binary())])


def _summaries(batches: Iterable[pa.RecordBatch], parts: int, longest: int, room: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases by hash partition: keys seen once, and the others with their counts."""

    def flush() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(waiting), return_counts=True)
        edges = np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) << HALF)
        rows = []
        for part, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if a < b:
                key, count = keys[a:b].astype(np.uint32), counts[a:b]
                mass[part] += int(count.sum())
                rows.append((part, None, key[count == 1].tobytes(), key[count > 1].tobytes(), count[count > 1].tobytes()))
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), SUMMARY.types, strict=True)], schema=SUMMARY)

    mass, waiting, size = defaultdict(int), [], 0
    for _, _, _, found in _phrases(batches, longest):
        waiting += [_cells(hashes, parts) for hashes in found]
        size += sum(map(len, found))
        if size >= room:
            yield flush()
            waiting, size = [], 0
    if size:
        yield flush()
    if mass:
        none = pa.nulls(len(mass), pa.binary())
        yield pa.record_batch([pa.array(mass, pa.int32()), pa.array(mass.values(), pa.int64()), none, none, none], schema=SUMMARY)


def _survivors(batches: Iterable[pa.RecordBatch], least: int, bits: int, room: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Every partition's ``bits`` of the filter, compressed; a partition's masses come before its summaries."""

    def passes() -> pa.RecordBatch:
        merge()
        chosen = np.zeros(bits, np.bool_)
        chosen[summary.frequent(least).astype(np.uint64) * np.uint64(bits) >> HALF] = True
        return pa.record_batch([pa.array([part], pa.int32()), pa.array([zlib.compress(np.packbits(chosen), 1)], pa.binary())], names=["part", "passes"])

    def merge() -> None:
        if waiting:
            summary.merge(*map(np.concatenate, zip(*waiting, strict=True)))
            waiting.clear()

    part, summary, waiting, mass = None, None, [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part:
                if summary:
                    yield passes()
                part, summary, mass = row["part"], None, 0
            if row["mass"] is not None:
                mass += row["mass"]
                continue
            summary = summary or Summary(mass // least + 1)
            once, more = np.frombuffer(row["once"], np.uint32), np.frombuffer(row["more"], np.uint32)
            waiting += [(once, np.ones(len(once), np.int64)), (more, np.frombuffer(row["counts"], np.int64))]
            if sum(len(keys) for keys, _ in waiting) >= room:
                merge()
    if summary:
        yield passes()


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, filter_bytes: int = 1 << 25) -> DataFrame:
    """Exact counts ``lang, size, phrase, n`` of all phrases of up to ``longest`` words that occur ``least`` times.

    Size 0 holds each language's number of words. The filter between the passes
    always takes ``filter_bytes``; where frequent phrases fill it, rarer ones are
    counted too and dropped afterwards.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = filter_bytes // parts  # bytes of the filter for each partition
    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).cast("binary").alias("text")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text)
    summaries = texts.mapInArrow(lambda b: _summaries(b, parts, longest), "part int, mass long, once binary, more binary, counts binary")
    by_part = summaries.repartition(parts, "part").sortWithinPartitions("part", F.col("mass").isNull())
    whole = np.zeros((parts, size), np.uint8)
    for row in by_part.mapInArrow(lambda b: _survivors(b, least, size * 8), "part int, passes binary").collect():
        whole[row["part"]] = np.frombuffer(zlib.decompress(row["passes"]), np.uint8)
    shared = spark.sparkContext.broadcast(whole.ravel())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes, bits = shared.value, np.uint64(size * 8)
        for lang, words, ends, found in _phrases(batches, longest):
            sizes, phrases, counts = [0], [b""], [len(ends[0])]
            for length, (end, hashes) in enumerate(zip(ends, found, strict=True), 1):
                cells = _cells(hashes, parts)
                bit = (cells >> HALF) * bits + ((cells & LOW_HALF) * bits >> HALF)
                kept = np.flatnonzero(passes[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8) & 1)
                _, first, n = np.unique(hashes[kept], return_index=True, return_counts=True)
                phrases += [b" ".join(words[last - length + 1 : last + 1]) for last in end[kept[first]].tolist()]
                sizes += [length] * len(first)
                counts += n.tolist()
            columns = [pa.array([lang] * len(sizes)), pa.array(sizes, pa.int32()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())]
            yield pa.record_batch(columns, names=["lang", "size", "phrase", "n"])

    path = run_dir(spark, "phrases")
    counted = texts.mapInArrow(count, "lang string, size int, phrase string, n long").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    counted.filter((F.col("size") == 0) | (F.col("n") >= least)).write.parquet(path)
    return spark.read.parquet(path)


def _first_words(phrase: Column, count: Column) -> Column:
    return F.call_function("substring_index", phrase, F.lit(" "), count)


def _after(phrase: Column, first: Column) -> Column:
    return F.substring(phrase, F.length(first) + 2, F.length(phrase))


def collocations(phrases: DataFrame, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how well their parts predict each other.

    ``phrases`` comes from ``frequent_phrases``. Cutting a phrase gives two parts
    with ``l`` and ``r`` occurrences; the weakest cut's 2,000,000 * a / (l + r),
    rounded down, is the score. A phrase is left out if a longer one holds it in
    ``covered_percent`` of its occurrences or more. Only phrases longer by one word
    need a look: a still longer one is no more frequent than the one between.
    """
    several = phrases.filter("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    part = lambda name, count: phrases.filter("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = several.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("first", _first_words(F.col("phrase"), F.col("k"))).withColumn("rest", _after(F.col("phrase"), F.col("first")))
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)").alias("score")
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    shorter = F.array(_first_words(F.col("phrase"), F.col("size") - 1), _after(F.col("phrase"), F.substring_index("phrase", " ", 1)))
    inner = several.filter("size > 2").select("lang", F.explode(shorter).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.col("longer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * covered_percent
    alone = weakest.join(inner, ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    words = phrases.filter("size = 0").select("lang", F.col("n").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
