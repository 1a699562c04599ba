"""Language-model scores from Brown's class-based bigrams.

Every word has a class of its own choice: the one that makes the words beside it
likeliest. The commonest words are dealt by exchange clustering; then all words
move in sweeps by the classes of their neighbours. A text's probability is the
product of class transitions and of each word's share of its class.

Counts and classes of the ``common`` words are broadcast. Those of rarer words,
whose number grows with the corpus, stay in a table and are joined.

Texts are lower-cased (A-Z) and end with one end token. Null texts are empty and
consist of that token. Words that training has not seen have count 0 in the class
that holds the most rare words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.words import lower_words
from lakeward.session import run_dir

END = b"\n"  # no word holds white space
AT_ONCE = 250_000  # words that are looked up together
PARTS = 256  # shares of the common words; a task adds up the neighbours of whole shares


@dataclass(frozen=True)
class Settings:
    """``common``: words with broadcast counts; ``first``: words dealt by exchange at the start; ``rounds`` of rare words."""

    common: int = 100_000
    first: int = 512
    classes: int = 24
    sweeps: int = 12
    rounds: int = 2


@dataclass
class Model:
    rare: DataFrame  # word, n, class: every training word that is not common
    tokens: int
    distinct: int
    common: dict[bytes, tuple[int, int]]  # count and class
    unseen: int  # class of words without a count
    class_log: np.ndarray  # log10 of what a word's count + 1 is divided by
    transition: np.ndarray


def coded_texts(texts: Iterable[pa.Scalar], known: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words of each text and the end token, with their places in ``known`` (-1 if they aren't there)."""

    def coded(held: list[list[bytes]]) -> Iterator[tuple[list[bytes], np.ndarray]]:
        found = pc.index_in(pa.array(list(chain.from_iterable(held)), pa.binary()), value_set=known)
        codes = found.fill_null(-1).to_numpy().astype(np.int64)
        return zip(held, np.split(codes, np.cumsum([len(words) for words in held])[:-1]))

    held, size = [], 0
    for text in texts:
        held.append([*lower_words(text.as_py()), END])
        size += len(held[-1])
        if size >= AT_ONCE:
            yield from coded(held)
            held, size = [], 0
    if held:
        yield from coded(held)


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``word, n`` over all texts, the end token included; summed per task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        pack = lambda: pa.record_batch([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])
        for batch in batches:
            for value in batch.column(0):
                seen.update(lower_words(value.as_py()))
                seen[END] += 1
                if len(seen) > 500_000:
                    yield pack()
                    seen.clear()
        yield pack()

    return docs.select(F.col(text).cast("binary")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pack_links(links: np.ndarray, n: np.ndarray) -> bytes:
    """Sorted links and their counts in planes that compress well: gaps in pieces of 16 bits, counts below 255 in a byte."""
    gaps = np.diff(links, prepend=0)
    pieces = ((gaps >> shift & 0xFFFF).astype(np.uint16) for shift in (0, 16, 32))
    planes = [np.array([len(links)]), *pieces, np.minimum(n, 255).astype(np.uint8), n[n >= 255].astype(np.int64)]
    return b"".join(plane.tobytes() for plane in planes)


def unpack_links(packed: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
    plane = lambda kind, start, count=-1: np.frombuffer(packed.as_buffer(), kind, count, start)
    size = int(plane(np.int64, 0, 1)[0])
    low, middle, high = plane(np.uint16, 8, 3 * size).reshape(3, size)
    n = plane(np.uint8, 8 + 6 * size, size).astype(np.float64)
    large = np.flatnonzero(n == 255)
    if len(large):
        n[large] = plane(np.int64, 8 + 7 * size)
    return np.cumsum(low + (middle.astype(np.int64) << 16) + (high.astype(np.int64) << 32)), n


def contexts(docs: DataFrame, text: str, codes: dict[bytes, int]) -> DataFrame:
    """Neighbouring words; a text begins after an end token.

    Each rare ``word`` has a row for every place, with the codes of the common words beside it (-1 for a rare word) and
    the rare word that comes ``next``, if any. Neighbours that are both common come as packed ``links`` of their ``part``:
    a link is a word's code times twice the number of codes, plus the code of a word after it or, behind those, before it.
    """
    size, shared = max(len(codes), 1), docs.sparkSession.sparkContext.broadcast(codes)
    schema = "word binary, before int, after int, next binary, part int, links binary"
    kinds = [pa.binary(), pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.binary()]

    def pack(columns: list) -> pa.RecordBatch:
        filled = max(map(len, columns))
        arrays = [pa.array(c, kind) if len(c) else pa.nulls(filled, kind) for c, kind in zip(columns, kinds)]
        return pa.record_batch(arrays, names=["word", "before", "after", "next", "part", "links"])

    def linked(pairs: list[np.ndarray]) -> pa.RecordBatch:
        pair, n = np.unique(np.concatenate(pairs), return_counts=True)
        before, after = pair // size, pair % size
        links = np.concatenate([before * 2 * size + after, after * 2 * size + size + before])
        part = np.concatenate([before, after]) % PARTS
        order = np.argsort(part * (2 * size * size) + links)
        links, n, ends = links[order], np.tile(n, 2)[order], np.cumsum(np.bincount(part, minlength=PARTS))
        pieces = [(i, slice(ends[i - 1] if i else 0, ends[i])) for i in np.unique(part).tolist()]
        return pack([[], [], [], [], [i for i, _ in pieces], [pack_links(links[s], n[s]) for _, s in pieces]])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rare, pairs, held = pa.array(list(shared.value), pa.binary()), ([], [], [], []), [], 0
        for words, right in coded_texts((value for batch in batches for value in batch.column(0)), known):
            left = np.r_[right[-1], right[:-1]]
            both = (left >= 0) & (right >= 0)
            pairs.append(left[both] * size + right[both])
            at = np.flatnonzero(right < 0)
            after = right[at + 1].tolist()
            rare[0].extend(words[i] for i in at.tolist())
            rare[1].extend(left[at].tolist())
            rare[2].extend(after)
            rare[3].extend(words[i + 1] if follower < 0 else None for i, follower in zip(at.tolist(), after))
            held += len(words)
            if held > 1_000_000:
                yield pack([*rare, [], []])
                yield linked(pairs)
                rare, pairs, held = ([], [], [], []), [], 0
        if pairs:
            yield pack([*rare, [], []])
            yield linked(pairs)

    return docs.select(F.col(text).cast("binary")).mapInArrow(find, schema)


def rare_neighbours(found: DataFrame) -> DataFrame:
    """``word, n, befores, afters``: how often each rare word occurs, and the codes of the common words beside it."""

    def gathered(places: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
        columns = [places.column(0).take(pa.array(starts)), pa.array(np.diff(np.r_[starts, len(places)]))]
        for side in (1, 2):
            codes = places.column(side).to_numpy()
            common = codes >= 0
            ends = np.r_[0, np.cumsum(common)][np.r_[starts, len(places)]]
            columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes[common], pa.int32())))
        return pa.record_batch(columns, names=["word", "n", "befores", "afters"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pa.concat_batches([rest, batch])
            if not len(rows):
                continue
            word = rows.column(0)
            new = pc.not_equal(word[1:], word[:-1]).to_numpy(zero_copy_only=False).astype(bool)
            starts = np.flatnonzero(np.r_[True, new])
            last = int(starts[-1])  # the next batch may go on with this word
            if last:
                yield gathered(rows[:last], starts[:-1])
            rest = rows[last:]
        if rest is not None:
            yield gathered(rest, np.array([0]))

    places = found.filter("word IS NOT NULL").select("word", "before", "after").repartition("word").sortWithinPartitions("word")
    return places.mapInArrow(gather, "word binary, n long, befores array<int>, afters array<int>")


def summed_links(found: DataFrame) -> DataFrame:
    """Packed ``links``; repeats in a part are added up as far as memory allows."""

    def summed(links: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        every = np.concatenate(links)
        order = np.argsort(every, kind="stable")
        every = every[order]
        starts = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
        return every[starts], np.add.reduceat(np.concatenate(counts)[order], starts)

    def packed(whole: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array([pack_links(whole, total)], pa.binary())], names=["links"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, held, last = [], [], 0, None
        for batch in batches:
            for part, some in zip(batch.column(0).to_pylist(), batch.column(1)):
                if links and (part != last or held > 1_000_000):
                    whole, total = summed(links, counts)
                    links, counts, held = [whole], [total], len(whole)
                    if part != last or held > 500_000:
                        yield packed(whole, total)
                        links, counts, held = [], [], 0
                more, n = unpack_links(some)
                links.append(more)
                counts.append(n)
                held, last = held + len(more), part
        if links:
            yield packed(*summed(links, counts))

    parts = found.filter("part IS NOT NULL").select("part", "links").repartition("part").sortWithinPartitions("part")
    return parts.mapInArrow(add, "links binary")


def _summed(rows: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """A table from rows of ``slot, n``; it has as many numbers as ``shape`` says, whatever the corpus."""
    found = rows.toArrow()
    return np.bincount(found["slot"].to_numpy(), found["n"].to_numpy(), shape[0] * shape[1]).reshape(shape)


def _nonzero(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    slots = np.flatnonzero(total)
    return slots, total[slots].astype(np.int64)


def _packed(total: np.ndarray) -> pa.RecordBatch:
    """A task's whole table in one row, since millions of rows would take longer than the counting."""
    return pa.record_batch([pa.array([column.tobytes()], pa.binary()) for column in _nonzero(total)], names=["slots", "n"])


def _unpacked(rows: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The sum of the tasks' packed tables."""
    total, found = np.zeros(shape[0] * shape[1]), rows.toArrow()
    for slots, n in zip(found["slots"], found["n"]):
        total[np.frombuffer(slots.as_buffer(), np.int64)] += np.frombuffer(n.as_buffer(), np.int64)
    return total.reshape(shape)


def beside_common(links: DataFrame, old: np.ndarray, new: np.ndarray, classes: int) -> np.ndarray:
    """How the counts of classes beside each common word change when the common words go from ``old`` to ``new`` classes.

    Per word, the classes that come after it, then those before it. Words whose class stays aren't counted again. A class of
    -1 is unknown, so that changes from unknown classes are full counts.
    """
    size, width = len(new), 2 * classes
    moved = np.tile(old != new, 2)
    slots = [np.r_[kind, np.where(kind < 0, -1, kind + classes)] for kind in (old, new)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * width)
        for batch in batches:
            for some in batch.column(0):
                link, n = unpack_links(some)
                word = link // (2 * size)
                near = link - word * (2 * size)
                hit = np.flatnonzero(moved[near])
                word, near, n = word[hit] * width, near[hit], n[hit]
                for slot, sign in zip(slots, (-1, 1)):
                    kind = slot[near]
                    known = kind >= 0
                    np.add.at(total, word[known] + kind[known], sign * n[known])
        yield _packed(total)

    return _unpacked(links.mapInArrow(count, "slots binary, n binary"), (size, width))


def among_first(links: DataFrame, size: int, first: int) -> np.ndarray:
    """How often each of the ``first`` commonest words follows another of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(first * first)
        for batch in batches:
            for some in batch.column(0):
                link, n = unpack_links(some)
                word, near = np.divmod(link, 2 * size)
                hit = (word < first) & (near < first)
                np.add.at(total, word[hit] * first + near[hit], n[hit])
        yield _packed(total)

    return _unpacked(links.mapInArrow(count, "slots binary, n binary"), (first, first))


def beside_rare(rare: DataFrame, size: int, classes: int) -> np.ndarray:
    """Per common word, how often rare words of each class come after it, then before it."""
    width = 2 * classes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * width)
        for batch in batches:
            kind = batch.column(0).to_numpy()
            for column, shift in ((1, 0), (2, classes)):  # a word after the common one, or before it
                codes = batch.column(column)
                slots = codes.flatten().to_numpy().astype(np.int64) * width + shift + np.repeat(kind, codes.value_lengths().to_numpy())
                np.add.at(total, slots, 1.0)
        yield pa.record_batch(list(map(pa.array, _nonzero(total))), names=["slot", "n"])

    rows = rare.select("class", "befores", "afters").mapInArrow(count, "slot long, n long")
    return _summed(rows.groupBy("slot").agg(F.sum("n").alias("n")), (size, width))


def likeness(pairs: np.ndarray) -> np.ndarray:
    """What one neighbour adds to the log likelihood of a word in each class: a row per class after it, then before it."""
    smooth = pairs + 0.1
    after = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    before = np.log(smooth / smooth.sum(axis=0, keepdims=True))
    return np.concatenate([after.T, before])


def class_pairs(class_of: np.ndarray, near: np.ndarray, far: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """How often one class follows another, over all neighbours in the corpus whose classes are known."""
    classes, known = len(rare), class_of >= 0
    member = np.eye(classes)[class_of[known]]
    return member.T @ (near + far)[known, :classes] + far[known, classes:].T @ member + rare


def choose_rare(words: DataFrame, class_of: np.ndarray, gains: np.ndarray) -> DataFrame:
    """``words`` with the ``class`` that fits their neighbours best; ``far`` has the class slots of rare neighbours."""
    classes = gains.shape[1]

    @F.arrow_udf("int")
    def best(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for befores, afters, far in batches:
            seen = np.zeros(len(befores) * 2 * classes)
            for codes, shift in ((afters, 0), (befores, classes), (far, None)):
                slots = codes.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                rows = np.repeat(np.arange(len(codes)), codes.value_lengths().to_numpy(zero_copy_only=False))
                np.add.at(seen, rows * 2 * classes + (slots if shift is None else class_of[slots] + shift), 1)
            yield pa.array((seen.reshape(-1, 2 * classes) @ gains).argmax(axis=1).astype(np.int32))

    return words.select("word", "n", "befores", "afters", best("befores", "afters", "far").alias("class"))


def exchange_classes(bigrams: np.ndarray, classes: int, sweeps: int) -> np.ndarray:
    """Assign every unit to the class that maximises the likelihood of the class bigrams."""
    xlogx = lambda x: x * np.log(np.maximum(x, 1))
    units = len(bigrams)
    order = np.argsort(-bigrams.sum(axis=1), kind="stable")
    class_of = np.empty(units, np.int64)
    class_of[order] = np.arange(units) % classes
    member = np.eye(classes)[class_of]
    table = member.T @ bigrams @ member
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            old, twice = class_of[unit], bigrams[unit, unit]
            member[unit] = 0
            after, before = bigrams[unit] @ member, bigrams[:, unit] @ member
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= twice
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            gain = (xlogx(table + after) - xlogx(table)).sum(axis=1) + (xlogx(table + before[:, None]) - xlogx(table)).sum(axis=0)
            own = np.diag(table)
            gain += xlogx(own + after + before + twice) - xlogx(own + after) - xlogx(own + before) + xlogx(own)
            gain -= xlogx(rows + after.sum() + twice) - xlogx(rows) + xlogx(columns + before.sum() + twice) - xlogx(columns)
            new = int(np.argmax(gain))
            table[new] += after
            table[:, new] += before
            table[new, new] += twice
            member[unit, new] = 1
            class_of[unit] = new
            moved += new != old
        if moved <= units // 200:
            break
    return class_of


def fit(docs: DataFrame, text: str = "text", settings: Settings = Settings()) -> Model:
    """Learn from every text of ``docs``."""
    spark, classes, paths = docs.sparkSession, settings.classes, {}

    def free(name: str) -> None:
        if name in paths:
            spark.range(0, 0, 1, 1).write.mode("overwrite").parquet(paths.pop(name))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """``rows`` read back from a table of this run; it takes the place of the last round's."""
        path = run_dir(spark, name)
        rows.write.parquet(path, compression="zstd")
        free(name)
        paths[name] = path
        return spark.read.parquet(path)

    counts = stored(word_counts(docs, text), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = {bytes(r.word): r.n for r in counts.orderBy(F.desc("n"), "word").limit(settings.common).toLocalIterator()}
    free("word-counts")
    size = max(len(common), 1)
    found = stored(contexts(docs, text, {word: i for i, word in enumerate(common)}), "word-contexts")
    links = stored(summed_links(found), "common-neighbours")
    words = stored(rare_neighbours(found), "rare-neighbours")
    touching = found.filter("next IS NOT NULL").select("word", "next")

    first = min(settings.first, size)
    class_of, unknown = np.full(size, -1), np.full(size, -1)
    class_of[:first] = exchange_classes(among_first(links, size, first), classes, settings.sweeps)
    near = beside_common(links, unknown, class_of, classes)
    far, between = np.zeros((size, 2 * classes)), np.zeros((classes, classes))
    nothing = F.array().cast("array<int>")
    rare, known = None, words.withColumn("far", nothing)  # no rare word has a class yet
    for _ in range(settings.rounds):
        for _ in range(settings.sweeps):
            best = ((near + far) @ likeness(class_pairs(class_of, near, far, between))).argmax(axis=1)
            near += beside_common(links, class_of, best, classes)
            moved, class_of = np.count_nonzero(best != class_of), best
            if moved <= size // 200:
                break
        gains = likeness(class_pairs(class_of, near, far, between))
        rare = stored(choose_rare(known, class_of, gains), "rare-classes")
        far = beside_rare(rare, size, classes)
        kinds = rare.select("word", "class")
        joined = touching.join(kinds, "word").join(kinds.select(F.col("word").alias("next"), F.col("class").alias("then")), "next")
        joined = stored(joined, "rare-pairs")
        between = _summed(joined.groupBy((F.col("class") * classes + F.col("then")).alias("slot")).agg(F.count("*").alias("n")), between.shape)
        slots = joined.select("word", F.col("then").alias("slot")).union(joined.select("next", F.col("class") + classes))
        slots = slots.groupBy("word").agg(F.collect_list("slot").alias("far"))
        known = words.join(slots, "word", "left").withColumn("far", F.coalesce("far", nothing))
    for name in ("word-contexts", "common-neighbours", "rare-neighbours", "rare-pairs"):
        free(name)
    followed = class_pairs(class_of, near, far, between) + 0.1
    held = np.ones(classes)  # one count is left for unseen words
    np.add.at(held, class_of[: len(common)], np.fromiter(common.values(), np.int64, len(common)) + 1)
    rare_words = np.zeros(classes)
    for r in rare.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        held[r["class"]] += r.n + r.words
        rare_words[r["class"]] = r.words
    return Model(
        rare=rare.select("word", "n", "class"),
        tokens=tokens,
        distinct=distinct,
        common={word: (n, int(kind)) for (word, n), kind in zip(common.items(), class_of)},
        unseen=int(rare_words.argmax()),
        class_log=np.log10(held),
        transition=np.log10(followed / followed.sum(axis=1, keepdims=True)),
    )


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``lm``: token counts and log10 probabilities of each whole text.

    ``lm`` has ``n_tokens``, ``n_known`` (tokens seen in training), ``word_score``
    (by smoothed word counts alone) and ``class_score`` (by the class model).
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(list(model.common))
    # the last entry, at -1, stands for words that aren't common
    common_logs = np.log10([*(n + 1 for n, _ in model.common.values()), 1])
    common_kinds = np.array([*(kind for _, kind in model.common.values()), -1])
    end = model.common.get(END, (0, model.unseen))[1]
    transition, class_log, unseen = model.transition, model.class_log, model.unseen
    place = pa.struct([("at", pa.int32()), ("left", pa.int32()), ("right", pa.int32()), ("word", pa.binary())])
    part_kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("count_logs", pa.float64()), ("class_score", pa.float64()), ("rare", pa.list_(place))])
    parts = "struct<n_tokens:long,n_known:long,count_logs:double,class_score:double,rare:array<struct<at:int,left:int,right:int,word:binary>>>"

    @F.arrow_udf(parts)
    def local_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = pa.array(shared.value, pa.binary())
        for texts in batches:
            totals, places, rare_words = [], [], []
            for words, codes in coded_texts(texts, known):
                logs, kinds = common_logs[codes], np.r_[end, common_kinds[codes], -1]  # nothing follows the end token
                left, right = kinds[:-2], kinds[1:-1]
                both, at = (left >= 0) & (right >= 0), np.flatnonzero(right < 0)
                own = transition[left[both], right[both]].sum() + (logs - class_log[right])[right >= 0].sum()
                totals.append((len(words), len(words) - len(at), logs.sum(), own))
                places.append(np.array([at, left[at], kinds[at + 2]], np.int32))
                rare_words.extend(words[i] for i in at.tolist())
            ends = np.cumsum([0, *(p.shape[1] for p in places)])
            columns = [*map(pa.array, np.concatenate([np.zeros((3, 0), np.int32), *places], axis=1)), pa.array(rare_words, pa.binary())]
            rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(place)))
            n_tokens, n_known, count_logs, class_score = zip(*totals) if totals else ((), (), (), ())
            fields = [pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array(count_logs, pa.float64()), pa.array(class_score, pa.float64()), rare]
            yield pa.StructArray.from_arrays(fields, fields=list(part_kind))

    @F.arrow_udf("double")
    def rare_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Transitions into and out of the rare words of a text, in order, and their shares of their classes."""
        for places in batches:
            flat = places.flatten()
            rows = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
            order = np.lexsort((flat.field("at").to_numpy(zero_copy_only=False), rows))
            left, right, kind, n = (flat.field(name).to_numpy(zero_copy_only=False)[order] for name in ("left", "right", "class", "n"))
            left = np.where(left < 0, np.roll(kind, 1), left)  # the word before is rare too
            value = transition[left, kind] + np.where(right < 0, 0, transition[kind, right]) + np.log10(n + 1) - class_log[kind]
            yield pa.array(np.bincount(rows, value, len(places)))

    path = run_dir(spark, "language-scores")
    others = F.struct(F.lit(0).alias("_"), *(F.col(c) for c in docs.columns if c != text)).alias("row")
    docs.select(others, local_parts(F.col(text).cast("binary")).alias("lm"), F.monotonically_increasing_id().alias("id")).write.parquet(path, compression="zstd")
    scored = spark.read.parquet(path)
    rare = scored.select("id", F.explode("lm.rare").alias("r")).select("id", "r.*").join(model.rare, "word", "left")
    count = F.coalesce("n", F.lit(0))
    entry = F.struct("at", "left", "right", F.coalesce("class", F.lit(unseen)).alias("class"), count.alias("n"))
    found = rare.groupBy("id").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(count + 1)).alias("more_logs"), F.collect_list(entry).alias("places")
    )
    found = found.select("id", "more_known", "more_logs", rare_score("places").alias("more_score"))
    more = lambda name: F.coalesce(F.col(name), F.lit(0))
    lm: Column = F.struct(
        F.col("lm.n_tokens"),
        (F.col("lm.n_known") + more("more_known")).alias("n_known"),
        (F.col("lm.count_logs") + more("more_logs") - F.col("lm.n_tokens") * F.log10(F.lit(float(model.tokens + model.distinct + 1)))).alias("word_score"),
        (F.col("lm.class_score") + more("more_score")).alias("class_score"),
    )
    out = scored.join(found, "id", "left").select("row", lm.alias("lm"))
    return out.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != text), "lm")
