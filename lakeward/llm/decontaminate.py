"""Benchmark decontamination: find test items inside documents despite a few edits.

An item may differ from the passage in at most ``edit_share`` of its length.
Cut into one piece more than that many edits, at least one piece must then
occur unchanged, so exact piece hits find every candidate place (pigeonhole)
and Myers' bit-parallel edit distance decides it.

Texts are compared lower-cased, with ASCII punctuation and white space as
single blanks, and edits count UTF-8 bytes. Null or blank texts and items match
nothing. Equal items are reported each under its own id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EDIT_SHARE = 0.07
BLOCK_BYTES = 4_000_000
HIT_SCHEMA = "array<struct<item_id:bigint,edits:int,end_byte:bigint>>"
BLANKS = bytes(32 if re.match(rb"[\W_]", bytes([b])) and b < 128 else b for b in range(256))


def normalise(text: str | None) -> str:
    """Comparable form of a text: one character per UTF-8 byte."""
    return b" ".join((text or "").lower().encode().translate(BLANKS).split()).decode("latin-1")


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces of nearly equal length with their offsets; they cover the item."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def edit_distance_within(item: str, masks: dict[str, int], text: str) -> tuple[int, int]:
    """Least edits between ``item`` and any part of ``text``, and where the first such part ends.

    One machine-independent integer holds a column of the edit table as bits of
    +1 and -1 steps; ``masks`` maps a character to its places in the item.
    """
    size = len(item)
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best, end = size, 0
    for at, char in enumerate(text, 1):
        match = masks.get(char, 0)
        diagonal = ((((match & up) + up) ^ up) | match | down) & full
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~((diagonal | match) | rise)), rise & (diagonal | match)
        if score < best:
            best, end = score, at
    return best, end


class Matcher:
    """Finds a block of items in one normalised text after another."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items = [(i, t, int(len(t) * edit_share)) for i, t in items if t]
        self.masks: dict[int, dict[str, int]] = {}
        places: dict[str, list[tuple[int, int]]] = {}
        for at, (_, text, edits) in enumerate(self.items):
            for offset, piece in pieces(text, edits):
                places.setdefault(piece, []).append((at, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def _masks(self, at: int) -> dict[str, int]:
        if at not in self.masks:
            found: dict[str, int] = {}
            for bit, char in enumerate(self.items[at][1]):
                found[char] = found.get(char, 0) | 1 << bit
            self.masks[at] = found
        return self.masks[at]

    def hits(self, text: str) -> list[tuple[int, int, int]]:
        """``(item id, edits, end)`` of the best place of every item that occurs in the text."""
        best: dict[int, tuple[int, int]] = {}
        tried: dict[int, int] = {}
        for last, (size, where) in self.automaton.iter(text) if self.items else ():
            for at, offset in where:
                item_id, item, edits = self.items[at]
                begin = last + 1 - size - offset
                # the window of a place also holds all places that begin up to ``edits`` after it
                if at in best and best[at][0] == 0 or at in tried and tried[at] <= begin <= tried[at] + edits:
                    continue
                window = max(0, begin - edits)
                found, end = edit_distance_within(item, self._masks(at), text[window : begin + len(item) + 3 * edits])
                tried[at] = begin
                if found <= edits and (at not in best or found < best[at][0]):
                    best[at] = (found, window + end)
        return sorted((self.items[at][0], edits, end) for at, (edits, end) in best.items())


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, normalised, in order of id and text."""
    block, size = [], 0
    for row in items.select(id_col, text_col).orderBy(id_col, text_col).toLocalIterator():
        text = normalise(row[1])
        if text:
            block.append((row[0], text))
            size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _block_hits(spark: SparkSession, text: Column, block: list[tuple[int, str]], edit_share: float) -> Column:
    shared = spark.sparkContext.broadcast(block)

    @F.arrow_udf(HIT_SCHEMA)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(shared.value, edit_share)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("end_byte", pa.int64())]))
        for texts in batches:
            found = [matcher.hits(normalise(t.as_py())) for t in texts]
            yield pa.array([[{"item_id": i, "edits": e, "end_byte": b} for i, e, b in hits] for hits in found], kind)

    return find(text)


def benchmark_hits(
    spark: SparkSession,
    text: Column,
    items: DataFrame,
    id_col: str = "item_id",
    text_col: str = "text",
    edit_share: float = EDIT_SHARE,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """An array column with every item that occurs in ``text``, its edits and where it ends.

    Items reach the workers in blocks of ``block_bytes``, so a large benchmark
    costs more passes, not more memory. Ends count bytes of the normalised text.
    """
    columns = [_block_hits(spark, text, block, edit_share) for block in item_blocks(items, id_col, text_col, block_bytes)]
    return F.concat(*columns) if columns else F.array().cast(HIT_SCHEMA)
