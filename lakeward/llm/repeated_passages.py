"""Suffix-array deduplication: remove long byte strings that an earlier document holds.

A byte goes when a string of ``LENGTH`` bytes around it also starts in a
document with a smaller id. Strings are judged on the texts as given.

1. Each text is sampled at *anchors*, positions chosen by the least hash among
   neighbouring short strings (winnowing). Every long string holds an anchor,
   and equal strings choose the same one, so only anchors are shuffled.
2. Occurrences of an anchor with equal surroundings are decided by their hashes.
3. Where surroundings differ, matches may end there. Those few surroundings are
   fetched, and a suffix array over them, built by deep-shallow sorting, finds
   the long strings that they share.

Texts are shuffled once, by document; everything else moves as packed arrays.
Repeated rows of a document don't remove each other. A document without an id
has no order: it keeps all its bytes and removes none. Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeward.llm.words import mix

LENGTH = 50
ANCHOR = 24
WINDOW = LENGTH - ANCHOR + 1
REACH = WINDOW - 1  # a long string around an anchor begins at most so many bytes before it
CONTEXT = LENGTH + REACH
FLUSH_BYTES = 32_000_000
PART_BYTES = 32_000_000
DECIDED_ROWS = 262_144  # anchors that are compared at once
SORTED_ROWS = 16_384  # surroundings whose suffixes are sorted at once; each takes about 3 kB
SHALLOW_WORDS = 4  # eight-byte steps of the multikey sort before tries take over

BASE = 0x9E3779B97F4A7C15
FIELDS = np.dtype([("anchor", "<u4"), ("around", "<u8"), ("doc", "<i8"), ("text", "<i8"), ("at", "<u4")])
SPAN = np.dtype([("doc", "<i8"), ("text", "<i8"), ("begin", "<u4"), ("end", "<u4")])
PACKED = "part long, kind string, rows binary"


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of a text's anchors, the hash of each, and the hash of its surroundings."""
    size = len(text)
    with np.errstate(over="ignore"):
        powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, BASE, np.uint64)])
        inverse = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)])
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((np.frombuffer(text, np.uint8) + np.uint64(1)) * inverse[:size], out=sums[1:])
        short = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * powers[: size - ANCHOR + 1])
        edge = np.zeros(REACH, np.uint64)
        chosen = _slide(np.r_[edge, _slide(short, WINDOW, np.minimum), edge], WINDOW, np.maximum)
        at = np.flatnonzero(chosen == short)
        begin, end = np.maximum(at - REACH, 0), np.minimum(at + LENGTH, size)
        around = mix(mix((sums[end] - sums[begin]) * powers[begin]) + (at - begin).astype(np.uint64))
    return at, short[at], around


def _by_part(part: np.ndarray, kind: str, rows: np.ndarray, pack=np.ndarray.tobytes) -> Iterator[tuple[int, str, bytes]]:
    """Split rows by the part that they go to, and pack them."""
    order = np.argsort(part, kind="stable")
    part, rows = part[order], rows[order]
    cuts = [*np.flatnonzero(_groups(part)).tolist(), len(part)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield int(part[a]), kind, pack(rows[a:b])


def pack_anchors(rows: np.ndarray) -> bytes:
    """``FIELDS`` rows in planes that shuffle compression can shrink: a document once, gaps for positions."""
    rows = rows[np.lexsort((rows["at"], rows["text"], rows["doc"]))]
    starts = np.flatnonzero(_groups(rows["doc"], rows["text"]))
    gaps = np.diff(rows["at"], prepend=np.uint32(0))  # wraps where a document begins, and back when summed
    around = rows["around"] >> np.uint64(16)
    planes = (
        np.array([len(starts), len(rows)], "<i8"), rows["doc"][starts], rows["text"][starts],
        np.diff(np.r_[starts, len(rows)]).astype("<u4"), rows["anchor"], around.astype("<u4"), (around >> np.uint64(32)).astype("<u2"),
        gaps.astype("<u2"), (gaps >> np.uint32(16)).astype("<u2"),
    )
    return b"".join(np.ascontiguousarray(plane).tobytes() for plane in planes)


def unpack_anchors(packed: bytes) -> np.ndarray:
    docs, size = np.frombuffer(packed, "<i8", 2).tolist()
    at, planes = 16, []
    for kind, count in (("<i8", docs), ("<i8", docs), ("<u4", docs), ("<u4", size), ("<u4", size), ("<u2", size), ("<u2", size), ("<u2", size)):
        planes.append(np.frombuffer(packed, kind, count, at))
        at += planes[-1].nbytes
    doc, text, counts, anchor, low, high, gap, carry = planes
    rows = np.empty(size, FIELDS)
    rows["doc"], rows["text"], rows["anchor"] = np.repeat(doc, counts), np.repeat(text, counts), anchor
    rows["around"] = low + (high.astype(np.uint64) << np.uint64(32))
    rows["at"] = np.cumsum(gap + (carry.astype(np.uint32) << np.uint32(16)), dtype=np.uint32)
    return rows


def _batch(rows) -> pa.Table:
    parts, kinds, packed = zip(*rows, strict=True) if (rows := list(rows)) else ((), (), ())
    return pa.table({"part": pa.array(parts, pa.int64()), "kind": pa.array(kinds, pa.string()), "rows": pa.array(packed, pa.binary())})


def _unpack(table: pa.Table, kind: str, fields: np.dtype) -> np.ndarray:
    rows = [r.as_py() for k, r in zip(table["kind"], table["rows"], strict=True) if k.as_py() == kind]
    return np.frombuffer(b"".join(rows), fields)


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted keys begins (boolean)."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def decided_spans(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors that a smaller document holds in equal surroundings, as removed spans; and the others."""
    found = found[np.lexsort((found["doc"], found["around"], found["anchor"]))]
    starts = np.flatnonzero(_groups(found["anchor"], found["around"])) if len(found) else np.zeros(0, int)
    first = np.repeat(found["doc"][starts], np.diff(np.r_[starts, len(found)]))
    later, firsts = found[found["doc"] > first], found[found["doc"] == first]
    spans = np.empty(len(later), SPAN)
    spans["doc"], spans["text"] = later["doc"], later["text"]
    spans["begin"] = np.maximum(later["at"].astype(np.int64) - REACH, 0)
    spans["end"] = later["at"] + LENGTH  # may pass the end of the text
    return spans, firsts


def _slices(keys: np.ndarray, at_once: int) -> Iterator[np.ndarray]:
    """Places of about ``at_once`` rows at a time; rows with equal keys stay together."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(_groups(keys[order]))
    cuts = [*starts[_groups(starts // at_once)].tolist(), len(keys)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield order[a:b]


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Spans of each document joined where they touch or overlap."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["begin"], spans["text"], spans["doc"]))]
    own = np.cumsum(_groups(spans["doc"], spans["text"]))
    reach = np.maximum.accumulate(own * (1 << 33) + spans["end"])  # restarts with each document
    new = np.r_[True, own[1:] * (1 << 33) + spans["begin"][1:] > reach[:-1]]
    merged = spans[new].copy()
    merged["end"] = (reach[np.r_[np.flatnonzero(new)[1:] - 1, len(spans) - 1]] & ((1 << 33) - 1)).astype(np.uint32)
    return merged


class BlindTrie:
    """Patricia trie over equally long bit strings: nodes know only the bit at which they branch.

    A search follows branch bits without looking at the rest; one comparison
    with the leaf that it reaches then shows where the new string belongs.
    """

    def __init__(self):
        self.root: list | None = None  # a leaf is [-1, key, members], a branch is [bit, zero side, one side]

    def add(self, key: int, member: int) -> None:
        node = self.root
        if node is None:
            self.root = [-1, key, [member]]
            return
        while node[0] >= 0:
            node = node[1 + (key >> node[0] & 1)]
        if node[1] == key:
            node[2].append(member)
            return
        bit = (node[1] ^ key).bit_length() - 1
        parent, node = None, self.root
        while node[0] > bit:
            parent, node = node, node[1 + (key >> node[0] & 1)]
        leaf = [-1, key, [member]]
        branch = [bit, node, leaf] if key >> bit & 1 else [bit, leaf, node]
        if parent is None:
            self.root = branch
        else:
            parent[1 + (key >> parent[0] & 1)] = branch

    def ordered(self) -> Iterator[list[int]]:
        """Members of each distinct key, in order of the keys."""
        stack = [self.root] if self.root else []
        while stack:
            node = stack.pop()
            if node[0] < 0:
                yield node[2]
            else:
                stack += (node[2], node[1])


def shared_suffixes(contexts: np.ndarray, docs: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Groups of suffixes that agree in their first ``LENGTH`` bytes and come from several documents.

    ``rows`` and ``starts`` name the suffixes: row of ``contexts`` and first byte.
    The shallow phase is a multikey sort by eight-byte characters that drops
    suffixes as soon as no other document shares their prefix; blind tries order
    the groups that are still equal after it.
    """
    group = np.zeros(len(rows), np.int64)
    live = np.arange(len(rows))
    for step in range(SHALLOW_WORDS):
        if not len(live):
            return []
        bytes_at = starts[live, None] + np.arange(step * 8, step * 8 + 8)
        key = contexts[rows[live, None], bytes_at].view(">u8")[:, 0].astype(np.uint64)
        order = np.lexsort((key, group))
        live, key, group = live[order], key[order], group[order]
        new = _groups(group, key)
        group = np.cumsum(new) - 1
        cuts = np.flatnonzero(new)
        doc = docs[rows[live]]
        several = np.minimum.reduceat(doc, cuts) != np.maximum.reduceat(doc, cuts)
        keep = several[group]
        live, group = live[keep], group[keep]
    if not len(live):
        return []
    tail = np.arange(SHALLOW_WORDS * 8, LENGTH)
    tails = contexts[rows[live, None], starts[live, None] + tail]
    keys = [int.from_bytes(t, "big") for t in tails.view(f"V{len(tail)}")[:, 0].tolist()]
    cuts = [*np.flatnonzero(_groups(group)).tolist(), len(live)]
    shared = []
    for a, b in zip(cuts, cuts[1:], strict=False):
        trie = BlindTrie()
        for k in range(a, b):
            trie.add(keys[k], k)
        shared += [live[members] for members in trie.ordered() if len(members) > 1]
    return shared


def _find_anchors(parts: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush():
            found = np.concatenate([np.zeros(0, FIELDS), *held])
            held.clear()
            removed = [np.zeros(0, SPAN)]
            for rows in _slices((found["anchor"] % parts).astype(np.min_scalar_type(parts)), DECIDED_ROWS):
                spans, firsts = decided_spans(found[rows])
                removed.append(merge_spans(spans))
                yield from _batch(_by_part(firsts["anchor"].astype(np.int64) % parts, "anchor", firsts, pack_anchors)).to_batches()
            spans = merge_spans(np.concatenate(removed))
            yield from _batch(_by_part(spans["doc"] % parts, "span", spans)).to_batches()

        for batch in batches:
            for doc, key, text in zip(*(batch.column(k) for k in ("doc", "key", "text")), strict=True):
                text = text.as_py()
                if len(text) < LENGTH or doc.as_py() is None:
                    continue
                at, anchor, around = anchors(text)
                rows = np.empty(len(at), FIELDS)
                rows["anchor"], rows["around"], rows["at"] = anchor & np.uint64(0xFFFFFFFF), around, at
                rows["doc"], rows["text"] = doc.as_py(), key.as_py()
                held.append(rows)
                size += len(text)
                if size >= FLUSH_BYTES:
                    yield from flush()
                    size = 0
        yield from flush()

    return find


def _match_anchors(parts: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, removed, open_ = [np.zeros(0, FIELDS)], [np.zeros(0, SPAN)], [np.zeros(0, FIELDS)]
        for batch in batches:
            for kind, packed in zip(batch.column("kind"), batch.column("rows"), strict=True):
                if kind.as_py() == "anchor":
                    held.append(unpack_anchors(packed.as_py()))
                else:
                    removed.append(np.frombuffer(packed.as_py(), SPAN))
        found = np.concatenate(held)
        held.clear()
        for rows in _slices((found["anchor"] // parts).astype(np.uint8), DECIDED_ROWS):
            spans, firsts = decided_spans(found[rows])
            removed.append(merge_spans(spans))
            new = _groups(firsts["anchor"])
            cuts, group = np.flatnonzero(new), np.cumsum(new) - 1
            several = np.minimum.reduceat(firsts["doc"], cuts) != np.maximum.reduceat(firsts["doc"], cuts)
            open_.append(firsts[several[group]])
        spans, firsts = merge_spans(np.concatenate(removed)), np.concatenate(open_)
        yield from _batch([*_by_part(spans["doc"] % parts, "span", spans), *_by_part(firsts["doc"] % parts, "anchor", firsts)]).to_batches()

    return match


CONTEXT_ROW = np.dtype([*FIELDS.descr, ("size", "<u4"), ("bytes", "u1", CONTEXT)])


def _fetch_contexts(parts: int):
    def fetch(docs: pa.Table, found: pa.Table) -> pa.Table:
        wanted = _unpack(found, "anchor", FIELDS)
        spans = merge_spans(_unpack(found, "span", SPAN))
        rows = np.zeros(len(wanted), CONTEXT_ROW)
        for name in FIELDS.names:
            rows[name] = wanted[name]
        order = np.lexsort((wanted["text"], wanted["doc"]))
        rows = rows[order]
        cuts = [*np.flatnonzero(_groups(rows["doc"], rows["text"])).tolist(), len(rows)]
        places = {(int(rows["doc"][a]), int(rows["text"][a])): (a, b) for a, b in zip(cuts, cuts[1:], strict=False)}
        for doc, key, text in zip(*(docs[k] for k in ("doc", "key", "text")), strict=True):
            if where := places.pop((doc.as_py(), key.as_py()), None):
                own = rows[slice(*where)]
                padded = np.frombuffer(bytes(REACH) + text.as_py() + bytes(LENGTH), np.uint8)
                own["size"] = len(padded) - REACH - LENGTH
                own["bytes"] = padded[own["at"].astype(np.int64)[:, None] + np.arange(CONTEXT)]
        return _batch([*_by_part(rows["anchor"].astype(np.int64) % parts, "context", rows), *_by_part(spans["doc"] % parts, "span", spans)])

    return fetch


def context_spans(rows: np.ndarray, at_once: int = SORTED_ROWS) -> np.ndarray:
    """Removed spans of surroundings that share a long string with a smaller document.

    Equal strings have the same anchor, so whole anchors are handled a few at a time.
    """
    spans = [merge_spans(_suffix_spans(rows[places])) for places in _slices(rows["anchor"], at_once)]
    return np.concatenate([np.zeros(0, SPAN), *spans])


def _suffix_spans(rows: np.ndarray) -> np.ndarray:
    at, size = rows["at"].astype(np.int64), rows["size"].astype(np.int64)
    offsets = np.arange(WINDOW)
    begin = at[:, None] - REACH + offsets
    row, start = np.nonzero((begin >= 0) & (begin + LENGTH <= size[:, None]))
    found = []
    for members in shared_suffixes(np.ascontiguousarray(rows["bytes"]), rows["doc"], start, row):
        docs = rows["doc"][row[members]]
        found.append(members[docs > docs.min()])
    picked = np.concatenate(found) if found else np.zeros(0, int)
    spans = np.empty(len(picked), SPAN)
    spans["doc"], spans["text"] = rows["doc"][row[picked]], rows["text"][row[picked]]
    spans["begin"] = begin[row[picked], start[picked]]
    spans["end"] = spans["begin"] + LENGTH
    return spans


def _sort_contexts(parts: int):
    def sort(table: pa.Table) -> pa.Table:
        spans = context_spans(_unpack(table, "context", CONTEXT_ROW))
        spans = merge_spans(np.concatenate([spans, _unpack(table, "span", SPAN)]))
        return _batch(_by_part(spans["doc"] % parts, "span", spans))

    return sort


def _character_starts(text: bytes, places: list[int], step: int) -> list[int]:
    """``places`` moved by ``step`` until none lies inside a UTF-8 character."""
    moved = []
    for at in places:
        while 0 < at < len(text) and text[at] & 0xC0 == 0x80:
            at += step
        moved.append(at)
    return moved


def _cut_texts(whole_characters: bool):
    def cut(docs: pa.Table, found: pa.Table) -> pa.Table:
        spans = merge_spans(_unpack(found, "span", SPAN))
        cuts = [*np.flatnonzero(_groups(spans["doc"], spans["text"])).tolist(), len(spans)]
        places = {(int(spans["doc"][a]), int(spans["text"][a])): (a, b) for a, b in zip(cuts, cuts[1:], strict=False)}
        kept, removed = [], []
        for doc, key, text in zip(*(docs[k] for k in ("doc", "key", "text")), strict=True):
            text, own = text.as_py(), spans[slice(*places.get((doc.as_py(), key.as_py()), (0, 0)))]
            begins, ends = own["begin"].tolist(), np.minimum(own["end"], len(text)).tolist()
            if whole_characters:
                begins, ends = _character_starts(text, begins, -1), _character_starts(text, ends, 1)
            kept.append(b"".join(text[a:b] for a, b in zip([0, *ends], [*begins, len(text)], strict=True)))
            removed.append([{"begin": b, "end": e} for b, e in zip(begins, ends, strict=True)])
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        return docs.select(["row"]).append_column("kept", pa.array(kept, pa.binary())).append_column("removed", pa.array(removed, kind))

    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes) and ``removed`` (spans of the original bytes) in place of the text.

    ``id_col`` must be an integer column. The other input columns come first, as they
    were, but for columns named ``kept`` or ``removed``, which are replaced. With
    ``whole_characters`` a character that a span cuts in half is removed entirely.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = 2 * (total // PART_BYTES // 2) + 3  # odd, so that ids with a common step still spread
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    keyed = docs.select(
        F.coalesce(F.pmod(F.col(id_col).cast("long"), F.lit(parts)), F.pmod(F.xxhash64(text), F.lit(parts))).alias("part"),
        F.col(id_col).cast("long").alias("doc"),
        F.xxhash64(text).alias("key"),
        text.alias("text"),
        F.struct(*(F.col(c) for c in docs.columns if c not in (text_col, "kept", "removed"))).alias("row"),
    )
    by_part = keyed.groupBy("part")
    found = keyed.select("doc", "key", "text").mapInArrow(_find_anchors(parts), PACKED)
    matched = found.groupBy("part").applyInArrow(_match_anchors(parts), PACKED)
    contexts = by_part.cogroup(matched.groupBy("part")).applyInArrow(_fetch_contexts(parts), PACKED)
    spans = contexts.groupBy("part").applyInArrow(_sort_contexts(parts), PACKED)
    result = StructType([keyed.schema["row"], *StructType.fromDDL("kept binary, removed array<struct<begin:bigint,end:bigint>>")])
    cut = by_part.cogroup(spans.groupBy("part")).applyInArrow(_cut_texts(whole_characters), result)
    return cut.select("row.*", "kept", "removed")
