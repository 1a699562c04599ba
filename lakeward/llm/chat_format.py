"""Chat formatting: turns to marked training text with a loss flag per segment.

A declarative template names the markers around a turn, the roles whose text is
trained on and the roles that may follow each role. A finite-state machine over
the roles checks the turn order. Marker strings inside a text are escaped by a
character put after their first one, and ``read_turns`` undoes that, so any text
survives the way there and back.

Turns are sorted within their conversation and streamed through one task in
batches, which keeps a state of constant size, so a conversation may be longer
than memory. Null roles and texts count as empty. Turns with the same number
are ordered by role and text. A null conversation id is a conversation too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "array<struct<text:string,loss:boolean>>"


@dataclass(frozen=True)
class Template:
    """Markers and rules of a chat format; ``follows`` maps a role (None: the start) to the roles allowed next."""

    begin: str = "<|im_start|>"
    header_end: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    escape: str = "\\"
    trained: frozenset[str] = frozenset({"assistant"})
    follows: dict[str | None, frozenset[str]] = field(
        default_factory=lambda: {
            None: frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )

    def __post_init__(self):
        markers = (self.begin, self.header_end, self.end)
        for a in markers:
            if len(a) < 2 or self.escape in a:
                raise ValueError(f"marker {a!r} needs two characters and no escape character")
            for b in markers:
                overlap = any(a.endswith(b[:k]) for k in range(1, len(b) if a == b else len(b) + 1))
                if overlap or a != b and b in a:
                    raise ValueError(f"markers {a!r} and {b!r} may overlap")

    def _marked(self, extra: str) -> re.Pattern:
        e = re.escape(self.escape)
        return re.compile("|".join(f"(?<={re.escape(m[0])}){e}{extra}(?={re.escape(m[1:])})" for m in (self.begin, self.header_end, self.end)))

    def escaped(self, text: str) -> str:
        """``text`` with one more escape character in every marker, escaped already or not."""
        return self._marked("*").sub(lambda m: m[0] + self.escape, text)

    def unescaped(self, text: str) -> str:
        return self._marked("+").sub(lambda m: m[0][1:], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn as text segments; only the texts of trained roles carry the loss flag."""
        return [
            (f"{self.begin}{self.escaped(role)}{self.header_end}", False),
            (self.escaped(text), role in self.trained),
            (self.end, False),
        ]

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Roles and texts of formatted turns."""
        turns = []
        for turn in formatted.split(self.end)[:-1]:
            role, text = turn.removeprefix(self.begin).split(self.header_end)
            turns.append((self.unescaped(role), self.unescaped(text)))
        return turns


def format_turns(
    turns: DataFrame, template: Template | None = None, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per turn, in order within each partition: ``conversation, turn, in_order, segments``.

    ``in_order`` tells whether the role may stand there; after a misplaced turn
    the machine goes on from that turn's role.
    """
    template = template or Template()
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    kinds = {name: kind for name, kind in rows.dtypes}
    schema = f"conversation {kinds['conversation']}, turn {kinds['turn']}, in_order boolean, segments {SEGMENTS}"
    segment_kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), None
        for batch in batches:
            order, made = [], []
            for row in batch.select(["conversation", "role", "text"]).to_pylist():
                if row["conversation"] != current:
                    current, state = row["conversation"], None
                order.append(row["role"] in template.follows.get(state, ()))
                state = row["role"]
                made.append([{"text": t, "loss": loss} for t, loss in template.segments(row["role"], row["text"])])
            columns = [batch.column("conversation"), batch.column("turn"), pa.array(order, pa.bool_()), pa.array(made, segment_kind)]
            yield pa.record_batch(columns, names=["conversation", "turn", "in_order", "segments"])

    return rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text").mapInArrow(run, schema)


def read_turns(formatted: DataFrame, template: Template | None = None) -> DataFrame:
    """Digest each conversation from its formatted turns, as ``format_turns`` returns them.

    Gives ``conversation, n_turns, turns_sha256`` (role, newline, text, newline per
    turn), ``loss_chars, loss_sha256`` (all trained text), ``formatted_chars`` and
    ``in_order``.
    """
    template = template or Template()
    kind = formatted.schema["conversation"].dataType.simpleString()
    schema = (
        f"conversation {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
        state = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["conversation"] != state[0]:
                    done += [state] if state else []
                    state = [row["conversation"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                whole = "".join(s["text"] for s in row["segments"])
                for role, text in template.parse(whole):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                state[6] &= row["in_order"]
                for trained in (template.unescaped(s["text"]) for s in row["segments"] if s["loss"]):
                    state[3] += len(trained)
                    state[4].update(trained.encode())
                state[5] += len(whole)
            yield _digests(done, names, batch.schema.field("conversation").type)
        if state:
            yield _digests([state], names, batch.schema.field("conversation").type)

    ordered = formatted.select("conversation", "turn", "in_order", "segments")
    return ordered.mapInArrow(run, schema)


def _digests(states: list[list], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
    rows = [[v.hexdigest() if hasattr(v, "hexdigest") else v for v in state] for state in states]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
