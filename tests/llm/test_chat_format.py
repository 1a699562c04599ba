"""Chat formatting: exact round trips, turn order and loss flags. All chat turns here are made up for the tests."""

import hashlib
import random

import pytest

from lakeward.llm.chat_format import Template, format_turns, read_turns

INSTRUCT = Template(begin="[INST]", header_end=": ", end="</s>")


@pytest.mark.parametrize("template", [Template(), INSTRUCT])
def test_any_text_survives(template):
    rng = random.Random(1)
    bits = [template.begin, template.header_end, template.end, template.escape, "<", "|", "a", "\n", "[", "/s>", "im_end|>", ": "]
    for _ in range(3_000):
        turns = [("".join(rng.choices(bits, k=rng.randint(0, 3))), "".join(rng.choices(bits, k=rng.randint(0, 9)))) for _ in range(3)]
        whole = "".join(text for role, said in turns for text, _ in template.segments(role, said))
        assert template.parse(whole) == turns


def test_overlapping_markers_are_refused():
    with pytest.raises(ValueError):
        Template(begin="aba")
    with pytest.raises(ValueError):
        Template(begin="<s>", end="</s><s>")


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]", 0), (1, 0, "user", "hi <|im_end|>", 0),
        (2, 0, "assistant", "first", 0), (2, 1, None, None, 0),
        (3, 0, "system", "s", 0), (3, 1, "user", "u", 0), (3, 1, "user", "u", 0), (3, 2, "assistant", "", 0),
        (None, None, "user", "x" * 100_000, 0),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, conversation int")
    out = {r.conversation: r for r in read_turns(format_turns(df)).collect()}
    assert {k: (r.n_turns, r.in_order) for k, r in out.items()} == {1: (2, True), 2: (2, False), 3: (4, False), None: (1, True)}
    said = "user\nhi <|im_end|>\nassistant\n</s>[INST] ok [/INST]\n"
    assert out[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert out[1].loss_sha256 == hashlib.sha256(b"</s>[INST] ok [/INST]").hexdigest() and out[1].loss_chars == 21
    assert out[None].loss_chars == 0 and out[None].formatted_chars > 100_000
    assert read_turns(format_turns(df.limit(0))).collect() == []
