"""Folding, rendering and reading back. All turns here are made up."""

import random

from cerrado.llm.chat_format import CONTROL, escape, fold, format_conversations, read_back, render, unescape


def test_any_text_survives_the_round_trip():
    rng = random.Random(7)
    bits = [*CONTROL, "\\", "\n", "<", "|", "[", "é", "ok ", "<<", "\\n", "assistant", "im_end|>"]
    for _ in range(3000):
        turns = [(rng.choice(["user", "assistant", "system", "a\\b", "a\nb", "\\n\n", "<s>\n", ""]), "".join(rng.choice(bits) for _ in range(rng.randrange(12)))) for _ in range(rng.randrange(5))]
        text, mask = render(turns)
        assert read_back(text) == turns
        assert [unescape(text[m["start"] : m["end"]]) for m in mask] == [t for r, t in turns if r == "assistant"]
        assert not any(c in escape(t) for _, t in turns for c in CONTROL)


def test_fold():
    def event(message, kind, text=None, role="assistant"):
        return message, kind, role, text

    log = [
        event(1, "start", role="user"), event(1, "delta", "Hi"), event(2, "start"), event(2, "delta", "dr"), event(2, "regenerate"),
        event(1, "edit", "Hello"), event(2, "delta", "fi"), event(2, "delta", "nal"), event(3, "delta", "gone"), event(3, "delete"), event(4, "?", "x"),
    ]
    assert fold(log) == [("user", "Hello"), ("assistant", "final"), ("assistant", "")]


def test_events_are_sorted_by_sequence(spark):
    rows = [(1, s, 1, "delta", "assistant", c, 0) for s, c in enumerate("sorted")] + [(None, 1, 1, "delta", "user", None, 0), (2, 1, None, "start", None, None, 0)]
    random.Random(1).shuffle(rows)
    events = spark.createDataFrame(rows, "conv_id long, seq long, message long, kind string, role string, text string, formatted int")
    got = {r.conv_id: read_back(r.formatted) for r in format_conversations(events.repartition(3)).collect()}
    assert got == {1: [("assistant", "sorted")], None: [("user", "")], 2: [("", "")]}
    assert format_conversations(events.limit(0)).collect() == []
