"""Dialogues seen from every seat."""

from shoplens.llm.chat import rotate_perspectives

# Made-up dialogues.
TALK = [
    (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello ann"), (1, 3, "cy", "é!"), (1, 4, "ann", "Bye"), (1, 4, "ann", "Bye"),
    (2, 0, "system", "Nobody came."), (3, 0, None, None), (3, None, "ann", "lost"), (None, 0, "ann", "no id"),
]


def test_each_participant_takes_the_assistants_seat_once(spark):
    rows = rotate_perspectives(spark.createDataFrame([(*t, "x") for t in TALK], "conv_id long, turn long, role string, text string, speaker string")).collect()
    seats = {(r.conv_id, r.speaker, r.part): r for r in rows}
    assert set(seats) == {(1, "ann", 0), (1, "bob", 0), (1, "cy", 0), (3, "unknown", 0), (3, "unknown", None), (3, "ann", 0), (3, "ann", None), (None, "ann", 0)}
    assert seats[1, "bob", 0].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n<|im_start|>assistant\nHello ann<|im_end|>\n"
        "<|im_start|>user name=cy\né!<|im_end|>\n" + "<|im_start|>user name=ann\nBye<|im_end|>\n" * 2
    )
    for r in rows:
        learned = [r.text[s.start : s.end] for s in r.trained]
        assert learned == [f"{m.content}<|im_end|>\n" for m in r.messages if m.train]
        assert all(m.train == (m.name == r.speaker) == (m.role == "assistant") for m in r.messages)


def test_long_dialogues_come_in_parts_and_no_rows_give_none(spark):
    talk = spark.createDataFrame([(7, t, "ab"[t % 2], f"m{t}") for t in range(300)], "conv_id long, turn long, role string, text string")
    rows = sorted(rotate_perspectives(talk, part_turns=100).collect(), key=lambda r: (r.speaker, r.part))
    new = [[m for m in r.messages if m.turn // 100 == r.part] for r in rows]
    assert [(r.speaker, r.part, len(n)) for r, n in zip(rows, new)] == [(s, p, 100) for s in "ab" for p in range(3)]
    assert [m.content for n in new[:3] for m in n] == [f"m{t}" for t in range(300)]
    assert rotate_perspectives(talk.limit(0)).collect() == []


def test_dialogues_are_whole_and_parts_of_longer_ones_keep_their_context(spark):
    """Made-up dialogue whose turns are far apart."""
    said = [(7, 0, "system", "Be kind.")] + [(7, 1000 * t, "ab"[t % 2], f"m{t}") for t in range(1, 70)]
    talk = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    texts = [text for *_, text in said]
    assert [(r.part, [m.content for m in r.messages]) for r in rotate_perspectives(talk).collect()] == [(0, texts)] * 2
    rows = sorted(rotate_perspectives(talk, part_turns=20).where("speaker = 'a'").collect(), key=lambda r: r.part)
    assert [[m.content for m in r.messages] for r in rows] == [texts[:20], texts[:40], texts[:1] + texts[20:60], texts[:1] + texts[40:]]
    assert [m.content for r in rows for m in r.messages if m.train] == texts[2::2]
    assert [r.text[s.start : s.end] for r in rows for s in r.trained] == [f"{t}<|im_end|>\n" for t in texts[2::2]]
