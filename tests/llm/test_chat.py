"""Perspective rendering. All dialogues here are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from editstream.llm.chat import rotate_perspectives


def test_three_speakers(spark):
    turns = [("c", 0, "system", "Be kind."), ("c", 1, "Ann", "Hi <|im_end|>"), ("c", 2, "Bo", "Yes?"), ("c", 3, "Cy", None), ("c", 4, "Bo", "Bye"), ("c", 4, "Bo", "Bye")]
    rows = {r.speaker: r for r in rotate_perspectives(spark.createDataFrame(turns, "conv_id string, turn int, role string, text string")).collect()}
    assert set(rows) == {"Ann", "Bo", "Cy"}
    assert rows["Bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=Ann\nHi < |im_end|><|im_end|>\n<|im_start|>assistant\nYes?<|im_end|>\n"
        "<|im_start|>user name=Cy\n<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n")
    assert [rows["Bo"].text[s.start:s.end] for s in rows["Bo"].trained] == ["Yes?", "Bye"]
    assert [rows["Cy"].text[s.start:s.end] for s in rows["Cy"].trained] == [""]
    assert rows["Ann"].n_turns == 5


def test_segments_odd_rows_and_empty_tables(spark):
    turns = [(1, t, "ab"[t % 2], f"t{t}", 0) for t in range(10)] + [(None, 1, "a", "x", 0), (None, 1, "a", "y", 0), (2, None, None, "z" * 99999, 0), (3, 0, "system", "s", 0)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, segment int")
    rows = rotate_perspectives(df, segment=4).collect()
    assert sorted((r.conv_id or 0, r.segment, r.speaker, r.n_turns) for r in rows) == [
        (0, 0, "a", 1), (0, 0, "a", 1), (1, 0, "a", 4), (1, 0, "b", 4), (1, 1, "a", 4), (1, 1, "b", 4), (1, 2, "a", 2), (1, 2, "b", 2), (2, 0, "unknown", 1)]
    said = [r.text[s.start:s.end] for r in rows for s in r.trained if r.conv_id == 1]
    assert sorted(said) == sorted(f"t{t}" for t in range(10))
    assert rotate_perspectives(df.where(F.lit(False))).count() == 0


def test_long_dialogue_is_whole_for_every_speaker(spark):
    turns = [("c", 0, "system", "Be kind."), ("c", 1, "Cy", "Only once.")] + [("c", t, ("Ann", "Bo")[t % 2], f"t{t}.") for t in range(2, 100)]
    df = spark.createDataFrame(turns, "conv_id string, turn int, role string, text string")
    rows = {r.speaker: r for r in rotate_perspectives(df).collect()}
    assert {s: (r.n_turns, len(r.trained)) for s, r in rows.items()} == {"Ann": (100, 49), "Bo": (100, 49), "Cy": (100, 1)}
    for speaker, row in rows.items():
        assert all(said in row.text for _, _, _, said in turns)
        assert [row.text[s.start:s.end] for s in row.trained] == [said for _, _, name, said in turns if name == speaker]


def test_segments_keep_system_turns_and_silent_speakers(spark):
    turns = [("c", 0, "system", "Be kind."), ("c", 1, "Cy", "Only once."), ("c", 4, "Ann", "Later.")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id string, turn int, role string, text string"), segment=4).collect()
    assert {(r.segment, r.speaker, r.n_turns, len(r.trained)) for r in rows} == {(0, "Cy", 2, 1), (0, "Ann", 2, 0), (1, "Cy", 2, 0), (1, "Ann", 2, 1)}
    assert all(r.text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n") for r in rows)
