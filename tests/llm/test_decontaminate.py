"""Decontamination against a brute-force search over word windows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from editstream.llm.common import plain_words
from editstream.llm.decontaminate import ItemAutomaton, mark_leaks, merge_spans, remove_leaks


def brute(words, items, window):
    hit, met = set(), set()
    for name, item in items:
        size = min(window, len(item))
        for at in range(len(item) - size + 1 if item else 0):
            for i in range(len(words) - size + 1):
                if words[i:i + size] == item[at:at + size]:
                    hit |= set(range(i, i + size))
                    met.add(name)
    return hit, met


def test_automaton_agrees_with_brute_force():
    rng = random.Random(5)
    for _ in range(400):
        letters = [b"a", b"b", b"c"][: rng.randint(1, 3)]
        items = [(str(i), [rng.choice(letters) for _ in range(rng.randint(0, 9))]) for i in range(rng.randint(0, 4))]
        words = [rng.choice([*letters, b"z"]) for _ in range(rng.randint(0, 30))]
        window = rng.randint(1, 5)
        spans, met = ItemAutomaton(items, window).match(words)
        hit = {i for a, b in zip(spans[::2], spans[1::2], strict=True) for i in range(a, b)}
        assert (hit, met) == brute(words, items, window)
        assert spans == merge_spans(spans)


def test_odd_rows_blocks_and_removal(spark):
    item = "One two, three FOUR five six seven eight nine ten eleven"
    docs = spark.createDataFrame(
        [(1, f"Start here. {item}! The rest stays, word for word, and there is a good deal more of it.", 1), (2, None, 2), (3, "", 3),
         (1, "short item", 4), (5, "nothing to see", 5), (5, "nothing to see", 5), (None, item.upper(), 6)], "doc_id long, text string, leak int")
    items = spark.createDataFrame([(7, item), (8, "Short-item"), (9, None), (10, ""), (7, item), (None, "see")], "item_id long, text string")
    for block_words in (1, 1000):
        rows = mark_leaks(docs, items, "found", block_words=block_words).orderBy("leak").collect()
        assert [(r.found["n_words"], r.found["spans"], r.found["items"]) for r in rows] == [
            (28, [2, 13], ["7"]), (0, [], []), (0, [], []), (2, [0, 2], ["8"]), (3, [2, 3], []), (3, [2, 3], []), (11, [0, 11], ["7"])]
    kept = remove_leaks(docs, items).orderBy("leak").collect()
    assert [r.leak for r in kept] == [1, 2, 3, 5, 5]
    assert kept[0].text == "Start here. ! The rest stays, word for word, and there is a good deal more of it."
    assert kept[1].text is None and kept[3].text == "nothing to "
    assert remove_leaks(docs, items.limit(0)).count() == docs.count()
    assert remove_leaks(docs.where(F.lit(False)), items).count() == 0


def test_words_keep_non_ascii_characters():
    assert plain_words("Ça VA-t-il? Él_99".encode()) == ["Ça".encode(), b"va", b"t", b"il", "Él".encode(), b"99"]


def test_documents_pass_one_automaton_at_a_time(spark):
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    items = spark.createDataFrame([(i, w) for i, w in enumerate(["one two", "two three", "five", "six seven"])], "item_id long, text string")
    marked = mark_leaks(docs, items, block_words=1)
    assert marked._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    found = marked.first().leak
    assert (found["n_words"], found["spans"], found["items"]) == (6, [0, 3, 4, 5], ["0", "1", "2"])
