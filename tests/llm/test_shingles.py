"""Near-duplicates by shingles against a comparison of all pairs; all texts are made up."""

import random

import pytest

from chisel.llm import shingles


def _set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows, percent):
    sets = [_set(text) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    named = {x: min((rows[i][0] for i in range(len(rows)) if label[i] == x and rows[i][0] is not None), default=None) for x in label}
    return sorted(((i, len(s), named[x]) for (i, _), s, x in zip(rows, sets, label)), key=str)


def _found(spark, rows, percent=85):
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")
    return sorted((tuple(r) for r in shingles.shingle_components(table, percent).collect()), key=str)


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("limits", [{}, {"LARGE_BAND": 3}, {"TASK_SHINGLES": 500}])
def test_components_equal_all_pairs(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(shingles, name, value)
    rng = random.Random(4)
    texts = [None, "", " \t\n", "one two", "ONE  two", "two one", "é È", "é è", "x " * 50, "x " * 3000]
    for _ in range(12):
        base = [rng.choice("abcdefghij") * rng.randint(1, 9) for _ in range(rng.choice((5, 30, 100, 300)))]
        texts += [_edited(rng, base, edits) for edits in (0, 0, 1, 1, 2, 3, 4, 5, 8)]
        texts.append(" ".join(base[len(base) // 12:]))
    rng.shuffle(texts)
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    assert _found(spark, rows) == _expected(rows, 85)


def test_exact_threshold_long_texts_and_missing_ids(spark):
    # 17 of 20 shingles shared is a link at 85 percent, 16 of 19 is none.
    words = [f"w{i}" for i in range(24)]
    rows = [(5, " ".join(words)), (4, " ".join(words[:21])), (None, " ".join(words[:20] + ["end"])),
            (2, " ".join(f"v{i}" for i in range(200_000))), (3, " ".join(f"v{i}" for i in range(180_000))), (None, "alone")]
    assert _found(spark, rows) == _expected(rows, 85)


def test_empty_table(spark):
    assert _found(spark, []) == []
