"""Text corpus operators against brute force and hand-written results; all texts are made up."""

import json
import math
import random
import time
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from chisel.llm import (
    components,
    decontamination,
    fingerprints,
    languages,
    licenses,
    mixing,
    pages,
    repeats,
    simhash,
    tool_calls,
    toxicity,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, texts, source="s", lang="en"):
    return spark.createDataFrame([(i, t, lang, source, None) for i, t in enumerate(texts)], DOCUMENTS)


def _sentence(rng, words=60):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.mark.parametrize("length", [3, 5, 9])
def test_transform_finds_exactly_the_repeated_strings(length):
    rng = random.Random(length)
    for _ in range(100):
        strings = [bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 40))) for _ in range(4)]
        strings += [strings[0], b"x" + strings[1]]
        joined = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)
        places, offset = defaultdict(list), 0
        for s in strings:
            for at in range(len(s) - length + 1):
                places[s[at:at + length]].append(offset + at)
            offset += len(s) + 1
        ends = np.cumsum([len(s) + 1 for s in strings]) - 1
        assert repeats.repeated_starts(joined, ends, length).tolist() == sorted(
            p for found in places.values() if len(found) > 1 for p in found)


@pytest.mark.parametrize("large_group", [repeats.LARGE_GROUP, 1])
def test_repeats_equal_brute_force(spark, monkeypatch, large_group):
    monkeypatch.setattr(repeats, "LARGE_GROUP", large_group)
    rng = random.Random(3)
    shared = _sentence(rng)
    texts = [_sentence(rng) + " é " + shared + _sentence(rng, 5) for _ in range(6)]
    texts += [texts[0], shared[:199], "ab" * 300, "", None]
    seen = defaultdict(int)
    for t in texts:
        data = (t or "").encode()
        for at in range(len(data) - 199):
            seen[data[at:at + 200]] += 1
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(_documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        data = (t or "").encode()
        covered = np.zeros(len(data), bool)
        for at in range(len(data) - 199):
            if seen[data[at:at + 200]] > 1:
                covered[at:at + 200] = True
        assert bytes(rows[i]["kept"]) == bytes(b for b, c in zip(data, covered) if not c)


def test_bk_forest_links_like_brute_force():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([centres ^ np.uint64(1 << int(b)) for b in rng.integers(0, 63, 12)]))
    groups = (values & np.uint64(1)).astype(np.int64)
    labels = simhash.linked_rows(values, groups, np.ones(len(values), bool), 4, step=50)
    near = (np.bitwise_count(values[:, None] ^ values) <= 4) & (groups[:, None] == groups)
    reach = near.copy()
    for _ in range(8):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    assert (labels == reach.argmax(1)).all()


@pytest.mark.parametrize("shard", [simhash.SHARD_SIZE, 3])
def test_near_duplicates(spark, monkeypatch, shard):
    monkeypatch.setattr(simhash, "SHARD_SIZE", shard)
    rng = random.Random(1)
    base = _sentence(rng, 400).split()
    near = [" ".join([*base[:i * 40], "zz", *base[i * 40:]]) for i in range(8)]
    texts = [" ".join(base), *near, _sentence(rng), "one two", "ONE\ttwo", None, "  "]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(_documents(spark, texts)).collect()}
    prints = {i: simhash.fingerprint(t, 4) for i, t in enumerate(texts)}
    assert prints[10] == xxhash.xxh64_intdigest(b"one two", 42) == prints[11] and prints[12] == prints[13] == 0
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert simhash.without_near_duplicates(_documents(spark, texts)).count() == len(set(group.values()))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 130)}}


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 60), "en", s, None) for i, s in enumerate("aaaaaaabbbbbbbbbbbbbbbbccccccc" * 20)]
    rows += [(9000, None, None, None, None), (9001, "x y", "en", "d", None)]
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert len(got) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in got)
    total = sum(r["size"] for r in got)
    by_source = defaultdict(list)
    for r in got:
        by_source[r["source_size"], r["target"]].append(r["taken"])
    assert abs(sum(t for _, t in by_source) - total) < 1e-3
    for (size, target), taken in by_source.items():
        assert target <= 3 * size + 1e-6 and abs(sum(taken) - target) <= max(3, 0.01 * target)


def _plain_rates(cells, targets, limit):
    """Rates of ``{(source, band): words}`` by bisection, first for each level and then for the tilt."""
    total = sum(cells.values())
    mean = sum(n * b for (_, b), n in cells.items()) / total

    def rates(tilt):
        found = {}
        for source, target in targets.items():
            own = {b: n for (s, b), n in cells.items() if s == source}
            low, high = -30.0, 30.0
            for _ in range(80):
                level = (low + high) / 2
                rate = {b: min(limit, math.exp(min(50, level + tilt * (b - mean)))) for b in own}
                low, high = (level, high) if sum(own[b] * rate[b] for b in own) < target else (low, level)
            found |= {(source, b): r for b, r in rate.items()}
        return found

    low, high = -5.0, 5.0
    for _ in range(50):
        tilt = (low + high) / 2
        excess = sum(n * r * (b - mean) for ((_, b), n), r in zip(cells.items(), map(rates(tilt).get, cells)))
        low, high = (tilt, high) if excess + mixing.TILT_COST * total * tilt < 0 else (low, tilt)
    return rates(tilt)


@pytest.mark.parametrize("seed", [1, 2])
def test_rates_equal_those_of_a_plain_solver(spark, seed):
    rng = random.Random(seed)
    longest = {"a": 9, "b": 5, "c": 7, "d": 6}
    rows = [(s, 2 ** rng.randint(0, longest[s])) for s in "aabbbbbbccccccccd" * 30]
    sizes = spark.createDataFrame(rows, "source string, size long")
    targets = mixing.source_targets(sizes, (5.0, 2.0, 1.0), 3)
    cells = defaultdict(int)
    for source, size in rows:
        cells[source, size.bit_length() - 1] += size
    wanted = _plain_rates(cells, {r["source"]: r["target"] for r in targets.collect()}, 3)
    got = {(r["source"], r["band"]): r["rate"] for r in mixing.balanced_rates(sizes, targets, 3).collect()}
    assert got == pytest.approx(wanted, abs=2e-3)
    assert len({r for (s, _), r in got.items() if s == "a"}) > 1


def test_contamination_needs_consistent_values(spark):
    item = "Yesterday Tom Lee bought 3 red apples for 5 euros and Tom gave 3 to a friend."
    texts = [f"So. {item} The end.", "Yesterday Ann Lee bought 12 red apples for 30 dollars and Ann gave 12 to a friend.",
             "Yesterday Ann Lee bought 12 red apples for 30 dollars and Bob gave 7 to a friend.", "", None]
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    rows = decontamination.contaminated(_documents(spark, texts), bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["changed_values"] > 0) for r in rows) == [(0, 1, False), (1, 1, True)]


def test_contamination_by_short_items(spark):
    bench = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "Paris"), (3, "It was in May 1999.")], "item_id long, text string")
    docs = _documents(spark, ["Tell me: who wrote hamlet? Nobody.", "He asked who wrote Ulysses in Paris.", "Was it in May 1999?",
                              "Perhaps it was in May 1999, or so.", "It was in May 2001."])
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, bench).collect()}
    assert found == {(0, 1), (3, 3), (4, 3)}


def test_contamination_in_other_letter_case(spark):
    item = "In the old town Anna Weiß sold 12 Äpfel to Karl for 5 euros before the Straße was closed."
    texts = [f"So. {t} The end." for t in (item, item.upper(), item.lower(), item.upper().replace("12", "40"))]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = decontamination.contaminated(_documents(spark, texts), bench).collect()
    assert sorted((r["doc_id"], r["share"], r["changed_values"]) for r in rows) == [(0, 1, 0), (1, 1, 0), (2, 1, 0), (3, 1, 1)]


def test_contamination_despite_a_contradicting_value(spark):
    words = " ".join(f"w{chr(97 + i // 8)}{chr(97 + i % 8)}" for i in range(60))
    pairs = [("The treaty of 2019 was signed in the spring and renewed in late 2019 by both.",
              "The treaty of 2019 was signed in the spring and renewed in late 2018 by both."),
             ("There are 3 apples and 3 pears on the old table.", "There are 5 apples and 4 pears on the old table."),
             (f"{words} 3 3 7 7 {words[::-1]}", f"{words} 1 2 4 5 {words[::-1]}")]
    bench = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(pairs)], "item_id long, text string")
    rows = decontamination.contaminated(_documents(spark, [copy for _, copy in pairs]), bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["changed_values"]) for r in rows) == [(0, 0, 1), (1, 1, 2), (2, 2, 4)]


def test_toxicity_learns_its_words():
    rng = random.Random(4)
    texts = [_sentence(rng, 80) for _ in range(300)]
    toxic = np.array([i % 3 == 0 for i in range(300)], float)
    texts = [t.replace(" ", " jerkface ", 3) if y else t for t, y in zip(texts, toxic)]
    model = toxicity.fitted_network(texts[:200], toxic[:200])
    assert ((model.scores(texts[200:]) >= 0.5) == toxic[200:]).mean() > 0.95
    assert model.scores(["", None]).tolist() == [0.0, 0.0]


def test_languages_and_mixtures(spark):
    english = "the cat and the dog went with the man that was here "
    german = "der hund und die katze gehen nicht mit dem mann der hier ist "
    rows = [(i, t * 5, l, "s", None) for i, (t, l) in enumerate([(english, "en"), (german, "de")] * 5)]
    rows += [(20, english * 20 + german * 10, None, "s", None), (21, "123 !", None, "s", None), (22, None, None, None, None)]
    got = {r["doc_id"]: r for r in languages.detect_languages(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert all(got[i]["lang_pred"] == ("en", "de")[i % 2] for i in range(10))
    assert got[20]["lang_pred"] == "en" and set(got[20]["languages"]) == {"en", "de"}
    assert got[21]["lang_pred"] == got[22]["lang_pred"] == "und"


def test_signs_are_no_letters():
    assert not languages.trigram_counts("½ ² Ⅷ 12").any() and languages.trigram_counts("½ cup").any()


def test_page_text(spark):
    page = ("<html><head><title>T</title></head><body><header>Site</header><nav><a>Menu</a></nav><div class='content-{0}'>"
            "<h1>Ti&eacute;</h1><p>One <b>bo</b>ld\n word.<p>Two&nbsp;three<script>var t='</p>';</script></p>"
            "<div class='comments'>Spam</div></div><aside>Side</aside><footer>Foot</footer></body></html>")
    rows = [(1, "http://a.org/1", page.format(1)), (2, "http://a.org/2", page.format(2)), (3, None, ""), (4, "not a url", None)]
    got = pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {1: "Tié One bold word. Two three", 2: "Tié One bold word. Two three", 3: "", 4: ""}


def test_page_text_keeps_the_whole_article():
    body = "<div class='body'><p>" + "long text " * 30 + "</p></div>"
    page = f"<body><nav>Menu</nav><article><h1>Head</h1><p>lead</p>{body}</article><footer>Foot</footer></body>"
    whole = "Head lead " + "long text " * 29 + "long text"
    assert pages.page_text(page, None) == whole
    assert pages.page_text(page, pages.read_page(page)[1][-1].path) == whole
    assert pages.page_text(page.replace("article>", "div>"), None) == whole


@pytest.mark.parametrize("piece", ["h2 id='search'", "section id='related-work'", "p class='share-price'", "p data-id='ad'"])
def test_page_text_keeps_pieces_whose_names_hold_a_skipped_word(piece):
    inner = f"<{piece}>Kept words</{piece.split()[0]}>"
    page = f"<body><article><p>{'text ' * 20}</p>{inner}<section id='comments'>Spam</section></article></body>"
    assert pages.page_text(page, None) == "text " * 20 + "Kept words"


@pytest.mark.parametrize("unclosed", ["<a ", "<a href='", "<!", "<b x=\"'"])
def test_page_text_of_unclosed_tags_takes_little_time(unclosed):
    started = time.perf_counter()
    pages.page_text("<p>Head " + unclosed * 100_000, None)
    assert time.perf_counter() - started < 60


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div id='page' class='site no-comments'", "form"])
@pytest.mark.parametrize("inner", ["article", "section"])
def test_page_text_inside_a_wrapper_with_a_skipped_word(wrapper, inner):
    page = (f"<body><{wrapper}><{inner}><h1>Head</h1><p>{'text ' * 20}</p></{inner}><div class='comments'>Spam</div>"
            f"</{wrapper.split()[0]}></body>")
    assert pages.page_text(page, None) == "Head " + "text " * 19 + "text"


def test_fingerprints_place_every_anchor(spark):
    rng = random.Random(6)
    texts = [_sentence(rng, 300), "same word " * 40, "a b c d e f", "a b", " ", None]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    words = F.filter(F.split(F.coalesce("text", F.lit("")), "[\\s]+"), lambda w: w != "")
    rows = table.select("doc_id", words.alias("words"), fingerprints.fingerprint(F.col("text")).alias("found"),
                        F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))),
                                    lambda at: F.xxhash64(F.slice(words, at, 2))).alias("pairs")).collect()
    for row in rows:
        places = [anchor & 0xFFFFFFFF for anchor in row["found"]]
        size = len(row["words"])
        expected = [at + 1 for at in range(size - 5)
                    if min(row["pairs"][at:at + 5]) in (row["pairs"][at], row["pairs"][at + 4]) or at in (0, size - 6)] if size > 5 else [1][:size]
        assert places == expected
        assert all(b - a <= 6 for a, b in zip(places, places[1:]))


def test_likeness_of_edited_texts(spark):
    rng = random.Random(6)
    first, other = _sentence(rng, 4000).split(), _sentence(rng, 4000).split()
    texts = {"same": first, "one word": first[:2000] + ["x"] + first[2001:], "inserted": first[:2000] + ["x"] + first[2000:],
             "swapped": first[2000:] + first[:2000], "half": first[:2000] + other[:2000], "shared": other[:3000] + first[:100],
             "other": other, "none": []}
    prints = {name: fingerprints.fingerprint(F.lit(" ".join(words))) for name, words in texts.items()}
    got = spark.range(1).select(*[fingerprints.likeness(prints["same"], p).alias(name) for name, p in prints.items()],
                                fingerprints.likeness(prints["none"], prints["none"]).alias("empty"),
                                (fingerprints.as_text(prints["same"]) == fingerprints.as_text(prints["one word"])).alias("hidden")).first()
    assert got["same"] == got["empty"] == 1 and not got["hidden"]
    assert 0.98 < got["one word"] < 1 and 0.98 < got["inserted"] < 1
    assert got["swapped"] < 0.6 and 0.25 < got["half"] < 0.5 and 0 < got["shared"] < 0.05
    assert got["other"] < 0.001 and got["none"] == 0


def test_license_notices(spark):
    rng = random.Random(8)
    texts = [_sentence(rng, 30) + "\n" + _sentence(rng, 20) for _ in range(60)]
    texts += ["Some text.\nReleased under the MIT License.\nMore.", "A driving license is needed to rent the car.", "", None]
    rows = licenses.license_notices(_documents(spark, texts)).collect()
    assert [(r["doc_id"], r["line"], r["family"]) for r in rows] == [(60, 1, "mit")]


def test_license_notices_learn_from_every_ordinary_paragraph(spark):
    documents = _documents(spark, ["\n".join(f"ordinary line {n} of the text" for n in range(10)) + "\n\nMIT License"] * 600)
    vectorizer = licenses.CountVectorizerModel.from_vocabulary(["the", "of the"], "grams", "features")
    assert licenses._ordinary_paragraphs(documents, vectorizer).count() == 6000


def test_license_texts_longer_than_their_templates(spark):
    rng = random.Random(8)
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
           "documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation "
           "the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to "
           "permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:")
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
           "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
           "later version.")
    texts = [_sentence(rng, 30) + "\n" + _sentence(rng, 20) for _ in range(60)]
    texts += ["A tool\n\n" + mit + "\n\nMore.", mit.replace("\n", " "), gpl, "Released under the MIT License by Ann.",
              "This work is licensed under the GNU General Public License, version 2.",
              "Released under the MIT License\nReleased under the BSD 3-Clause License"]
    rows = licenses.license_notices(_documents(spark, texts)).collect()
    assert sorted((r["doc_id"], r["line"], r["family"]) for r in rows) == [
        (60, 2, "mit"), (61, 0, "mit"), (62, 0, "gpl"), (63, 0, "mit"), (64, 0, "gpl"), (65, 0, "mit"), (65, 1, "bsd")]
    assert {r["paragraph"] for r in rows if r["doc_id"] == 60} == {mit}


def test_ordinary_license_notices(spark):
    rng = random.Random(8)
    found = {
        "Licensed under the MIT License.": "mit", "Distributed under the terms of the MIT license.": "mit",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License.": "lgpl",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "creative-commons",
        "The data is available under CC BY-SA 3.0 from our site.": "creative-commons",
        "Our code is published under the GPLv3, see the file COPYING.": "gpl"}
    others = ["This work is not released under the MIT License.", "The tool isn't yet licensed under the GPL.",
              "He was licensed under the old rules to drive a bus.", "The software is available under the counter."]
    texts = [_sentence(rng, 30) + "\n" + _sentence(rng, 20) for _ in range(60)]
    rows = licenses.license_notices(_documents(spark, texts + list(found) + others)).collect()
    assert {r["doc_id"] - 60: r["family"] for r in rows} == dict(enumerate(found.values()))


def test_numbers_in_tool_calls(spark):
    # Made-up calls that write equal numbers in several ways.
    given = ["100.0", "1e2", "100", "1.5", "15e-1", "1" * 40, '"1.0,"', '"a\\\\\\"2.0]"']
    calls = spark.createDataFrame([(1, str(i), "t", f'{{"x":{x}}}') for i, x in enumerate(given)],
                                  "conv_id long, call_id string, tool string, arguments string")
    none = spark.createDataFrame([], "conv_id long, call_id string, needed_id string, content string")
    schemas = spark.createDataFrame([("t", "x", "integer", True)], "tool string, parameter string, type string, required boolean")
    got = {int(r["call_id"]): r for r in tool_calls.link_tool_calls(calls, none, none, schemas).collect()}
    written = [json.loads(got[i]["message"])["arguments"] for i in range(len(given))]
    texts = [got[i]["message"].split('"id"')[0] for i in range(len(given))]
    assert texts[0] == texts[1] == texts[2] == '{"arguments":{"x":100},' and texts[3] == texts[4]
    # Numbers of more than 38 digits are kept as doubles.
    assert [w["x"] for w in written] == [float(x) if x[0] != '"' else json.loads(x) for x in given]
    assert {i for i in got if not got[i]["problems"]} == {0, 1, 2, 5}


def test_cut_characters(spark):
    texts = ["é\uFFFD½".encode()[1:], "a\uFDD0\uFDD01\uFFFD\uFFFD€".encode()[:-1], b"", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, kept binary")
    got = dict(map(tuple, rows.select("id", repeats.whole_characters(F.col("kept"))).collect()))
    assert got == {0: "\uFFFD½", 1: "a\uFDD0\uFDD01\uFFFD\uFFFD", 2: "", 3: None}


def test_tool_calls(spark):
    calls = spark.createDataFrame(
        [(1, "a", "sum", '{"y": 2, "x": 1}'), (1, "b", "sum", '{"x": "1"}'), (1, "c", "sum", "[1]"), (1, "d", "sum", '{"x":1,"y":2,"z":3}'),
         (1, "f", "sum", None), (2, "e", "sum", '{"x":1.0,"y":1}')], "conv_id long, call_id string, tool string, arguments string")
    results = spark.createDataFrame([(1, "a", "3"), (1, "x", "lost")], "conv_id long, call_id string, content string")
    needs = spark.createDataFrame([(1, "b", "a"), (1, "c", "b"), (1, "d", "f"), (1, "f", "d"), (1, "a", "gone")],
                                  "conv_id long, call_id string, needed_id string")
    schemas = spark.createDataFrame([("sum", "x", "integer", True), ("sum", "y", "number", True)],
                                    "tool string, parameter string, type string, required boolean")
    got = {r["call_id"]: r for r in tool_calls.link_tool_calls(calls, results, needs, schemas).collect()}
    assert {k: r["level"] for k, r in got.items()} == {"a": 0, "b": 1, "c": 2, "d": None, "e": 0, "f": None}
    assert {k: r["problems"] for k, r in got.items()} == {
        "a": [], "b": ["missing y", "wrong type x"], "c": ["not an object"], "d": ["unknown z"], "e": [], "f": ["not an object"]}
    assert got["a"]["message"] == '{"arguments":{"x":1,"y":2},"id":"a","result":"3","tool":"sum"}'


def test_tool_calls_of_several_chats(spark):
    # Made-up calls: both chats number theirs from 0, and one call is repeated with other arguments.
    calls = spark.createDataFrame([(1, "0", "t", '{"x":2}'), (1, "0", "t", '{"x":1}'), (2, "0", "t", "{}"), (None, "0", "t", "{}"),
                                   (2, None, "t", "{}")], "conv_id long, call_id string, tool string, arguments string")
    results = spark.createDataFrame([(1, "0", "one"), (2, "0", "two")], "conv_id long, call_id string, content string")
    needs = spark.createDataFrame([], "conv_id long, call_id string, needed_id string")
    schemas = spark.createDataFrame([], "tool string, parameter string, type string, required boolean")
    for order in (calls, calls.orderBy(F.desc("arguments"))):
        rows = tool_calls.link_tool_calls(order, results, needs, schemas).collect()
        assert sorted(((r["conv_id"], r["call_id"], r["linked"], r["message"]) for r in rows), key=str) == [
            (1, "0", True, '{"arguments":{"x":1},"id":"0","result":"one","tool":"t"}'),
            (2, "0", True, '{"arguments":{},"id":"0","result":"two","tool":"t"}'),
            (None, "0", False, '{"arguments":{},"id":"0","result":null,"tool":"t"}')]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    bench = spark.createDataFrame([], "item_id long, text string")
    for result in (mixing.mix_sources(none), mixing.mixed_documents(none), simhash.without_near_duplicates(none),
                   repeats.remove_repeats(none), toxicity.without_toxic(none, labels), languages.detect_languages(none),
                   decontamination.without_contamination(none, bench), licenses.license_notices(none)):
        assert result.count() == 0


@pytest.mark.parametrize("empty", [False, True])
def test_clashing_columns_and_missing_ids(spark, empty):
    """Filters keep rows without an id and columns named like those they work with."""
    shared = " ".join(f"w{i}" for i in range(120))
    rows = [(None, shared, "en", "a", 5), (2**60 + 1, shared, "en", None, 5), (2**60 + 3, shared + " end", "en", "a", 5),
            (5, "one two", None, "a", 7), (6, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for name in ("toxic_id", "kept_id", "hit_id", "span_id", "found", "cut", "own", "copies", "mixed_id", "bits"):
        docs = docs.withColumn(name, F.lit(name))
    docs = docs.limit(0) if empty else docs
    labels = spark.createDataFrame([(5, 0, 1), (6, 0, None), (None, 0, 1)], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([(1, "w1 w2 w3 w4 w5 w6 w7 w8"), (None, None)], "item_id long, text string")

    def ids(table):
        assert set(docs.columns) <= set(table.columns)
        return sorted(r["doc_id"] or 0 for r in table.collect())

    everything = [] if empty else [0, 5, 6, 2**60 + 1, 2**60 + 3]
    assert ids(toxicity.without_toxic(docs, labels)) == everything
    assert ids(simhash.without_near_duplicates(docs)) == [i for i in everything if i != 2**60 + 3]
    assert ids(decontamination.without_contamination(docs, bench)) == [i for i in everything if i < 2**60]
    cut = repeats.remove_repeats(docs)
    assert ids(cut) == everything
    assert ids(cut.where("size(spans) > 0")) == [i for i in everything if i >= 2**60]
    assert set(ids(mixing.mixed_documents(docs))) <= set(everything)
