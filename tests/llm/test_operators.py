"""Every operator against a plain Python version, on small texts made up for these tests."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from geodemand.llm import (
    contamination,
    licences,
    near_duplicates,
    packing,
    pages,
    quality_classifier,
    quality_rules,
    repeats,
    sharding,
    tokens,
)

SCHEMA = "doc_id long, text string, n_words string, bin long"  # the last two clash with new columns
SPACED = r"[^\x20\x09-\x0D]+"


def made_up_texts() -> list[tuple]:
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(200), text(60)
    edited = base.split()
    edited[20] = "other"
    texts = [
        base,
        base,
        " ".join(edited),
        base.upper(),
        text(40) + "\n" + passage + "\n" + text(30),
        passage + " " + text(80),
        text(3000),
        "",
        None,
        " \n\t ",
        "one",
        "one two",
        "ONE  two",
        "la la la la la la\nla la la la la la",
        "a b \u0085 c\x1c d",
    ]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    return rows + [(None, base, None, None), (0, base, "x", 0)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_text(found, *columns):
    return collections.Counter(tuple(r[c] for c in columns) for r in found.collect())


@pytest.mark.parametrize("range_bytes", [repeats.RANGE_BYTES, 700])
def test_repeated_passages(docs, rows, none, monkeypatch, range_bytes):
    monkeypatch.setattr(repeats, "RANGE_BYTES", range_bytes)
    first: dict[tuple, int] = {}
    for i, text, *_ in rows:
        words = re.findall(SPACED, text or "")
        for at in range(len(words) - 49) if i is not None else ():
            key = tuple(words[at : at + 50])
            first[key] = min(i, first.get(key, i))
    expected = collections.Counter()
    for i, text, *_ in rows:
        words = re.findall(SPACED, text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 49) if i is not None else ():
            if first[tuple(words[at : at + 50])] < i:
                gone[at : at + 50] = [True] * 50
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        expected[i, len(words), sum(gone), kept] += 1
    found = repeats.remove_repeats(docs)
    words = lambda t: " ".join(re.findall(SPACED, t or ""))
    assert collections.Counter((r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in found.collect()) == expected
    assert repeats.remove_repeats(none).count() == 0


def test_near_duplicates_find_every_link(docs, rows, none):
    low = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(SPACED, low(text))
        sets[i] = set(zip(words, words[1:], words[2:])) or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if None not in (a, b) and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    expected = {(i, len(sets[i]), group[i], i is None or group[i] == i) for i in sets}
    found = near_duplicates.group_near_duplicates(docs)
    assert set(map(tuple, found.collect())) == expected and found.count() == len(rows)
    assert near_duplicates.group_near_duplicates(none).count() == 0


def test_contamination(spark, docs, rows, none):
    passage = rows[4][1].split("\n")[1]
    capitals = re.sub("[a-z]", lambda m: m[0].upper(), passage)
    items = [(1, capitals), (2, "one, two!"), (3, None), (4, "..."), (2, "one two"), (10, "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in contamination.mark_contamination(docs, benchmark).collect()}
    assert {i: r.item_ids for i, r in found.items() if r.contaminated} == {4: ["1"], 5: ["1"], 11: ["2"], 12: ["2"]}
    assert found[4].n_hit == len(passage.split()) and found[11].n_hit == 2 and found[8].n_words == 0
    assert contamination.mark_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert contamination.mark_contamination(none, benchmark).count() == 0


def test_contamination_in_several_passes(spark, docs, rows, monkeypatch):
    benchmark = spark.createDataFrame([(i, rows[i][1]) for i in (0, 4, 6, 11)], "item_id long, text string")
    mark = lambda: by_text(
        contamination.mark_contamination(docs, benchmark).withColumn("ids", F.array_join("item_ids", ",")), "doc_id", "n_hit", "ids"
    )
    once = mark()
    monkeypatch.setattr(contamination, "INDEX_WORDS", 2000)
    assert mark() == once


def test_rule_ledger(docs, none):
    found = {r.doc_id: r for r in quality_rules.rule_ledger(docs).collect()}
    assert (found[13].n_words, found[13].n_repeat_words, found[13].n_dup_lines) == (12, 12, 1)
    assert found[14].n_words == 4 and found[8].n_words == 0 and found[8].failed_rules == 1
    ledger = quality_rules.rule_ledger(docs)
    effect = {(r.policy, r.rule): r for r in quality_rules.ablations(ledger).collect()}
    assert effect["base", "few_words"].rejected == ledger.where(quality_rules.fails(quality_rules.POLICIES["base"])).count()
    assert quality_rules.rule_ledger(none).count() == 0


def test_shards_grow_without_swaps(spark):
    ids = spark.range(4000).select("id", sharding.rendezvous_shard(F.col("id"), [1.0, 1.0, 2.0]).alias("shard"))
    grown = ids.withColumn("more", sharding.rendezvous_shard(F.col("id"), [1.0, 1.0, 2.0, 1.0]))
    assert grown.where("more NOT IN (shard, 3)").count() == 0
    sizes = {r[0]: r[1] for r in ids.groupBy("shard").count().collect()}
    assert abs(sizes[2] - 2000) < 150 and abs(sizes[0] - 1000) < 150
    repeated = ids.union(ids.limit(500)).union(ids.limit(500))
    slots = collections.defaultdict(list)
    for r in sharding.with_slots(repeated).collect():
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == 5000 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packing_places_every_token_once(spark, none):
    lengths = [*range(1, 400), 700, 70, 70, 0, None, 64]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, n long")
    bins, got = collections.defaultdict(list), collections.Counter()
    for r in packing.pack_sequences(rows, "n", (64, 128, 256)).collect():
        if r.piece_length:
            bins[r.bin, r.bin_size].append((r.bin_offset, r.piece_length))
            got[r.doc_id] += r.piece_length
        else:
            assert r.bin is None
    assert all(got[i] == (n or 0) for i, n in enumerate(lengths))
    for (_, size), parts in bins.items():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= size
        assert size == min(s for s in (64, 128, 256) if s >= ends[-1])
    assert packing.pack_sequences(none, "bin").count() == 0


@pytest.mark.parametrize("part_bytes", [tokens.PART_BYTES, 900])
def test_token_files_round_trip(spark, docs, rows, none, tmp_path, monkeypatch, part_bytes):
    monkeypatch.setattr(tokens, "PART_BYTES", part_bytes)
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(vocabulary).encode
    expected = collections.Counter((i, *encode(t or "", add_special_tokens=False).ids, 2) for i, t, *_ in rows)
    tokens.write_tokens(docs, f"{tmp_path}/t", vocabulary)
    found = tokens.read_tokens(spark, f"{tmp_path}/t", lambda ids: ids.tolist(), "tokens array<long>").collect()
    assert collections.Counter((r.id, *r.tokens) for r in found) == expected
    at = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    tokens.write_tokens(none, f"{tmp_path}/none", vocabulary)
    assert tokens.read_tokens(spark, f"{tmp_path}/none", len, "n long").count() == 0


def test_planes_hold_any_ids():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 3 * tokens.BLOCK + 5, dtype=np.uint32)
    assert (tokens.from_planes(tokens.to_planes(ids)) == ids).all()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>one\n two<p>three</article><footer>f</footer>", "A & B\none two\nthree"),
        ("<article><p>kept<div class='comments'><p>a reader's view</div></article>", "kept"),
        ("<body><form>name</form><p>It is the end of the day and we have to go to the city with all of them.</p><p>Short.</p>", "It is the end of the day and we have to go to the city with all of them.\nShort."),
        ("<script>var a='</p>'</script><article><p>cut off <b>her", "cut off her"),
        ("<head><title>t</title><body><p>It is the end of the day and we have to go to the city with all of them.</p>", "It is the end of the day and we have to go to the city with all of them."),
        ("<form><ul class=menu><li>m</ul><h1>Head</h1><p>It is the end of the day and we have to go to the city with all of them.</p></form>", "Head\nIt is the end of the day and we have to go to the city with all of them."),
        ("<div class='content has-sidebar'><p>It is the end of the day and we have to go to the city with all of them.</p><div class=sidebar>s</div></div>", "It is the end of the day and we have to go to the city with all of them."),
        ("<form><div class='content has-sidebar'><article>kept</article></div></form>", "kept"),
        ("<article>kept</article><div class='related-posts'><article>another</article></div>", "kept"),
        ("<nav>m</nav><div><h1>Праздник</h1><p>Вечером жители города собрались на главной площади, чтобы вместе отметить праздник и послушать музыку.<p>Коротко.</div>", "Праздник\nВечером жители города собрались на главной площади, чтобы вместе отметить праздник и послушать музыку.\nКоротко."),
        ("<nav>m</nav><p>今天晚上城市的居民聚集在中央广场一起庆祝节日并且听音乐。", "今天晚上城市的居民聚集在中央广场一起庆祝节日并且听音乐。"),
        ("", ""),
    ],
)
def test_main_text(html, text):
    assert pages.main_text(html) == text


def test_licences(spark, docs):
    texts = ["words\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.\nand\nlicensed under the GNU General Public License, version 3", None, "the license of a driver"]
    classifier = licences.train(docs)
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), classifier)
    assert {r.doc_id: r.licences for r in found.collect()} == {0: ["mit"], 1: ["cc-by-nc", "gpl"], 2: [], 3: []}


def test_notices_in_the_sample_are_not_ordinary(spark):
    notices = {
        "All rights reserved.": "all-rights-reserved",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    }
    rows = [(i, f"made up words\n{n}\nmore words") for i, n in enumerate([*notices] * 20)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = licences.find_licences(docs, licences.train(docs)).collect()
    assert [r.licences for r in sorted(found)] == [[f] for f in notices.values()] * 20


def test_wrapped_and_further_notices(spark, docs):
    texts = {
        "words\n# Licensed under the Apache License,\n# Version 2.0": [(1, "apache")],
        "Licensed under the Apache License,\n\nVersion 2.0": [],
        "Licensed under CC BY-NC-SA 4.0": [(0, "cc-by-nc-sa")],
        "Released under the ISC License\nReleased under the Unlicense": [(0, "isc"), (1, "unlicense")],
        "made available under the terms of the\nEclipse Public License 2.0": [(0, "epl")],
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = sorted(licences.find_licences(table, licences.train(docs)).collect())
    assert [[(f.paragraph, f.family) for f in r.findings] for r in found] == list(texts.values())


def test_quality_classifier_on_held_out_texts(spark, none):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefg") for _ in range(4))
    text = lambda good: " ".join(word() + ("" if good else "###") for _ in range(30))
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, good int")
    weights = quality_classifier.train(table, table.where("doc_id < 400").select("doc_id", "good"), "good")
    held = quality_classifier.score(table.where("doc_id >= 400"), weights)
    assert held.where((F.col("score") > 0.5).cast("int") != F.col("good")).count() == 0
    assert quality_classifier.score(none, weights).count() == 0


def test_quality_classifier_tells_phrases():
    draw = random.Random(3)

    def text(good: bool) -> bytes:  # the same words; only their order within pairs differs
        pairs = [("red", "house"), ("old", "tree"), ("new", "road")] * 5
        draw.shuffle(pairs)
        return " ".join(f"{a} {b} and" if good else f"{b} {a} and" for a, b in pairs).encode()

    labels = np.arange(400) % 2
    texts = [text(bool(y)) for y in labels]
    t = quality_classifier.Training(updates=2000)
    weights = quality_classifier.fit_weights(texts[:300], labels[:300], t)
    grams, at = quality_classifier.features(texts[300:], t.buckets)
    scores = [weights[grams[a:b]].sum() / (b - a) for a, b in zip(at[:-1], at[1:], strict=True)]
    good = labels[300:] == 1
    assert min(np.array(scores)[good]) > max(np.array(scores)[~good])


def test_ids_travel_in_two_bytes_if_they_fit(spark, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = tokens.default_vocabulary()
    docs = spark.createDataFrame([(1, "a b a"), (2, None)], "doc_id long, text string")
    kind = tokens.id_type(vocabulary, 2)
    moved = tokens.with_token_ids(docs, "text", vocabulary, 2, kind).select("doc_id", F.octet_length("ids")).collect()
    assert kind == "<u2" and dict(moved) == {1: 8, 2: 2}

    large = Tokenizer(models.WordLevel({"?": 0, "a": 65_535, "b": 65_536}, unk_token="?"))  # made up for this test
    large.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    large.save(f"{tmp_path}/large.json")
    tokens.write_tokens(docs, f"{tmp_path}/t", f"{tmp_path}/large.json")
    found = tokens.read_tokens(spark, f"{tmp_path}/t", lambda ids: ids.tolist(), "tokens array<long>").collect()
    assert {r.id: r.tokens for r in found} == {1: [65_535, 65_536, 65_535, 2], 2: [2]}
