"""Corpus operators against plain Python versions, on small and odd documents.

All texts are made up for the tests.
"""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemap.llm import near_duplicates, quality_classifier, substrings
from tastemap.llm.contamination import contaminated_documents
from tastemap.llm.licenses import license_labels
from tastemap.llm.mixing import mix_sources, source_targets
from tastemap.llm.near_duplicates import near_duplicate_groups
from tastemap.llm.quality_classifier import score_quality, train_quality
from tastemap.llm.quality_rules import judge_quality, keep_good
from tastemap.llm.substrings import remove_repeated_spans
from tastemap.llm.toxicity import score_toxicity, train_toxicity
from tastemap.llm.url_reputation import host_and_path, host_reputation, judge_urls
from tastemap.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, key int"


def made_up(seed=3, n=160):
    """Documents with copies, near copies, shared passages, repetition and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["w%d" % i for i in range(300)] + ["The", "é", "of", "MIT", "license", "a,b", "\u00a0x"]
    prose = lambda k: [rng.choice(vocabulary) for _ in range(k)]
    passage, base = prose(40), prose(120)
    texts = [None, "", " \n\t ", "one", "one two three four", "x " * 70, " ".join(prose(30_000))]
    for i in range(n):
        words = prose(rng.randint(0, 150))
        if i % 4 == 0:
            words[10:10] = passage
        if i % 4 == 1:
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = "edit%d" % rng.randrange(99)
        if i % 10 == 2:
            words += words
        texts.append(rng.choice([" ", "\n"]).join(words))
    return [(i, t, rng.choice(["en", "de", None, "xx"]), rng.choice(["s1", "s2", None]), "clash", 1)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def white_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_spans_equal_brute_force(docs, rows, empty):
    seen, want = set(), {}
    for i, text, *_ in rows:
        words = white_words(text)
        keep = [True] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            if window in seen:
                keep[s:s + 20] = [False] * 20
            seen.add(window)
        want[i] = " ".join(w for w, k in zip(words, keep) if k)
    assert {r["doc_id"]: r["text"] for r in remove_repeated_spans(docs).collect()} == want
    twice = remove_repeated_spans(docs.unionByName(docs)).collect()
    assert len(twice) == 2 * len(rows) and {r["doc_id"]: r["text"] for r in twice} == want
    assert remove_repeated_spans(empty).count() == 0


def test_windows_around_a_common_phrase_stay_apart(monkeypatch):
    """Windows whose hashes differ in their lower half only are still different."""
    whole = substrings.gram_hashes
    monkeypatch.setattr(substrings, "gram_hashes", lambda words, n: whole(words, n) & np.uint64(0xFFFFFFFF))
    phrase = " ".join(f"common{i}" for i in range(15))
    texts = [" ".join([*(f"a{d}x{i}" for i in range(15)), phrase, *(f"b{d}x{i}" for i in range(15))]) for d in range(40)]
    batches = [pa.RecordBatch.from_pydict({"doc_id": [d], "text": [t]}) for d, t in enumerate(texts)]
    rows = pa.Table.from_batches(substrings._cut(20, 6)(iter(batches)))
    rows = rows.sort_by([("key", "ascending"), ("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
    assert len(set(rows["key"].to_pylist())) < len(rows)
    assert sum(found.num_rows for found in substrings._match(iter(rows.to_batches()))) == 0


def test_contamination_equals_brute_force(spark, docs, rows, empty):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [(1, rows[7][1]), (2, "of the mit license"), (3, None), (4, "..."), (5, "é"), (None, "w1 w2"), (1, rows[8][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = re.findall(pattern, lowered(text))
        for s in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[s:s + 13]), set()).add(item)
    got = {r["doc_id"]: r for r in contaminated_documents(docs, benchmark).collect()}
    for i, text, *_ in rows:
        words, found = re.findall(pattern, lowered(text)), set()
        hit = [False] * len(words)
        for size in {len(w) for w in windows}:
            for s in range(len(words) - size + 1):
                if tuple(words[s:s + size]) in windows:
                    hit[s:s + size] = [True] * size
                    found |= windows[tuple(words[s:s + size])]
        r = got[i]
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == (
            len(words), sum(hit), sorted(str(x) for x in found if x is not None))
        assert r["contaminated"] == (sum(hit) > 0 and 20 * sum(hit) >= len(words))
    assert contaminated_documents(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert contaminated_documents(empty, benchmark).count() == 0


def test_near_duplicates_equal_brute_force(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        words = white_words(lowered(text))
        sets[i] = {tuple(words[s:s + 5]) for s in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicate_groups(empty).count() == 0


def test_quality_counts_equal_brute_force(docs, rows, empty):
    got = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    for i, text, *_ in rows:
        words = white_words(text)
        counts = collections.Counter(zip(words, words[1:], words[2:]))
        again = {k for s in range(len(words) - 2) if counts[tuple(words[s:s + 3])] > 1 for k in range(s, s + 3)}
        lines = [x for x in (text or "").split("\n") if white_words(x)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(again) > len(words))
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if r["kept"]}
    assert judge_quality(empty).count() == keep_good(empty).count() == 0


def test_quality_rejects_unusual_texts_on_labels(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    judged = judge_quality(documents).where("not base_failed").join(labels, "doc_id")
    kept = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.1


def test_licenses(spark, empty):
    texts = [None, "", "MIT License", "mit license mit license", "x General-Public license apache LICENSE", "mit a license",
             "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software and "
             "associated documentation files, to deal in the software without restriction"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_exact"], r["first_word"], r["last_word"], r["labels"]) for r in license_labels(docs).collect()}
    assert got == {0: (0, None, None, []), 1: (0, None, None, []), 2: (1, 0, 0, ["mit"]), 3: (2, 0, 2, ["mit"]),
                   4: (2, 1, 4, ["apache", "gpl"]), 5: (0, None, None, []), 6: (0, None, None, ["mit"])}
    assert license_labels(empty).count() == 0


def test_mixing_reaches_targets(spark, docs, rows, empty):
    assert source_targets({"a": 100, "b": 100, None: 100}) == {"a": 187.5, "b": 75.0, None: 37.5}
    assert source_targets({"a": 10, "b": 290}) == {"a": 30.0, "b": 270.0}
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"),
                                    F.repeat(F.lit("w "), (F.col("id") % 90).cast("int")).alias("text"))
    mix = mix_sources(many)
    for r in mix.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert abs(r["taken"] / r["target"] - 1) < 0.02
    assert mix.where("copies > 3").count() == 0
    assert sorted(mix.collect()) == sorted(mix_sources(many.repartition(7)).collect())
    assert mix_sources(docs).count() == len(rows) and mix_sources(empty).count() == 0


@pytest.mark.parametrize("rows", [
    [(i, "a few words", "web") for i in range(30)],
    [(i, None, f"s{i % 3}") for i in range(9)] + [(9, " ", "s1")],
    [(i, "word " * (100 if i < 3 else 1), "big" if i < 3 else f"s{i}") for i in range(12)]])
def test_mixing_ends_when_no_fraction_is_left(spark, rows):
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r.doc_id for r in mix) == [i for i, *_ in rows]
    assert sum(r["copies"] * r["size"] for r in mix) <= sum(r["size"] for r in mix) + 100


def test_urls(spark):
    urls = {1: "http://A.Example.NET/en/x?q", 2: "https://b.net", 3: "https://b.net/", 4: None, 5: "no scheme",
            6: "http://x.example.com/de/#a", 7: "http://w.org/fr/", 8: "http://bad.com/a", 9: "http://good.com/a"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    outcomes = spark.createDataFrame([(h, i < n) for h, n in (("bad.com", 95), ("good.com", 2), ("other.com", 3))
                                      for i in range(100)], "host string, bad boolean")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, outcomes).collect()}
    assert got == {1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("b.net", "", None, "allow"),
                   3: ("b.net", "/", "net/", "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("x.example.com", "/de/", "example.com/de/", "block"), 7: ("w.org", "/fr/", "org/fr/", "allow"),
                   8: ("bad.com", "/a", None, "block"), 9: ("good.com", "/a", None, "allow")}
    assert judge_urls(pages, outcomes.limit(0)).where("verdict = 'block'").count() == 2
    few = outcomes.unionByName(spark.createDataFrame([("new.com", True)], outcomes.schema))
    share = {r["host"]: r["share"] for r in host_reputation(few).collect()}
    assert 0.3 < share["new.com"] < 0.95  # one bad page doesn't make a bad host


def test_toxicity_finds_gapped_insults(spark, empty):
    rng = random.Random(5)
    words = ["".join(rng.choice("aehnorstl") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    text = lambda bad: " ".join(rng.choice(words) for _ in range(60)) + (" you idiot stupid moron" if bad else "")
    labelled = spark.createDataFrame([(text(i % 5 == 0), int(i % 5 == 0)) for i in range(400)], "text string, toxic int")
    model = train_toxicity(labelled)
    new = [text(False) + " i.d.i.o.t stuupid morron", text(False), None, ""]
    docs = spark.createDataFrame(list(enumerate(new)), "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert score[0] > 0.7 and max(score[1], score[2], score[3]) < 0.3
    blank = train_toxicity(labelled.limit(0))
    assert {r["score"] for r in score_toxicity(docs, blank).collect()} == {0.5}
    assert score_toxicity(empty, model).count() == 0


def test_quality_classifier_on_labels(spark, data_root, docs, empty):
    folder = f"{data_root}/sf0.01"
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(documents, train_quality(documents)).join(labels, "doc_id")
    rate = {r["quality"]: r["good"] for r in scored.groupBy("quality").agg(F.avg(F.col("good").cast("int")).alias("good")).collect()}
    assert rate[1] > 0.97 and rate[0] < 0.25
    assert score_quality(docs, train_quality(docs)).count() == docs.count()
    assert score_quality(docs, train_quality(empty)).where("score != 0.5").count() == 0


def test_quality_classifier_learns_beside_many_null_texts(spark, data_root, monkeypatch):
    monkeypatch.setattr(quality_classifier, "MAX_TRAINING", 200)
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    blank = spark.range(10**9, 10**9 + 300).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, " \n").alias("text"))
    both = documents.select("doc_id", "text").unionByName(blank)
    scored = score_quality(both, train_quality(both)).cache()
    rate = {r["quality"]: r["good"] for r in scored.join(labels, "doc_id").groupBy("quality")
            .agg(F.avg(F.col("good").cast("int")).alias("good")).collect()}
    assert rate[1] > 0.9 and rate[0] < 0.5
    assert scored.where("doc_id >= 1000000000 and good").count() == 0


def test_paths_without_a_scheme(spark):
    host, path = host_and_path(F.lit("x\n://H/p\nq?r"))
    assert tuple(spark.range(1).select(host, path).first()) == ("h", "/p\nq")


def test_each_near_copy_is_compared_in_one_task(spark, monkeypatch):
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*words[:i * 9], "changed", *words[i * 9 + 1:]])) for i in range(1, 9)]
    written = {}
    monkeypatch.setattr(near_duplicates, "materialize",
                        lambda df, name: written.setdefault(name, materialize(df, name)))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, 1) for i, _ in rows}
    assert written["tasks"].count() == len(rows)


def test_texts_around_a_common_phrase_are_not_compared(spark, monkeypatch):
    """Many texts that share a phrase hang together, but only near copies travel to be compared."""
    word = iter(range(10**6))
    new = lambda k: " ".join(f"n{next(word)}" for _ in range(k))
    phrases, base = [new(5) for _ in range(6)], new(60)
    texts = [f"{phrase} {new(2)}" for phrase in phrases for _ in range(100)] + [f"{base} {new(1)}" for _ in range(50)]
    written = {}
    monkeypatch.setattr(near_duplicates, "BLOCK", 40)
    monkeypatch.setattr(near_duplicates, "FREQUENT", 0)
    monkeypatch.setattr(near_duplicates, "materialize",
                        lambda df, name: written.setdefault(name, materialize(df, name)))
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: min(i, 600) for i in range(650)}
    assert written["large-areas"].count() > 1
    in_large_areas = written["tasks"].where("task rlike '^[pc]'")
    assert {r.set_id for r in in_large_areas.collect()} == {
        r.set_id for r in written["members"].where("doc_id >= 600").collect()}
