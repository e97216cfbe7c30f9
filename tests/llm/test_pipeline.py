"""The corpus job and its stages on odd documents, all made up for the tests."""

import random

import pytest

import corpus_pipeline as CP

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, known_id long, found_id string, "
          "taken_copies int, size string")


def _prose(rng, n):
    common = "the of and to in is that for it was with as on be at by this from are or an".split()
    return " ".join(rng.choice(common) if rng.random() < 0.45 else "word%d" % rng.randrange(400) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = [_prose(rng, 90) for _ in range(60)]
    texts[1] = texts[0]  # a copy
    texts[2] = texts[0] + " more"  # a near copy
    texts[3] = "item " + " ".join(f"exam{i}" for i in range(14)) + " " + _prose(rng, 60)  # holds a benchmark item
    texts[4] += " mail jane@example.com now"
    texts += [None, "", "too short"]
    rows = [(i, t, "en", ("web", "books", None)[i % 3], len(t or ""), 1, "x", 2, "big") for i, t in enumerate(texts)]
    return [*rows, rows[5]]  # one row twice


def test_each_stage_does_its_work(spark, rows, tmp_path):
    spark.createDataFrame([(1, " ".join(f"exam{i}" for i in range(14))), (2, None)], "item_id int, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    stage = dict(CP.STAGES)
    ids = lambda df: sorted(r["doc_id"] for r in df.collect())
    good = stage["quality rules"](spark, docs, str(tmp_path))
    assert good.columns == docs.columns and ids(good) == sorted([*range(60), 5])
    single = stage["near duplicates"](spark, docs, str(tmp_path))
    assert single.columns == docs.columns and ids(single) == [i for i in range(63) if i not in (1, 2)]
    clean = stage["benchmark decontamination"](spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and ids(clean) == sorted([i for i in range(63) if i != 3] + [5])
    masked = {r["doc_id"]: r for r in stage["personal data"](spark, docs, str(tmp_path)).collect()}
    assert masked[4]["text"].endswith("mail <email> now") and masked[4]["n_chars"] == len(masked[4]["text"])
    assert masked[0]["text"] == rows[0][1] and masked[60]["text"] is None
    mixed = stage["source mix"](spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(range(63))


def test_whole_job_with_and_without_documents(spark, rows, tmp_path):
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id int, text string")
    for name, table in {"some": rows, "none": []}.items():
        spark.createDataFrame(table, SCHEMA).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        benchmark.write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    result = CP.run(spark, f"{tmp_path}/some")
    assert 0 < result.select("doc_id").distinct().count() <= 58
    assert CP.run(spark, f"{tmp_path}/none").count() == 0
