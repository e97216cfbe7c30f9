import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.operators import features as FE
from tastemap.operators import scoring as SC
from tastemap.operators import stats as ST


def test_exact_quartiles_with_ties(spark):
    rng = np.random.default_rng(2)
    vals = np.concatenate([rng.integers(0, 5, 300).astype(float), rng.normal(size=57)])
    df = spark.createDataFrame([(float(v), float(v) * 2) for v in vals], "a double, b double")
    got = {r.column: r for r in ST.table_profile(df, ["a", "b"]).collect()}
    for col, mult in (("a", 1), ("b", 2)):
        want = np.quantile(vals * mult, [0.25, 0.5, 0.75])
        assert [got[col].q25, got[col].q50, got[col].q75] == pytest.approx(list(want), abs=1e-12)
        assert got[col].std == pytest.approx(np.std(vals * mult, ddof=1))


def test_histogram_density_law(spark):
    rng = np.random.default_rng(4)
    rows = [("L1", float(v)) for v in rng.uniform(0.5, 1, 200)] + [("L0", 0.7), ("L0", 0.7)]
    hist = ST.score_histogram(spark.createDataFrame(rows, "labels string, scores double"), 30).collect()
    for label in ("L1", "L0"):
        h = [r for r in hist if r.labels == label]
        assert len(h) == 30
        assert sum(r.density * (r.hi - r.lo) for r in h) == pytest.approx(1.0)
    assert sum(r.n for r in hist if r.labels == "L1") == 200


def test_sample_exact_size_and_repeatable(spark):
    df = spark.range(500).select(F.col("id").alias("row_index"), (F.col("id") % 3).cast("int").alias("batch"))
    a = ST.sample_exact(df, ["batch", "row_index"], 50, 7).collect()
    b = ST.sample_exact(df.repartition(7), ["batch", "row_index"], 50, 7).collect()
    assert len(a) == 50 and sorted(a) == sorted(b) and len(set(a)) == 50
    assert len(ST.sample_exact(df, ["batch", "row_index"], 5000).collect()) == 500


def test_batch_scorer_matches_native(spark):
    texts = ["great food but rude staff", "not good", "", None, "amazing amazing awful", "plain words"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    label, score = SC.lexicon_columns(F.col("t"))
    native = df.select("i", label.alias("l"), score.alias("s")).orderBy("i").collect()
    batch = SC.classify_text(df.repartition(3), "t", SC.lexicon_scorer, "l", "s", batch_size=2).orderBy("i").collect()
    assert [(r.l, r.s) for r in native] == [(r.l, r.s) for r in batch]
    assert batch[2].l is None and batch[3].l is None


def test_quartiles_of_many_rows(spark):
    vals = np.random.default_rng(8).normal(size=25_000).round(3)
    row = ST.table_profile(spark.createDataFrame([(float(v),) for v in vals], "a double"), ["a"]).collect()[0]
    assert [row.q25, row.q50, row.q75] == pytest.approx(list(np.quantile(vals, [0.25, 0.5, 0.75])), abs=1e-12)


def test_profile_of_no_rows(spark):
    for exact in (True, False):
        rows = ST.table_profile(spark.createDataFrame([], "a double, b double"), ["a", "b"], exact).collect()
        assert sorted((r.column, r.n, r["mean"], r.q50) for r in rows) == [("a", 0, None, None), ("b", 0, None, None)]


def test_principal_components_of_no_rows(spark):
    empty = spark.createDataFrame([], "id string, latitude double, longitude double, review_count int, "
                                      "rating double, nlp_avg_score double")
    assert FE.spatial_pca_features(empty).columns == ["id", "latitude_z", "longitude_z", "pc1_z", "pc2_z"]
