"""Worklists, features and searches over the stored tables, against pandas and NumPy."""
import numpy as np
import pandas as pd
import pytest

from tastemap.operators import summary as SU
from tastemap.operators import ward as WD
from tastemap.plans import clustering as PC
from tastemap.plans import features as PF
from tastemap.plans import listings as PL
from tastemap.plans import reviews as PR
from tastemap.plans import sentiment as PS

COLUMNS = ["latitude", "longitude", "review_count", "rating", "nlp_avg_score"]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def features(spark, data_dir):
    return PF.build_features(spark, data_dir).toPandas().set_index("id").sort_index()


def test_worklist(spark, data_dir):
    listed = PL.one_listing_per_id(spark, data_dir).select("id", "url").toPandas()
    done = {i for name in ("stored_reviews", "review_errors")
            for i in pd.read_parquet(f"{data_dir}/{name}.parquet")["id"]}
    want = {r.id: r.url and r.url.split("?")[0] for r in listed.itertuples() if r.id not in done}
    pending = PR.pending_businesses(spark, data_dir).collect()
    assert len(pending) == len(want) > 20 and {r["id"]: r["url"] for r in pending} == want
    assert [r["id"] for r in PR.next_batch(spark, data_dir, 9).collect()] == sorted(want)[:9]
    shards = PR.worklist_shards(spark, data_dir, 7).orderBy("rank").collect()
    assert [(r["id"], r["rank"], r["shard"]) for r in shards] == [(k, i + 1, i // 7) for i, k in enumerate(sorted(want))]


def test_saved_order_and_request_urls(spark, data_dir):
    rows = PL.sort_by_provenance(spark, data_dir).collect()
    key = lambda r: [(v is None, v or 0) for v in (r["api_search_zip"], r["api_search_offset"])]
    assert [r["row_number"] for r in rows] == list(range(1, len(rows) + 1)) and rows == sorted(rows, key=lambda r: (
        key(r), r["id"] is None, (r["id"] or "").encode(), r["row_number"]))
    urls = PL.listing_request_urls(spark, data_dir, "x?z={zip}&o={offset}").collect()
    assert urls and all(r["url"] == f"x?z={r['zip']}&o={r['offset']}" for r in urls)


def test_features_and_scalings(spark, data_dir, features):
    listings = PL.one_listing_per_id(spark, data_dir).toPandas().set_index("id")
    means = PS.business_sentiment(spark, data_dir).toPandas().set_index("id")["nlp_avg_score"]
    kept = listings.loc[listings.index.isin([r["id"] for r in PL.drop_franchises(spark, data_dir).collect()])]
    want = kept.join(means, how="inner")[COLUMNS].dropna().sort_index().astype(float)
    assert len(want) > 20
    pd.testing.assert_frame_equal(features[COLUMNS].astype(float), want, check_names=False)
    scaled = PF.minmax_scale(spark, data_dir).toPandas().set_index("id").sort_index()
    for c in COLUMNS[2:]:
        assert np.allclose(scaled[f"{c}_mm"], (want[c] - want[c].min()) / (want[c].max() - want[c].min()))

    centred = (want[COLUMNS[2:]] - want[COLUMNS[2:]].mean()).to_numpy()
    vectors = np.linalg.eigh(np.cov(centred.T))[1][:, ::-1][:, :2]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), [0, 1]])
    parts = np.column_stack([want["latitude"], want["longitude"], centred @ vectors])
    got = PF.spatial_pca_features(spark, data_dir).toPandas().set_index("id").sort_index()
    assert np.allclose(got[["latitude_z", "longitude_z", "pc1_z", "pc2_z"]],
                       (parts - parts.mean(axis=0)) / parts.std(axis=0), atol=1e-6)


def test_profile_and_stages(spark, data_dir, features):
    sketch = PF.approx_table_profile(spark, data_dir).toPandas().set_index("column")
    for c in COLUMNS:
        assert sketch.loc[c, "n"] == len(features)
        assert features[c].min() <= sketch.loc[c, "q25"] <= sketch.loc[c, "q50"] <= sketch.loc[c, "q75"] <= features[c].max()
    counts = [tuple(r)[1:2] for r in PF.stage_row_counts(spark, data_dir).collect()]
    assert (len(features),) in counts and len(counts) == 5


def test_areas(spark, data_dir, features):
    got = PF.area_sentiment(spark, data_dir).collect()
    assert sum(r["n_businesses"] for r in got) == len(features)
    ledger = spark.createDataFrame([(1, "N", "a"), (2, "N", "a"), (3, "N", "b"), (4, "S", "a")],
                                   "zip long, borough string, neighborhood string")
    shops = spark.createDataFrame([(" 1 ", 0.5, 4.0), ("2.0", -0.5, 3.0), ("4", 1.0, 5.0), ("", 0.1, 1.0),
                                   (None, 0.3, 2.0), ("9", 0.2, 3.0)], "zip_code string, nlp_avg_score double, rating double")
    rows = {(r[0], r[1]): tuple(r)[2:] for r in SU.area_sentiment(shops, ledger).collect()}
    assert rows == {("N", "a"): (2, 0.0, 3.5), ("N", "b"): (0, None, None), ("S", "a"): (1, 1.0, 5.0),
                    (None, None): (3, pytest.approx(0.2), 2.0)}
    assert (None, None) not in {(r[0], r[1]) for r in SU.area_sentiment(shops.limit(0), ledger).collect()}


def test_density_search(spark, data_dir):
    radii, densities = [8.0, 16.0], [3, 5]
    exact = PC.dbscan_grid_search(spark, data_dir, radii, densities).toPandas().set_index(["eps_km", "min_samples"])
    sampled = PC.dbscan_grid_search_sampled(spark, data_dir, radii, densities, sample=60)
    sampled = sampled.toPandas().set_index(["eps_km", "min_samples"]).loc[exact.index]
    assert (sampled[["n_clusters", "n_noise"]] == exact[["n_clusters", "n_noise"]]).all(axis=None)
    assert np.allclose(sampled["score"], exact["score"], atol=0.15) and exact["best"].sum() == sampled["best"].sum() == 1
    best = PC.dbscan_best_clusters(spark, data_dir, radii, densities).toPandas()
    eps, density = exact.index[exact["best"]][0]
    assert set(zip(best["eps_km"], best["min_samples"])) == {(eps, density)}
    plain = PC.dbscan_clusters(spark, data_dir, eps, density).toPandas()
    assert dict(zip(best["id"], best["cluster"])) == dict(zip(plain["id"], plain["cluster"]))
    assert PC.dbscan_best_clusters(spark, data_dir, [0.001], [40]).count() == 0


def test_ward_cut_at_a_height(spark):
    points = spark.createDataFrame([("a", 0.0), ("b", 1.0), ("c", 10.0), ("d", 12.0)], "id string, x double")
    cut = lambda h: [r["cluster"] for r in WD.ward_clusters(points, ["x"], height=h).orderBy("id").collect()]
    assert [cut(0.5), cut(1.5), cut(3.0), cut(100.0)] == [[0, 1, 2, 3], [0, 0, 1, 2], [0, 0, 1, 1], [0, 0, 0, 0]]
