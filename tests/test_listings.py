from tastemap.operators import listings as L
from tastemap.schemas import LISTING_COLUMNS, STORED_LISTING


def _stored(spark, rows):
    full = [tuple(r.get(c) for c in LISTING_COLUMNS) for r in rows]
    return spark.createDataFrame(full, STORED_LISTING)


def test_cast_listing_types(spark):
    df = _stored(spark, [{"id": "a", "review_count": "30012.0", "rating": " 4.5 ", "api_search_zip": "30001.0",
                          "api_search_offset": "1.5", "latitude": "abc"},
                         {"id": "b", "review_count": "", "rating": "NaN"}])
    rows = {r.id: r for r in L.cast_listing_types(df).collect()}
    assert rows["a"].review_count == 30012 and rows["a"].rating == 4.5 and rows["a"].api_search_zip == 30001
    assert rows["a"].api_search_offset is None and rows["a"].latitude is None
    assert rows["b"].review_count is None and rows["b"].rating is None


def test_dedup_and_one_per_id(spark):
    base = {"id": "a", "name": "Cafe", "review_count": "10"}
    rows = [dict(base, api_search_zip="30002", api_search_offset="0"),
            dict(base, api_search_zip="30001", api_search_offset="50"),
            dict(base, review_count="11", api_search_zip="30001", api_search_offset="0"),
            dict(base, id="#NAME?", api_search_zip="1", api_search_offset="0"),
            dict(base, id=None, api_search_zip="1", api_search_offset="0")]
    typed = L.cast_listing_types(_stored(spark, rows))
    dedup = L.dedup_listings(typed).collect()
    assert len(dedup) == 4
    a10 = [r for r in dedup if r.id == "a" and r.review_count == 10][0]
    assert (a10.api_search_zip, a10.api_search_offset) == (30001, 50)
    one = L.one_listing_per_id(L.dedup_listings(typed)).collect()
    assert [(r.id, r.review_count) for r in one] == [("a", 11)]


def test_drop_franchises(spark):
    rows = [{"id": str(i), "name": n} for i, n in
            enumerate(["Subway Inn", "Domino Park Bistro", "Burger Kitchen", None, "McDONALD'S", "Ñandú"])]
    kept = {r.name for r in L.drop_franchises(_stored(spark, rows)).collect()}
    assert kept == {"Burger Kitchen", None, "Ñandú"}
