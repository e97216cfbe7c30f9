import datetime as dt

from tastemap.operators import listings as L
from tastemap.sources import search as S

T0 = dt.datetime(2026, 3, 1)

# Made-up search responses for the test: good pages, an error body, a cut-off
# body, a NULL body and a page missing optional members.
GOOD = ('{"businesses": [{"id": "a1", "alias": "x", "name": "Subway Inn", "review_count": 12, '
        '"rating": 4.5, "categories": [{"alias": "bars"}, {"alias": "pubs"}], '
        '"coordinates": {"latitude": 40.5, "longitude": -73.9}, "transactions": ["pickup"], '
        '"price": "$$", "location": {"address1": "", "city": "Harbor", "zip_code": "30001"}}, '
        '{"id": "b2", "name": "Burger Kitchen"}], "total": 51}')
RESPONSES = [
    (1, 30001, 0, T0, GOOD),
    (2, 30001, 50, T0, '{"error": {"code": "LIMIT"}}'),
    (3, 30001, 50, T0 + dt.timedelta(days=1), '{"businesses": [], "total": 51}'),
    (4, 30002, 0, T0, '{"businesses": [{"id": "c3"'),
    (5, 30002, 0, T0 + dt.timedelta(days=2), None),
    (6, 30003, 0, T0, '{"total": 5}'),
]


def _responses(spark):
    return spark.createDataFrame(RESPONSES, "request_id long, zip long, offset int, fetched_at timestamp, body string")


def test_parse_and_retry(spark):
    parsed = {r.request_id: r for r in S.parse_search_responses(_responses(spark)).collect()}
    assert parsed[1].good and parsed[1].total == 51 and parsed[1].n_businesses == 2
    assert not parsed[2].good and parsed[2].has_error
    assert parsed[4].has_error is None and parsed[4].total is None
    assert not parsed[6].good and parsed[6].has_error is False
    retry = {r.request_id: r.reason for r in S.split_error_responses(_responses(spark)).collect()}
    assert retry == {4: "unparsable", 5: "null", 6: "no_businesses"}


def test_flatten(spark):
    rows = {r.id: r for r in S.flatten_listings(_responses(spark)).collect()}
    a = rows["a1"]
    assert (a.categories1, a.categories2, a.categories3) == ("bars", "pubs", None)
    assert a.review_count == 12 and a.rating == 4.5 and a.address1 == "" and a.transactions1 == "pickup"
    assert a.api_search_zip == 30001 and a.api_search_offset == 0
    assert rows["b2"].latitude is None and rows["b2"].categories1 is None


def test_page_plan_counts(spark):
    totals = [(z, 0, T0, f'{{"businesses": [], "total": {t}}}') for z, t in
              [(1, 0), (2, 50), (3, 51), (4, 5000)]]
    df = spark.createDataFrame([(i,) + r for i, r in enumerate(totals)],
                               "request_id long, zip long, offset int, fetched_at timestamp, body string")
    plan = S.search_page_plan(S.parse_search_responses(df))
    counts = {r.zip: r["count"] for r in plan.groupBy("zip").count().collect()}
    assert counts == {1: 1, 2: 1, 3: 2, 4: 20}


def test_mark_complete_is_idempotent(spark):
    resp = _responses(spark)
    parsed = S.parse_search_responses(resp)
    plan = S.search_page_plan(parsed)
    ledger = spark.createDataFrame([(30001, "b", "n", None, None), (30002, "b", "n", 5, None),
                                    (30004, "b", "n", 1, "complete")],
                                   "zip long, borough string, neighborhood string, population int, status string")
    once = L.mark_zips_complete(ledger, parsed, plan)
    twice = L.mark_zips_complete(once, parsed, plan)
    got = {r.zip: r.status for r in once.collect()}
    assert got == {30001: "complete", 30002: None, 30004: "complete"}
    assert sorted(once.collect()) == sorted(twice.collect())
