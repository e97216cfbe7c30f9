"""Queries over the project's own tables compared with DuckDB over the same files."""
import duckdb
import pytest

from tastemap.plans import sentiment as PS
from tastemap.plans import sql as Q


def _duck(data_dir):
    con = duckdb.connect()
    for name in ("scored_reviews", "zip_ledger", "stored_reviews", "stored_listings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("name", sorted(Q.REFERENCE_SQL))
def test_against_duckdb(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    got = Q.QUERIES[name](spark, data_dir).collect()
    want = _duck(data_dir).execute(Q.REFERENCE_SQL[name]).fetchall()
    assert _norm(got) == _norm(want)


def test_leaderboard_ranks(spark, data_root):
    rows = PS.sentiment_leaderboard(spark, f"{data_root}/sf0.01").orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all((a.nlp_avg_score, b.id) >= (b.nlp_avg_score, a.id) or a.nlp_avg_score > b.nlp_avg_score
               for a, b in zip(rows, rows[1:]))
