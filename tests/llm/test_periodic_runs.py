import numpy as np

from tastemap.llm.periodic_runs import collapse_runs, find_runs
from tastemap.llm.queries import run_report


def _plain_runs(words):
    """Every period tried on the whole text; a stretch counts with its smallest one."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        same = np.concatenate([[0], words[:-period] == words[period:], [0]]).astype(int)
        for start, end in zip(np.flatnonzero(np.diff(same) == 1), np.flatnonzero(np.diff(same) == -1)):
            if end - start + period >= max(24, 3 * period):
                found.setdefault((int(start), int(end + period)), period)
    return sorted((start, period, end) for (start, end), period in found.items())


def test_runs_match_all_periods_tried():
    rng = np.random.default_rng(4)
    for _ in range(300):
        texts = []
        for n in rng.integers(0, 180, rng.integers(1, 5)):
            words = rng.integers(0, rng.integers(1, 6), n)
            if n > 30:
                start = rng.integers(0, n - 24)
                place = np.arange(start, n)
                words[start:] = words[start + (place - start) % rng.integers(1, 2 + (n - start) // 3)]
            texts.append(words)
        bounds = np.append(0, np.cumsum([len(t) for t in texts]))
        got = list(zip(*(x.tolist() for x in find_runs(np.concatenate(texts).astype(np.int64), bounds))))
        assert got == [(s + b, e + b, p) for t, b in zip(texts, bounds.tolist()) for s, p, e in _plain_runs(t)]


def test_collapsed_texts(spark):
    loop = "one two three " * 10
    texts = [None, "", "  \n ", "no run here", "start " + loop + "end", "x " * 24, "x " * 23, loop, loop, "long " * 100_000]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs int, start string")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert [got[i].text for i in range(len(texts))] == [
        "", "", "", "no run here", "start one two three end", "x", ("x " * 23).strip(), "one two three", "one two three", "long"]
    assert [tuple(r) for r in got[4].runs] == [(1, 30, 3)]
    assert [got[i].n_words for i in range(5)] == [0, 0, 0, 3, 32]
    top = {r.doc_id: r for r in run_report(docs).collect()}
    assert (top[4].n_runs, top[4].start, top[4].length, top[4].period, top[4].exponent_milli) == (1, 1, 30, 3, 10_000)
    assert (top[3].n_runs, top[3].start, top[3].length, top[3].period, top[3].exponent_milli) == (0, None, None, None, None)
    assert collapse_runs(docs.limit(0)).collect() == []
