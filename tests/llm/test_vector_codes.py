import numpy as np

from tastemap.llm.vector_codes import build_tree, compress_vectors, nearest, totals


def _plain_codes(vectors, entries=256, rounds=4):
    """Every part compared with every entry."""
    codes, error, books = [], 0, []
    for points in np.split(np.floor(1024 * vectors).astype(np.int64), 4, axis=1):
        book = points[:entries].copy()
        for step in range(rounds + 1):
            apart = ((points[:, None] - book[None]) ** 2).sum(2)
            owner = apart.argmin(1)
            if step < rounds:
                for entry in np.unique(owner):
                    mine = points[owner == entry]
                    book[entry] = mine.sum(0) // len(mine)
        codes.append(owner)
        error = error + apart.min(1)
        books.append(book)
    return np.column_stack(codes), error, np.array(books)


def test_codes_match_all_comparisons(spark):
    rng = np.random.default_rng(2)
    vectors = np.vstack([rng.normal(size=(500, 8)), np.repeat(rng.normal(size=(1, 8)), 150, axis=0),
                         rng.normal(3, 0.01, (300, 8))]).astype(np.float32)[rng.permutation(950)]
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    broken = [(-3, None, 1, "x"), (-2, [float("nan")] * 8, 1, "x"), (-1, [None] * 8, 1, "x"),
              (990, [float("inf")] * 8, None, "x"), (991, [], 1, "x"), (992, [1.0] * 4, 1, "x")]
    table = spark.createDataFrame(rows + broken, "vec_id long, embedding array<float>, label int, code string")
    codes, books = compress_vectors(table.repartition(3))
    got = codes.orderBy("vec_id").collect()
    want, error, want_books = _plain_codes(vectors.astype(float))
    assert [r.vec_id for r in got] == list(range(950))
    assert [list(r.code) for r in got] == want.tolist()
    assert [r.error for r in got] == error.tolist()
    assert [r.label for r in got] == [i % 3 or None for i in range(950)]
    assert (books == want_books).all()


def test_trees_of_copies_outliers_and_large_numbers():
    rng = np.random.default_rng(5)
    for points in (np.zeros((500, 3), np.int64), np.column_stack([2 ** np.arange(40) // 2 ** 12] * 2).repeat(9, 0),
                   rng.integers(-2 ** 28, 2 ** 28, (400, 4)), rng.integers(-3, 3, (900, 2))):
        tree, entries = build_tree(points), points[rng.permutation(len(points))[:40]]
        apart = ((points[:, None] - entries[None]) ** 2).sum(2)
        owner, error = nearest(tree, points, entries)
        assert (owner == apart.argmin(1)).all() and (error == apart.min(1)).all()
        sums, counts = totals(tree, points, entries)
        assert (counts == np.bincount(owner, minlength=len(entries))).all()
        assert all((sums[e] == points[owner == e].sum(0)).all() for e in range(len(entries)))


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>, label string"
    codes, _ = compress_vectors(spark.createDataFrame([(7, [0.5] * 5, "a"), (7, [0.5] * 5, None)], schema))
    assert [(r.vec_id, list(r.code), r.error) for r in codes.collect()] == [(7, [0] * 4, 0)] * 2
    assert compress_vectors(spark.createDataFrame([(7, None, "a")], schema))[0].collect() == []
