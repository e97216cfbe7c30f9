"""Scored reviews in CSV files with odd text and columns in different orders."""
import csv

from tastemap.sources.batches import read_scored_batches

# Made up for the test.
TEXTS = ["plain", 'quoted "word", comma', "two\nlines", "back\\slash\\", "  spaces  ", "NA", "null", "é 日本 🍜", "", None,
         "id,author,rating", "windows\r\nbreak", '"', "#hash"]


def test_files_are_read_as_one_table(spark, tmp_path):
    orders = [["", "id", "author", "rating", "clean_text", "labels", "scores"],
              ["scores", "clean_text", "", "labels", "rating", "author", "id"]]
    want = set()
    for batch in range(3):
        with open(tmp_path / f"scored 2 part_{batch}.csv", "w", newline="", encoding="utf-8") as out:
            names = orders[batch % 2]
            writer = csv.DictWriter(out, names, lineterminator="\n")
            writer.writeheader()
            for i, text in enumerate(TEXTS):
                score = None if not text else 0.5 + i / 97
                writer.writerow({"": i, "id": f"b{i}", "author": text, "rating": i % 5 or None, "clean_text": text,
                                 "labels": text and "LABEL_1", "scores": score})
                want.add((batch, i, f"b{i}", text or None, i % 5 or None, text or None, "LABEL_1" if text else None, score))
    rows = [tuple(r) for r in read_scored_batches(spark, str(tmp_path)).collect()]
    assert len(rows) == 3 * len(TEXTS) and set(rows) == want
