import os
import random

import pytest
import sentencepiece

from tastemap.llm.pieces import decode_pieces, encode_pieces, encode_texts, load_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return load_pieces(MODEL)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_ids_and_texts_are_those_of_the_library(spark, model, library):
    texts = [None, "", " ", "  two  spaces ", "tab\tand\r\nlines", "▁ already escaped", "zero\0byte", "<s> </s> <0x0A>",
             "😀 漢字 кириллица é", " " * 15, "x" + " " * 47 + "y", "a" * 5000, "word " * 3000, "word " * 3000]
    docs = spark.createDataFrame([(i, t, "other", "other") for i, t in enumerate(texts)],
                                 "doc_id long, text string, piece_ids string, lang string")
    rows = {r.doc_id: r for r in decode_pieces(encode_pieces(docs, model), model).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_eos=True)
        assert list(rows[i].piece_ids) == want
        assert rows[i].text == library.decode(want)


@pytest.mark.parametrize("parts", ["ab  ▁ngithe", ["ing", "ng", "the", "he", " ", "er", "re", "aa"],
                                   " \n\tetaoin0123=-_,é漢字😀"])
def test_random_texts(model, library, parts):
    pick = random.Random(3)
    texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(60))) for _ in range(3000)]
    ids, bounds = encode_texts(model, texts)
    for i, want in enumerate(library.encode(texts)):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == want


def test_odd_id_lists_and_empty_tables(spark, model, library):
    lists = spark.createDataFrame([(1, None), (2, []), (3, [None, 40_000, -1, 2]), (4, [0, 3 + 0xE6, 3 + 0x41])],
                                  "doc_id long, piece_ids array<int>")
    texts = {r.doc_id: r.text for r in decode_pieces(lists, model).collect()}
    assert texts == {1: "", 2: "", 3: "", 4: library.decode([0, 3 + 0xE6, 3 + 0x41])}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode_pieces(encode_pieces(empty, model), model).collect() == []
