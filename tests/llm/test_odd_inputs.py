"""Inputs that once misled the corpus operators, and the whole pipeline on odd tables; all made up here."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from moneytrail.llm import benchmark_leaks, language_id, page_text, token_shards

STORY = "The end of the story is that it was in the house and on the roof for all to see."


@pytest.mark.parametrize("raw", [
    "<script>for (i=0;i<n;i++){ a='</p>'; }</script>",
    "<script type='x'>if (a<b && c>d) { s = \"it's\"; }</script >",
    "<style>p > a { content: '<' }</style>",
    "<svg/>",
    "<!-- <script> -->",
])
def test_text_after_code_stays(raw):
    page = f"<body>{raw}<article><p>{STORY}</p>{raw}<p>{STORY}</p></article></body>"
    assert page_text.main_text(page) == f"{STORY}\n{STORY}"
    assert page_text.main_text(f"<article><p>{STORY}</p></article><script>a<b") == STORY


def test_captions_and_formulas_belong_to_the_article():
    page = (f"<article><p>{STORY}</p><figure><img src='x'><figcaption>A roof.</figcaption></figure>"
            "<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>")
    assert page_text.main_text(page) == f"{STORY}\nA roof.\nSo a=2 holds."


def test_other_numbers_make_another_item(spark):
    text = "A train leaves the town at {} and goes {} miles in an hour, so how far is it by noon? It is {} miles."
    items = spark.createDataFrame([(1, text.format(9, 40, 120)), (2, "17 23 42 99 108? 7")], "item_id long, text string")
    docs = spark.createDataFrame([(1, text.format(9, 40, 120)), (2, text.format(8, 35, 140)), (3, "17 23 42 99 108? 7"),
                                  (4, "17 23 42 99 108? 8")], "doc_id long, text string")
    found = benchmark_leaks.find_leaks(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (3, 2)}


def test_leak_scores_do_not_depend_on_blocks(spark):
    draw = random.Random(6)
    names = [f"w{k}" for k in range(60)]
    items = [(k, " ".join(draw.choices(names, k=25)) + ". " + " ".join(draw.choices(names, k=4))) for k in range(40)]
    docs = [(k, " ".join(draw.choices(names, k=50) + t.split()[:draw.randrange(15, 30)])) for k, t in items]
    args = (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(items, "item_id long, text string"))
    one, many = [sorted(tuple(round(v, 4) for v in r) for r in benchmark_leaks.find_leaks(
        *args, overlap=0.5, items_at_once=n).collect()) for n in (512, 7)]
    assert one == many and len(one) > 5


def test_languages_without_text_change_nothing():
    texts = ["the house and the roof " * 20, "das haus und der hof " * 20, "", ""]
    model = language_id.fit(texts, ["en", "de", "xx", "xx"], steps=60)
    assert model.languages == ["de", "en"]
    found, score = model.predict(pa.array(["the roof and the house", "der hof und das haus", "½ ² ①", "12 %", None, ""]))
    assert found == ["en", "de", *["und"] * 4] and score[2:].tolist() == [0] * 4


def test_pipeline_keeps_columns_with_clashing_names(spark, tmp_path):
    draw = random.Random(7)
    names = [a + b for a in "ba ce di fo gu ha li mo".split() for b in "ran sel tik vor wem".split()]
    texts = [" ".join(draw.choices(names, k=80)) + "." for _ in range(60)]
    texts[1], texts[2] = texts[0], None
    shared, texts[5] = texts[5], texts[5] + " A new end."
    texts[3] = " ".join(draw.choices(names, k=40)) + " " + shared
    texts[7] = "What does the old lighthouse keeper count each night? Seven ships and two stars."
    docs = [(k, t, "en", "s", len(t or ""), k, "x", 0.0) for k, t in enumerate(texts)]
    for name, rows, schema in (
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long, "
                                "n_removed long, kept_text string, score double"),
            ("labels", [(k, 1, 0) for k in range(60)], "doc_id long, quality int, toxic int"),
            ("benchmark", [(1, texts[7])], "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept == set(range(60)) - {1, 7}
    stage = corpus_pipeline.cut_repeated_passages(
        spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    cut = {r["doc_id"]: r for r in stage.collect()}
    assert stage.columns[-3:] == ["n_removed", "kept_text", "score"] and cut[9]["n_removed"] == 9
    assert len(cut[5]["text"]) == cut[5]["n_chars"] < 20 and cut[2]["text"] in (None, "")


def test_ids_of_odd_white_space_and_special_tokens_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    draw, parts = random.Random(1), [" ", " ", "\n", "\t", "a", "B", "'s", "1", ".", "é", "’", "語", "\u3000", "\xa0", "\x85",
                                     "\r", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(3000)] + [None, "", "a " * 50_000]
    ids, counts = token_shards.PieceEncoder(definition).encode(pa.array(texts))
    library = Tokenizer.from_str(definition)
    expected = [[*library.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    assert counts.tolist() == list(map(len, expected))
    assert np.array_equal(ids, np.concatenate(expected))
