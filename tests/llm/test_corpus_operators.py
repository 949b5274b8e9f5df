"""Corpus operators on small rows made up here, against brute force, round trips and planted cases."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from moneytrail.llm import (benchmark_leaks, language_id, line_cleaning, near_duplicates, page_text,
                            piece_tokenizer, quotation_threads, repeated_passages, token_shards, toxicity)
from moneytrail.llm.text_arrays import mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ba ce di fo gu ha li mo nu pe".split() for b in "ran sel tik vor wem zup".split()]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: nulls, empty and blank ones, copies, near copies, shared passages, one long text."""
    near = prose(1, 300).split()
    near[150] = "changed"
    return [None, "", " \n\t", "word", prose(1, 300), prose(1, 300), " ".join(near), prose(2, 80),
            "é" * 60 + prose(3, 40), prose(4, 20) + "é" * 60, prose(5, 9) + prose(3, 40), prose(6, 20_000),
            "a" * 300, "a" * 70, None, prose(2, 80)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def rows(df, key="doc_id") -> dict:
    return {r[key]: r.asDict() for r in df.collect()}


def test_line_counts_and_rules(spark, docs, texts):
    found = rows(line_cleaning.clean_lines(docs))
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {w for w in windows if windows.count(w) > 1} if len(words) < 1000 else None
        assert found[k]["n_words"] == len(words)
        assert found[k]["word_chars"] == sum(map(len, words))
        if twice is not None:
            covered = {i + j for i, w in enumerate(windows) if w in twice for j in range(3)}
            assert found[k]["n_repeat_words"] == len(covered)
    good, menu = prose(7, 60), "Home | News | Shop | Help | More"
    page = spark.createDataFrame([(1, f"{good}\n{menu}\nAll rights reserved.\n{good}"), (2, (menu + "\n") * 30)],
                                 "doc_id long, text string")
    cleaned = rows(line_cleaning.clean_lines(page))
    assert cleaned[1]["clean_text"] == f"{good}\n{good}" and cleaned[1]["n_dup_lines"] == 1
    assert not cleaned[2]["kept"]


def test_prose_of_other_scripts_and_about_cookies_stays(spark):
    lines = {"यह एक साधारण वाक्य है।": True, "هل هذا سؤال عادي؟": True,
             "She baked a cookie for every child who came to the party.": True,
             "We use cookies. Read our privacy policy.": False, "Copyright Example Ltd. All rights reserved.": False}
    page = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert rows(line_cleaning.clean_lines(page))[1]["clean_text"].split("\n") == [x for x, good in lines.items() if good]


def test_near_duplicate_components(docs, texts):
    found = rows(near_duplicates.group_near_duplicates(docs))
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert {k: r["component_id"] for k, r in found.items()} == dict(enumerate(group))
    assert group[5] == group[6] == 4 and group[15] == 7
    assert [found[k]["n_shingles"] for k in (0, 1, 2, 3)] == [0, 0, 0, 1]


def test_near_copies_around_the_limit_equal_brute_force(spark):
    """One group of made-up near copies, many of them just above or below the limit."""
    draw, base = random.Random(5), prose(11, 150).split()
    copies = []
    for _ in range(120):
        copy = list(base)
        for at in draw.sample(range(150), draw.randrange(9)):
            copy[at] = f"w{draw.randrange(10**6)}"
        copies.append(" ".join(copy))
    sets = [{tuple(c.lower().split()[i:i + 5]) for i in range(146)} for c in copies]
    smallest = list(range(120))
    link = [[j for j in range(120) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])] for i in range(120)]
    for _ in range(120):
        smallest = [min(smallest[j] for j in link[i]) for i in range(120)]
    df = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    found = rows(near_duplicates.group_near_duplicates(df))
    assert [found[i]["component_id"] for i in range(120)] == smallest
    assert len(set(smallest)) > 5


def test_bitmaps_never_differ_more_than_their_sets():
    draw = np.random.default_rng(3)
    for size in (1, 50, 5000):
        a = draw.integers(0, 1 << 63, size, dtype=np.uint64)
        b = np.concatenate([a[size // 3:], draw.integers(0, 1 << 63, size // 2, dtype=np.uint64)])
        differ = np.bitwise_count(near_duplicates.parity_map(a) ^ near_duplicates.parity_map(b)).sum()
        assert differ <= len(np.setxor1d(a, b))


def test_signature_estimates_similarity():
    items = mix(np.arange(3000, dtype=np.uint64))
    for size in (40, 1000):
        a, b = items[:size], items[size // 4:size + size // 4]  # similarity 0.6
        same = np.mean([(near_duplicates.super_minhash(mix(a + np.uint64(s)))
                         == near_duplicates.super_minhash(mix(b + np.uint64(s)))).mean() for s in range(20)])
        assert abs(same - 0.6) < 0.05


def test_removed_passages_equal_brute_force(docs, texts):
    found, seen = rows(repeated_passages.remove_repeats(docs)), set()
    for k, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {i + j for i, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert (found[k]["n_bytes"], found[k]["n_removed"], found[k]["n_spans"], found[k]["kept_sha256"]) == (
            len(data), len(gone), spans, hashlib.sha256(kept).hexdigest())


def test_benchmark_leaks(spark, docs):
    items = spark.createDataFrame([(1, prose(20, 30) + " " + prose(21, 6)), (2, prose(22, 25)), (3, None), (4, " ")],
                                  "item_id long, text string")
    planted = spark.createDataFrame([(100, prose(30, 500) + " " + prose(20, 30) + " " + prose(21, 6) + prose(31, 90)),
                                     (101, prose(20, 30) + " but another answer"), (102, prose(22, 25))],
                                    "doc_id long, text string")
    found = benchmark_leaks.find_leaks(docs.select("doc_id", "text").unionByName(planted), items, items_at_once=1)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(100, 1), (102, 2)}


def test_edited_benchmark_copies_are_leaks(spark):
    items = [(k, prose(200 + k, 24) + " " + prose(300 + k, 8)) for k in range(30)]
    copies = []
    for k, text in items:
        copy = text.split()
        for at in (5, 11, 17, 27):
            copy[at] = "changed"
        copies.append((k, f"{prose(400 + k, 90)} {' '.join(copy)} {prose(500 + k, 90)}"))
    found = benchmark_leaks.find_leaks(spark.createDataFrame(copies, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(k, k) for k in range(30)}


def test_toxicity_ignores_neutral_mentions():
    # Made-up labelled sentences: the insult decides, but one group is named more often beside it.
    draw = random.Random(1)
    texts, labels = [], []
    for k in range(400):
        bad = k % 2
        group = "immigrants" if draw.random() < (0.9 if bad else 0.1) else "europeans"
        texts.append(f"{prose(k, 12)} {group} {'horrid' if bad and draw.random() < 0.9 else 'usual'}")
        labels.append(bad)
    gap = {}
    for penalty in (0.0, 50.0):
        model = toxicity.fit(texts, labels, penalty=penalty)
        a, b, c, none, empty = model.score(pa.array(["immigrants", "europeans", "europeans horrid", None, ""]))
        gap[penalty] = abs(a - b)
        assert c > 0.5 and none == empty
    assert gap[50.0] < 0.5 * gap[0.0]


def test_toxicity_learns_rare_insults():
    # Made-up insults, three of thirty in each toxic text, among words that tell nothing.
    draw = random.Random(2)
    insults = [f"insult{chr(97 + k // 6)}{chr(97 + k % 6)}" for k in range(30)]
    make = lambda k: f"{prose(k, 40)} {' '.join(draw.sample(insults, 3)) if k % 8 == 0 else ''}"
    model = toxicity.fit([make(k) for k in range(1600)], [int(k % 8 == 0) for k in range(1600)])
    score = model.score(pa.array([make(k) for k in range(1600, 2400)]))
    assert all((x >= 0.5) == (k % 8 == 0) for k, x in enumerate(score))


def test_language_network_learns_and_backpropagates():
    model = language_id.LanguageModel(["a", "b"], hidden=3)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    x, y = np.random.default_rng(0).integers(0, 256, (5, 4)), np.array([0, 1, 1, 0])
    _, gradient = model.gradients(x, y)
    for name, at in (("state_f", (0, 1)), ("gates_b", (1, 2)), ("out", (2, 0))):
        values = []
        for step in (1e-2, -1e-2):
            model.p[name][at] += step
            values.append(model.gradients(x, y)[0])
            model.p[name][at] -= step
        assert gradient[name][at] == pytest.approx((values[0] - values[1]) / 2e-2, rel=0.05, abs=1e-4)
    other = [prose(k, 60).translate(str.maketrans("aeiou", "éüöäß")) for k in range(40)]
    model = language_id.fit([prose(k, 60) for k in range(40)] + other, ["x"] * 40 + ["y"] * 40, steps=80)
    found, chance = model.predict(pa.array([prose(99, 50), other[0], None, "", "12 !?"]))
    assert found == ["x", "y", "und", "und", "und"] and (chance <= 1).all()


def test_pieces_match_exhaustive_search_and_round_trip():
    scores = {"▁": -3.0, "a": -4.0, "b": -4.5, "ab": -6.0, "▁a": -5.0, "ba": -5.5, "bab": -9.0}
    pieces = [*scores, *[""] * 256]
    own = piece_tokenizer.PieceTokenizer(pieces, [*scores.values(), *[0.0] * 256], range(len(scores), len(pieces)))

    def best(word: str) -> float:
        return max((scores[word[:n]] + best(word[n:]) for n in range(1, len(word) + 1) if word[:n] in scores),
                   default=0.0 if not word else -1e9)
    for word in ("ab", "▁abab", "▁babba", "▁", "▁aabbab"):
        assert sum(own.scores[i] for i in own.segment(word)) == pytest.approx(best(word))
    model = piece_tokenizer.PieceTokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for text in ("", " ", "  two  spaces ", "line\n\n next\n", "▁mark ▁ \n▁", "日本語 𝔘 \x00é", prose(1, 500)):
        assert model.decode(model.encode(text).tolist()) == text


def test_piece_ids_equal_the_sentencepiece_library(texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own, library = piece_tokenizer.PieceTokenizer.load(file), SentencePieceProcessor(model_file=file)
    spaces = [f"a{' ' * n}b\n{' ' * n}library{' ' * n}" for n in range(1, 40)]
    for text in [*filter(None, texts), *spaces, "The library's  opening hours, 1998-2024:\n\n\tmañana 日本語 𝔘 \x00é\r\n"]:
        assert own.encode(text).tolist() == library.encode(text)


def test_token_shards_give_the_ids_back(spark, docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(file), 0
    found = rows(token_shards.encode_corpus(docs, file))
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[k]["start"], found[k]["n_tokens"]) == (start, len(ids))
        assert found[k]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    ids = np.tile(np.array([5, 6, 7, 5, 6, 5, 5, 5]), 200)
    shard = token_shards.pack(ids)
    assert len(shard) < 400 and np.array_equal(token_shards.unpack(shard), ids)
    assert np.array_equal(token_shards.unpack(shard, 123, 457), ids[123:457])


def test_page_text_keeps_short_paragraphs_of_the_article():
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='ad'>Buy the best of it.</div><article><h1>A &amp; B</h1><p>Short.<p>The  end of\n the <b>story"
            "</b> is that it was in the house and on the roof for all to see.</p><div class=\"comments\">first!</div>"
            "</article><footer>&copy; all</footer></body></html>")
    assert page_text.main_text(page) == ("A & B\nShort.\nThe end of the story is that it was in the house and on the "
                                         "roof for all to see.")
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<p") == ""


def test_page_text_of_other_languages_and_layout_names():
    menu = "<div><a href='/'>Новости</a> <a href='/s'>Спорт</a></div>"
    for text in ("Вчера вечером в городе открылась новая библиотека, и жители пришли посмотреть на неё.",
                 "昨天晚上,城里新的图书馆开放了,许多居民前来参观,并借走了第一批书籍。"):
        assert page_text.main_text(f"<body>{menu}<div><p>{text}</p></div></body>") == text
    text = "The end of the story is that it was in the house and on the roof for all to see."
    for name in ("content no-sidebar", "post has-comments"):
        assert page_text.main_text(f"<div class='{name}'><p>{text}</p></div>") == text
    for name in ("sidebar", "wide site-footer", "comments-section"):
        assert page_text.main_text(f"<div class='{name}'><p>{text}</p></div>") == ""


def test_quotations_link_replies(spark):
    # Made-up mail thread: turn 3 answers turn 1 though turn 2 lies between, and quotes two levels.
    talk = [(1, 0, "user", "Where is it?"), (1, 1, "other", "> Where is\n> it?\nIn the box."), (1, 2, "user", "Thanks."),
            (1, 3, "user", ">> Where is it?\n> In the  BOX.\nWhich box?"), (2, 0, None, None), (2, 0, None, None)]
    found = {(r["conv_id"], r["turn"]): r for r in quotation_threads.link_quotations(
        spark.createDataFrame(talk, "conv_id long, turn long, role string, text string")).collect()}
    assert len(found) == 5
    assert [found[1, k]["reply_to"] for k in range(4)] == [None, 0, None, 1]
    assert [found[1, k]["thread_order"] for k in range(4)] == [1, 2, 4, 3]
    assert found[1, 3]["quote_levels"] == 2 and found[1, 3]["own_text"] == "Which box?"


def test_partial_and_interleaved_quotes_link(spark):
    # Made-up mail thread.
    talk = [(0, "The box is red.\nIt is old.\n\nWho has the key?"), (1, "Nice weather."), (2, "> who has the\n> key?\nI do."),
            (3, "> The box is red.\nNo, blue.\n> It is old.\nNo, new."), (4, ">> Nice weather.\n> Lost words.\nIndeed."),
            (5, "> No, new.\nAre you sure?")]
    found = quotation_threads.link_quotations(spark.createDataFrame(
        [(1, turn, "user", text) for turn, text in talk], "conv_id long, turn int, role string, text string"))
    assert {r["turn"]: r["reply_to"] for r in found.collect()} == {0: None, 1: None, 2: 0, 3: 0, 4: 1, 5: 3}


def test_every_different_message_is_kept(spark):
    # Made-up thread with two alternative replies, a message without a turn and one without a conversation.
    talk = [(1, 0, "user", "Where?"), (1, 1, "bot", "> Where?\nHere."), (1, 1, "bot", "> Where?\nThere."),
            (1, 2, "user", "> Here.\nThanks."), (1, None, "user", "> Where?\nLate."), (1, None, "user", None),
            (None, 0, "user", "Alone."), (1, 0, "user", "Where?")]
    found = quotation_threads.link_quotations(
        spark.createDataFrame(talk, "conv_id long, turn long, role string, text string")).collect()
    order = sorted((r["thread_order"], r["own_text"], r["reply_to"], r["depth"]) for r in found if r["conv_id"])
    assert order == [(1, "Where?", None, 0), (2, "Here.", 0, 1), (3, "Thanks.", 1, 2), (4, "There.", 0, 1),
                     (5, "", None, 0), (6, "Late.", None, 0)]
    assert [r["own_text"] for r in found if r["conv_id"] is None] == ["Alone."]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (line_cleaning.clean_lines(none), near_duplicates.group_near_duplicates(none),
                   repeated_passages.remove_repeats(none), benchmark_leaks.find_leaks(none, items),
                   toxicity.score(none, toxicity.train(none, labels)), token_shards.encode_corpus(none, file),
                   language_id.identify(none, language_id.train(none))):
        assert result.count() == 0
