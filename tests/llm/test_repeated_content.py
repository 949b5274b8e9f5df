"""Repeated word runs and byte passages against brute force; all texts are made up here."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from moneytrail.llm import repeated_passages, repeated_word_runs
from moneytrail.llm.repeated_word_runs import SuffixAutomaton


@pytest.fixture(scope="module")
def texts():
    """Few different words, so runs repeat at every place, within a text too."""
    draw = random.Random(8)
    names = ["a", "B", "b", "cé", "dd", "日本", "e" * 30]
    base = [" ".join(draw.choices(names, k=40)) for _ in range(6)]
    made = []
    for _ in range(120):
        cuts = [b.split(" ")[draw.randrange(20):draw.randrange(20, 41)] for b in draw.choices(base, k=3)]
        made.append(draw.choice([" ", "\n", " \t"]).join(w for cut in cuts for w in cut))
    made += [None, "", " \n", "a", "a " * 500, "a " * 499, made[3], made[3] + " " + made[3], " ".join("ab" * 20)]
    return made + [" ".join(draw.choices(names, k=60_000))]


def table(spark, texts):
    """Documents that also have columns named like those the work uses."""
    return spark.createDataFrame([(i, t, 1, "x", [2]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_removed long, kept_text string, runs array<int>"
                                 ).repartition(4)


def kept(units, seen, least):
    """Which units stay, and the strings to add for later documents."""
    own = [units[i:i + least] for i in range(len(units) - least + 1)]
    gone = set()
    for i, string in enumerate(own):
        if string in seen:
            gone.update(range(i, i + least))
    seen.update(own)
    return [i for i in range(len(units)) if i not in gone]


def test_word_runs_equal_brute_force(spark, texts):
    found = {r["doc_id"]: r for r in repeated_word_runs.remove_repeats(table(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words = tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        left = kept(words, seen, 13)
        rest = " ".join(words[k] for k in left)
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept_text"]) == (
            len(words), len(words) - len(left), rest), i
        assert found[i]["kept_sha256"] == hashlib.sha256(rest.encode()).hexdigest()
    assert len(found) == len(texts)


def test_passages_equal_brute_force(spark, texts):
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeats(table(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        left = kept(data, seen, 50)
        assert (found[i]["n_bytes"], found[i]["n_removed"]) == (len(data), len(data) - len(left)), i
        assert found[i]["kept_sha256"] == hashlib.sha256(bytes(data[k] for k in left)).hexdigest()
    assert len(found) == len(texts)


def test_empty_table(spark):
    assert repeated_word_runs.remove_repeats(table(spark, [])).count() == 0


def test_automaton_matches_brute_force():
    draw = random.Random(9)
    known, added = SuffixAutomaton(), []
    for _ in range(60):
        string = draw.choices(range(3), k=draw.randrange(12))
        subs = {tuple(s[i:j]) for s in added for i in range(len(s)) for j in range(i, len(s) + 1)} | {()}
        longest = [max(n for n in range(end + 2) if tuple(string[end + 1 - n:end + 1]) in subs)
                   for end in range(len(string))]
        assert known.matches(string) == longest
        known.add(string)
        added.append(string)
