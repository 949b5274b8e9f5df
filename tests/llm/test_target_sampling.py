"""Importance sampling against a plain version; all texts are made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np

from moneytrail.llm.target_sampling import crc32_of, cutoff, draw

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(texts, target, percent, least):
    def buckets(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()
        return [zlib.crc32(w) % 10_000 for w in WORD.findall(lowered)]
    own, aim = [buckets(t) for t in texts], [b for t in target for b in buckets(t)]
    flat = [b for bs in own for b in bs]

    def gain(b):
        return math.floor(1000 * math.log((aim.count(b) + 1.0) * (len(flat) + 10_000.0)
                                          / ((flat.count(b) + 1.0) * (len(aim) + 10_000.0))))
    gains = {b: gain(b) for b in set(flat)}
    out = {}
    for i, bs in enumerate(own):
        weight = sum(gains[b] for b in bs) // len(bs) if bs else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(bs), weight, weight + noise, None]
    order = sorted((-v[2], i) for i, v in out.items() if v[0] >= least)
    for rank, (_, i) in enumerate(order[:percent * len(order) // 100], 1):
        out[i][3] = rank
    return out


def table(spark, texts):
    """Documents that also have columns named like those of the result."""
    return spark.createDataFrame([(i, t, 5, 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, score long, rank long").repartition(3)


def test_equals_the_plain_version(spark):
    pick = random.Random(3)
    vocabulary = ["Alpha", "beta", "GAMMA", "delta7", "épée", "日本語の文", "x" * 40, "o'neil", "42"]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randrange(60))) for _ in range(150)]
    texts += [None, "", " \n", "alpha " * 30_000, texts[0], texts[0]]
    target = ["alpha beta beta", None, "", "épée"]
    goal = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    for percent in (0, 10, 100):
        found = {r[0]: list(r[1:]) for r in draw(table(spark, texts), goal, percent).collect()}
        assert found == plain(texts, target, percent, 20)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert draw(table(spark, []), empty).count() == 0
    assert [r["rank"] for r in draw(table(spark, ["word " * 30]), empty, 100).collect()] == [1]


def test_cutoff_with_many_equal_scores(spark):
    pick = random.Random(4)
    keys = [(pick.randrange(4), i) for i in range(97)]
    scores = spark.createDataFrame(keys, "score long, doc_id long").repartition(5)
    order = sorted((-s, d) for s, d in keys)
    for count in (1, 2, 50, 96, 97):
        assert cutoff(scores, count) == order[count - 1]
    assert cutoff(scores, 98) is None


def test_checksums_of_ranges():
    data = np.frombuffer(random.Random(5).randbytes(500), np.uint8)
    start, end = np.array([0, 3, 3, 10, 100, 499]), np.array([1, 3, 9, 34, 480, 500])
    assert crc32_of(data, start, end).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(start, end)]
