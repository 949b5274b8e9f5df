"""Near-duplicate documents by SuperMinHash signatures.

Every document gets the set of its five-word runs and a signature of that set.
Documents whose signatures agree in a band are candidates; candidates are
confirmed on the full sets, and confirmed links are joined to components.
Documents with equal sets are one class from the start, so copies never
multiply. Large groups are linked through common hubs instead of all pairs, and
a small bitmap of each set rules out nearly all pairs that are no links.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.llm.text_arrays import GOLDEN, U64, map_slices, mix, shingles, text_bytes, words
from moneytrail.operators.graph import connected_components
from moneytrail.session import storage_path

SLOTS, ROWS = 96, 3
# Size of a set's bitmap, in 64-bit words.
MAP_WORDS = 16
# Up to this many pairs, their ids are sent to all tasks instead of shuffling every text.
SENT_PAIRS = 1_000_000
FRACTION = U64(56)


def super_minhash(elements: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """Signature of a set of 64-bit hashes; equal slots estimate the Jaccard similarity.

    Each element visits the slots in an order of its own and offers its
    ``j``-th slot a value between ``j`` and ``j + 1``, so its ranks are spread
    evenly. All elements take one step at a time; once every slot holds a
    value under ``j``, later steps can't lower any and the work stops.
    """
    held = np.full(slots, ~U64(0), U64)
    order, rows = None, np.arange(len(elements))
    for j in range(slots if len(elements) else 0):
        if held.max() >> FRACTION < j:
            break
        draw = mix(elements + np.full(1, j + 1, U64) * GOLDEN)
        pick = j + ((draw & U64(0xFFFFFFFF)) * U64(slots - j) >> U64(32)).astype(np.int64)
        if j == 1:
            order = np.tile(np.arange(slots, dtype=np.uint8), (len(elements), 1))
            order[rows, first], order[:, 0] = 0, first
        if order is None:
            slot = first = pick
        else:
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, j]
            order[:, j] = slot
        np.minimum.at(held, slot, (mix(draw) >> U64(8)) | U64(j) << FRACTION)
    return held


def parity_map(elements: np.ndarray) -> np.ndarray:
    """A bitmap of a set; each bit tells whether an odd number of elements fall on it.

    Elements that two sets share cancel out, so their bitmaps never differ in
    more bits than the sets differ in elements.
    """
    odd = np.bincount((elements % U64(64 * MAP_WORDS)).astype(np.int64), minlength=64 * MAP_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sign(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the set, its ``bands`` and its ``parity`` bitmap."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingles(words(*text_bytes(batch.column("text"))), batch.num_rows)
        salt = np.arange(SLOTS // ROWS, dtype=np.uint64)
        bands, maps, digests = [], [], []
        for s in sets:
            held = super_minhash(s)
            band = salt
            for k in range(ROWS):
                band = mix(band * GOLDEN + held[k::ROWS])
            bands.append(band.view(np.int64))
            maps.append(parity_map(s))
            digests.append([np.bitwise_xor.reduce(mix(s)), np.add.reduce(mix(s ^ GOLDEN))])
        digests = np.array(digests, U64).view(np.int64)
        lists = lambda rows: pa.ListArray.from_arrays(
            np.arange(len(rows) + 1, dtype=np.int32) * len(rows[0]), np.concatenate(rows))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0].copy()),
             pa.array(digests[:, 1].copy()), lists(bands), lists(maps)],
            ["doc_id", "n_shingles", "digest", "digest2", "bands", "parity"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(map_slices("text", work), (
        f"doc_id {kind}, n_shingles long, digest long, digest2 long, bands array<long>, parity array<long>"))


def confirm(pairs: DataFrame, docs: DataFrame, percent: int = 75) -> DataFrame:
    """Pairs ``a``, ``b`` of documents with ``similar``: their full sets share ``percent`` of their union."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if pairs.count() <= SENT_PAIRS:
        wanted = F.broadcast(wanted)
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    both = (pairs.join(texts.toDF("a", "text"), "a").join(texts.toDF("b", "text_b"), "b"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        left, right = (shingles(words(*text_bytes(batch.column(c))), batch.num_rows) for c in ("text", "text_b"))
        same = []
        for x, y in zip(left, right):
            common = len(np.intersect1d(x, y, assume_unique=True))
            same.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(same)],
                                          ["a", "b", "similar"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return both.select("a", "b", "text", "text_b").mapInArrow(
        map_slices("text", work), f"a {kind}, b {kind}, similar boolean")


def _may_link(percent: int) -> Column:
    """False for pairs whose sizes or bitmaps prove them less similar than ``percent``.

    Sets of x and y elements that differ in d have (x + y - d) / 2 in common and
    (x + y + d) / 2 in their union, which bounds d for every link.
    """
    x, y = F.col("n_shingles"), F.col("n_shingles_b")
    differ = reduce(lambda a, b: a + b, [
        F.bit_count(F.get("parity", F.lit(k)).bitwiseXOR(F.get("parity_b", F.lit(k)))) for k in range(MAP_WORDS)])
    return ((100 * F.least(x, y) >= percent * F.greatest(x, y))
            & ((100 + percent) * differ <= (100 - percent) * (x + y)))


def group_near_duplicates(docs: DataFrame, percent: int = 75, hub_rounds: int = 2) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    A component holds all documents that links of ``percent`` similarity or
    more connect; its id is its smallest ``doc_id``, the one that is kept. A
    text without words has no shingles and is its own component, and so is a
    null text. ``doc_id`` must be unique.

    In ``hub_rounds`` rounds each document is compared with the hub that
    shares most bands with it; the first hubs are the documents with most
    company in their bands, which lie in the middle of their groups. Then
    every pair that shares a band, is still in two components and can be a
    link by its bitmaps is compared, so no document is left out because its
    group is large.
    """
    spark = docs.sparkSession
    base = storage_path(spark, "near-duplicates", uuid.uuid4().hex)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    signed = stored(sign(docs), "signatures")
    # Documents with equal sets are one class, named by its smallest document.
    classes = (signed.where("n_shingles > 0").groupBy("digest", "digest2", "n_shingles")
               .agg(F.min("doc_id").alias("id")))
    one = signed.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    banded = one.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("company")).where("company > 1")
    banded = stored(banded.join(shared, "band"), "bands")
    links = refuted = None
    of = banded.groupBy("id").agg(F.sum("company").alias("total")).withColumn("component", F.col("id"))
    for k in range(hub_rounds + 1):
        placed = banded.join(of, "id")
        order = F.xxhash64("id", F.lit(k)) if k else -F.col("total")
        apart = placed.groupBy("band").agg(
            F.min(F.struct(order, "id", "component")).alias("hub"),
            F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low <> _high")
        if k < hub_rounds:
            pairs = (placed.join(apart, "band").where(F.col("component") != F.col("hub.component"))
                     .groupBy(F.col("id").alias("a"), F.col("hub.id").alias("b")).agg(F.count(F.lit(1)).alias("n")))
        else:
            rows = (placed.join(apart.select("band"), "band", "left_semi")
                    .join(one.select(F.col("doc_id").alias("id"), "parity", "n_shingles"), "id"))
            other = rows.select("band", *[F.col(c).alias(c + "_b") for c in ("id", "component", "parity", "n_shingles")])
            pairs = (rows.join(other, (rows["band"] == other["band"]) & (F.col("component") < F.col("component_b"))
                               & _may_link(percent))
                     .select(F.col("id").alias("a"), F.col("id_b").alias("b"), F.lit(1).alias("n")).distinct())
        if refuted is not None:
            pairs = pairs.join(refuted, (F.least(pairs["a"], pairs["b"]) == refuted["x"])
                               & (F.greatest(pairs["a"], pairs["b"]) == refuted["y"]), "left_anti")
        if k < hub_rounds:
            pairs = pairs.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))
        pairs = stored(pairs.select("a", "b"), f"pairs-{k}")
        checked = stored(confirm(pairs, docs, percent), f"round-{k}")
        new = checked.where("similar").select(F.col("a").alias("src"), F.col("b").alias("dst"))
        gone = checked.where("NOT similar").select(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y"))
        refuted = gone if refuted is None else refuted.unionByName(gone)
        if not new.isEmpty():
            links = new if links is None else links.unionByName(new)
            found = connected_components(links).toDF("id", "component")
            of = (banded.select("id").distinct().join(found, "id", "left")
                  .select("id", F.coalesce("component", "id").alias("component")))
        elif checked.isEmpty():
            break
    named = classes.join(of, "id", "left").select(
        "digest", "digest2", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (signed.select("doc_id", "digest", "digest2", "n_shingles")
            .join(named, ["digest", "digest2", "n_shingles"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (F.col("doc_id") == component).alias("kept")))
