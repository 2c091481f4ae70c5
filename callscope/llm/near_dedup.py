"""Near duplicates by BagMinHash signatures of shingle multisets.

A document is a bag of shingles of five words. Each shingle has a Poisson process over the plane of
time and weight, the same in every document. Weights are whole numbers, and their range is cut into
intervals of doubling width, so that a heavy shingle needs few of them. The first point that falls
below the shingle's weight wins a component of the signature. Two signatures then agree in a
component with a probability that equals the weighted Jaccard similarity of the bags.

Signatures are cut into bands. Documents that agree in a band are candidates, and every candidate
pair is checked on the full bags, unless other links have already put both into one class.

Large buckets are not compared pair by pair. Each member is described by its difference from the
shingles that most members of its group have. Two bags differ by at most the sum of their two
differences, so small ones prove a similarity without a comparison. Two bags whose differences sum to
more can only be similar if the differences share a certain number of shingles, so only members with
a shingle in common among the rarest of their differences are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.llm.components import connected_components
from callscope.llm.inputs import WORD_BYTES, id_and_text, read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold misses all bands with a probability of 0.00003.
BANDS, BAND_ROWS = 20, 4
# Bags are similar if their sizes sum to at least so many times the size of their difference.
DIFFERENCE_FACTOR = round((1 + SIMILARITY) / (1 - SIMILARITY))
# All pairs of a bucket are compared at once up to this size.
SMALL_BUCKET = 16
# Members of a group whose texts settle what it has in common. Others would give the same classes, with more comparisons.
CORE_TEXTS = 33
# Members of a group that one task measures, about.
GROUP_PART = 1000
# Each round compares so many times more members of a large bucket with the others as the one before.
ROUND_GROWTH = 8
# Bytes of text handled at a time, unless a single text is longer.
CHUNK = 1 << 20

_M1, _M2, _M3 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly: a finaliser of two multiplications."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(max(n, 1) - 1, _M3))), dtype=np.uint64)


def shingle_bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, hash and count of every different shingle, sorted by document and hash.

    A text of fewer than five words has one shingle of all its words; one without words has none.
    """
    parts = [t.encode("utf-8", "surrogatepass").translate(WORD_BYTES) + b" " for t in texts]
    data = np.frombuffer(b" " + b"".join(parts), np.uint8)
    edges = np.flatnonzero(np.diff(data != 0x20)) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    letters = _mix(data[np.repeat(starts, lengths) + inside].astype(np.uint64) + _M3) * _powers(int(lengths.max()))[inside]
    words = _mix(np.add.reduceat(letters, np.cumsum(lengths) - lengths))

    doc = np.searchsorted(np.cumsum([1, *map(len, parts)]), starts, side="right") - 1
    n_words = np.bincount(doc, minlength=len(texts))
    left = np.repeat(np.cumsum(n_words), n_words) - np.arange(len(doc))
    size = np.minimum(n_words[doc], SHINGLE_WORDS)
    first = np.flatnonzero(left >= size)
    hashes = np.zeros(len(first), np.uint64)
    padded = np.concatenate((words, np.zeros(SHINGLE_WORDS, np.uint64)))
    for k, power in enumerate(_powers(SHINGLE_WORDS)):
        hashes += np.where(k < size[first], padded[first + k], np.uint64(0)) * power
    hashes, doc = _mix(hashes), doc[first]
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.flatnonzero(np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1]))))
    return doc[new], hashes[new], np.diff(np.concatenate((new, [len(doc)])))


def bag_minhash(doc: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """A signature of ``size`` numbers for each document; all are the largest number if it has no shingle."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    signatures = np.full((n_docs, size), empty)
    weight = np.bincount(doc, counts, n_docs)
    horizon = size * (np.log(size) + 4) / np.maximum(weight, 1)
    # Interval 0 is (0, 1], interval j is (2^(j-1), 2^j]; a shingle takes part in those that start below its count.
    n_intervals = np.ceil(np.log2(counts)).astype(np.int64) + 1 if len(counts) else counts
    rows = np.repeat(np.arange(len(doc)), n_intervals)
    interval = np.arange(len(rows)) - np.repeat(np.cumsum(n_intervals) - n_intervals, n_intervals)
    width = np.maximum(1, 1 << np.maximum(interval - 1, 0)).astype(np.uint64)
    below = np.where(interval == 0, 0, 1 << np.maximum(interval - 1, 0)).astype(np.uint64)
    seeds = _mix(hashes[rows] + interval.astype(np.uint64) * _M3)
    pending = weight > 0
    while pending.any():
        at = np.flatnonzero(pending[doc[rows]])
        state, time = seeds[at], np.zeros(len(at))
        while len(at):
            state = _mix(state + _M3)
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / width[at]
            alive = time <= horizon[doc[rows[at]]]
            at, state, time = at[alive], state[alive], time[alive]
            choice = _mix(state ^ _M1)
            counted = below[at] + choice % width[at] < counts[rows[at]].astype(np.uint64)
            component = (choice >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
            point = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | choice & np.uint64(0xFFFFFFFF)
            slot = doc[rows[at]] * size + component.astype(np.int64)
            np.minimum.at(signatures.reshape(-1), slot[counted], point[counted])
        # Within the horizon nearly every signature is full; the others look twice as far.
        pending &= (signatures == empty).any(axis=1)
        horizon *= 2
    return signatures


def _slices(batch: pd.DataFrame, *columns: str) -> Iterator[pd.DataFrame]:
    """Runs of rows whose ``columns`` hold about CHUNK characters or numbers."""
    lengths = sum(batch[column].str.len() for column in columns)
    for _, rows in batch.groupby(lengths.cumsum().to_numpy() // CHUNK, sort=True):
        yield rows


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bag's digest and the band hashes of each document; null for one without words."""
    for batch in batches:
        for rows in _slices(batch, "text"):
            doc, hashes, counts = shingle_bags(rows["text"].tolist())
            signatures = bag_minhash(doc, hashes, counts, len(rows), BANDS * BAND_ROWS).reshape(len(rows), BANDS, BAND_ROWS)
            bands = _mix((signatures * _powers(BAND_ROWS)).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            digests = np.zeros((2, len(rows)), np.uint64)
            for k, salt in enumerate((_M1, _M2)):
                np.add.at(digests[k], doc, _mix(hashes + salt) * counts.astype(np.uint64))
            filled = np.bincount(doc, minlength=len(rows)) > 0
            yield pd.DataFrame({
                "doc_id": rows["doc_id"],
                "bag": [f"{a:016x}{b:016x}" if f else None for a, b, f in zip(*digests.tolist(), filled)],
                "bands": list(bands),
            })


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs whose bags overlap by at least SIMILARITY."""
    for batch in batches:
        for rows in _slices(batch, "text", "other_text"):
            doc, hashes, counts = shingle_bags([*rows["text"], *rows["other_text"]])
            doc, second = doc % len(rows), doc >= len(rows)
            order = np.lexsort((second, hashes, doc))
            doc, hashes, counts = doc[order], hashes[order], counts[order]
            shared = np.flatnonzero((doc[1:] == doc[:-1]) & (hashes[1:] == hashes[:-1]))
            common = np.bincount(doc[shared], np.minimum(counts[shared], counts[shared + 1]), len(rows))
            every = np.bincount(doc, counts, len(rows)) - common
            yield rows.loc[common >= SIMILARITY * every, ["a", "b"]]


def _texts_by_id(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """One text (id, text) for each ``wanted`` id, laid out by id, so that later joins move only their other side."""
    conf = texts.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    # A checkpoint remembers its layout only if it was not planned adaptively. Ids are unique, so nothing is skewed.
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return texts.withColumnRenamed("doc_id", "id").join(wanted, "id", "left_semi").dropDuplicates(["id"]).checkpoint()
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def _links(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose texts are similar."""
    others = texts.select(F.col("id").alias("b"), F.col("text").alias("other_text"))
    return pairs.join(texts.withColumnRenamed("id", "a"), "a").join(others, "b").mapInPandas(_similar, "a bigint, b bigint")


def _shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Each bag as a set: the second, third and further copies of a shingle have hashes of their own."""
    doc, hashes, counts = shingle_bags(texts)
    copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    members = _mix(np.repeat(hashes, counts) + copy.astype(np.uint64) * _M3).view(np.int64)
    return np.split(members, np.cumsum(np.bincount(doc, counts, len(texts)).astype(np.int64))[:-1])


def _core(rows: pd.DataFrame) -> pd.DataFrame:
    """The shingles that more than half of some texts of a group have."""
    shingles, texts = np.unique(np.concatenate(_shingle_sets(rows["text"].tolist())), return_counts=True)
    return pd.DataFrame({"hub": rows["hub"].iloc[:1], "core": [shingles[2 * texts > len(rows)]]})


def _differ(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The size of each text's bag and its difference from the core."""
    for batch in batches:
        for rows in _slices(batch, "text", "core"):
            difference, sizes = [], []
            for shingles, core in zip(_shingle_sets(rows["text"].tolist()), rows["core"]):
                # Half of a hash is enough here: equal halves of different hashes only add comparisons.
                difference.append((np.setxor1d(shingles, core, assume_unique=True) >> 32).astype(np.int32))
                sizes.append(len(shingles))
            yield pd.DataFrame({"hub": rows["hub"], "id": rows["id"], "size": sizes, "difference": difference})


def _groups(large: DataFrame) -> DataFrame:
    """Groups (hub, id) of the members (id, met, bucket) of large buckets; each bucket lies in one group as a whole.

    A bucket belongs to its member that meets most others. Where that one is also in a bucket of a member
    that meets more, both buckets go to the latter, so that the many buckets of one text's copies make one group.
    """
    owned = large.groupBy("bucket").agg(F.max(F.struct("met", "id")).alias("owner"))
    members = large.join(owned, "bucket").select("id", "bucket", "owner").checkpoint()
    leads = members.groupBy("id").agg(F.max("owner")["id"].alias("hub")).withColumnRenamed("id", "lead")
    return members.select("id", F.col("owner.id").alias("lead")).distinct().join(leads, "lead").select("hub", "id").distinct()


def _measure_groups(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of ``groups`` (hub, id) with the differences of their bags from what their group has in common.

    ``excess`` is DIFFERENCE_FACTOR times the size of the difference, less the size of the bag: two
    members are similar if theirs sum to 0 or less. ``nearest`` is the member with the least.
    """
    parts = groups.groupBy("hub").agg((F.count(F.lit(1)) / GROUP_PART).cast("int").alias("last_part"))
    some = groups.groupBy("hub", F.pmod(F.xxhash64("id"), F.lit(CORE_TEXTS))).agg(F.min("id").alias("id")).select("hub", "id")
    cores = some.join(texts, "id").groupBy("hub").applyInPandas(_core, "hub bigint, core array<bigint>")
    # A group may hold a large share of all texts, so its core is copied to several parts of it.
    cores = cores.join(parts, "hub").select("hub", "core", F.explode(F.sequence(F.lit(0), "last_part")).alias("part"))
    members = groups.join(parts, "hub").select("hub", "id", F.pmod(F.xxhash64("id"), F.col("last_part") + 1).cast("int").alias("part"))
    measured = members.join(texts, "id").join(cores, ["hub", "part"]).select("hub", "id", "text", "core")
    measured = measured.mapInPandas(_differ, "hub bigint, id bigint, size bigint, difference array<int>")
    measured = measured.withColumn("excess", DIFFERENCE_FACTOR * F.size("difference") - F.col("size")).checkpoint()
    nearest = measured.groupBy("hub").agg(F.min(F.struct("excess", "id")).alias("nearest"))
    return measured.join(nearest, "hub")


def _open_buckets(measured: DataFrame, classes: DataFrame) -> DataFrame:
    """Buckets (bucket, side, id, excess, rest) that hold every similar pair of a group between different classes.

    A member is at home if it is in the class of its group's nearest member. The others have an excess
    above the negative of the nearest one's, and not below that itself. So it is known how many shingles
    two differences share if the members are similar, unless both are at home. Only shingles of several
    classes count. All differences have one order, the rarest in the group first, and a pair meets at the
    first shingle that it shares, from which on there are enough for both. So shingles that many members
    have, such as those of a common passage, seldom bring any together. Members abroad meet each other on
    side 0; those at home, on side 1, meet those abroad on side 2. ``rest`` counts the shingles of a
    difference from the bucket's on. See ``_may_be_similar``.
    """
    named = measured.join(classes.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    homes = named.where("id = nearest.id").select("hub", F.col("component").alias("home"))
    named = named.join(homes, "hub").withColumn("abroad", F.col("component") != F.col("home"))
    named = named.join(named.where("abroad").select("hub").distinct(), "hub", "left_semi")
    shingles = named.select("hub", "id", "component", "abroad", "excess", F.col("nearest.excess").alias("least"), F.explode("difference").alias("shingle"))
    common = shingles.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    rarest_last = Window.partitionBy("hub", "id").orderBy(F.desc("n"), "shingle")
    shingles = shingles.join(common.where("low < high").select("hub", "shingle", "n"), ["hub", "shingle"]).withColumn("rest", F.row_number().over(rarest_last))

    sides = F.when(F.col("abroad"), F.array(F.lit(0), F.lit(2))).otherwise(F.array(F.lit(1)))
    # The least excess of those that a member meets on its side.
    met_excess = F.when(F.col("side") == 2, F.col("least")).otherwise(F.greatest("least", 1 - F.col("least")))
    rows = shingles.withColumn("side", F.explode(sides)).where(F.col("excess") + met_excess <= 2 * DIFFERENCE_FACTOR * F.col("rest"))
    rows = rows.select(F.xxhash64("hub", "shingle", F.col("side") > 0).alias("bucket"), "side", "id", "component", "excess", "rest")
    met = rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("side").alias("one"), F.max("side").alias("other"))
    return rows.join(met.where("low < high AND (one = 0 OR one < other)"), "bucket", "left_semi").drop("component").checkpoint()


def _may_be_similar() -> Column:
    """If the shingles from the bucket's on suffice for the pair; where it meets first, all that it shares are among them."""
    return F.col("excess") + F.col("other_excess") <= 2 * DIFFERENCE_FACTOR * F.least("rest", "other_rest")


def _join_classes(texts: DataFrame, members: DataFrame, checked: DataFrame, classes: DataFrame) -> DataFrame:
    """The classes (node, component) once every pair that meets in ``members`` is in one class or compared.

    ``members`` are those of ``_open_buckets``; pairs that cannot be similar are left out.

    A pair between classes has a member outside the bucket's largest class. So only those members are
    drawn, more in each round, and compared with all members of other classes.
    """
    draws = ROUND_GROWTH
    while True:
        named = members.join(classes.withColumnRenamed("node", "id"), "id", "left").select(
            *members.columns, F.coalesce("component", "id").alias("component")
        ).checkpoint()
        sizes = named.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
        apart = sizes.groupBy("bucket").agg(
            F.max(F.struct("n", "component"))["component"].alias("largest"), (F.sum("n") - F.max("n")).alias("outside")
        )
        drawn = (F.col("component") != F.col("largest")) & (F.pmod(F.xxhash64("id", "bucket"), "outside") < draws)
        named = named.join(apart.where("outside > 0"), "bucket").select(*members.columns, "component", drawn.alias("drawn")).checkpoint()
        if named.isEmpty():
            return classes
        met_side = F.when(F.col("side") > 0, 3 - F.col("side")).otherwise(0)
        others = named.where("drawn").select(
            "bucket", met_side.alias("side"), *(F.col(name).alias(f"other_{name}") for name in ("id", "component", "excess", "rest"))
        )
        pairs = named.join(others, ["bucket", "side"]).where("component <> other_component").where(_may_be_similar())
        pairs = pairs.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
        pairs = pairs.join(checked, ["a", "b"], "left_anti").checkpoint()
        classes = connected_components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_links(texts, pairs)))
        members, checked = named.where("NOT drawn").select(members.columns), checked.union(pairs)
        draws *= ROUND_GROWTH


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its class of near duplicates: doc_id, class_id.

    Documents are linked when their bags of five-word shingles have a weighted Jaccard similarity of
    0.8 or more, and linked documents form a class, named by its smallest doc_id. Words are letters
    and digits in lower case. Texts with the same bag count as one until the classes are known. Null
    and empty texts, and others without words, are classes of their own, as is every row without an
    identifier.
    """
    texts = id_and_text(docs, id_col, text_col)
    signed = texts.mapInPandas(_sign, "doc_id bigint, bag string, bands array<bigint>").checkpoint()
    bags = signed.where("bag IS NOT NULL AND doc_id IS NOT NULL").groupBy("bag").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    members = bags.select(F.col("first.doc_id").alias("id"), F.explode("first.bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    shared = members.join(buckets.where("n > 1"), "bucket")
    texts = _texts_by_id(texts, shared.select("id").distinct())
    small = shared.where(F.col("n") <= SMALL_BUCKET).groupBy("bucket").agg(F.collect_list("id").alias("ids"))
    small = small.select(F.explode("ids").alias("a"), "ids").select("a", F.explode(F.filter("ids", lambda b: b > F.col("a"))).alias("b"))
    large = shared.where(F.col("n") > SMALL_BUCKET).groupBy("id").agg(F.sum("n").alias("met"), F.collect_list("bucket").alias("buckets"))
    large = large.select("id", "met", F.explode("buckets").alias("bucket")).checkpoint()
    measured = _measure_groups(texts, _groups(large))
    near = measured.where("excess + nearest.excess <= 0").select(F.col("nearest.id").alias("a"), F.col("id").alias("b"))
    pairs = small.distinct().checkpoint()
    classes = connected_components(_links(texts, pairs).union(near))
    classes = _join_classes(texts, _open_buckets(measured, classes), pairs, classes)

    firsts = bags.select("bag", F.col("first.doc_id").alias("node")).join(classes, "node", "left")
    firsts = firsts.select("bag", F.coalesce("component", "node").alias("class_id"))
    return signed.select("doc_id", "bag").join(firsts, "bag", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates: that with the smallest doc_id."""
    dropped = near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
