"""Near duplicates by Order MinHash: smallest word shingles, kept in text order, then banded alignment of words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import ceil
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir
from .components import components

SHINGLE = 5
BANDS = 32
FEW = 16  # in a bucket of so many texts, all pairs are compared at once
BINS, FEW_BINS = 1024, 128
BLOCK = 1000  # texts of a bucket that are looked at together with as many others
BLOCK_WORDS = 2_000_000  # fewer, if they are long
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def labelled_shingles(text: list[bytes]) -> np.ndarray:
    """Hashes of the five-word shingles of a text's words; a repeated one is told apart by its number of occurrence.

    A text of one to four words is one shingle.
    """
    words = np.fromiter(map(crc32, text), np.uint64)
    size = min(SHINGLE, len(words))
    if not size:
        return words
    shingles = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        shingles = _mixed(shingles + words[k:len(words) - size + 1 + k] + MIX)
    order = np.argsort(shingles, kind="stable")
    new = np.append(True, np.diff(shingles[order]) != 0)
    at = np.arange(len(order))
    number = np.empty(len(order), np.uint64)
    number[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return _mixed(shingles + number * MIX)


_SEEDS = _mixed(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def order_min_hash(shingles: np.ndarray) -> np.ndarray:
    """One value for each band: it codes the two smallest shingles under the band's hash, in text order."""
    values = np.empty(BANDS, np.uint64)
    for at in range(0, BANDS, 16):
        drawn = shingles * _SEEDS[at:at + 16, None]
        drawn ^= drawn >> np.uint64(32)
        every = np.arange(len(drawn))
        one = drawn.argmin(axis=1)
        drawn[every, one] = np.uint64(2**64 - 1)
        two = drawn.argmin(axis=1)
        values[at:at + 16] = _mixed(shingles[np.minimum(one, two)]) + shingles[np.maximum(one, two)]
    return values.view(np.int64)


def aligned_words(a: list[bytes], b: list[bytes], band: int, need: int = 0) -> int:
    """Most words that align in the same order, at places at most ``band`` apart; 0 once ``need`` is out of reach.

    Every word of ``a`` near the diagonal is one bit of a number, and is 0 if an alignment
    that ends there is longer than one that ends before it.  One addition moves all of them
    on by a word of ``b``.
    """
    step = max(band, 64)
    low = high = left = row = 0
    for at in range(0, len(b), step):
        start, end = min(max(0, at - band), len(a)), min(len(a), at + step + band)
        passed = start - low
        left += passed - (row & ((1 << passed) - 1)).bit_count()
        row = row >> passed | ((1 << end - high) - 1) << high - start
        low, high, every = start, end, (1 << end - start) - 1
        places: dict[bytes, int] = {}
        for k, word in enumerate(a[start:end]):
            places[word] = places.get(word, 0) | 1 << k
        now = b[at:at + step]
        for word in now:
            if met := row & places.get(word, 0):
                row = (row + met | row - met) & every
        aligned = left + high - low - row.bit_count()
        if aligned + len(b) - at - len(now) < need:
            return 0
    return left + high - low - row.bit_count()


def aligned_similarity(a: list[bytes], b: list[bytes], least: float) -> float:
    """Words aligned in the same order over the words of the longer text; 0 if that is under ``least``.

    Texts that similar leave few words unaligned, so aligned places lie in a band around the diagonal.
    """
    longer, shorter = max(len(a), len(b)), min(len(a), len(b))
    need = ceil(least * longer - 1e-9)
    if not shorter or shorter < need:
        return 0.0
    head = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), shorter)
    a, b = a[head:], b[head:]
    tail = next((k for k, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), shorter - head)
    rest = aligned_words(a[:len(a) - tail], b[:len(b) - tail], longer - need, need - head - tail)
    n = head + tail + rest
    return n / longer if n >= need else 0.0


def word_bins(text: str) -> bytes:
    """The number of words in each of ``BINS`` bins by their hash, 65,535 at most."""
    words = np.fromiter(map(crc32, text.encode().split()), np.int64)
    return np.minimum(np.bincount(words % BINS, minlength=BINS), 65535).astype(np.uint16).tobytes()


def shared_words(a: Counter[bytes], b: Counter[bytes]) -> int:
    """Words that two texts have in common, in any order: no more can align."""
    return sum(min(a[word], b[word]) for word in a.keys() & b.keys())


def possible_pairs(texts: pd.DataFrame, others: pd.DataFrame | None, least: float) -> pd.DataFrame:
    """Pairs with different labels that may be alike: no pair that is left out reaches ``least``.

    ``texts`` are paired with ``others``, or among themselves.  Words that one text has more of in a bin than the
    other cannot align, which bounds the aligned words from above.  ``FEW_BINS`` bins, which are quick to compare, are
    looked at first.  ``shared`` is that bound as a share of the longer text.
    """
    right = texts if others is None else others
    own_bins, bins = (np.frombuffer(b"".join(side["bins"]), np.uint16).reshape(-1, BINS) for side in (texts, right))
    own_few, few = (every.reshape(-1, BINS // FEW_BINS, FEW_BINS).sum(axis=1, dtype=np.int32) for every in (own_bins, bins))
    own_size, size = texts["words"].to_numpy(np.int64), right["words"].to_numpy(np.int64)
    own_rest, rest = own_size - own_bins.sum(axis=1, dtype=np.int64), size - bins.sum(axis=1, dtype=np.int64)
    codes, _ = pd.factorize(pd.concat([texts["label"], right["label"]]))
    own_label, label = codes[:len(texts)], codes[len(texts):]
    one, two, shares = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    for at in range(len(texts)):
        start = at + 1 if others is None else 0
        longer, shorter = np.maximum(size[start:], own_size[at]), np.minimum(size[start:], own_size[at])
        near = start + np.flatnonzero((label[start:] != own_label[at]) & (shorter >= least * longer - 1e-9))
        for own, every in ((own_few, few), (own_bins, bins)):
            most = np.minimum(own[at], every[near]).sum(axis=1, dtype=np.int64) + np.minimum(rest[near], own_rest[at])
            longer = np.maximum(size[near], own_size[at])
            likely = most >= least * longer - 1e-9
            near, share = near[likely], most[likely] / longer[likely]
        one.append(np.full(len(near), at))
        two.append(near)
        shares.append(share)
    left, right = texts.iloc[np.concatenate(one)], right.iloc[np.concatenate(two)]
    return pd.DataFrame({f"{side}{name}": rows[column].to_numpy() for side, rows in (("a", left), ("b", right))
                         for name, column in (("", "key"), ("_label", "label"), ("_words", "words"))}
                        | {"shared": np.concatenate(shares)})


def counted_words(text: str) -> tuple[list[bytes], Counter[bytes]]:
    words = text.encode().split()
    return words, Counter(words)


def alike(one: tuple[list[bytes], Counter[bytes]], two: tuple[list[bytes], Counter[bytes]], least: float) -> bool:
    """Whether at least ``least`` of the longer text's words align."""
    (a, a_counts), (b, b_counts) = one, two
    return shared_words(a_counts, b_counts) >= least * max(len(a), len(b)) - 1e-9 and aligned_similarity(a, b, least) > 0


def joining_links(texts: pd.DataFrame, others: pd.DataFrame | None, least: float) -> pd.DataFrame:
    """Pairs of labels ``(a, b)`` that join all labels with texts alike: fewer pairs than labels.

    ``texts`` of one bucket are compared with ``others`` of it, or among themselves, the likeliest pairs first.  Two texts
    whose labels are joined by then need no comparison.  Neither do those that meet in the bucket of an earlier band too.
    """
    rows = texts if others is None else pd.concat([texts, others])
    band, label, text, values = rows["band"].max(), rows["label"].tolist(), rows["text"].tolist(), rows["values"].tolist()
    placed = pd.DataFrame({"key": range(len(rows)), "words": rows["words"].to_numpy(), "label": label, "bins": map(word_bins, text)})
    pairs = possible_pairs(placed[:len(texts)], None if others is None else placed[len(texts):], least)
    pairs = pairs.sort_values("shared", ascending=False, kind="stable")
    counted = lru_cache(64)(lambda at: counted_words(text[at]))
    above = {name: name for name in label}

    def top(name: bytes) -> bytes:
        while above[name] != name:
            above[name] = name = above[above[name]]
        return name

    links = []
    for a, b in zip(pairs["a"].tolist(), pairs["b"].tolist()):
        one, two = top(label[a]), top(label[b])
        if one != two and not (values[a][:band] == values[b][:band]).any() and alike(counted(a), counted(b), least):
            above[one] = two
            links.append((label[a], label[b]))
    return pd.DataFrame(links, columns=["a", "b"])


def _class_links(crowded: DataFrame, sketches: DataFrame, texts: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Links ``(a, b)`` that join those of the ``classes`` that have texts alike in one of the ``crowded`` buckets.

    A bucket is cut into blocks, and each two blocks are one group, so no task holds a whole bucket.
    """
    named = crowded.join(classes, F.col("key") == F.col("node"), "left").select(
        "bucket", "band", "members", "total", "key", "words", F.coalesce("root", "key").alias("label"))
    mixed = named.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    named = named.join(mixed, "bucket", "left_semi")
    whole = texts.join(named.select("key").distinct(), "key", "left_semi").join(sketches.select("key", "values"), "key")
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("total") / BLOCK_WORDS)).cast("int")
    placed = named.join(whole, "key").withColumn("block", F.pmod(F.xxhash64("key"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "bucket", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
        "block", "band", "words", "label", "text", "values")

    def links(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, one, two = group
        return joining_links(rows[rows["block"] == one], None if one == two else rows[rows["block"] == two], least)

    # Blocks are few rows but much work, so they are dealt to all tasks and not to as few as their size asks for.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "bucket", "one", "two").groupBy("bucket", "one", "two").applyInPandas(
        links, "a binary, b binary")


def _linked_texts(docs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """``(node, root)`` for every text that verified links join to others; linked texts share a bucket.

    First every text of a bucket is compared with the bucket's leader: the text that shares
    most buckets with most others, such as the original of many edited copies.  Texts linked
    to one leader get its label, and only texts of different labels are compared from then on.
    In a bucket of few texts these are all pairs.  That joins most near copies at little cost, since
    a text is in many buckets.  Then all pairs of a large bucket that are not joined yet are compared,
    but for those whose words show that they cannot be alike.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    @F.arrow_udf("boolean")
    def near(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        counted = lru_cache(64)(counted_words)  # one side comes in runs of the same text
        for left, right in batches:
            yield pa.array([alike(counted(a), counted(b), least) for a, b in zip(left.to_pylist(), right.to_pylist())], pa.bool_())

    def compared(pairs: DataFrame) -> DataFrame:
        """The linked ones of ``pairs`` (a, b, label)."""
        close = pairs.where(F.least("a_words", "b_words") >= least * F.greatest("a_words", "b_words") - 1e-9)
        once = close.groupBy("a", "b").agg(F.min("label").alias("label"))
        both = once.join(texts.toDF("a", "a_text"), "a").join(texts.toDF("b", "b_text"), "b")
        return stored(both.where(near("a_text", "b_text")).select("a", "b", "label"), "links")

    placed = sketches.select("key", "words", F.posexplode("values").alias("band", "value")).select(
        "key", "words", "band", F.xxhash64("band", "value").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("members"), F.sum("words").alias("total")).where("members > 1")
    buckets = stored(placed.join(sizes, "bucket"), "buckets")
    popular = buckets.groupBy("key").agg((-F.sum("members")).alias("turn"))
    members = stored(buckets.join(popular, "key"), "members")
    texts = stored(docs.select(F.unhex(F.md5("text")).alias("key"), "text")
                   .join(popular, "key", "left_semi").dropDuplicates(["key"]), "texts")

    leaders = members.groupBy("bucket").agg(F.min(F.struct("turn", "key", "words")).alias("leader"))
    led = members.join(leaders, "bucket").where("key <> leader.key")
    links = compared(led.select(
        F.col("leader.key").alias("a"), F.col("key").alias("b"), F.struct("leader.turn", "leader.key").alias("label"),
        F.col("leader.words").alias("a_words"), F.col("words").alias("b_words")))
    joined = links.groupBy(F.col("b").alias("key")).agg(F.min("label").alias("joined"))
    few = (led.where((F.col("members") <= FEW) & (F.col("members") > 2)).join(joined, "key", "left")
           .withColumn("label", F.coalesce("joined", F.struct("turn", "key")))
           .groupBy("bucket").agg(F.collect_list(F.struct("key", "words", "label")).alias("texts")))
    pairs = (few.select("texts", F.explode("texts").alias("x")).select("x", F.explode("texts").alias("y"))
             .where("x.key < y.key AND x.label <> y.label"))
    more = compared(pairs.select(
        F.col("x.key").alias("a"), F.col("y.key").alias("b"), F.col("x.label").alias("label"),
        F.col("x.words").alias("a_words"), F.col("y.words").alias("b_words")))

    classes = stored(components(links.union(more).select("a", "b")), "classes")
    further = stored(_class_links(buckets.where(F.col("members") > FEW), sketches, texts, classes, least), "links")
    merged = components(further).toDF("class", "whole")
    single = merged.join(classes, F.col("class") == F.col("node"), "left_anti").select(F.col("class").alias("node"), "class")
    return classes.select("node", F.col("root").alias("class")).union(single).join(merged, "class", "left").select(
        "node", F.coalesce("whole", "class").alias("root"))


def duplicate_classes(docs: DataFrame, least: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, root, class_id, class_size`` for each distinct text that has copies or near copies.

    ``key`` is the text's MD5, ``root`` names its class, ``class_id`` is the class's
    smallest document id.  Equal texts are put together first, so only distinct texts
    are compared.  Texts without words are in no class.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(
        F.col("text").rlike(r"[^\x20\x09-\x0D]"))

    @F.arrow_udf("struct<values: array<long>, words: int>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(16)  # many rows may hold the same text
        def sketched(text: str) -> tuple[np.ndarray, int]:
            words = text.encode().split()
            return order_min_hash(labelled_shingles(words)), len(words)

        for batch in batches:
            values, counts = np.empty((len(batch), BANDS), np.int64), []
            for own, text in zip(values, batch):
                own[:], n = sketched(text.as_py())
                counts.append(n)
            ends = pa.array(np.arange(len(batch) + 1) * BANDS, pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(ends, pa.array(values.ravel())), pa.array(counts, pa.int32())], ["values", "words"])

    path = fresh_dir(spark, "sketches")
    copies = rows.select("doc_id", F.unhex(F.md5("text")).alias("key"), sketch("text").alias("sketch"))
    copies.groupBy("key").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"),
                              F.first("sketch").alias("sketch")).select("*", "sketch.*").drop("sketch").write.parquet(path)
    sketches = spark.read.parquet(path)
    groups = _linked_texts(rows, sketches, least)
    named = (sketches.select("key", "least_id", "copies").join(groups, F.col("key") == F.col("node"), "left")
             .select("key", F.coalesce("root", "key").alias("root"), "least_id", "copies"))
    classes = named.groupBy("root").agg(F.min("least_id").alias("class_id"), F.sum("copies").alias("class_size"))
    return named.select("key", "root").join(classes.where("class_size > 1"), "root")


def label_near_duplicates(docs: DataFrame, least: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``class_id`` (the smallest document id of the class) and ``class_size`` to every row.

    A class holds equal texts and those linked by near copies: texts that share five-word
    shingles, and of whose words at least ``least`` (of the longer text) align in the same order.  A null text, one without
    words, or one like no other is a class of its own.  Repeated rows are copies, an empty
    table stays empty, and input columns with the new names are replaced.
    """
    classes = duplicate_classes(docs, least, doc_id, text).select(F.col("key").alias("_key"), "class_id", "class_size")
    rows = docs.select(*[c for c in docs.columns if c not in ("class_id", "class_size")])
    return (rows.join(classes, F.unhex(F.md5(text)) == F.col("_key"), "left")
            .withColumn("class_id", F.coalesce("class_id", doc_id))
            .withColumn("class_size", F.coalesce("class_size", F.lit(1))).drop("_key"))


def drop_near_duplicates(docs: DataFrame, least: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each class of :func:`label_near_duplicates`: the one with the smallest document id.

    The columns stay as they are.  Only rows that have copies under the same id are shuffled as a whole.
    """
    classes = duplicate_classes(docs, least, doc_id, text).select(
        F.col("key").alias("_key"), F.col("root").alias("_root"), F.col("class_id").alias("_class"))
    rows = docs.join(classes, F.unhex(F.md5(text)) == F.col("_key"), "left")
    alone = rows.where("_root IS NULL").select(*docs.columns)
    first = rows.where(F.col("_root").isNotNull() & F.col(doc_id).eqNullSafe(F.col("_class")))
    return alone.union(first.dropDuplicates(["_root"]).select(*docs.columns))
