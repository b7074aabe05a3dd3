"""Near-duplicate documents by one-permutation MinHash.

One pass hashes the shingles of every text into bins; the least hash of each bin
is its signature, and empty bins borrow from others chosen by hash (optimal
densification).  Bands of the signature are bucket keys, as many and as long as
the threshold needs.  Texts with equal shingle sets are one class and enter the
buckets once.  In each bucket, the member that shares most buckets with others is
the centre of a star, whose edges are tested first; they join most groups with few
tests.  Two texts can be alike where neither is like the centre.  So texts of buckets
that still hold different groups are compared once more, but only where they share
one of their rarest shingles: alike texts always do, and texts over one template
that differ in the rest do not.  Every test is made on the full shingle sets, and
links are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.llm.common import Steps, text_groups
from reelkeep.llm.graph import connected_components
from reelkeep.llm.shingles import mix, shingle_sets

# Share of the pairs at the threshold that may meet in no bucket.
MISSED = 4e-5
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def bands_for(percent: int) -> tuple[int, int]:
    """Bands, and rows of each, that miss at most ``MISSED`` of the pairs at the threshold.

    Longer bands bring fewer unlike texts together, but more of them are needed;
    the longest of at most 8 rows are taken that need no more than 36 bands."""
    share = min(max(percent, 1), 99) / 100
    for rows in range(8, 0, -1):
        bands = ceil(log(MISSED) / log1p(-share ** rows))
        if bands <= 36:
            break
    return bands, rows


def signature(hashes: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation MinHash with optimal densification of a non-empty set."""
    hashes = mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
    least = np.full(bins, EMPTY)
    np.minimum.at(least, (hashes % np.uint64(bins)).astype(np.int64), hashes)
    filled = least != EMPTY
    out, turn, open_ = least.copy(), np.uint64(0), np.flatnonzero(~filled)
    while len(open_):
        turn += np.uint64(1)
        source = (mix(open_.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + turn) % np.uint64(bins)).astype(np.int64)
        out[open_] = least[source]
        open_ = open_[~filled[source]]
    return out


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """A bucket key per band; keys of different bands differ."""
    keys = np.arange(bands, dtype=np.uint64)
    for column in signatures.reshape(bands, -1).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def shared_buckets(members: DataFrame, steps: Steps) -> DataFrame:
    """Places (``key``, ``id``, ``size``) of (``id``, ``keys``) in buckets of two or more."""
    places = members.select("id", F.explode("keys").alias("key"))
    shared = places.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return steps.store(places.join(shared, "key"), "buckets")


def star_edges(places: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of each bucket's centre and its other members."""
    central = places.groupBy("id").agg(F.sum("size").alias("weight"))
    centres = (places.join(central, "id").groupBy("key")
               .agg(F.max_by("id", F.struct("weight", (-F.col("id")).alias("first"))).alias("centre")))
    return (places.join(centres, "key").where("id != centre")
            .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct())


def open_texts(places: DataFrame, components: DataFrame) -> DataFrame:
    """Texts in buckets whose members are in different components: ``id``, ``group``
    (its component) and ``size`` (texts of that component in such buckets)."""
    grouped = places.join(components, "id", "left").select("key", "id", F.coalesce("component", "id").alias("group"))
    mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    texts = grouped.join(mixed, "key", "left_semi").select("id", "group").distinct()
    return texts.join(texts.groupBy("group").agg(F.count("*").alias("size")), "group")


def rare_shingles(texts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which a text can meet one of another group that is alike.

    In a fixed order of all shingles, the first one that two texts share has at least as
    many shingles of both from there on as they have in common.  So only the first few of
    a text count.  Those found in one group alone come first and meet nothing; then come
    rare ones.  Each row has the number of such shingles from there on, ``rest``, and
    whether the text is outside the shingle's largest group, ``minor``."""
    own = sets.join(texts, "id").select("id", "group", "size", F.size("found").alias("n"), F.explode("found").alias("shingle"))
    shared = own.groupBy("shingle").agg(
        F.count("*").alias("texts"), F.min("group").alias("low"), F.max("group").alias("high"),
        F.max(F.struct("size", "group"))["group"].alias("largest")).where("low < high").drop("low", "high")
    ordered = own.join(shared, "shingle").groupBy("id", "group", "n").agg(F.array_sort(F.collect_list(
        F.struct("texts", "shingle", (F.col("group") != F.col("largest")).alias("minor")))).alias("shared"))
    held = F.size("shared")
    first = F.slice("shared", 1, F.greatest(F.lit(0), held - F.ceil(F.col("n") * percent / 100).cast("int") + 1))
    return (ordered.select("id", "group", "n", held.alias("held"), F.posexplode(first).alias("at", "first"))
            .select("id", "group", "n", "first.shingle", "first.minor", (F.col("held") - F.col("at")).alias("rest")))


def open_pairs(rare: DataFrame, tested: DataFrame, percent: int) -> DataFrame:
    """Untested pairs (``a`` < ``b``) of different groups that their ``rare_shingles`` and sizes allow to be alike.

    Two texts of a shingle's largest group are never compared, so a large group costs no
    more than its size for each text outside it."""
    def side(rows: DataFrame, x: str) -> DataFrame:
        return rows.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in ("id", "group", "n", "rest")])

    # The smaller text of a pair has more of its shingles in common, so fewer of its first ones count.
    smaller = rare.where(F.col("rest") * (100 + percent) >= 2 * percent * F.col("n"))
    met = (side(smaller.where("minor"), "a").join(side(rare, "b"), "shingle")
           .union(side(smaller.where("not minor"), "a").join(side(rare.where("minor"), "b"), "shingle")))
    return (met.where("group_a != group_b and (n_a < n_b or n_a = n_b and id_a < id_b)")
            .where(F.least("rest_a", "rest_b") * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b")))
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))
            .distinct().join(tested, ["a", "b"], "left_anti"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` or more of their union.

    Returns the id, ``n_shingles``, ``component_id`` (the smallest id reachable by
    links) and ``kept`` (whether it is the document's own).  Ids are integers.

    Null texts and texts without words have no shingles and link with nothing.
    Rows that repeat an id are one document each; equal texts among them link.
    Rows with a null id are returned unlinked and kept.  Other columns are ignored."""
    id_type = docs.schema[id_column].dataType.simpleString()
    bands, rows_each = bands_for(percent)
    steps = Steps(docs.sparkSession)

    def keys_of(found: np.ndarray) -> np.ndarray:
        return band_keys(signature(found, bands * rows_each), bands)

    lists = pa.list_(pa.int64())

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_groups(batches):
            rows = []
            for found in shingle_sets(texts, words):
                digest = (int(found.sum().view(np.int64)), int(mix(found).sum().view(np.int64))) if len(found) else (0, 0)
                rows.append((len(found), *digest, keys_of(found) if len(found) else None))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 3 + [lists])]
            yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "n", "d1", "d2", "keys"])

    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    sketches = steps.store(named.mapInArrow(sketch, f"id {id_type}, n long, d1 long, d2 long, keys array<long>"), "sketches")
    linked = sketches.where("n > 0 and id is not null")
    classes = steps.store(linked.groupBy("n", "d1", "d2").agg(F.min(F.struct("id", "keys")).alias("first"))
                     .select("n", "d1", "d2", "first.id", "first.keys"), "classes")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_groups(batches, 1 << 20):
            found = [own.view(np.int64) for own in shingle_sets(texts, words)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, lists)], ["id", "found"])

    places = shared_buckets(classes.select("id", "keys"), steps)
    # Stored, these ids have a known size, so that Spark can broadcast them and leave the texts where they are.
    needed = steps.store(places.select("id").distinct(), "members")
    sets = steps.store(named.join(needed, "id", "left_semi").mapInArrow(full_sets, f"id {id_type}, found array<long>"), "sets")

    def alike(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs that reach the threshold."""
        both = F.size(F.array_intersect("left", "right"))
        links = (pairs.join(sets.select(F.col("id").alias("a"), F.col("found").alias("left")), "a")
                 .join(sets.select(F.col("id").alias("b"), F.col("found").alias("right")), "b")
                 .select("a", "b", both.alias("both"), (F.size("left") + F.size("right")).alias("total"))
                 .where(F.col("both") * 100 >= percent * (F.col("total") - F.col("both"))).select("a", "b"))
        return steps.store(links, name)

    stars = steps.store(star_edges(places), "candidates")
    components = connected_components(alike(stars, "links"))
    texts = steps.store(open_texts(places, components), "open-texts")
    steps.remove("buckets", "members", "links")
    rare = steps.store(rare_shingles(texts, sets, percent), "rare-shingles")
    others = alike(steps.store(open_pairs(rare, stars, percent), "open-pairs"), "other-links")
    steps.remove("sets", "candidates", "open-texts", "rare-shingles", "open-pairs")
    if not others.isEmpty():
        components = connected_components(others.union(components.select("id", "component")))
    named_classes = (classes.drop("keys").join(components, "id", "left")
                     .select("n", "d1", "d2", F.coalesce("component", "id").alias("component")))
    own = F.when(F.col("n") > 0, F.col("component"))
    return (sketches.drop("keys").join(named_classes, ["n", "d1", "d2"], "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce(own, "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
