"""Near duplicates by MinHash, with every link confirmed on full shingle sets.

1. Each text's set of word shingles is sketched by one-permutation hashing with
   optimal densification, and the sketch dealt out over banded buckets.
2. Texts with equal sets are one class from here on, so that a thousand copies
   cost as much as one.
3. Each bucket is a star: its members are compared with one centre only. The
   centre is the member with the most company over all its buckets, which in
   a family of copies is the original that all were made from.
4. Members that a star leaves apart from its centre are compared with the rest
   of the star, so no link is lost.
5. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.llm.arrow_rows import id_and_text, id_type, slices
from stagewise.llm.components import connected_components
from stagewise.llm.shingles import Bands, shingle_sets
from stagewise.session import stored

SHINGLE_WORDS = 5
#: Least similarity of linked texts, in percent of their common shingles.
SIMILAR = 80
#: At a similarity of 0.8, 25 bands of 5 bins miss one pair in 20,000.
BANDS = Bands()
#: Tasks over which the members of one star are dealt out.
SHARES = 16


def sketches(docs: DataFrame, shingle_words: int, bands: Bands = BANDS) -> DataFrame:
    """Per row ``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``buckets``."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, keys, buckets = [], [], []
            for found in shingle_sets(batch.column("text").to_pylist(), shingle_words):
                sizes.append(len(found))
                squares = found * (found | np.uint64(1))
                keys.append(np.array([found.sum(), squares.sum()], "<u8").tobytes() if len(found) else None)
                buckets.append(bands.buckets(found) if len(found) else None)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_key": pa.array(keys, pa.binary()),
                    "buckets": pa.array(buckets, pa.list_(pa.int64())),
                }
            )

    return id_and_text(docs).mapInArrow(
        sketched, f"doc_id {id_type(docs)}, n_shingles long, set_key binary, buckets array<long>"
    )


def _shingled(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """Full shingle sets of the documents that ``ids`` (``doc``) names: ``doc``, ``shingles``."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [x.view(np.int64) for x in shingle_sets(batch.column("text").to_pylist(), shingle_words)]
            yield pa.record_batch(
                {"doc": batch.column("doc"), "shingles": pa.array(found, pa.list_(pa.int64()))}
            )

    texts = id_and_text(docs).withColumnRenamed("doc_id", "doc")
    return texts.join(ids, "doc").mapInArrow(listed, f"doc {id_type(docs)}, shingles array<long>")


def _similar(of_a: str, of_b: str, similar: int) -> Column:
    """Whether two shingle sets are similar enough."""
    common = F.size(F.array_intersect(of_a, of_b))
    return 100 * common >= similar * (F.size(of_a) + F.size(of_b) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose shingle sets are similar enough."""
    first = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("of_b"))
    found = pairs.join(second, "b").join(first, "a")
    return found.where(_similar("of_a", "of_b", similar)).select("a", "b")


def _links_of_strays(
    stars: DataFrame, groups: DataFrame, sets: DataFrame, similar: int
) -> DataFrame:
    """Links between members of one star that the first links leave in different groups.

    One side of such a link is a stray, a member outside its centre's group. The
    sets are compared while the strays are joined to their star, so that
    nothing but links comes out, however large the star.
    """
    group_of = groups.select(F.col("doc").alias("node"), "component")
    centres = group_of.select(F.col("node").alias("a"), F.col("component").alias("main"))
    placed = (
        stars.join(group_of, F.col("b") == F.col("node"), "left")
        .join(centres, "a", "left")
        .select("a", "b", F.coalesce("component", "b").alias("group"), F.coalesce("main", "a").alias("main"))
        .withColumn("stray", F.col("group") != F.col("main"))
    )
    apart = placed.where("stray").select("a").distinct()
    members = stored(
        placed.join(apart, "a", "left_semi").join(sets, F.col("b") == F.col("doc")).drop("doc", "main"),
        "members",
    )
    # A large star is dealt out over several tasks, each with all of its strays.
    members = members.withColumn("share", F.pmod(F.xxhash64("b"), F.lit(SHARES)))
    strays = members.where("stray").select(
        "a",
        F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)).cast("array<long>")).alias("share"),
        F.col("b").alias("c"),
        F.col("group").alias("group_of_c"),
        F.col("shingles").alias("of_c"),
    )
    smaller, larger = F.least(F.size("shingles"), F.size("of_c")), F.greatest(F.size("shingles"), F.size("of_c"))
    linked = (
        (F.col("group") != F.col("group_of_c"))
        & (~F.col("stray") | (F.col("b") < F.col("c")))
        & (100 * smaller >= similar * larger)
        & _similar("shingles", "of_c", similar)
    )
    return members.join(strays, ["a", "share"]).where(linked).select(F.col("b").alias("a"), F.col("c").alias("b")).distinct()


def find_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similar: int = SIMILAR,
    bands: Bands = BANDS,
) -> DataFrame:
    """Group the texts of ``docs`` (``doc_id``, ``text``) that share most of their shingles.

    Two documents are linked if their common shingles are at least ``similar``
    percent of all shingles of both. Per row: ``doc_id``; ``n_shingles``;
    ``component_id``, the smallest ``doc_id`` reachable over links; and ``kept``,
    whether that is the document itself.

    A missing or empty text has no shingles and no links. ``doc_id`` should be
    unique: rows that repeat an id are one document, linked as any of them
    is, and come back once each. A row without ``doc_id`` is linked with nothing,
    has no component and is kept. No rows give none; other columns are ignored.
    """
    sketched = stored(sketches(docs, shingle_words, bands), "sketches")
    linked = sketched.where("doc_id is not null and set_key is not null")
    classes = linked.groupBy("set_key").agg(F.min("doc_id").alias("class"))
    members = linked.join(classes, "set_key")
    heads = members.where("doc_id = class").select(
        F.col("class").alias("doc"), F.explode("buckets").alias("bucket")
    )
    heads = heads.distinct()
    crowded = heads.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    company = stored(heads.join(crowded, "bucket"), "company")

    popular = company.groupBy("doc").agg(F.sum("size").alias("company"))
    order = F.struct(-F.col("company"), "doc")
    centres = company.join(popular, "doc").groupBy("bucket").agg(F.min_by("doc", order).alias("a"))
    stars = company.join(centres, "bucket").where("a != doc").select("a", F.col("doc").alias("b"))
    stars = stored(stars.distinct(), "stars")
    sets = stored(_shingled(docs, popular.select("doc"), shingle_words), "sets")
    links = stored(_confirmed(stars, sets, similar), "links")

    groups = connected_components(links).withColumnRenamed("node", "doc")
    more = stored(_links_of_strays(stars, groups, sets, similar), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more)).withColumnRenamed("node", "doc")

    found = members.select("doc_id", "class").distinct().join(
        groups.withColumnRenamed("doc", "class"), "class", "left"
    )
    found = found.groupBy("doc_id").agg(F.min(F.coalesce("component", "class")).alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (
        sketched.select("doc_id", "n_shingles")
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )
