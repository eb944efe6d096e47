"""Exact duplicates by deterministic naming of blocks.

A text is cut into blocks of fixed size. Sorting all distinct blocks gives each
an integer name; then adjacent names are paired, the distinct pairs are sorted
and named in turn, and so on until every document has one name. Two documents
get the same name on the same level only if they agree in every byte: no
hash decides that.

Hashes only carry names back to where a block stands, so that block texts
travel once. They are checked: if two blocks share one, all are hashed anew
with another salt.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewise.session import stored

SPACES = "[\\x20\\x09-\\x0D]+"
BLOCK_BYTES = 4096


def _named(distinct: DataFrame, *columns: str) -> DataFrame:
    """A ``name`` for each row, in the order of ``columns`` within each partition."""
    return distinct.sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id())


def _normal_texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select(
        docs["doc_id"],
        F.length(text).cast("long").alias("n_chars"),
        F.encode(F.regexp_replace(text, SPACES, ""), "UTF-8").alias("bytes"),
    )


def _hashes(blocks: Column, salt: int) -> Column:
    return F.transform(blocks, lambda block: F.xxhash64(F.lit(salt), block))


def name_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` by number, and the names of their blocks.

    The first has ``row``, ``doc_id``, ``n_chars`` and ``text_sha256``; the second ``row``,
    ``place`` and ``name``, a row for each block.
    """
    texts = _normal_texts(docs)
    last = F.greatest(F.ceil(F.octet_length("bytes") / block_bytes).cast("int") - 1, F.lit(0))
    blocks = F.transform(
        F.sequence(F.lit(0), last),
        lambda k: F.substr("bytes", k * block_bytes + 1, F.lit(block_bytes)),
    )
    for salt in count():
        rows = stored(
            texts.select(
                F.monotonically_increasing_id().alias("row"),
                "doc_id",
                "n_chars",
                F.sha2("bytes", 256).alias("text_sha256"),
                _hashes(blocks, salt).alias("hashes"),
            ),
            "rows",
        )
        distinct = (
            texts.select(F.explode(blocks).alias("block"))
            .groupBy(F.xxhash64(F.lit(salt), "block").alias("hash"), "block")
            .agg(F.lit(1).alias("one"))
        )
        names = stored(_named(distinct, "block").select("hash", "name"), "blocks")
        if names.groupBy("hash").count().where("count > 1").isEmpty():
            break
    placed = rows.select("row", F.posexplode("hashes").alias("place", "hash"))
    return rows.drop("hashes"), placed.join(names, "hash").select("row", "place", "name")


def name_texts(blocks: DataFrame) -> DataFrame:
    """One identity for each row: ``row``, ``level``, ``name``.

    Each level halves the names of a document, so a text of n blocks takes
    log2(n) of them; a last name without a neighbour is paired with nothing.
    """
    finished, waiting = None, blocks
    for level in count():
        last = F.max("place").over(Window.partitionBy("row"))
        marked = stored(waiting.withColumn("whole", last == 0), "names")
        done = marked.where("whole").select("row", F.lit(level).alias("level"), "name")
        finished = done if finished is None else finished.unionByName(done)
        waiting = marked.where("not whole")
        if waiting.isEmpty():
            return finished
        odd = F.col("place") % 2 == 1
        pairs = waiting.groupBy("row", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            F.max(F.when(~odd, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("right"),
        )
        names = stored(_named(pairs.select("left", "right").distinct(), "left", "right"), "pairs")
        waiting = pairs.join(names, ["left", "right"]).select("row", "place", "name")


def find_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose texts are equal but for white space.

    Per row: ``doc_id``; ``keep_id``, the document of the group that stays, the
    one with the longest original text, of these the smallest id;
    ``group_size``; ``kept``, whether this row's document stays; and
    ``text_sha256`` of the text without white space.

    A missing text is an empty one, and all empty texts are copies. Rows that
    repeat a whole document are copies with the same id, so both say ``kept``. A
    missing ``doc_id`` stays only where a group has no other of its length. No
    rows give none, and other columns are ignored.
    """
    rows, blocks = name_blocks(docs, block_bytes)
    named = stored(rows.join(name_texts(blocks), "row"), "named")
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id")
    groups = named.groupBy("level", "name").agg(
        F.min_by("doc_id", order).alias("keep_id"), F.count("*").alias("group_size")
    )
    return named.join(groups, ["level", "name"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
