"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns what it keeps. ``run`` writes
every stage's result and hands it to the next, so a lost executor costs a
part of one stage at most. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm import exact_dedup, near_dedup, packing, quality, secret_scan
from stagewise.llm.queries import WORD_VOCABULARY
from stagewise.llm.vocabulary import default_path
from stagewise.session import discarding, stored
from stagewise.sources.tables import read_table


def _rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with its file and place there as ``row``.

    ``doc_id`` can be missing or repeated, so stages decide by ``row``. Columns within ``doc``
    clash with no others. Rows that do not come straight from files are stored first.
    """

    def placed(docs: DataFrame) -> DataFrame:
        file = docs.metadataColumn("_metadata")
        row = F.struct(F.xxhash64(file["file_path"]).alias("file"), file["row_index"].alias("place"))
        return docs.select(F.struct(*map(docs.__getitem__, docs.columns)).alias("doc"), row.alias("row"))

    try:
        return placed(docs)
    except AnalysisException:
        return placed(stored(docs, "documents"))


def _by_row(rows: DataFrame, *columns: str) -> DataFrame:
    """The ``columns`` that an operator reads, with ``row`` for an id."""
    return rows.select(F.col("row").alias("doc_id"), *(f"doc.{name}" for name in columns))


def _one_of_each(rows: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """The first row of each group by ``order`` and ``doc_id``; ``groups`` has ``row`` and ``group``."""
    place = F.struct(*order, F.col("doc.doc_id").isNull(), "doc.doc_id", "row").alias("place")
    firsts = groups.join(rows.select("row", place), "row").groupBy("group").agg(F.min("place").alias("first"))
    return firsts.select("first.row")


def _marks(chosen: DataFrame) -> DataFrame:
    """A choice of rows (``row``) as one bit for each row: ``file``, ``block`` of 64 rows and ``bits``."""
    block = F.expr("row.place div 64").alias("block")
    bit = F.expr("shiftleft(1L, int(row.place % 64))")
    return chosen.groupBy("row.file", block).agg(F.bit_or(bit).alias("bits"))


def _marked(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows that ``marks`` names.

    Marks are so small that Spark sends them to where the texts are; a list of rows outgrows that
    early, and joining it then moves every text.
    """
    same_block = (F.col("row.file") == F.col("file")) & (F.expr("row.place div 64") == F.col("block"))
    found = rows.join(marks, same_block).where(F.getbit("bits", F.col("row.place") % 64) == 1)
    return found.select("doc", "row")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their host repeats.

    Missing and empty texts fail the rules. Repeated rows are judged alike, each by itself. A column
    ``n_chars`` gets the new length; all other columns stay as they are. No rows give none.
    """
    rows = _rows(docs)
    with discarding(spark) as lasting:
        kept = quality.judge(_by_row(rows, "text", "source")).where("kept")
        kept = stored(kept.select(F.col("doc_id").alias("row"), "boilerplate_lines"), "kept-rows")
        whole = lasting(_marks(kept.where("size(boilerplate_lines) = 0")), "whole-rows")
        lines = lasting(kept.where("size(boilerplate_lines) > 0"), "boilerplate-lines")
        cut = lasting(_marks(lines), "cut-rows")
    text = quality.without_lines(F.col("doc.text"), F.col("boilerplate_lines"))
    clean = F.col("doc").withField("text", text)
    if "n_chars" in docs.columns:
        clean = clean.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    # Only texts that lose lines are joined with these.
    changed = _marked(rows, cut).join(lines, "row").select("doc", "boilerplate_lines")
    unchanged = _marked(rows, whole).select("doc", F.array().cast("array<int>").alias("boilerplate_lines"))
    return unchanged.union(changed).select(clean.alias("doc")).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space.

    The longest stays, then the one with the smallest ``doc_id``; missing ids come last. Missing
    and empty texts are one group, and of repeated rows one stays. No rows give none.
    """
    rows = _rows(docs)
    with discarding(spark) as lasting:
        found = exact_dedup.find_copies(_by_row(rows, "text"))
        groups = found.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group"))
        longest = -F.length(F.coalesce("doc.text", F.lit("")))
        kept = lasting(_marks(_one_of_each(rows, groups, longest)), "kept-rows")
    return _marked(rows, kept).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles.

    The one with the smallest ``doc_id`` stays; missing ids come last. Missing and empty texts
    are in no group and stay, and of repeated rows one stays. No rows give none.
    """
    rows = _rows(docs)
    with discarding(spark) as lasting:
        found = near_dedup.find_near_copies(_by_row(rows, "text"))
        groups = found.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
        kept = lasting(_marks(_one_of_each(rows, groups)), "kept-rows")
    return _marked(rows, kept).select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark where a secret was; missing texts stay missing."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents in sequences of 4096; a missing text is the end id alone."""
    return packing.pack(docs, default_path(WORD_VOCABULARY))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences.

    What stages store for themselves is deleted as soon as their result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with discarding(spark) as lasting:
            docs = lasting(stage(spark, docs, sf_dir), "pipeline")
    return docs
