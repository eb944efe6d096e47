"""How the sources of a corpus differ in their choice of words.

For each pair of sources in one language, and for each source against its whole
language, the audit sums ``(p - q)^2 / q`` over the terms of the language, where p
and q are smoothed frequencies. All of it is integer arithmetic, so results are the
same however the data is dealt out.

What a term adds depends on nothing but its two counts. The pairs of sources are
therefore not compared term by term: every source has one indicator column for
each count that occurs in it, and the product of these columns with their
transpose says how many terms have count a in one source and count b in the
other. Each entry of such a joint table is priced once. Tasks multiply block by
block: terms that are about equally frequent, so that few counts occur among
them, in up to ``BLOCK_SOURCES`` sources on either side.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewise.llm.arrow_rows import slices
from stagewise.session import stored

#: Documents of a language that must hold a term.
LEAST_DOCS = 3
#: Frequencies are integers in units of one over this.
UNIT = 10**9
#: Terms of a source that are listed.
TOP_TERMS = 200
#: Sources on either side of one matrix product.
BLOCK_SOURCES = 64
#: Terms in one matrix product; fewer where they would take more indicator columns than this.
BLOCK_TERMS = 8_192
BLOCK_COLUMNS = 1_024
#: Terms that a task counts before it hands them on.
COUNTED_TERMS = 500_000

#: A to Z in lower case, white space for all other ASCII characters but letters.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def count_terms(docs: DataFrame) -> DataFrame:
    """Terms of all texts by language and source: ``lang``, ``source``, ``term``, ``n``, ``docs``.

    Counted within each task only, so a term can come back several times. The empty
    term stands for the source itself, so that sources without terms are listed too.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def handed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (numbers, documents) in found.items():
                terms = [b"", *numbers]
                yield pa.record_batch(
                    {
                        "lang": pa.array([lang] * len(terms), pa.string()),
                        "source": pa.array([source] * len(terms), pa.string()),
                        "term": pa.array(terms, pa.binary()).cast(pa.string()),
                        "n": pa.array([0, *numbers.values()], pa.int64()),
                        "docs": pa.array([0, *map(documents.__getitem__, numbers)], pa.int64()),
                    }
                )
            found.clear()

        for batch in slices(batches):
            for text, lang, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                numbers, documents = found.setdefault((lang, source), (Counter(), Counter()))
                terms = text.encode().translate(_LETTERS).split()
                numbers.update(terms)
                documents.update(set(terms))
            if sum(len(numbers) for numbers, _ in found.values()) > COUNTED_TERMS:
                yield from handed_on()
        yield from handed_on()

    texts = docs.select(*(F.coalesce(docs[c], F.lit("")).alias(c) for c in ("text", "lang", "source")))
    return texts.mapInArrow(counted, "lang string, source string, term string, n long, docs long")


def term_table(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """The terms of each language that enough of its documents hold.

    Per row: ``lang``; ``term``; ``n``, how often it occurs; and ``held``, an array of
    ``source`` and ``n`` for the sources that have it. The empty term lists all sources.
    """
    # Dealt out by language and term, so both groupings happen where the rows are.
    counts = count_terms(docs).repartition("lang", "term")
    by_source = counts.groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"),
        F.sum("docs").alias("docs"),
        F.collect_list(F.struct("source", "n")).alias("held"),
    )
    return terms.where((F.col("docs") >= least_docs) | (F.col("term") == "")).drop("docs")


def source_table(terms: DataFrame) -> DataFrame:
    """All sources with the sizes that frequencies need.

    Per row: ``lang``; ``source``; ``total`` and ``lang_total``, all occurrences of terms in the source and
    in the language; and ``n_terms``, the terms of the language.
    """
    totals = (
        terms.select("lang", F.explode("held").alias("held"))
        .groupBy("lang", "held.source")
        .agg(F.sum("held.n").alias("total"))
    )
    sizes = terms.groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count_if(F.col("term") != "").alias("n_terms")
    )
    return totals.join(sizes, "lang")


def _frequencies(counts: list[int], total: int, n_terms: int) -> list[int]:
    """Smoothed frequencies in whole units; Python's integers, since the product can exceed 64 bits."""
    return [1 + UNIT * (n + 1) // (total + n_terms) for n in counts]


def _indicators(
    counts: np.ndarray, totals: list[int], n_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A column for each source and count that occurs in it; the sources and frequencies of the columns."""
    columns, sources, shares = [], [], []
    for source, total in enumerate(totals):
        levels = np.unique(counts[:, source])
        columns.append(counts[:, source, None] == levels)
        sources += [source] * len(levels)
        shares += _frequencies(levels.tolist(), total, n_terms)
    return np.concatenate(columns, 1, dtype=np.float32), np.array(sources), np.array(shares)


def joint_value(
    left: np.ndarray, right: np.ndarray, left_totals: list[int], right_totals: list[int], n_terms: int
) -> np.ndarray:
    """Divergence of each source on the left from each on the right over some terms.

    ``left`` and ``right`` have a row for each term and a column for each source, and hold counts.
    """
    ones, a_source, p = _indicators(left, left_totals, n_terms)
    others, b_source, q = _indicators(right, right_totals, n_terms)
    if max(len(p), len(q)) > BLOCK_COLUMNS and len(left) > 1:
        half = len(left) // 2
        return joint_value(left[:half], right[:half], left_totals, right_totals, n_terms) + joint_value(
            left[half:], right[half:], left_totals, right_totals, n_terms
        )
    # Whole numbers up to BLOCK_TERMS, which single precision holds exactly.
    joint = (ones.T @ others).astype(np.int64)
    values = np.zeros((len(left_totals), len(right_totals)), np.int64)
    a, b = joint.nonzero()
    apart = p[a] - q[b]
    np.add.at(values, (a_source[a], b_source[b]), joint[a, b] * (apart * apart // q[b]))
    return values


def source_pairs(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """Divergence of each source from each other of its language: ``lang``, ``source``, ``item``, ``value``.

    A task holds what it has summed for one block of sources against all others.
    """
    # One row for each source, where the result has one for each pair of them.
    known: dict[str, tuple[int, list[str], list[int]]] = {}
    for row in sources.orderBy("lang", "source").toArrow().to_pylist():
        _, names, totals = known.setdefault(row["lang"], (row["n_terms"], [], []))
        names.append(row["source"])
        totals.append(row["total"])
    shared = terms.sparkSession.sparkContext.broadcast(known)

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {lang: {name: k for k, name in enumerate(names)} for lang, (_, names, _) in shared.value.items()}
        key, values = None, None

        def summed() -> pa.RecordBatch:
            names = shared.value[key[0]][1]
            a, b = (x.tolist() for x in np.indices(values.shape).reshape(2, -1))
            return pa.record_batch(
                {
                    "lang": pa.array([key[0]] * len(a), pa.string()),
                    "source": pa.array([names[key[1] * BLOCK_SOURCES + k] for k in a], pa.string()),
                    "item": pa.array([names[k] for k in b], pa.string()),
                    "value": values.ravel(),
                }
            )

        for batch in slices(batches, BLOCK_TERMS):
            rows = batch.to_pydict()
            keys = list(zip(rows["lang"], rows["block"], strict=True))
            starts = [k for k in range(len(keys)) if not k or keys[k] != keys[k - 1]]
            for start, stop in zip(starts, [*starts[1:], len(keys)], strict=True):
                n_terms, names, totals = shared.value[keys[start][0]]
                first = keys[start][1] * BLOCK_SOURCES
                if keys[start] != key:
                    if key:
                        yield summed()
                    key = keys[start]
                    values = np.zeros((len(totals[first : first + BLOCK_SOURCES]), len(totals)), np.int64)
                held = rows["held"][start:stop]
                row = np.repeat(np.arange(stop - start), [len(x) for x in held])
                place = np.array([places[key[0]][x["source"]] for found in held for x in found])
                n = np.array([x["n"] for found in held for x in found])

                def block(at: int) -> np.ndarray:
                    counts = np.zeros((stop - start, len(totals[at : at + BLOCK_SOURCES])), np.int64)
                    its = (place >= at) & (place < at + BLOCK_SOURCES)
                    counts[row[its], place[its] - at] = n[its]
                    return counts

                left = block(first)
                for at in range(0, len(totals), BLOCK_SOURCES):
                    to = at + BLOCK_SOURCES
                    values[:, at:to] += joint_value(
                        left, block(at), totals[first : first + BLOCK_SOURCES], totals[at:to], n_terms
                    )
        if key:
            yield summed()

    last = F.floor((F.count("*") - 1) / BLOCK_SOURCES).cast("int")
    blocks = sources.groupBy("lang").agg(F.explode(F.sequence(F.lit(0), last)).alias("block"))
    dealt = terms.where("term != ''").join(blocks, "lang").select("lang", "block", "n", "held")
    # Terms of like frequency come together, and with them few different counts.
    summed = dealt.sortWithinPartitions("lang", "block", "n").mapInArrow(
        multiplied, "lang string, source string, item string, value long"
    )
    pairs = summed.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    # Languages without terms have sources all the same.
    others = sources.select("lang", F.col("source").alias("item"))
    listed = sources.select("lang", "source").join(others, "lang").where("source != item")
    return listed.join(pairs, ["lang", "source", "item"], "left").na.fill(0, ["value"])


def telling_terms(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """Terms that a source uses more than its language does: ``lang``, ``source``, ``item``, ``value``."""

    def frequency(n: str, total: str) -> Column:
        # The product can exceed 64 bits.
        share = f"({UNIT} * cast({n} + 1 as decimal(28, 0))) div ({total} + n_terms)"
        return F.expr(f"1 + {share}")

    held = terms.select("lang", "term", F.col("n").alias("lang_n"), F.explode("held").alias("held"))
    priced = (
        held.where("held.n > 0")
        .select("lang", "held.source", "term", "lang_n", "held.n")
        .join(sources, ["lang", "source"])
        .select(
            "lang",
            "source",
            F.col("term").alias("item"),
            frequency("n", "total").alias("p"),
            frequency("lang_n", "lang_total").alias("q"),
        )
    )
    return priced.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))


def audit(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of ``docs`` (``text``, ``lang``, ``source``) within each language.

    Per row: ``lang``; ``source``; ``part``; ``item``; ``value``; and ``rank``, by falling value and
    then by item. In part ``pair`` the items are all other sources of the language and values say how
    far the source is from them; in part ``term`` they are the ``top_terms`` terms that set the
    source apart from its language. Terms are runs of letters and of characters
    beyond ASCII, A to Z in lower case, that ``least_docs`` documents of the language hold.

    A missing text, language or source is an empty one, and the empty language and
    source are compared like any other. Sources without terms are listed; where a language
    has no terms at all, its values are 0. Rows that repeat a document are documents of their own.
    No rows give none, and other columns are ignored.
    """
    terms = stored(term_table(docs, least_docs), "terms")
    sources = stored(source_table(terms), "sources")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(found: DataFrame, part: str) -> DataFrame:
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    top = ranked(telling_terms(terms, sources), "term").where(F.col("rank") <= top_terms)
    return ranked(source_pairs(terms, sources), "pair").unionByName(top)
