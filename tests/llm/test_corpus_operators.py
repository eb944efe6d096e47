"""Operators that compare documents, against brute force over small made-up tables."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stagewise.llm import components, exact_dedup, near_dedup, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def corpus(spark):
    """Originals with copies, near copies and chains of edits, besides odd rows."""
    drawn = np.random.default_rng(5)
    texts = [None, "", " \n", "one", "One ", "one two"]
    for _ in range(12):
        words = [f"w{n}" for n in drawn.integers(0, 5000, 120)]
        for _ in range(6):
            texts.append(" ".join(words))
            words = list(words)
            for place in drawn.integers(0, 120, int(drawn.integers(0, 8))):
                words[place] = f"e{drawn.integers(0, 10**6)}"
    rows = [(i, t, f"host{i % 2}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, component string")


def shingles(text: str | None, n: int) -> set:
    words = WORD.findall((text or "").lower())
    return set(zip(*(words[k:] for k in range(n)), strict=False)) or ({tuple(words)} if words else set())


@pytest.mark.parametrize("n", [2, 5])
def test_near_copies_match_all_pairs(corpus, n):
    sets = {r.doc_id: shingles(r.text, n) for r in corpus.collect()}
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = near_dedup.find_near_copies(corpus, shingle_words=n).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets
    }


def test_rows_without_an_id_are_linked_with_nothing(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c")], "doc_id long, text string")
    found = sorted(map(tuple, near_dedup.find_near_copies(docs).collect()), key=str)
    assert set(found) == {(3, 1, 3, True), (None, 1, None, True)}


@pytest.mark.parametrize("block_bytes", [7, 4096])
def test_exact_copies_match_grouping_by_text(corpus, block_bytes):
    groups: dict[str, list] = {}
    for r in corpus.collect():
        groups.setdefault("".join(WORD.findall(r.text or "")), []).append((-len(r.text or ""), r.doc_id))
    expected = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    found = exact_dedup.find_copies(corpus, block_bytes).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (90, 90)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == dict.fromkeys(range(41), 0) | {80: 80, 90: 80}


def test_boilerplate_is_removed_and_copies_are_not(spark):
    drawn = np.random.default_rng(2)

    def prose(n: int) -> str:
        return " ".join(f"w{k}" for k in drawn.integers(0, 10**6, n))

    notice, copied = prose(60), prose(80)
    rows = [(i, f"{prose(5)}\n{notice}", "a") for i in range(20)]  # little but the notice
    rows += [(100 + i, f"{prose(90)}\n{notice}", "a") for i in range(5)]
    rows += [(200 + i, f"{copied}\n{notice[::-1]}", "a") for i in range(30)]
    rows += [(300, f"{prose(5)}\n{notice}", "b"), (301, None, None), (302, "again " * 90, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert {i for i, r in judged.items() if not r.kept} == {*range(20), 301, 302}
    assert {i for i, r in judged.items() if r.base_failed} == {301, 302}
    assert judged[302].n_repeat_words == 90


def prose(drawn: np.random.Generator, n: int) -> str:
    """Words of letters only, since lines that differ in digits alone are taken for equal."""
    return " ".join("".join(chr(97 + k) for k in word) for word in drawn.integers(0, 26, (n, 7)))


def test_repeats_on_a_page_and_copies_do_not_hide_boilerplate(spark):
    drawn = np.random.default_rng(4)
    pages = [[prose(drawn, 30) for _ in range(3)] for _ in range(21)]
    rows = [(i, "\nread more\n".join([*page, ""]), "a") for i, page in enumerate(pages[:10])]
    rows += [(10 + i, "\n".join([*page, "a notice"]), "a") for i, page in enumerate(pages[10:])]
    rows += [(100 + i, rows[-1][1], "a") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.boilerplate_lines for r in quality.judge(docs).collect()}
    assert found == {i: [1, 3, 5] if i < 10 else [3] for i, _, _ in rows}


def test_boilerplate_of_several_lines_is_found_and_near_copies_are_not(spark):
    drawn = np.random.default_rng(6)
    notice, wide, original = [prose(drawn, 30) for _ in range(2)], [prose(drawn, 30) for _ in range(2)], prose(drawn, 300)
    rows = [(i, "\n".join([prose(drawn, 5), *notice]), "a") for i in range(300)]
    rows += [(1000 + i, "\n".join([*wide, prose(drawn, 25)]), "b") for i in range(40)]
    for i in range(100):
        words = original.split()
        for place in drawn.integers(0, 300, 5):
            words[place] = prose(drawn, 1)
        rows.append((2000 + i, "\n".join(" ".join(words[k : k + 30]) for k in range(0, 300, 30)), "c"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.boilerplate_lines for r in quality.judge(docs).collect()}
    assert found == {i: [1, 2] if i < 1000 else [0, 1] if i < 2000 else [] for i, _, _ in rows}


def test_kept_documents_lose_the_lines_their_host_repeats(spark):
    drawn = np.random.default_rng(3)
    own = [prose(drawn, 90) for _ in range(20)]
    rows = [(i, f"{text}\n\nall rights are reserved\n{i} end", "a", 0) for i, text in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    kept = corpus_pipeline.drop_poor_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text, r.n_chars) for r in kept.collect()} == {
        (i, f"{text}\n", len(text) + 1) for i, text in enumerate(own)
    }


def test_stages_decide_for_each_row(spark):
    drawn = np.random.default_rng(7)
    a, b, c, d, e = (prose(drawn, 60) for _ in range(5))
    rows = [(None, a), (None, b), (None, "a stub"), (1, c), (1, d), (1, "a stub"), (2, e), (2, e), (3, e), (None, a)]
    docs = spark.createDataFrame([(*row, "host") for row in rows], "doc_id long, text string, source string")
    good = sorted((row for row in rows if row[1] != "a stub"), key=str)
    kept = corpus_pipeline.drop_poor_documents(spark, docs, "").select("doc_id", "text")
    assert sorted(map(tuple, kept.collect()), key=str) == good
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        once = sorted(map(tuple, stage(spark, kept, "").collect()), key=str)
        assert once == sorted({(None, a), (None, b), (1, c), (1, d), (2, e)}, key=str)


def test_pipeline_runs_over_the_odd_table(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    assert packed.columns[:3] == ["doc_id", "start", "length"] and packed.count() > 0


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_named_like_their_own(spark, stage, scratch):
    drawn = np.random.default_rng(11)
    names = ["row", "boilerplate_lines", "doc", "kept", "group", "place", "file_path"]
    rows = [(i, prose(drawn, 60), "host", *range(7 * i, 7 * i + 7)) for i in range(5)]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{name} int" for name in names)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/docs")
    kept = stage(spark, spark.read.parquet(f"{scratch}/docs"), "")
    assert kept.columns == ["doc_id", "text", "source", *names]
    assert sorted(map(tuple, kept.collect())) == rows


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:3]])
def test_choosing_among_many_rows_moves_no_texts(spark, stage, scratch):
    words = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(60)), lambda k: F.sha1(F.concat("id", k))))
    texts = spark.range(3000).select(F.col("id").alias("doc_id"), words.alias("text"), F.lit("host").alias("source"))
    texts.coalesce(2).write.parquet(f"{scratch}/docs")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "8kb")  # a list of 3,000 rows is longer
    try:
        kept = stage(spark, spark.read.parquet(f"{scratch}/docs"), "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert kept.count() == 3000
    finally:
        spark.conf.set(limit, usual)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_of_no_documents(spark, stage):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert stage(spark, none, "").collect() == []


def test_a_very_long_text_among_short_ones(spark):
    long = prose(np.random.default_rng(12), 60_000)
    texts = [long, long + " more", long.replace(" ", "\n"), "short"]
    rows = [(str(i), text, "a") for i, text in enumerate(texts, 1)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    assert {(r.doc_id, r.component_id) for r in near_dedup.find_near_copies(docs).collect()} == {
        ("1", "1"), ("2", "1"), ("3", "1"), ("4", "4"),
    }
    assert {(r.doc_id, r.keep_id) for r in exact_dedup.find_copies(docs).collect()} == {
        ("1", "1"), ("2", "2"), ("3", "1"), ("4", "4"),
    }
    assert {r.doc_id: r.n_words for r in quality.judge(docs).collect()} == {"1": 60_000, "2": 60_001, "3": 60_000, "4": 1}


def plain_measures(text: str) -> tuple:
    """Words, their characters, symbols, repeated lines and repeated words, counted one by one."""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = sum(letter in "#*$%&|<>" for letter in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_measures_match_counting_over_a_whole_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    expected = Counter((r.doc_id, *plain_measures(r.text or "")) for r in docs.select("doc_id", "text").collect())
    judged = quality.judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    )
    assert Counter(map(tuple, judged.collect())) == expected
