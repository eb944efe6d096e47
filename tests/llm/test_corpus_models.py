"""The divergence audit, fill-in-the-middle and the language model, against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagewise.llm import fill_middle, language_model, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def plain_audit(rows: list[tuple], top: int) -> set[tuple]:
    """Every pair of sources and every source's terms, compared term by term."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in (tuple(x or "" for x in row) for row in rows):
        terms = TERM.findall(ascii_lower(text))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    found = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        groups = {s: c for (its, s), c in counts.items() if its == lang}
        whole = sum(groups.values(), Counter())
        size = {s: sum(c[t] for t in kept) for s, c in groups.items()}

        def p(count: Counter, total: int, term: str) -> int:
            return 1 + 10**9 * (count[term] + 1) // (total + len(kept))

        def apart(p: int, q: int) -> int:
            return (p - q) ** 2 // q

        for a in groups:
            pairs = [
                (-sum(apart(p(groups[a], size[a], t), p(groups[b], size[b], t)) for t in kept), b.encode())
                for b in groups
                if b != a
            ]
            shares = [(t, p(groups[a], size[a], t), p(whole, sum(size.values()), t)) for t in kept if groups[a][t]]
            terms = sorted((-apart(x, q), t.encode()) for t, x, q in shares if x > q)[:top]
            for part, values in (("pair", sorted(pairs)), ("term", terms)):
                found |= {(lang, a, part, item.decode(), -v, k) for k, (v, item) in enumerate(values, 1)}
    return found


@pytest.fixture(scope="module")
def sourced():
    drawn = np.random.default_rng(8)
    words = [*"abcdefgh", "Éa", "É", "東京", "x1y", "don't", "ZEBRA", "zebra"]
    rows = [(None, "en", "silent"), ("", "empty", "a"), ("once", "empty", "b"), ("a b", None, None)]
    for _ in range(150):
        source = f"s{drawn.integers(0, 7)}"
        chosen = (drawn.zipf(1.5, drawn.integers(1, 40)) + len(source)) % len(words)
        rows.append((" ".join(words[k] for k in chosen), ["en", "de", None][drawn.integers(0, 3)], source))
    return rows + rows[-3:]


@pytest.mark.parametrize("block_sources", [64, 3])
def test_audit_matches_term_by_term_comparison(spark, sourced, monkeypatch, block_sources):
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", block_sources)
    docs = spark.createDataFrame([(*row, -1) for row in sourced], "text string, lang string, source string, n long")
    found = source_divergence.audit(docs, top_terms=4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert Counter(map(tuple, found.collect())) == Counter(plain_audit(sourced, 4))


def test_audit_of_a_whole_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = list(map(tuple, docs.select("text", "lang", "source").collect()))
    assert Counter(map(tuple, source_divergence.audit(docs).collect())) == Counter(plain_audit(rows, 200))


def test_audit_of_no_rows(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.audit(docs).collect() == []


def test_products_of_fewer_terms_add_up_to_the_same(monkeypatch):
    counts = np.random.default_rng(1).zipf(1.3, (300, 5)) % 1000
    totals = counts.sum(0).tolist()
    at_once = source_divergence.joint_value(counts, counts[:, :2], totals, totals[:2], 300)
    monkeypatch.setattr(source_divergence, "BLOCK_COLUMNS", 9)
    assert (source_divergence.joint_value(counts, counts[:, :2], totals, totals[:2], 300) == at_once).all()


def test_fractions_are_exact_for_counts_beyond_32_bits():
    left, right = np.array([[3 * 10**10]]), np.array([[7]])
    value = source_divergence.joint_value(left, right, [4 * 10**10], [9], 1)[0, 0]
    p, q = (1 + 10**9 * (n + 1) // (total + 1) for n, total in ((3 * 10**10, 4 * 10**10), (7, 9)))
    assert value == (p - q) ** 2 // q


FILL_TEXTS = [
    None, "", "\n", "one line", "two\nlines", "\n\n\n", "ends\n", "has <P> inside\nx", "é\n東京\n😀\nlast", "a\r\nb\x00\n",
    "same\nsame\nsame\n", "same\nsame\nsame\n", "long line " * 20_000, "short\n" * 50_000,
]


def plain_cut(doc_id: int, text: str) -> tuple:
    """The same cuts by walking over the lines."""
    lines = text.splitlines(keepends=True) if not re.search("[\r\x0b\x0c\x1c-\x1e\x85  ]", text) else re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_are_cut_as_line_by_line_and_restored(spark):
    rows = [(i, text, -1) for i, text in enumerate(FILL_TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3)
    cut = fill_middle.transform(docs).withColumn("restored", fill_middle.restore(F.col("output"), F.col("form")))
    found = {r.doc_id: tuple(r)[1:] for r in cut.collect()}
    assert found == {i: (*plain_cut(i, text or ""), text or "") for i, text, _ in rows}
    assert {form for _, form, *_ in found.values()} == {"plain", "psm", "spm"}


def test_share_of_documents_to_transform(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "'a\nb' as text")
    forms = Counter(r.form for r in fill_middle.transform(docs, transformed=50, suffix_first=0).collect())
    assert set(forms) == {"plain", "psm"} and 150 < forms["psm"] < 250


def test_other_units_and_units_that_do_not_cover_a_text(spark):
    docs = spark.createDataFrame([(None, "ab cd  ef"), (1, "xy")], "doc_id long, text string")
    assert {r.n for r in fill_middle.transform(docs, unit=r"\S+\s*").collect()} == {3, 1}
    with pytest.raises(Exception, match="do not cover"):
        fill_middle.transform(docs, unit="[a-f]").collect()


def test_no_documents_to_cut(spark):
    assert fill_middle.transform(spark.createDataFrame([], "doc_id long, text string")).collect() == []


WORD = re.compile(r"[^\x20\x09-\x0D]+")
END = ""


def tokens_of(text: str | None) -> list[str]:
    return [*WORD.findall(ascii_lower(text or "")), END]


@pytest.fixture(scope="module")
def sentences(spark):
    """Texts from a chain of words with three likely successors each, besides odd rows."""
    drawn = np.random.default_rng(9)
    rows = [(None, None), (1, ""), (2, " \n"), (3, "ÉCOLE École école"), (4, "never before"), (4, "never before")]
    for i in range(300):
        word, words = 0, []
        for _ in range(int(drawn.integers(1, 80))):
            word = (3 * word + int(drawn.integers(0, 3))) % 50
            words.append(f"W{word}")
        rows.append((10 + i, " ".join(words)))
    rows.append((999, "w1 w3 w9 " * 40_000))
    return spark.createDataFrame([(*row, -1) for row in rows], "doc_id long, text string, score int").repartition(3)


def plain_scores(train: list, texts: list, smoothing: float) -> list[tuple]:
    """Scores from dictionaries of exact counts, pairs reduced to the mean of their power of two."""
    words, pairs = Counter(), Counter()
    for text in train:
        words.update(tokens_of(text))
        pairs.update(zip([END, *tokens_of(text)], tokens_of(text), strict=False))
    orders = defaultdict(list)
    for n in pairs.values():
        orders[n.bit_length()].append(n)
    size = words.total() + len(words) + 1
    found = []
    for text in texts:
        base, score = 0.0, 0.0
        tokens = tokens_of(text)
        for before, word in zip([END, *tokens], tokens, strict=False):
            alone = (words[word] + 1) / size
            order = orders[pairs[before, word].bit_length()]
            together = min(sum(order) / len(order) if order else 0, words[before], words[word])
            base += math.log10(alone)
            score += math.log10((together + smoothing * alone) / (words[before] + smoothing))
        found.append((len(tokens), sum(t in words for t in tokens), base, score))
    return found


@pytest.mark.parametrize("in_parts", [False, True])
def test_scores_match_exact_counts(sentences, monkeypatch, in_parts):
    if in_parts:
        monkeypatch.setattr(language_model, "BLOCK_CHARS", 100_000)
        monkeypatch.setattr(language_model, "PART_BYTES", 1_000)
    train = sentences.where("coalesce(doc_id, 0) % 7 != 4")
    model = language_model.fit(train)
    assert (model.parts > 1) == in_parts == (model.blocks > 1)
    found = language_model.score(sentences, model, 30).collect()
    rows = sentences.collect()
    expected = plain_scores([r.text for r in train.collect()], [r.text for r in rows], 30)
    assert Counter((r.doc_id, r.n_tokens, r.n_known) for r in found) == Counter(
        (r.doc_id, *x[:2]) for r, x in zip(rows, expected, strict=True)
    )
    by_id = {r.doc_id: x for r, x in zip(rows, expected, strict=True)}
    for r in found:
        n, _, base, score = by_id[r.doc_id]
        assert r.base_score == pytest.approx(base)
        # The filter takes one pair in a hundred for twice as frequent as it is.
        assert r.score == pytest.approx(score, abs=0.1 * n)
    assert sum(r.score == pytest.approx(by_id[r.doc_id][3]) for r in found) > 0.6 * len(found)


def test_filter_never_forgets_and_rarely_invents():
    pairs = np.unique(np.random.default_rng(3).integers(0, 2**63, 60_000).astype(np.uint64) * np.uint64(2))
    seen, unseen = pairs[::2], pairs[1::2]
    levels = 1 + np.arange(len(seen)) % 9
    rows = {"block": [0], "words": [b""], "counts": [b""], "filter": [language_model._filter(seen, levels)]}
    part = language_model.Part(language_model.pa.table(rows), 1)
    found = part.pair_levels(seen)
    assert (found >= levels).all() and (found > levels).mean() < 0.02
    assert (part.pair_levels(unseen) > 0).mean() < 0.02


def test_unseen_texts_are_likelier_than_with_independent_words(sentences):
    model = language_model.fit(sentences.where("doc_id % 7 != 2"))
    held_out = language_model.score(sentences.where("doc_id % 7 = 2 and doc_id >= 10"), model, 30)
    gain, tokens = held_out.agg(F.sum(F.col("score") - F.col("base_score")), F.sum("n_tokens")).first()
    assert gain / tokens > 0.7


def test_models_of_nothing_and_scores_of_nothing(spark, sentences):
    none = sentences.limit(0)
    assert language_model.score(none, language_model.fit(sentences)).collect() == []
    row = language_model.score(sentences.where("doc_id = 1"), language_model.fit(none)).first()
    assert tuple(row) == (1, 1, 0, 0.0, 0.0)
