"""Toxicity scores that see through disguised words.

Insults are written as ``1d1ot``, ``i d i o t`` or ``idiooot`` to slip past word
lists. The writer is taken for a noisy channel: every character of a disguised
word could stand for several letters, for a repetition or for nothing. The
lattice of these readings is decoded with the Viterbi algorithm under a
character model counted over the whole corpus, and the restored text is scored.

The score rests on words and their beginnings, weighed by how much more often they
occur in documents labelled toxic. The weights are fitted on a bounded number of
labelled documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm import vocabulary
from stagewise.llm.arrow_rows import id_and_text, id_type, slices

#: Labelled documents that the weights are fitted on, at most: those whose hashed ids come first.
TRAINING_DOCS = 10_000

#: Letters of the character model; everything else is the edge of a word, letter 0.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_SIZE = 64
_NUMBERS = np.zeros(0x250, np.int64)
_NUMBERS[[ord(letter) for letter in LETTERS]] = np.arange(1, len(LETTERS) + 1)

#: Letters that a sign can stand for.
READINGS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
#: Log-probability that a writer disguises a letter so: as a sign, by drawing it out.
SIGN_COST = -1.0
REPEAT_COST = -0.5

_SIGNS = re.escape("".join(READINGS))
#: A word with signs between letters or with a letter drawn out.
DISGUISED = re.compile(rf"[^\W\d_][{_SIGNS}]+[^\W\d_]|([^\W\d_])\1\1")
#: Letters, or signs for them, set apart.
SPACED = re.compile(rf"(?<!\w)(?:[^\W\d_]|[{_SIGNS}])(?:[ .*_-](?:[^\W\d_]|[{_SIGNS}])){{3,}}(?!\w)")
_LETTER = re.compile(r"[^\W\d_]")
_WORD = re.compile(rf"[{_SIGNS}]*+[^\W\d_](?:[^\W\d_]|[{_SIGNS}])*+")
_EDGES = "".join(READINGS) + " .*_-"
_SIGN_TWICE = re.compile(rf"([{_SIGNS}])\1")

#: Beginnings of words that are features beside the word itself.
BEGINNINGS = (4, 5, 6)
FEATURE_BITS = 20
#: Words whose weights make up a document's score: the heaviest.
HEAVIEST = 3


def count_trigrams(docs: DataFrame) -> DataFrame:
    """Letter trigrams of all texts, word edges included: ``gram``, ``n``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SIZE**3, np.int64)
        for batch in slices(batches):
            text = "  ".join(batch.column("text").to_pylist()).lower()
            points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            letters = _NUMBERS[np.where(points < len(_NUMBERS), points, 0)]
            grams = (letters[:-2] * _SIZE + letters[1:-1]) * _SIZE + letters[2:]
            total += np.bincount(grams, minlength=len(total))
        grams = np.flatnonzero(total)
        yield pa.record_batch({"gram": grams, "n": total[grams]})

    counts = id_and_text(docs).select("text").mapInArrow(counted, "gram long, n long")
    return counts.groupBy("gram").agg(F.sum("n").alias("n"))


def _features(word: str) -> list[int]:
    """Numbers of a word and of its beginnings."""
    parts = [f"{word} ", *(word[:n] for n in BEGINNINGS)]
    return [zlib.crc32(part.encode()) >> (32 - FEATURE_BITS) for part in parts]


@dataclass
class ToxicityModel:
    """What scoring needs: the character model, and weights of words fitted on labels."""

    #: Log-probability of a letter after two others.
    follows: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << FEATURE_BITS, np.float32))
    slope: float = 1.0
    offset: float = -3.0
    known: dict[str, float] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def restore(self, word: str, drawn_out: bool = True) -> str:
        """The likeliest letters behind a disguised word, in lower case.

        Unless ``drawn_out``, each sign is a letter of its own.
        """
        # Texts are chains of (the text before, its last letter), so that long words take linear time.
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        previous = ""
        for sign in word.lower():
            readings = [(sign, 0.0)] if sign in LETTERS else [(r, SIGN_COST) for r in READINGS.get(sign, "")]
            if not readings:
                previous = ""
                continue
            reached: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (first, second), (score, text) in paths.items():
                steps = [
                    ((second, n), score + cost + self.follows[first, second, n], (text, letter))
                    for letter, cost in readings
                    for n in [_NUMBERS[ord(letter)]]
                ]
                if drawn_out and sign == previous:
                    steps.append(((first, second), score + REPEAT_COST, text))
                for state, total, letters in steps:
                    if state not in reached or total > reached[state][0]:
                        reached[state] = total, letters
            paths, previous = reached, sign
        ends = ((score + self.follows[a, b, 0], text) for (a, b), (score, text) in paths.items())
        _, text = max(ends, key=lambda end: end[0])
        letters = []
        while text:
            text, letter = text
            letters.append(letter)
        return "".join(reversed(letters))

    def readings(self, word: str) -> set[str]:
        """What a word of letters and signs can be, in lower case.

        Signs at its edges are letters (``$hit``) or stand beside it (``no!``), and
        a sign written twice is one letter or two (``a$$``).
        """
        word = word.lower()
        inner = word.strip(_EDGES)
        found = {inner if inner.isalpha() and not DISGUISED.search(inner) else self.restore(inner)}
        if inner != word:
            found.add(self.restore(word))
        if _SIGN_TWICE.search(word):
            found.add(self.restore(word, drawn_out=False))
        return found

    def words(self, token: str) -> set[str]:
        """Words in a part of a text without white space, disguises lifted."""
        return {reading for word in _WORD.findall(token) for reading in self.readings(word)}

    def spaced_words(self, text: str) -> list[set[str]]:
        """Readings of each word of a text whose letters are set apart."""
        found = (spaced[0] for spaced in SPACED.finditer(text))
        return [self.readings(word) for word in found if _LETTER.search(word)]

    def text_words(self, text: str) -> set[str]:
        """Distinct words of the restored text."""
        found = {word for token in set(text.lower().split()) for word in self.words(token)}
        return found.union(*self.spaced_words(text))

    def _weight(self, words: set[str]) -> float:
        return float(max((self.weights[_features(word)].max() for word in words), default=0.0))

    def score(self, text: str) -> float:
        """How likely a whole text is toxic, from 0 to 1."""
        known = self.known
        if len(known) > vocabulary.REMEMBERED_WORDS:
            known.clear()
        tokens = set(text.lower().split())
        for token in tokens:
            if token not in known:
                known[token] = self._weight(self.words(token))
        weights = list(map(known.__getitem__, tokens))
        weights += map(self._weight, self.spaced_words(text))
        evidence = sum(sorted(weights)[-HEAVIEST:])
        return float(1 / (1 + np.exp(-self.slope * evidence - self.offset)))


def _log_odds(toxic: np.ndarray, clean: np.ndarray, toxic_docs: int, clean_docs: int) -> np.ndarray:
    """How much more often features occur in toxic documents, less one standard error, from 0."""
    a, b = toxic + 0.5, clean + 0.5
    odds = np.log(a / (toxic_docs + 1)) - np.log(b / (clean_docs + 1))
    return np.maximum(0, odds - np.sqrt(1 / a + 1 / b)).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Fit a model: letters on all ``docs``, weights on those that ``labels`` (``doc_id``, ``toxic``) names.

    At most ``training_docs`` labelled documents are used. Labels without an id
    or a value, or without a document, are left out; with no toxic or no clean
    document among the rest, every score is the same.
    """
    spark = docs.sparkSession
    counts = count_trigrams(docs).toArrow()  # one row for each of at most 64^3 trigrams
    grams = np.zeros(_SIZE**3)
    grams[counts.column("gram").to_numpy()] = counts.column("n").to_numpy()
    grams = grams.reshape(_SIZE, _SIZE, _SIZE)
    alone = (grams.sum((0, 1)) + 1) / (grams.sum() + _SIZE)
    model = ToxicityModel(
        np.log((grams + 5 * alone) / (grams.sum(2, keepdims=True) + 5)).astype(np.float32)
    )
    shared = spark.sparkContext.broadcast(model)
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_docs)
    )

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [
                np.array([_features(w) for w in shared.value.text_words(text)], "<u4").tobytes()
                for text in batch.column("text").to_pylist()
            ]
            yield pa.record_batch({"toxic": batch.column("toxic"), "features": rows})

    sample = id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    found = sample.mapInArrow(featured, "toxic int, features binary").toArrow()
    toxic = found.column("toxic").to_numpy() == 1
    words = [
        np.frombuffer(x, "<u4").reshape(-1, 1 + len(BEGINNINGS)) for x in found.column("features").to_pylist()
    ]
    if toxic.all() or not toxic.any():
        return model
    size = 1 << FEATURE_BITS
    counts = np.zeros((2, size))
    for label, its_words in zip(toxic, words, strict=True):
        counts[int(label), np.unique(its_words)] += 1
    docs_of = (int(toxic.sum()), int((~toxic).sum()))
    model.weights = _log_odds(counts[1], counts[0], *docs_of)
    # A document is judged by weights that it had no part in.
    without = (
        _log_odds(counts[1], np.maximum(counts[0] - 1, 0), *docs_of),
        _log_odds(np.maximum(counts[1] - 1, 0), counts[0], *docs_of),
    )
    evidence = np.array(
        [
            np.sort(without[int(label)][its_words].max(1))[-HEAVIEST:].sum() if len(its_words) else 0.0
            for label, its_words in zip(toxic, words, strict=True)
        ]
    )
    model.slope, model.offset = _logistic(evidence, toxic)
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression with a slight pull towards 0."""
    inputs, fitted, pull = np.stack([x, np.ones_like(x)], 1), np.zeros(2), 1e-2
    for _ in range(50):
        likely = 1 / (1 + np.exp(-inputs @ fitted))
        gradient = inputs.T @ (y - likely) - pull * fitted
        curvature = (inputs * (likely * (1 - likely))[:, None]).T @ inputs + pull * np.eye(2)
        fitted = fitted + np.linalg.solve(curvature, gradient)
    return float(fitted[0]), float(fitted[1])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``score`` from 0 to 1.

    A missing or empty text gets the score of a text without any insult, a
    missing ``doc_id`` stays missing, repeated rows are scored alike, no rows
    give none, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = [shared.value.score(text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64())})

    return id_and_text(docs).mapInArrow(scored, f"doc_id {id_type(docs)}, score double")
