"""Log probabilities of texts under a model of word pairs.

The model keeps how often each pair of neighbouring words occurs in a Bloom filter
of logarithmic counts. A pair seen c times is entered once for each power of two up to c,
each time under another hash, so asking for 1, 2, 4, ... until the filter says no
gives back the order of c. A pair takes little more than a byte, its words are
not stored at all, and errors only ever raise a count, rarely by more than one step.

Word counts are exact and give every text a baseline, its probability if words were
independent. Pairs are smoothed with it: a rare first word says little about the
next one.

Counting goes through one shuffle of hashes. Words and pairs are dealt out by hash
over blocks that each cover a fixed amount of training text, and a block is finished in one
task. Blocks go to the workers in parts of at most ``PART_BYTES``. A model of several
parts takes as many passes over the texts, which carry along what earlier parts said.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.arrow_rows import id_and_text, id_type, slices
from stagewise.llm.shingles import mixed, word_hashes
from stagewise.session import stored

#: The end of a text, which is a word of its own and also stands before the first.
END = np.uint64(0x6A09E667F3BCC909)
#: Characters of training text for each block.
BLOCK_CHARS = 8_000_000
#: Bytes of the model that are broadcast at once.
PART_BYTES = 128_000_000
#: Tokens that a task counts before it hands them on.
COUNTED_TOKENS = 4_000_000
#: With ten bits an entry and seven probes, 0.8% of the questions about absent entries get a yes.
BITS_PER_ENTRY = 10
PROBES = 7
#: How many unseen words the baseline's say is worth after each word.
SMOOTHING = 500
#: More than the logarithm of any count.
LEVELS = 64

_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def _with_ends(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of one slice of texts after the other, each text with its end, and where each text begins."""
    for hashes, bounds in word_hashes(texts):
        tokens = np.insert(hashes, bounds, END)
        yield tokens, np.concatenate([[0], bounds[:-1] + np.arange(1, len(bounds))])


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash for each token and the one before it."""
    before = np.concatenate([[END], tokens[:-1]])
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _block_of(hashes: np.ndarray, blocks: int) -> np.ndarray:
    """Blocks ascend with the hashes."""
    return (((hashes >> _HALF) * np.uint64(blocks)) >> _HALF).astype(np.int64)


def _places(hashes: np.ndarray, level: int, bits: np.ndarray | int) -> Iterator[np.ndarray]:
    """The bits that an entry sets, out of ``bits``."""
    drawn = mixed(hashes + np.uint64(level))
    at, step = drawn >> _HALF, drawn | np.uint64(1)
    for _ in range(PROBES):
        yield ((at & _LOW) * bits) >> _HALF
        at = at + step


def _summed(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``hashes`` in ascending order, with the sums of their ``counts``."""
    if not len(hashes):
        return hashes, counts
    order = hashes.argsort()
    hashes = hashes[order]
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    return hashes[first], np.add.reduceat(counts[order], first)


def _counts(data: pa.Buffer, words: pa.Buffer) -> np.ndarray:
    """The counts of a block's words: four bytes each, or eight in blocks where one needs them."""
    return np.frombuffer(data, "<u8" if len(data) == len(words) else "<u4")


def _joined(arrays: list[np.ndarray], kind) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *arrays])


def _level(counts: np.ndarray) -> np.ndarray:
    """One for a count of 1, two for 2 and 3, three for 4 to 7, and so on."""
    return np.frexp(counts.astype(np.float64))[1]


def _filter(pairs: np.ndarray, levels: np.ndarray) -> bytes:
    bits = -(-max(int(levels.sum()), 1) * BITS_PER_ENTRY // 64) * 64
    field = np.zeros(bits, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for places in _places(pairs[levels >= level], level, np.uint64(bits)):
            field[places] = True
    return np.packbits(field, bitorder="little").tobytes()


@dataclass(frozen=True)
class LanguageModel:
    """What ``fit`` learned: stored blocks, and the numbers that all of them share."""

    table: DataFrame
    blocks: int
    parts: int
    tokens: int
    words: int
    #: Mean count of the pairs of each level.
    means: tuple[float, ...]


def fit(docs: DataFrame) -> LanguageModel:
    """Count the words and word pairs of all whole texts of ``docs`` (``text``).

    A missing text is an empty one, which consists of its end; repeated rows count
    again; no rows give a model that knows no word. Other columns are ignored. Words and pairs
    are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(docs["text"], F.lit("")).alias("text"))
    chars = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def handed_on() -> pa.RecordBatch:
            tokens = np.concatenate(waiting)
            rows: dict[str, list] = {"block": list(range(blocks))}
            for name, hashes in (("word", tokens), ("pair", _pairs(tokens))):
                distinct, counts = np.unique(hashes, return_counts=True)
                cuts = np.searchsorted(_block_of(distinct, blocks), np.arange(1, blocks))
                rows[f"{name}s"] = [x.tobytes() for x in np.split(distinct, cuts)]
                rows[f"{name}_counts"] = [x.astype("<u4").tobytes() for x in np.split(counts, cuts)]
            waiting.clear()
            filled = [k for k in range(blocks) if rows["words"][k] or rows["pairs"][k]]
            return pa.record_batch({name: [column[k] for k in filled] for name, column in rows.items()}, schema=schema)

        schema = pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in COUNTS)])
        for batch in slices(batches):
            for tokens, _ in _with_ends(batch.column("text").to_pylist()):
                waiting.append(tokens)
                if sum(map(len, waiting)) >= COUNTED_TOKENS:
                    yield handed_on()
        if waiting:
            yield handed_on()

    def built(rows: pa.Table) -> pa.Table:
        joined = {c: b"".join(rows.column(c).to_pylist()) for c in COUNTS}
        (words, word_counts), (pairs, pair_counts) = (
            _summed(np.frombuffer(joined[f"{x}s"], "<u8"), np.frombuffer(joined[f"{x}_counts"], "<u4").astype(np.int64))
            for x in ("word", "pair")
        )
        levels = _level(pair_counts)
        block = {
            "block": rows.column("block")[0].as_py(),
            "words": words.tobytes(),
            "counts": word_counts.astype("<u4" if word_counts.max(initial=0) < 1 << 32 else "<u8").tobytes(),
            "filter": _filter(pairs, levels),
            "tokens": int(word_counts.sum()),
            "level_pairs": np.bincount(levels, minlength=LEVELS).tolist(),
            "level_tokens": np.bincount(levels, pair_counts, LEVELS).astype(np.int64).tolist(),
        }
        return pa.Table.from_pylist([block])

    counts = texts.mapInArrow(counted, "block long, " + ", ".join(f"{c} binary" for c in COUNTS))
    table = stored(
        counts.groupBy("block").applyInArrow(
            built,
            "block long, words binary, counts binary, filter binary, tokens long, "
            "level_pairs array<long>, level_tokens array<long>",
        ),
        "word-pairs",
    )
    bytes_of = sum(F.octet_length(c).cast("long") for c in ("words", "counts", "filter"))
    size, tokens, words = table.agg(F.sum(bytes_of), F.sum("tokens"), F.sum(F.octet_length("words").cast("long"))).first()
    by_level = (
        table.select(F.posexplode(F.arrays_zip("level_pairs", "level_tokens")).alias("level", "x"))
        .groupBy("level")
        .agg((F.sum("x.level_tokens") / F.greatest(F.sum("x.level_pairs"), F.lit(1))).alias("mean"))
    )
    found = dict(map(tuple, by_level.collect()))
    # A level that no pair has can only be a wrong answer for the one below it.
    means = accumulate((found.get(level, 0.0) for level in range(LEVELS)), lambda below, mean: mean or below)
    return LanguageModel(
        table=table,
        blocks=blocks,
        parts=(size or 0) // PART_BYTES + 1,
        tokens=tokens or 0,
        words=(words or 0) // 8,
        means=tuple(means),
    )


COUNTS = ("words", "word_counts", "pairs", "pair_counts")


class Part:
    """Some of a model's blocks, next to each other, as workers use them."""

    def __init__(self, rows: pa.Table, blocks: int):
        self.blocks = blocks
        # Views of the rows' own memory, so that only one copy is made.
        held = {c: [x.as_buffer() for x in rows.column(c)] for c in ("words", "counts", "filter")}
        self.words = _joined([np.frombuffer(x, "<u8") for x in held["words"]], "<u8")
        self.counts = _joined([_counts(*x) for x in zip(held["counts"], held["words"], strict=True)], "<u4")
        self.filter = _joined([np.frombuffer(x, np.uint8) for x in held["filter"]], np.uint8)
        #: Of every block, the bits of its filter and where it begins; none for blocks elsewhere.
        self.bits, self.first = np.zeros((2, blocks), np.uint64)
        its = rows.column("block").to_numpy()
        sizes = np.array([len(x) for x in held["filter"]], np.uint64)
        self.bits[its] = 8 * sizes
        self.first[its] = 8 * (np.cumsum(sizes) - sizes)

    def word_counts(self, tokens: np.ndarray) -> np.ndarray:
        """How often each token occurs in the training texts, 0 for tokens of other parts."""
        if not len(self.words):
            return np.zeros(len(tokens), np.int64)
        place = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[place] == tokens, self.counts[place], 0).astype(np.int64)

    def pair_levels(self, pairs: np.ndarray) -> np.ndarray:
        """The order of each pair's count, 0 for unseen ones and those of other parts."""
        found = np.zeros(len(pairs), np.uint8)
        block = _block_of(pairs, self.blocks)
        rest = np.flatnonzero(self.bits[block])
        for level in count(1):
            pairs, block = pairs[rest] if level == 1 else pairs, block[rest] if level == 1 else block
            bits, first = self.bits[block], self.first[block]
            yes = np.arange(len(pairs))
            for places in _places(pairs, level, bits):
                place = places[yes] + first[yes]
                yes = yes[(self.filter[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            if not len(yes):
                return found
            rest, pairs, block = rest[yes], pairs[yes], block[yes]
            found[rest] = level


def score(docs: DataFrame, model: LanguageModel, smoothing: float = SMOOTHING) -> DataFrame:
    """Log probabilities, to the base 10, of every whole text of ``docs`` (``doc_id``, ``text``).

    Per row: ``doc_id``; ``n_tokens``, the words of the text and its end; ``n_known``, those
    that the training texts have; ``base_score``, the text's log probability if words were independent,
    each as likely as its count plus one; and ``score``, that of the model.

    A missing or empty text consists of its end, a missing ``doc_id`` stays missing,
    repeated rows are scored alike, no rows give none, and other columns are ignored.
    """
    means, total, parts = np.array(model.means), model.tokens + model.words + 1, model.parts

    def summed(counts: np.ndarray, levels: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        alone = (counts + 1) / total
        before = np.concatenate([counts[-1:], counts[:-1]])
        # No pair is more frequent than its words, whatever the filter says.
        together = np.minimum(means[levels], np.minimum(counts, before))
        after = (together + smoothing * alone) / (before + smoothing)
        return tuple(np.add.reduceat(x, starts) for x in (counts > 0, np.log10(alone), np.log10(after)))

    def looked_up(part: int):
        first, after = (k * model.blocks // parts for k in (part, part + 1))
        rows = model.table.where(F.col("block").between(first, after - 1)).orderBy("block")
        rows = rows.select("block", "words", "counts", "filter")
        shared = docs.sparkSession.sparkContext.broadcast(Part(rows.toArrow(), model.blocks))
        last = part == parts - 1

        def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                at, texts = 0, batch.column("text").to_pylist()
                for tokens, starts in _with_ends(texts):
                    its = batch.slice(at, len(starts))
                    counts = shared.value.word_counts(tokens)
                    levels = shared.value.pair_levels(_pairs(tokens))
                    if part:
                        counts = counts + np.frombuffer(b"".join(its.column("counts").to_pylist()), "<i8")
                        levels = levels | np.frombuffer(b"".join(its.column("levels").to_pylist()), np.uint8)
                    if last:
                        known, alone, after = summed(counts, levels, starts)
                        sizes = np.diff(starts, append=len(tokens))
                        columns = [its.column("doc_id"), sizes, known.astype(np.int64), alone, after]
                        yield pa.record_batch(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])
                    else:
                        cut = [[x.tobytes() for x in np.split(all_, starts[1:])] for all_ in (counts, levels)]
                        columns = [its.column("doc_id"), its.column("text"), *(pa.array(x, pa.binary()) for x in cut)]
                        yield pa.record_batch(columns, ["doc_id", "text", "counts", "levels"])
                    at += len(starts)

        return of_texts

    texts = id_and_text(docs)
    kind = id_type(docs)
    for part in range(parts - 1):
        texts = texts.mapInArrow(looked_up(part), f"doc_id {kind}, text string, counts binary, levels binary")
        texts = stored(texts, "looked-up")
    return texts.mapInArrow(
        looked_up(parts - 1),
        f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double",
    )
