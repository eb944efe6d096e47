"""Token counts of whole texts without encoding them.

A byte-pair vocabulary joins the adjacent pair of best rank again and again
until no pair is in the vocabulary. The number of tokens is therefore the
number of initial symbols less the number of merges, and no id is ever looked
up. A heap gives the best pair, a linked list the neighbours of what it makes,
so a text of n characters takes n log n steps, however long its words are.

Vocabularies of this kind have no piece that runs from one word into the next:
each word merges by itself, and a worker counts a repeated word only once.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stagewise.llm import vocabulary
from stagewise.llm.arrow_rows import id_type, slices

LIMIT = 4096
SPACE = "▁"
#: A word with the spaces before it.
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")


class PairMerger:
    """Counts the tokens of words under ranked pieces with byte fallback."""

    def __init__(self, pieces: dict[str, float]):
        """``pieces`` maps each joined text that the vocabulary holds to its rank, lowest first."""
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("the vocabulary has pieces that reach across words")
        self.rank = pieces
        #: Marks that no piece joins to a letter before them: they add one token to their word.
        self.marks = {
            mark
            for mark in ".,;:!?"
            if mark in pieces and not any(re.search(rf"\w{re.escape(mark)}", p) for p in pieces)
        }
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of one word, a leading space written as U+2581."""
        rank, size = self.rank, len(word)
        # A character outside the vocabulary is spelt out in bytes.
        count = sum([1 if c in rank else len(c.encode()) for c in word])
        pairs = enumerate(map(add, word, word[1:]))
        heap = [(rank[pair], i, pair) for i, pair in pairs if pair in rank]
        heapq.heapify(heap)
        part = [*word, ""]
        after, before = list(range(1, size + 2)), list(range(-1, size))
        while heap:
            _, left, joined = heapq.heappop(heap)
            right = after[left]
            # A pair is stale once either side has been joined to something else.
            if not part[left] or not part[right] or part[left] + part[right] != joined:
                continue
            count -= 1
            part[left], part[right] = joined, ""
            after[left] = following = after[right]
            before[following], previous = left, before[left]
            if following < size and (pair := joined + part[following]) in rank:
                heapq.heappush(heap, (rank[pair], left, pair))
            if previous >= 0 and (pair := part[previous] + joined) in rank:
                heapq.heappush(heap, (rank[pair], previous, pair))
        return count

    def _count_new(self, word: str) -> int:
        if word[-1:] in self.marks and word[-2:-1].isalpha():
            stem = word[:-1]
            if stem not in self.known:
                self.known[stem] = self.count_word(SPACE + stem)
            return self.known[stem] + 1
        return self.count_word(SPACE + word)

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        # The first space of every word is left out of the keys, so most words are their own key.
        if SPACE in text or "  " in text or text[0] == " " or text[-1] == " ":
            spaced = SPACE + text.replace(" ", SPACE)
            words = [word[1:] for word in _WORD.findall(spaced)]
        else:
            words = text.split(" ")
        known = self.known
        if len(known) > vocabulary.REMEMBERED_WORDS:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = self._count_new(word)
        total = sum(map(known.__getitem__, words))
        if max(map(len, words)) > vocabulary.LONGEST_REMEMBERED:
            for word in words:
                if len(word) > vocabulary.LONGEST_REMEMBERED:
                    known.pop(word, None)
        return total


@lru_cache(maxsize=2)
def pair_merger(model: bytes) -> PairMerger:
    """The merger of a sentencepiece BPE model; one in each Python worker, kept from task to task."""
    found = SentencePieceProcessor(model_proto=model)
    usual = [
        i
        for i in range(found.get_piece_size())
        if not (found.is_control(i) or found.is_unknown(i) or found.is_byte(i) or found.is_unused(i))
    ]
    return PairMerger({found.id_to_piece(i): -found.get_score(i) for i in usual})


def count_tokens(docs: DataFrame, model_path: str, limit: int = LIMIT) -> DataFrame:
    """Tokens of every whole text of ``docs`` (``doc_id``, ``text``), as sentencepiece counts them.

    ``model_path`` is a sentencepiece BPE model with byte fallback that leaves
    texts as they are and adds a space in front. One row comes back for each
    row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``,
    whether there are more than ``limit`` tokens. Begin and end marks are not
    counted. A missing or empty text has no tokens, a missing ``doc_id`` stays
    missing, repeated rows are counted again, and other columns are ignored.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary.read_file(model_path))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = pair_merger(content.value)
        for batch in slices(batches):
            tokens = [merger.count(text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_bytes": batch.column("n_bytes"),
                    "n_tokens": pa.array(tokens, pa.int64()),
                }
            )

    text = F.coalesce(docs["text"], F.lit(""))
    measured = docs.select(
        docs["doc_id"], F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    return measured.mapInArrow(
        counted, f"doc_id {id_type(docs)}, n_bytes long, n_tokens long"
    ).withColumn("over_limit", F.col("n_tokens") > limit)
