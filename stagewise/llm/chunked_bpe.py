"""Byte-pair encoding that encodes what documents share only once.

A rolling hash over the last bytes decides where a text is cut, so a passage is
cut alike in every document that holds it, whatever stands around it. Each
distinct chunk is encoded once in a task; a document is its chunks' ids.

A vocabulary splits texts into pieces before it merges pairs, and a cut can
fall inside a piece. So each join is repaired: the last piece of what is
encoded so far is taken back and split again together with the next chunk, until
a piece ends where the chunk's own encoding has a piece end too. From there on
both agree to the byte, because where pieces end depends on nothing before.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from stagewise.llm import vocabulary
from stagewise.llm.arrow_rows import id_and_text, id_type, slices

#: A cut falls where this many low bits of the hash are zero: about every 256 bytes.
CUT_BITS = 8
#: The hash covers twice this often doubled number of bytes: 16.
DOUBLINGS = 4
#: Bytes of remembered chunks at which a worker starts afresh: about 100,000 chunks.
REMEMBERED_BYTES = 48 << 20
#: What Python needs for a remembered chunk besides its content.
_OVERHEAD = 200
#: Pieces that a worker remembers before it starts afresh (about 200 bytes each).
REMEMBERED_PIECES = 200_000
#: Pieces at the head of a chunk where its encoding can be picked up.
JOINTS = 6
#: What stands before the ids of a remembered chunk: where its unsettled end begins; the
#: characters before each joint; and the id bytes before each.
_HEAD = struct.Struct(f"<{2 * JOINTS + 3}i")
_NO_JOINT = 2**31 - 1
#: Pieces at the end of a text that more text can change: "'l" becomes "'ll".
UNSETTLED_PIECES = 2

#: How byte-level vocabularies of this kind split a text before merging: the pattern as
#: tiktoken takes it, and the same for Python's own engine over the characters of _SETTLED.
PIECE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PIECE = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+"
)
#: Characters that every engine and version of Unicode classes alike: ASCII, the letters and
#: signs of Latin, Greek, Cyrillic, Hebrew, Arabic, kana, Han and Hangul, common punctuation.
#: Texts with others are left to the library.
_SETTLED = re.compile(
    "[\t-\r -~\u00a0-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u024f\u0391-\u03a1\u03a3-\u03ce"
    "\u0400-\u0481\u05d0-\u05ea\u0621-\u063a\u2010-\u2027\u2030-\u203a\u20ac\u2122"
    "\u3001\u3002\u3041-\u3094\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]*"
)


class PieceIds(dict):
    """The ids of pieces as bytes; a piece is encoded when it is first asked for."""

    def __init__(self, pairs: tiktoken.Encoding):
        super().__init__()
        self.pairs = pairs

    def __missing__(self, piece: str) -> bytes:
        ids = self.pairs.encode_ordinary(piece)
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= vocabulary.LONGEST_REMEMBERED:
            self[piece] = found
        return found


def _byte_values() -> np.ndarray:
    """A fixed 32-bit number for each byte, spread by multiplication."""
    return (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)


_VALUES = _byte_values()


def cut_points(text: bytes) -> np.ndarray:
    """Where ``text`` (UTF-8) is cut: after each byte whose rolling hash ends in zeros.

    Every pass doubles the bytes that a hash covers, by adding the hash of the
    bytes before it. No cut falls inside a character.
    """
    data = np.frombuffer(text, np.uint8)
    rolling = _VALUES[data]
    for k in range(DOUBLINGS):
        step = 1 << k
        earlier = np.zeros_like(rolling)
        earlier[step:] = rolling[:-step]
        rolling = rolling + earlier * np.uint32(pow(0x01000193, step, 1 << 32))
    found = np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1
    found = found[found < len(data)]
    return found[(data[found] & 0xC0) != 0x80]


def spellings(content: bytes) -> tuple[dict[bytes, int], dict[str, int]]:
    """The usual tokens of a byte-level vocabulary as bytes, and its special ones, with their ids."""
    described = json.loads(content)
    letters = vocabulary.byte_of_letter()
    special = {x["content"]: x["id"] for x in described["added_tokens"]}
    ids = described["model"]["vocab"].items()
    return {bytes(letters[c] for c in token): i for token, i in ids if token not in special}, special


class ChunkEncoder:
    """Encodes texts with a byte-level BPE vocabulary."""

    def __init__(self, content: bytes):
        self.library = vocabulary.without_padding(content)
        ranks, self.special = spellings(content)
        self.pairs = tiktoken.Encoding(
            "pieces", pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.splits_at = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.pieces = PieceIds(self.pairs)
        self.chunks: dict[bytes, bytes] = {}
        self.chunk_bytes = 0

    def _ids(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, pieces))

    def _chunk(self, data: bytes, chunk: str) -> bytes:
        """``_HEAD`` of a chunk and the ids of its settled part, encoded when first asked for.

        Chunks are known by a digest of 128 bits. One too short to hold an unsettled end of its own
        has no joint.
        """
        name = blake2b(data, digest_size=16).digest()
        if (found := self.chunks.get(name)) is not None:
            return found
        pieces = PIECE.findall(chunk)
        settled = pieces[:-UNSETTLED_PIECES]
        joints = [0] if len(pieces) >= UNSETTLED_PIECES else []
        joints += accumulate(map(len, settled[:JOINTS]))
        before = [0, *accumulate(len(self.pieces[piece]) for piece in settled[:JOINTS])]
        none = [_NO_JOINT] * (JOINTS + 1)
        end = sum(map(len, settled))
        head = _HEAD.pack(end, *(joints + none)[: JOINTS + 1], *(before + none)[: JOINTS + 1])
        found = self.chunks[name] = head + self._ids(settled)
        self.chunk_bytes += len(found) + _OVERHEAD
        return found

    def _encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        data = text.encode()
        cuts = [0, *cut_points(data).tolist(), len(data)]
        encoded, open_end = [], ""
        for start, stop in zip(cuts, cuts[1:], strict=False):
            chunk = data[start:stop].decode()
            found = self._chunk(data[start:stop], chunk)
            settled, *places = _HEAD.unpack_from(found)
            joints = places[: JOINTS + 1]
            # Split again over the join until a piece ends where one of the chunk's own does.
            joined, at, again = open_end + chunk, -len(open_end), []
            while at not in joints and len(again) < 2 * JOINTS and at < len(chunk):
                piece = PIECE.match(joined, at + len(open_end))[0]
                again.append(piece)
                at += len(piece)
            if at in joints:
                before = places[JOINTS + 1 + joints.index(at)]
                encoded += [self._ids(again), found[_HEAD.size + before :]]
                open_end = chunk[settled:]
            else:
                pieces = PIECE.findall(joined)
                encoded.append(self._ids(pieces[:-UNSETTLED_PIECES]))
                open_end = "".join(pieces[-UNSETTLED_PIECES:])
        encoded.append(self._ids(PIECE.findall(open_end)))
        return b"".join(encoded)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
        if self.chunk_bytes > REMEMBERED_BYTES:
            self.chunks.clear()
            self.chunk_bytes = 0
        if not _SETTLED.fullmatch(text):
            ids = self.library.encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        encoded, start = [], 0
        for special in self.splits_at.finditer(text):
            encoded.append(self._encode_plain(text[start : special.start()]))
            encoded.append(self.special[special[0]].to_bytes(4, "little"))
            start = special.end()
        return b"".join([*encoded, self._encode_plain(text[start:])])


@lru_cache(maxsize=2)
def chunk_encoder(content: bytes) -> ChunkEncoder:
    """One encoder in each Python worker, kept from task to task."""
    return ChunkEncoder(content)


@lru_cache(maxsize=2)
def bytes_of_ids(content: bytes) -> dict[int, bytes]:
    """What each id spells, special tokens included; all that decoding needs."""
    usual, special = spellings(content)
    return {i: token for token, i in usual.items()} | {i: token.encode() for token, i in special.items()}


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every whole text of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``ids``.

    ``tokenizer_path`` is a byte-level BPE file of the tokenizers library, and
    the ids are the library's, as little-endian unsigned 32-bit integers,
    without added marks, truncation or padding. The string of a special token
    inside a text gives that token. A missing or empty text has no ids, a missing
    ``doc_id`` stays missing, repeated rows are encoded again, and other
    columns are ignored.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary.read_file(tokenizer_path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(content.value)
        for batch in slices(batches):
            ids = [encoder.encode(text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())}
            )

    return id_and_text(docs).mapInArrow(encoded, f"doc_id {id_type(docs)}, ids binary")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``text``, what its ids spell."""
    content = encoded.sparkSession.sparkContext.broadcast(vocabulary.read_file(tokenizer_path))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelt = bytes_of_ids(content.value).__getitem__
        for batch in slices(batches):
            found = [np.frombuffer(ids, "<u4").tolist() for ids in batch.column("ids").to_pylist()]
            texts = [b"".join(map(spelt, ids)).decode(errors="replace") for ids in found]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "ids": batch.column("ids"),
                    "text": pa.array(texts, pa.string()),
                }
            )

    return encoded.select("doc_id", "ids").mapInArrow(
        decoded, f"doc_id {id_type(encoded)}, ids binary, text string"
    )
