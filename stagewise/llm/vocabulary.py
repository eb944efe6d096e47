"""Token ids of whole texts, exactly as the tokenizers library gives them.

Words repeat far more often than they are new, so each Python worker keeps
the ids of the words it has met and asks for the rest in bulk. What makes
this exact is that the vocabulary's rules never look across a space.

New words in plain Latin letters go to tiktoken, which merges the same pairs
in the same order many times faster; all others go to the library itself. A
vocabulary whose merges are not ordered by id uses the library throughout.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Distinct words a worker remembers before it starts afresh (about 200 bytes each).
REMEMBERED_WORDS = 500_000
#: Longer words are encoded each time and never remembered.
LONGEST_REMEMBERED = 64

WORD_END = "</w>"
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
#: The vocabulary's own split of a lower-case text, for the characters of _PLAIN.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def default_path(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_file(path: str) -> bytes:
    """Content of a vocabulary file, read once where the job is started."""
    with open(path, "rb") as file:
        return file.read()


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes follow
    in order from U+0100.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def without_padding(content: bytes) -> Tokenizer:
    """The library's tokenizer with truncation and padding off."""
    library = Tokenizer.from_str(content.decode())
    library.no_truncation()
    library.no_padding()
    return library


class WordVocabulary:
    """Encodes texts with a vocabulary that drops white space and marks word ends."""

    def __init__(self, content: bytes):
        self.library = without_padding(content)
        self.known: dict[str, bytes] = {}
        model = json.loads(content)["model"]
        ids, merges = model["vocab"], model["merges"]
        self.fast = None
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in merges]
        order = [ids[left + right] for left, right in pairs]
        if order == sorted(order) and model.get("end_of_word_suffix") == WORD_END:
            letters = byte_of_letter()
            # Words hold no space, so a space can stand for the end of a word.
            ranks = {}
            for token, number in ids.items():
                body = token.removesuffix(WORD_END)
                ranks[bytes(letters[c] for c in body) + b" " * (body != token)] = number
            self.fast = tiktoken.Encoding(
                "words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}
            )
            self.ends = np.zeros(max(ids.values()) + 1, bool)
            self.ends[[number for token, number in ids.items() if token.endswith(WORD_END)]] = True

    def _library_ids(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _new_ids(self, words: list[str]) -> dict[str, bytes]:
        plain, pieces, counts, other = [], [], [], []
        for word in words:
            if self.fast and len(word) <= LONGEST_REMEMBERED and "<|" not in word and _PLAIN.fullmatch(word):
                parts = _PIECES.findall(word.lower())
                plain.append(word)
                pieces += parts
                counts.append(len(parts))
            else:
                other.append(word)
        found = dict(zip(other, self._library_ids(other), strict=True)) if other else {}
        if plain:
            ids = np.array(self.fast.encode_ordinary(" ".join(pieces) + " "), "<u4")
            piece_ends = np.flatnonzero(self.ends[ids]) + 1
            stops = (4 * piece_ends[np.cumsum(counts) - 1]).tolist()
            all_bytes = ids.tobytes()
            found |= {w: all_bytes[a:b] for w, a, b in zip(plain, [0, *stops], stops, strict=False)}
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        known = self.known
        new = {word for words in split for word in words if word not in known}
        long = {}
        if new:
            if len(known) + len(new) > REMEMBERED_WORDS:
                known.clear()
                new = {word for words in split for word in words}
            found = self._new_ids(list(new))
            long = {word: ids for word, ids in found.items() if len(word) > LONGEST_REMEMBERED}
            known.update(found)
        encoded = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in long:
            del known[word]
        return encoded


@lru_cache(maxsize=2)
def word_vocabulary(content: bytes) -> WordVocabulary:
    """One vocabulary in each Python worker, kept from task to task."""
    return WordVocabulary(content)
