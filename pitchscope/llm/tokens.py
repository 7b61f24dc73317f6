"""Token ids of whole texts from a ``tokenizers`` file, each distinct word encoded once.

Texts repeat their words, and encoding dominates the cost of every token job.  Texts in
ASCII and Latin letters are therefore cut into pieces, and a worker remembers the ids of
each piece.  Cuts are made before a space that follows anything but white space, before an
ASCII character that is no letter and follows a letter, and after a single line break
before a letter.  No token of a byte-pair tokenizer that splits on letters, digits, signs
and white space reaches across such a place, so the ids of the pieces, joined, are the ids
of the whole text.  Texts with any other character, or with the string of a special token,
are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pitchscope.llm.wordhash import joined_hashes, text_slices
from pitchscope.llm.workers import kept

#: Beyond so many distinct pieces a worker forgets them, which bounds its memory.
MOST_PIECES = 2_000_000

_WORD = re.compile("( ?)([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)")
_CODES = np.arange(256)
_LETTER = ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
_WHITE = (_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13)) | ((_CODES >= 28) & (_CODES <= 31))
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: Byte-level tokenizers write the bytes that don't print as the characters from 256 on.
_AS_CHARACTER = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTED)}


def _beyond_latin(data: np.ndarray) -> np.ndarray:
    """Marks bytes that begin a character other than ASCII or a Latin letter up to U+024F."""
    odd = (data >= 0xC0) & ((data < 0xC3) | (data > 0xC9))
    sign = np.flatnonzero(data == 0xC3)
    sign = sign[(data[sign + 1] == 0x97) | (data[sign + 1] == 0xB7)]  # the signs × and ÷
    odd[sign] = True
    return odd


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin; every text begins one."""
    letter, white = _LETTER[data], _WHITE[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = ~letter[1:] & letter[:-1] | (data[1:] == 32) & ~white[:-1]
    cut[2:] |= letter[2:] & (data[1:-1] == 10) & ~white[:-2]
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes texts as the tokenizer would whole; the string of a special token gives that token."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        added = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(added) or b"(?!)")
        self.folds = self.whole(" Ab") == self.whole("ab")
        self._forget()

    def _forget(self) -> None:
        self.known, self.number = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.ends = array("I"), array("q", [0])

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _piece(self, piece: str) -> list[int]:
        """Ids of a piece; a plain word is one unit to the byte-pair model and goes to it directly."""
        word = _WORD.fullmatch(piece)
        if not word:
            return self.whole(piece)
        text = word[2].lower() if self.folds else piece
        return [t.id for t in self.model.tokenize(text.encode().decode("latin-1").translate(_AS_CHARACTER))]

    def _numbers(self, data: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """The number of each piece, after learning those that are new."""
        hashes, first, which = np.unique(joined_hashes(data, begin, self.folds), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(at >= len(self.known)) if not len(self.known) else np.flatnonzero(
            self.known[np.minimum(at, len(self.known) - 1)] != hashes)
        if len(new):
            ends = np.append(begin, len(data))
            for k in first[new].tolist():
                self.ids.extend(self._piece(data[ends[k]:ends[k + 1]].tobytes().decode()))
                self.ends.append(len(self.ids))
            fresh = np.arange(len(self.ends) - 1 - len(new), len(self.ends) - 1)
            self.known = np.insert(self.known, at[new], hashes[new])
            self.number = np.insert(self.number, at[new], fresh)
            at = np.searchsorted(self.known, hashes)
        return self.number[at][which]

    def _latin(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self.known) > MOST_PIECES:
            self._forget()
        begin = _cuts(data, offsets)
        number = self._numbers(data, begin)
        ends = np.frombuffer(self.ends, np.int64)
        size = ends[number + 1] - ends[number]
        before = np.concatenate([[0], np.cumsum(size)])
        place = np.repeat(ends[number] - before[:-1], size) + np.arange(before[-1])
        return np.frombuffer(self.ids, np.uint32)[place], before[np.searchsorted(begin, offsets)]

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Slices of a column of texts: first row, ids of the texts in a row, where each text's ids begin.

        Null texts have no ids.  A slice covers about a megabyte of text.
        """
        for row, data, offsets in text_slices(column):
            special = [m.start() for m in self.special.finditer(data)]
            odd = np.concatenate([np.flatnonzero(_beyond_latin(data)), np.array(special, np.int64)])
            odd = np.unique(np.searchsorted(offsets, odd, "right") - 1)
            start = 0
            for k in [*odd.tolist(), len(offsets) - 1]:
                part = offsets[start:k + 1] if k < len(offsets) - 1 else offsets[start:]
                if len(part) > 1:
                    ids, at = self._latin(data[part[0]:part[-1]], part - part[0])
                    yield row + start, ids, at
                if k < len(offsets) - 1:
                    ids = np.array(self.whole(data[offsets[k]:offsets[k + 1]].tobytes().decode()), np.uint32)
                    yield row + k, ids, np.array([0, len(ids)])
                start = k + 1


def encoder(path: str) -> TextEncoder:
    """One encoder per tokenizer file and Python worker, so later tasks know the words of earlier ones."""
    return kept(f"text encoder {path}", lambda: TextEncoder(path))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
