"""Token ids of whole texts, found once per distinct piece of text.

A text is cut at places where every pre-tokenizer of the kind used here cuts as well:
next to white space, and between an ASCII letter and ASCII punctuation or a digit.
Each distinct piece goes through the tokenizer once per worker. Texts in which a cut
could change the result are tokenized whole: those with a special token's string and,
where white space yields tokens, those with white space outside ASCII.
"""

from __future__ import annotations

import os
import re

import numpy as np

from crowdledger.llm.text_arrays import distinct, is_space, lower_ascii, span_hashes

# A worker forgets its pieces beyond this many, which bounds its memory.
MAX_PIECES = 2_000_000

# White space other than the six ASCII characters, as UTF-8.
_OTHER_SPACE = rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"

_CLASS = np.zeros(256, dtype=np.uint8)  # 1: ASCII letter, 2: other visible ASCII that never joins a letter
_CLASS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 1
_CLASS[[c for c in range(0x21, 0x7F) if not chr(c).isalpha() and chr(c) != "'"]] = 2

# Byte-level vocabularies write the bytes that have no visible character as U+0100 and up, in order.
_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_SYMBOLS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}

_tables: dict[tuple[str, bool], PieceTable] = {}


def piece_table(path: str, spaces: bool) -> PieceTable:
    """This worker's table for a tokenizer file."""
    if (path, spaces) not in _tables:
        _tables[path, spaces] = PieceTable(path, spaces)
    return _tables[path, spaces]


class PieceTable:
    """Token ids of the pieces met so far. ``spaces``: white space yields tokens."""

    def __init__(self, path: str, spaces: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spaces = spaces
        self.folds = self.tokenizer.encode("A", add_special_tokens=False).ids == self.tokenizer.encode("a", add_special_tokens=False).ids
        special = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile(b"|".join(special + [_OTHER_SPACE] * spaces) or b"(?!)")
        self.clear()

    def clear(self) -> None:
        self.keys = np.empty(0, dtype=np.uint64)
        self.at = np.empty(0, dtype=np.int64)
        self.counts = np.empty(0, dtype=np.int32)
        self.ids = np.empty(0, dtype=np.uint32)

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the pieces of all texts."""
        space, kind = is_space(data), _CLASS[data]
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[offsets] = True
        begins[1:-1] |= (kind[1:] + kind[:-1] == 3) & (kind[1:] > 0) & (kind[:-1] > 0)
        begins[1:-1] |= space[1:] != space[:-1]
        if self.spaces:
            # The last white space before a word belongs to the word.
            into = np.flatnonzero(space[:-1] & ~space[1:] & ~begins_at(offsets, len(data))[1:-1])
            begins[into + 1] = False
            begins[into] = True
        starts = np.flatnonzero(begins[:-1])
        ends = np.append(starts[1:], len(data))
        if not self.spaces:
            starts, ends = starts[~space[starts]], ends[~space[starts]]
        return starts, ends

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each piece its place in ``at`` and ``counts``."""
        if self.folds:
            data = lower_ascii(data)
        keys, first, place = distinct(span_hashes(data, starts, ends))
        if len(self.keys) > MAX_PIECES:
            self.clear()
        spot = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool)
        inside = spot < len(self.keys)
        new[inside] = self.keys[spot[inside]] != keys[inside]
        if new.any():
            raw = data.tobytes()
            found = self._encode([raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            counts = np.fromiter(map(len, found), dtype=np.int32, count=len(found))
            at = len(self.ids) + np.cumsum(counts, dtype=np.int64) - counts
            self.ids = np.append(self.ids, np.fromiter((i for ids in found for i in ids), dtype=np.uint32, count=int(counts.sum())))
            self.keys = np.insert(self.keys, spot[new], keys[new])
            self.at = np.insert(self.at, spot[new], at)
            self.counts = np.insert(self.counts, spot[new], counts)
            spot = np.searchsorted(self.keys, keys)
        return spot[place]

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        """Token ids of each piece. A run of Latin letters is one pre-token as it stands, so it
        goes straight to the model, in the byte symbols that the model knows."""
        tokenize, out, rest = self.tokenizer.model.tokenize, [], []
        for i, piece in enumerate(pieces):
            word = piece[1:] if self.spaces and piece[0] == " " else piece
            if word.isalpha() and max(word) < "\u0250" and (not self.folds or word == word.lower()):
                if not word.isascii():
                    piece = piece.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
                elif word is not piece:
                    piece = "\u0120" + word
                out.append([t.id for t in tokenize(piece)])
            else:
                out.append(())
                rest.append(i)
        for i, found in zip(rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False)):
            out[i] = found.ids
        return out

    def odd_texts(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, list[int]]:
        """Ids of the texts that have to be tokenized whole, by the text's index."""
        raw, found = data.tobytes(), {}
        for hit in self.whole.finditer(raw):
            k = int(np.searchsorted(offsets, hit.start(), side="right")) - 1
            if k not in found:
                found[k] = self.tokenizer.encode(raw[offsets[k] : offsets[k + 1]].decode(), add_special_tokens=False).ids
        return found


def begins_at(offsets: np.ndarray, size: int) -> np.ndarray:
    marks = np.zeros(size + 1, dtype=bool)
    marks[offsets] = True
    return marks


def count_tokens(table: PieceTable, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of tokens of each text, summed over its pieces."""
    starts, ends = table.spans(data, offsets)
    place = table.places(data, starts, ends)
    sums = np.concatenate([[0], np.cumsum(table.counts[place], dtype=np.int64)])
    bounds = np.searchsorted(starts, offsets)
    counts = sums[bounds[1:]] - sums[bounds[:-1]]
    for k, ids in table.odd_texts(data, offsets).items():
        counts[k] = len(ids)
    return counts


def token_ids(table: PieceTable, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Token ids of each text."""
    starts, ends = table.spans(data, offsets)
    place = table.places(data, starts, ends)
    counts = table.counts[place].astype(np.int64)
    before = np.cumsum(counts) - counts
    ids = table.ids[np.repeat(table.at[place] - before, counts) + np.arange(int(counts.sum()))]
    sums = np.append(before, len(ids))
    bounds = sums[np.searchsorted(starts, offsets)]
    odd = table.odd_texts(data, offsets)
    return [np.array(odd[k], dtype=np.uint32) if k in odd else ids[bounds[k] : bounds[k + 1]] for k in range(len(offsets) - 1)]
