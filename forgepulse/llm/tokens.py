"""Encoding with a tokenizer file of the tokenizers library, each distinct piece of text once.

Texts are cut where the pre-tokenizers of byte-level and word BPE files always
cut too: before white space, and between ASCII or Latin letters, digits and ASCII
punctuation. So the pieces' ids in a row are the ids of the whole text. Each
Python worker remembers the pieces it has met, by a 64-bit hash.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from forgepulse.llm import bytesops as B

#: Distinct pieces a worker remembers before it starts afresh.
REMEMBERED = 2_000_000

_LETTER, _DIGIT, _MARK, _SPACE = 1, 2, 3, 4
_KIND = np.zeros(256, np.uint8)
for _characters, _kind in (
    (range(0x41, 0x5B), _LETTER), (range(0x61, 0x7B), _LETTER), (range(0x30, 0x3A), _DIGIT),
    # The apostrophe is left out: it can begin a contraction.
    (b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~', _MARK), (b" \t\n\x0b\x0c\r", _SPACE),
):
    _KIND[list(_characters)] = _kind
#: UTF-8 of the white space beyond ASCII.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def _kinds(data: np.ndarray) -> np.ndarray:
    """What each byte is; 0 where nothing is known about its neighbours."""
    kind = _KIND[data]
    at = np.flatnonzero(data[:-1] == 0xC3)
    at = at[(data[at + 1] != 0x97) & (data[at + 1] != 0xB7)]  # the signs for times and division
    kind[at] = kind[at + 1] = _LETTER
    for lead in {s[0] for s in _WIDE_SPACES}:
        at = np.flatnonzero(data == lead)
        for space in _WIDE_SPACES if len(at) else ():
            if space[0] == lead:
                hit = at[at + len(space) <= len(data)]
                for k in range(1, len(space)):
                    hit = hit[data[hit + k] == space[k]]
                for k in range(len(space)):
                    kind[hit + k] = _SPACE
    return kind


def _cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where pieces begin."""
    kind = _kinds(data)
    space = kind == _SPACE
    cut = np.zeros(len(data), bool)
    cut[1:] = (kind[1:] != kind[:-1]) & ((space[1:]) | ((kind[1:] > 0) & (kind[:-1] > 0) & ~space[:-1]))
    # Of several white-space characters the last goes with the word that follows.
    cut[1:-1] |= space[1:-1] & space[:-2] & ~space[2:] & (data[1:-1] < 0x80)
    at_end = starts[(starts > 1) & (starts <= len(data))]
    several = space[at_end - 1] & space[at_end - 2]
    cut[at_end[several] - 1] = False
    cut[starts[starts < len(data)]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.filled = 0

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths of new pieces; a special token between them keeps them apart."""
        if not self.special:
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)]
            return np.array([i for ids in encoded for i in ids], np.uint32), np.array([len(e) for e in encoded], np.int64)
        mark, mark_id = next(iter(self.special.items()))
        joined = (mark.encode().join(pieces) + mark.encode()).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(ids == mark_id)
        return ids[ids != mark_id], np.diff(np.concatenate([[-1], ends])) - 1

    def _learn(self, hashes: np.ndarray, first: np.ndarray, end: np.ndarray, data: np.ndarray) -> None:
        starts, lengths = [], []
        raw = data.tobytes()
        for k in range(0, len(hashes), 4096):
            ids, length = self._encode_pieces([raw[a:b] for a, b in zip(first[k : k + 4096].tolist(), end[k : k + 4096].tolist())])
            while self.filled + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.filled : self.filled + len(ids)] = ids
            starts.append(self.filled + np.cumsum(length) - length)
            lengths.append(length)
            self.filled += len(ids)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, np.concatenate(starts))
        self.lengths = np.insert(self.lengths, at, np.concatenate(lengths))

    def _find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The remembered place of every piece in a row, and where each text's pieces start."""
        data, starts = B.flat(texts)
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
        first = _cuts(data, starts)
        end = np.append(first[1:], len(data))
        hashes, one, which = np.unique(B.SpanHasher(data)(first, end), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        new = self.hashes[at] != hashes if len(self.hashes) else np.ones(len(hashes), bool)
        if new.any():
            self._learn(hashes[new], first[one[new]], end[one[new]], data)
            at = np.searchsorted(self.hashes, hashes)
        return at[which], np.searchsorted(first, starts)

    def _whole(self, texts: pa.Array) -> np.ndarray:
        """Rows with a special token's text: the library encodes them in one piece."""
        found = np.zeros(len(texts), bool)
        for special in self.special:
            found |= pc.fill_null(pc.match_substring(texts, special), False).to_numpy(zero_copy_only=False)
        return np.flatnonzero(found)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's start (one more entry than texts); a null is empty."""
        whole = self._whole(texts)
        if len(whole):
            mask = np.zeros(len(texts), bool)
            mask[whole] = True
            rest, rest_starts = self.encode(pc.if_else(pa.array(mask), pa.scalar("", texts.type), texts))
            parts = [rest[a:b] for a, b in zip(rest_starts[:-1], rest_starts[1:])]
            for k in whole:
                parts[k] = np.array(self.tokenizer.encode_batch_fast([texts[int(k)].as_py()], add_special_tokens=False)[0].ids, np.uint32)
            return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        at, starts = self._find(texts)
        lengths = self.lengths[at] if len(at) else at
        total = np.concatenate([[0], np.cumsum(lengths)])
        if not total[-1]:
            return np.zeros(0, np.uint32), np.zeros(len(starts), np.int64)
        return self.ids[np.repeat(self.starts[at] - total[:-1], lengths) + np.arange(total[-1])], total[starts]


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> PieceEncoder:
    """One encoder per tokenizer in each Python worker."""
    return PieceEncoder(definition)


def definition(path: str) -> str:
    """The tokenizer file's content, which travels with the tasks: executors need not reach the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
