"""Fast whole-corpus tokenization: each distinct word passes the tokenizer once.

Byte-pair merges never cross the pieces that a tokenizer's split pattern cuts
a text into, so a text's ids are the ids of its pieces in order.  A task keeps
the ids of pieces it has seen, and the library is called only for new ones.
Cutting, telling pieces apart and putting ids together are array operations.
"""

from __future__ import annotations

import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Memory that one Python worker may give to known pieces; beyond it, they are forgotten and learned again.
CACHE_BYTES = 160_000_000
#: Texts are cut into pieces together, up to about this many bytes at a time.
CHUNK_BYTES = 8_000_000
#: For vocabularies that drop white space and case: A-Z to a-z, ASCII white space to a space.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
#: UTF-8 of white space beyond ASCII (NEL, no-break space, Ogham space, the spaces from U+2000, U+3000).
#: Next to ASCII white space it joins one run, so texts holding it are encoded whole.
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
ENDS_PLAIN = re.compile(rb"[A-Za-z][.,]\Z")


def piece_starts(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where pieces begin in the bytes of texts that stand one after the other.

    A piece is a word with the one space before it, or white space.  The last
    sign of white space before a word is not part of a longer run.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    ends = np.cumsum(lengths)
    begins, ends = (ends - lengths)[lengths > 0], ends[lengths > 0]
    word_next = np.append(~space[1:], False)
    word_next[ends - 1] = False
    starts = space & word_next
    starts[1:] |= (space[1:] & ~space[:-1]) | (~space[1:] & space[:-1] & (data[:-1] != 32))
    starts[begins] = True
    return np.flatnonzero(starts)


class PieceEncoder:
    """Encodes UTF-8 texts to little-endian uint32 ids with a ``tokenizers`` file.

    ``keeps_space`` tells whether the vocabulary encodes white space (byte-level
    BPE) or drops it (BPE with word ends, lower case).  Special-token strings in
    a text get the ids that the library gives them.
    """

    def __init__(self, path: str, keeps_space: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_space = keeps_space
        # Texts that need the library's own rules: those with special-token strings and, where white space counts, wide spaces.
        special = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unusual = re.compile(b"|".join([*special, *([WIDE_SPACE.pattern] if keeps_space else [])]) or rb"(?!)")
        # All other texts go in pieces, which may look like a special token once they are in lower case.
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}
        self.size = 0
        # Both vocabularies write a byte as one character, besides the mark at a word's end.
        vocabulary = self.tokenizer.get_vocab()
        self.bytes_of = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, k in vocabulary.items():
            self.bytes_of[k] = len(token.removesuffix("</w>"))

    def _library(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts],
                                                 add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _whole(self, text: bytes) -> bytes:
        self.tokenizer.encode_special_tokens = False
        try:
            return self._library([text])[0]
        finally:
            self.tokenizer.encode_special_tokens = True

    def _in_one_call(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each of ``pieces``, encoded as one text and told apart by the bytes that each id stands for."""
        if self.keeps_space:
            sizes = list(map(len, pieces))
        else:  # the space before each word has no id
            sizes = [len(p if p.isascii() else
                         unicodedata.normalize("NFC", p.decode("utf-8", "replace")).lower().encode()) - 1 for p in pieces]
        ids = self._library([b"".join(pieces)])[0]
        reach, ends = np.cumsum(self.bytes_of[np.frombuffer(ids, dtype="<u4")]), np.cumsum(sizes)
        last = np.searchsorted(reach, ends)
        if not len(reach) or reach[-1] != ends[-1] or (reach[last] != ends).any():
            return self._library(pieces)
        cuts = [0, *(4 * last + 4).tolist()]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, pieces: set[bytes]) -> None:
        """Add the ids of ``pieces``; a full stop or comma after a letter is a piece of its own."""
        ended = [p for p in pieces if p[-1:] in b".," and ENDS_PLAIN.search(p)]
        stop = {p: (b"" if self.keeps_space else b" ") + p[-1:] for p in ended}
        stems = (pieces.difference(ended) | {p[:-1] for p in ended} | set(stop.values())) - self.known.keys()
        joined = [p for p in stems if p[:1] == b" " and not p.isspace()
                  and (self.keeps_space or p.isascii() or not WIDE_SPACE.search(p))]
        for start in range(0, len(joined), 2_000):
            part = joined[start:start + 2_000]
            self.known.update(zip(part, self._in_one_call(part)))
        alone = list(stems.difference(joined))
        self.known.update(zip(alone, self._library(alone)))
        self.known.update((p, self.known[p[:-1]] + self.known[stop[p]]) for p in ended)
        self.size += 5 * sum(map(len, pieces)) + 150 * len(pieces)  # at most an id of four bytes for each byte

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of every text, four bytes each."""
        out, size = [], 0
        for k, text in enumerate(texts, 1):
            size += len(text)
            if size > CHUNK_BYTES or k == len(texts):
                out += self._encode_some(texts[len(out):k])
                size = 0
        return out

    def _encode_some(self, texts: list[bytes]) -> list[bytes]:
        if self.size > CACHE_BYTES:
            self.known.clear()
            self.size = 0
        whole = {k for k, t in enumerate(texts) if self.unusual.search(t)}
        cut = [b"" if k in whole else t if self.keeps_space else b" " + t.translate(PLAIN) for k, t in enumerate(texts)]
        data, lengths = b"".join(cut), np.array(list(map(len, cut)), dtype=np.int64)
        if not data:
            return [self._whole(t) if t else b"" for t in texts]
        starts = piece_starts(np.frombuffer(data, dtype=np.uint8), lengths)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        self._learn(set(distinct) - self.known.keys())
        ids = pa.array(map(self.known.__getitem__, distinct), pa.large_binary(), size=len(distinct)).take(pieces.indices)
        _, places, joined = ids.buffers()
        edges = np.frombuffer(places, dtype=np.int64)[np.searchsorted(starts, np.append(0, np.cumsum(lengths)))].tolist()
        joined = memoryview(joined)
        return [self._whole(texts[k]) if k in whole else bytes(joined[a:b])
                for k, (a, b) in enumerate(zip(edges, edges[1:]))]


@lru_cache(maxsize=2)
def piece_encoder(path: str, keeps_space: bool) -> PieceEncoder:
    """One encoder per worker process, so what a task has learned serves the next."""
    return PieceEncoder(path, keeps_space)


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of the tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
