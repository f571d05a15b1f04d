"""Token counts of whole texts, for budgets and length limits, without keeping any ids.

Texts pass the tokenizer in batches of about equal size in bytes, and only the
number of ids comes back.  A long text is cut where no token can reach across,
at a space between two words, so a batch stays small however long a text is.
For vocabularies of the ``tokenizers`` library the same cut is made at every
word, and a word that a worker has counted before is not encoded again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.llm.common import balanced, map_texts, table, text_bytes
from adcast.llm.tokenizing import WIDE_SPACE, piece_starts, vocabulary

#: Texts are encoded together up to this many bytes; longer ones are cut into parts of about this size.
BATCH_BYTES = 4_000_000
#: Words whose counts a Python worker remembers; beyond it, they are forgotten and counted again.
KNOWN_WORDS = 1_000_000
TOKEN_LIMIT = 1024

_WIDE = WIDE_SPACE.pattern.split(b"|")
#: A single space between two signs that are neither white space nor control characters.
SAFE_SPACE = re.compile(rb"(?<![\x00-\x20])" + b"".join(b"(?<!" + w + b")" for w in _WIDE)
                        + rb"(?<=.) (?![\x00-\x20]|" + WIDE_SPACE.pattern + rb")(?=.)", re.DOTALL)


def parts_of(text: bytes, size: int, keep_space: bool) -> Iterator[bytes]:
    """``text`` cut at the first safe space after every ``size`` bytes; without ``keep_space``, that space is left out."""
    start = 0
    while len(text) - start > size and (cut := SAFE_SPACE.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start() if keep_space else cut.end()
    yield text[start:]


class WordCounter:
    """Counts ids of a ``tokenizers`` file that ends a token wherever white space follows a word."""

    keeps_space = cuts = True

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Around these strings and white space beyond ASCII, the rule for cutting at words doesn't hold.
        self.unusual = re.compile(b"|".join([WIDE_SPACE.pattern, *map(re.escape, added)]))
        self.known: dict[bytes, int] = {}

    def _encode(self, texts: list[bytes]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts],
                                                                 add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        for some in balanced(list(map(len, new)), BATCH_BYTES // 16):  # an encoded word takes far more room than its bytes
            self.known.update(zip(new[some], self._encode(new[some])))

    def count(self, texts: list[bytes]) -> np.ndarray:
        unusual = [k for k, t in enumerate(texts) if self.unusual.search(t)]
        counts = np.zeros(len(texts), dtype=np.int64)
        if unusual:
            counts[unusual] = self._encode([texts[k] for k in unusual])
            texts = list(texts)
            for k in unusual:
                texts[k] = b""
        data, lengths = b"".join(texts), np.array(list(map(len, texts)), dtype=np.int64)
        if data:
            starts = piece_starts(np.frombuffer(data, dtype=np.uint8), lengths)
            words = pa.Array.from_buffers(pa.binary(), len(starts), [
                None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
            distinct = words.dictionary.to_pylist()
            self._learn(distinct)
            each = np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int64, count=len(distinct))
            before = np.append(0, np.cumsum(each[words.indices.to_numpy()]))
            edges = np.searchsorted(starts, np.append(0, np.cumsum(lengths)))
            counts += before[edges[1:]] - before[edges[:-1]]
        return counts


class PieceCounter:
    """Counts ids of a ``sentencepiece`` model; texts are cut only if its words are encoded alike on their own."""

    keeps_space = False

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.cuts = self.model.encode("so it") == self.model.encode("so") + self.model.encode("it")

    def count(self, texts: list[bytes]) -> np.ndarray:
        found = self.model.encode([t.decode("utf-8", "replace") for t in texts], num_threads=1)
        return np.array(list(map(len, found)), dtype=np.int64)


@lru_cache(maxsize=2)
def counter_of(path: str) -> WordCounter | PieceCounter:
    """One counter per worker process: ``sentencepiece`` for .model files, ``tokenizers`` for others."""
    return PieceCounter(path) if path.endswith(".model") else WordCounter(path)


def token_numbers(texts: list[bytes], counter: WordCounter | PieceCounter, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
    """The number of ids of every text."""
    parts, owner = [], []
    for k, text in enumerate(texts):
        cut = list(parts_of(text, batch_bytes, counter.keeps_space)) if counter.cuts else [text]
        parts += cut
        owner += [k] * len(cut)
    numbers = np.zeros(len(texts), dtype=np.int64)
    for some in balanced(list(map(len, parts)), batch_bytes):
        np.add.at(numbers, owner[some], counter.count(parts[some]))
    return numbers


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    No begin, end or other special token is added, and nothing is truncated.
    Special-token strings inside a text count as the library takes them.  A
    null text counts as empty, with 0 tokens; repeated rows each count.
    """
    def make():
        counter = counter_of(tokenizer)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = text_bytes(batch["text"])
            numbers = token_numbers(texts, counter)
            return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(numbers),
                                               pa.array(numbers > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])
        return work
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_texts(texts, "doc_id long, n_bytes long, n_tokens long, over_limit boolean", make)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 1,024 tokens."""
    return count_tokens(table(spark, tables, "documents"), vocabulary("byte_bpe_50k.json"))
