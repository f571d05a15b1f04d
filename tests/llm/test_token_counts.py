"""Token counts against the tokenizer libraries' own (texts are made up for the tests)."""

from __future__ import annotations

import random

import pytest

from adcast.llm import token_counts as counts
from adcast.llm.tokenizing import vocabulary

PARTS = [" ", "  ", "\n", "\t", "\xa0", "a", "B", "'s", ".", ",", "!", "9", "é", "　", "\x1c", "foo", "Привет", "́", " b", " c d",
         "<|endoftext|>", "</s>"]


def library_counts(path: str, texts: list[str]) -> list[int]:
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        return [len(x) for x in SentencePieceProcessor(model_file=path).encode(texts)]
    from tokenizers import Tokenizer
    return [len(x.ids) for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("batch_bytes", [1, 7, 4_000_000])
def test_counts_equal_the_library(name, batch_bytes):
    rng = random.Random(5)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25))) for _ in range(1500)]
    path = vocabulary(name)
    found = counts.token_numbers([t.encode() for t in texts], counts.counter_of(path), batch_bytes)
    assert found.tolist() == library_counts(path, texts)


def test_batches_are_balanced():
    sizes = [3, 3, 3, 20, 1, 9, 1]
    assert [sizes[s] for s in counts.balanced(sizes, 10)] == [[3, 3, 3], [20], [1, 9], [1]]
    assert list(counts.balanced([], 10)) == []


def test_odd_rows(spark):
    long = "word " * 300_000
    docs = spark.createDataFrame([(1, None, 7), (2, "", 7), (3, "naïve", 7), (None, "a", 7), (4, long, 7), (4, long, 7)],
                                 "doc_id long, text string, n_tokens long")
    path = vocabulary("byte_bpe_50k.json")
    rows = counts.count_tokens(docs, path, limit=2).collect()
    naive, many = library_counts(path, ["naïve", long])
    assert sorted(map(tuple, rows), key=lambda r: r[0] or 0) == [
        (None, 1, 1, False), (1, 0, 0, False), (2, 0, 0, False), (3, 6, naive, naive > 2), *[(4, len(long), many, True)] * 2]
    assert counts.count_tokens(docs.limit(0), path).collect() == []
