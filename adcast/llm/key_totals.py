"""Totals of hashed keys over a whole corpus, handed back to the blocks of texts that have the keys.

A join would move a row for each text and key.  Here a block of texts sends each
of its keys once, in sorted order, which takes some four bytes a key, and gets the
totals back in the same order, which takes less than one.  The texts stay where they are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import RDD
from pyspark.serializers import BatchedSerializer, CPickleSerializer

#: Of a billion different keys, some four in a million share their hash with another.
KEY_BITS = 48


def mixed(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of two numbers."""
    h = first * np.uint64(0x9E3779B97F4A7C15)
    h += np.asarray(second, dtype=np.uint64)
    h *= np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h


def short(hashes: np.ndarray) -> np.ndarray:
    """The highest bits of 64-bit hashes, as keys."""
    return (hashes >> np.uint64(64 - KEY_BITS)).astype(np.int64)


def arrow(values: np.ndarray) -> pa.Array:
    """As an Arrow array.  Unlike ``pa.array`` (or ``to_numpy`` and ``pq.read_table``) this loads no pandas, which takes 30 MB in each Python worker."""
    return pa.Array.from_buffers(pa.from_numpy_dtype(values.dtype), len(values), [None, pa.py_buffer(np.ascontiguousarray(values))])


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value its number, from 0 in the order of first appearance, and the different values."""
    found = arrow(values).dictionary_encode()
    return np.from_dlpack(found.indices), np.from_dlpack(found.dictionary)


def _packed(**columns: np.ndarray) -> bytes:
    """Parquet bytes.  Small numbers take few of them: bytes of one place value are stored together.

    An array of several rows is stored as so many columns.
    """
    columns = {f"{name}{k}": arrow(row) for name, rows in columns.items() for k, row in enumerate(np.atleast_2d(rows))}
    out = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_arrays([*columns.values()], names=[*columns]), out, compression="zstd", use_dictionary=False, write_statistics=False, store_schema=False,
                   column_encoding=dict.fromkeys(columns, "BYTE_STREAM_SPLIT"))
    return out.getvalue().to_pybytes()


def unpacked(data: bytes, name: str = "value") -> np.ndarray:
    table = pq.ParquetFile(pa.BufferReader(data)).read(use_threads=False)
    rows = [np.concatenate([np.zeros(0, dtype=np.int32), *map(np.from_dlpack, table[c].chunks)]) for c in table.column_names if c.startswith(name)]
    return np.stack(rows) if len(rows) > 1 else rows[0]


def one_by_one(elements: RDD) -> RDD:
    """The same elements, each stored by itself.

    Spark zips two such RDDs as they are.  Others pass through one more Python worker each, in batches of a hundred elements.
    """
    return elements._reserialize(BatchedSerializer(CPickleSerializer(), 1))


def combined(asked: RDD, combine: np.ufunc) -> RDD:
    """For each element of ``asked``, (sorted keys, their values, anything): the keys' values in all elements, combined, and the same thing.

    A key may have several values, one in each row of an array; each row is combined by itself.
    The result has the partitions and the order of ``asked``, so it can be zipped with what ``asked`` was made from.
    Its values are to be :func:`unpacked`.  It is worked out and kept at once, so that whatever reads it needs
    no further Python worker for it; the caller unpersists it.
    """
    parts = asked.getNumPartitions()
    bounds = np.array([(k << KEY_BITS) // parts for k in range(parts)] + [np.iinfo(np.int64).max])

    def send(partition: int, elements: Iterator) -> Iterator:
        for place, (keys, values, kept) in enumerate(elements):
            cuts = np.searchsorted(keys, bounds)
            for k in range(parts):
                part = slice(cuts[k], cuts[k + 1])
                if k == 0 or cuts[k] < cuts[k + 1]:  # an element without keys gets an answer too
                    yield k, (partition, place, None if k else kept, _packed(step=np.diff(keys[part], prepend=0), value=values[..., part]))

    def answer(messages: Iterator) -> Iterator:
        found = [(k, *m) for k, m in messages]
        if not found:
            return
        keys = [np.cumsum(unpacked(m[-1], "step")) for m in found]
        sizes, keys, values = [len(k) for k in keys], np.concatenate(keys), np.concatenate([unpacked(m[-1]) for m in found], axis=-1, dtype=np.int64)
        if len(keys):
            order = np.argsort(keys, kind="stable")
            new = np.diff(keys[order], prepend=-1) != 0
            values[..., order] = combine.reduceat(values[..., order], np.flatnonzero(new), axis=-1)[..., np.cumsum(new) - 1]
        for (k, partition, place, kept, _), part in zip(found, np.split(values, np.cumsum(sizes)[:-1], axis=-1)):
            yield partition, (place, k, kept, _packed(value=part))

    def gather(answers: Iterator) -> Iterator:
        places = defaultdict(list)
        for _, (place, *part) in answers:
            places[place].append(part)
        for place in sorted(places):
            parts = sorted(places[place], key=lambda part: part[0])
            yield _packed(value=np.concatenate([unpacked(data) for _, _, data in parts], axis=-1)), parts[0][1]
    found = one_by_one(asked.mapPartitionsWithIndex(send).partitionBy(parts).mapPartitions(answer)
                       .partitionBy(parts).mapPartitions(gather)).persist()
    found.count()
    return found
