"""Words of many texts as numpy arrays, computed straight from Arrow buffers.

The text operators read hundreds of gigabytes per machine, so they never build
Python strings for words.  A batch of texts is one byte buffer with offsets;
every word becomes a 64-bit hash, and the words of text ``i`` are the slice
``hashes[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

SLICE_BYTES = 1 << 20
CHUNK_BYTES = 8 << 20
CHUNK_ROWS = 4096
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def byte_codes(separators: bytes) -> np.ndarray:
    """A random 64-bit code per byte, 0 for separators; A-Z get the codes of a-z."""
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    upper = np.arange(ord("A"), ord("Z") + 1)
    codes[np.frombuffer(separators, np.uint8)] = 0
    codes[upper] = codes[upper + 32]
    return codes


SPACED_WORDS = byte_codes(WHITE_SPACE)
PLAIN_WORDS = byte_codes(NOT_ALPHANUMERIC)

_powers: dict[str, np.ndarray] = {}


def powers_of_base(length: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < length:
        size = max(length, SLICE_BYTES + (SLICE_BYTES >> 2))
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word, and where each text's words begin.

    Works through slices that end between words, so a very long text needs no
    more scratch memory than a short one.
    """
    hashes, starts, ends = [], [], []
    begin, size = 0, len(data)
    while begin < size:
        end = min(begin + SLICE_BYTES, size)
        if end < size:
            border = offsets[np.searchsorted(offsets, end)]
            while end < border:
                gap = np.flatnonzero(codes[data[end:min(end + 4096, border)]] == 0)
                if len(gap):
                    end += int(gap[0])
                    break
                end = min(end + 4096, int(border))
        values = codes[data[begin:end]]
        inside = values != 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        borders = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin
        first[borders] = inside[borders]
        before = borders[borders > 0] - 1
        last[before] = inside[before]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        up, down = powers_of_base(len(values))
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=total[1:])
        hashes.append(mix((total[last + 1] - total[first]) * down[first]) | np.uint64(1))
        starts.append(first + begin)
        ends.append(last + 1 + begin)
        begin = end
    if not starts:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64)
    starts = np.concatenate(starts)
    return np.concatenate(hashes), starts, np.concatenate(ends), np.searchsorted(starts, offsets)


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range of ``codes`` (64-bit values, none of them 0); ranges are not empty and follow one another."""
    hashes, at = [np.zeros(0, np.uint64)], 0
    while at < len(starts):
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + SLICE_BYTES, side="right")))
        values = codes[begin:ends[to - 1]]
        up, down = powers_of_base(len(values))
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=total[1:])
        first = starts[at:to] - begin
        hashes.append(mix((total[ends[at:to] - begin] - total[first]) * down[first]))
        at = to
    return np.concatenate(hashes)


def joined_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``starts[i]``, ..., ``starts[i] + sizes[i] - 1`` of all ranges, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def word_hashes(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, and where each text's words begin."""
    data, offsets = text_buffer(texts)
    hashes, _, _, bounds = word_spans(data, offsets, codes)
    return hashes, bounds


def chunks(batch: pa.RecordBatch, text_column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Row ranges of a batch with about ``size`` bytes of text each, at least one row."""
    column = batch.column(batch.schema.get_field_index(text_column))
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = int(np.searchsorted(ends, done + size, side="right"))
        to = min(max(to, at + 1), at + CHUNK_ROWS, batch.num_rows)
        yield batch.slice(at, to - at)
        at = to


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name where ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def with_text_result(
    df: DataFrame,
    text_column: str,
    compute: Callable[[pa.Array], dict[str, pa.Array]],
    fields: str,
    name: str,
    keep: list[str],
) -> DataFrame:
    """Columns ``keep`` of ``df`` and a struct column ``name`` computed from the text.

    ``compute`` gets the texts of some thousand rows at most and returns one
    array per field of ``fields`` (a DDL list such as ``"n int, score double"``).
    """
    kept = [df.schema[c] for c in keep]
    result = _parse_datatype_string(fields)
    wanted = [*keep, *([] if text_column in keep else [text_column])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text_column):
                found = compute(part.column(part.schema.get_field_index(text_column)))
                struct = pa.StructArray.from_arrays(list(found.values()), names=list(found))
                columns = [part.column(part.schema.get_field_index(c)) for c in keep]
                yield pa.RecordBatch.from_arrays([*columns, struct], names=[*keep, name])

    schema = StructType([*kept, StructField(name, result)])
    return df.select(*[f"`{c}`" for c in wanted]).mapInArrow(run, schema)
