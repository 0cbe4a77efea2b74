"""Removal of passages that already stand in another document.

The unit is a window of consecutive words.  Most windows of a corpus occur
once, so they are not worth a shuffle.  A count-min sketch, filled by every
partition and merged, tells which windows may be repeated; it never counts too
few, so no repeated window is lost.  Only those windows are grouped exactly.

The sketch counts anchors instead of windows: of the short word runs inside a
window the one with the smallest hash.  Equal windows have equal anchors, and
neighbouring windows mostly share one, so the sketch has several times fewer
entries.  A counter needs only the states none, one and more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.tables import free_name
from tickerlens.llm.words import Words, in_chunks, mix, run_hashes

WINDOW = 13
ANCHOR = 6
SEGMENT_BITS = 22       # counters of the sketch that are merged together
SECOND = np.uint64(0x632BE59BD9B4E019)  # tells a second hash of the same words from the first
FLUSH = 1 << 22         # anchors a task holds before it passes them on


def _anchors(words: Words, window: int) -> np.ndarray:
    """The anchor of the window that starts at each word; the last words of a text have no meaning here."""
    at, found = words.ngrams(min(ANCHOR, window))
    least = np.full(len(words.hashes) + window, np.iinfo(np.uint64).max, np.uint64)
    least[at] = found
    inside, reach = window - min(ANCHOR, window) + 1, 1
    while reach < inside:
        step = min(reach, inside - reach)
        least[: len(least) - step] = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    return mix(least[: len(words.hashes)] + SECOND)  # the least of several hashes is small; spread it anew


def _counted(words: Words, window: int, bits: int) -> np.ndarray:
    """Counter number of each anchor, once for each run of windows of a text that share it."""
    first, _ = words.ngrams(window)
    anchors, text = _anchors(words, window)[first], words.text_of(first)
    fresh = np.ones(len(first), bool)
    fresh[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    return anchors[fresh] >> np.uint64(64 - bits)


def sketch_bits(documents: DataFrame, most: int = 31) -> int:
    """Counters (as a power of two) that leave most of the sketch empty: about one per byte and a half of text."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(min(most, max(SEGMENT_BITS, np.ceil(np.log2(size / 3 + 1)))))


def repeated_anchors(documents: DataFrame, window: int = WINDOW, bits: int | None = None) -> np.ndarray:
    """The merged sketch as a bit per counter: set where two or more anchors fell.

    Every task sends its own counters in segments, and segments are merged
    where Spark deals them.  Only the finished bits reach the driver: 2**bits / 8
    bytes, at most 256 MB.  In a corpus too large for that many counters more
    windows pass the sketch, and the exact grouping after it has more to do.
    """
    bits = bits or sketch_bits(documents)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def passed_on() -> pa.RecordBatch:
            cells, times = np.unique(np.concatenate(held), return_counts=True)
            segments, offsets = cells >> np.uint64(SEGMENT_BITS), (cells & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.uint32)
            borders = np.flatnonzero(np.r_[True, segments[1:] != segments[:-1], True])
            rows = [(int(segments[a]), _packed(offsets[a:b]), _packed(offsets[a:b][times[a:b] > 1])) for a, b in zip(borders, borders[1:])]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], names=["segment", "seen", "again"])

        for batch in batches:
            for _, run in in_chunks(batch.column(0).to_pylist()):
                cells = _counted(Words(run), window, bits)
                held.append(cells)
                size += len(cells)
                if size >= FLUSH:
                    yield passed_on()
                    held, size = [], 0
        if size:
            yield passed_on()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        again: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
                if segment not in seen:
                    seen[segment], again[segment] = np.zeros((2, 1 << SEGMENT_BITS), bool)
                cells = _unpacked(once)
                again[segment][cells[seen[segment][cells]]] = True
                again[segment][_unpacked(twice)] = True
                seen[segment][cells] = True
        for segment in again:
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([np.packbits(again[segment]).tobytes()], pa.binary())], names=["segment", "bits"])

    sent = documents.select("text").mapInArrow(fill, "segment int, seen binary, again binary")
    merged = sent.repartition(F.col("segment")).mapInArrow(merge, "segment int, bits binary")
    out = np.zeros((1 << bits) // 8, np.uint8)
    size = (1 << SEGMENT_BITS) // 8
    for row in merged.toLocalIterator():
        out[row.segment * size : (row.segment + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return out


def _packed(offsets: np.ndarray) -> bytes:
    gaps = np.diff(offsets, prepend=np.uint32(0)).astype(np.uint32)
    return len(gaps).to_bytes(4, "little") + pa.compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:4], "little")
    if not n:
        return np.zeros(0, np.uint32)
    planes = np.frombuffer(pa.decompress(data[4:], 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32)[:, 0], dtype=np.uint32)


def suspected_windows(documents: DataFrame, window: int = WINDOW, bits: int | None = None) -> DataFrame:
    """Windows that may stand in several documents, once per document.

    Columns: doc_id, the window's hash as ``window`` and ``more``, and
    ``settled``.  A task already sees that some of its documents share a window:
    only the smallest doc_id among them stays open (``settled`` 0) and must
    be compared with other tasks' documents; the others are copies for
    certain (``settled`` above 0).  So however many documents hold a window, few of
    its rows have to meet.
    """
    spark, sketch = documents.sparkSession, repeated_anchors(documents, window, bits)
    shift = np.uint64(64 - int(np.log2(len(sketch) * 8)))
    shared = spark.sparkContext.broadcast(sketch)
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def suspects(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first, hashes = words.ngrams(window)
        cell = _anchors(words, window)[first] >> shift
        kept = (shared.value[cell >> np.uint64(3)] >> (7 - (cell & np.uint64(7))).astype(np.uint8)) & 1 > 0
        first = first[kept]
        more = run_hashes(mix(words.hashes + SECOND), first, window) >> np.uint64(32)
        return words.text_of(first), hashes[kept], more.astype(np.uint32)

    def compared(ids: list[pa.Array], found: list[tuple]) -> pa.RecordBatch:
        names = pa.concat_arrays(ids)
        rank = np.unique(names.to_numpy(zero_copy_only=False), return_inverse=True)[1]
        text, hashes, more = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((rank[text], more, hashes))
        text, hashes, more = text[order], hashes[order], more[order]
        same = np.zeros(len(text), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (more[1:] == more[:-1])
        owner = np.flatnonzero(~same)[np.cumsum(~same) - 1] if len(text) else text
        again = same.copy()
        again[1:] &= rank[text[1:]] == rank[text[:-1]]
        settled = np.where(rank[text] > rank[text[owner]], rank[text], 0)[~again].astype(np.int32)
        return pa.RecordBatch.from_arrays([names.take(pa.array(text[~again])), pa.array(hashes[~again].view(np.int64)), pa.array(more[~again].view(np.int32)), pa.array(settled)], names=["doc_id", "window", "more", "settled"])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, texts, size = [], [], 0, 0
        for batch in batches:
            for at, run in in_chunks(batch.column(1).to_pylist()):
                text, hashes, more = suspects(Words(run))
                ids.append(batch.column(0).slice(at, len(run)))
                found.append((text + texts, hashes, more))
                texts, size = texts + len(run), size + len(text)
                if size >= FLUSH // 4:
                    yield compared(ids, found)
                    ids, found, texts, size = [], [], 0, 0
        if size:
            yield compared(ids, found)

    return documents.select("doc_id", "text").mapInArrow(look, f"doc_id {id_type}, window long, more int, settled int")


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, bits: int | None = None) -> DataFrame:
    """Cut every word covered by a window that also starts in a document with a smaller doc_id.

    Words are what stands between ASCII white space, compared as they are.
    Windows are judged on the texts as given.  Returns all columns of
    ``documents`` with the text after cutting, and adds ``n_words`` (before)
    and ``n_removed``; columns of these names are replaced.  A text that loses
    nothing is returned unchanged, null included.  Rows with a null doc_id
    keep their text and take none from others.  Rows that share a doc_id are
    one document: none of them loses words to another.
    """
    known = documents.where("doc_id is not null")
    windows = suspected_windows(known, window, bits)
    together = Window.partitionBy("window", "more", "settled")
    copied = windows.withColumn("owner", F.min("doc_id").over(together)).where("settled > 0 or doc_id > owner")
    key, cut = free_name(documents, "cut_id"), free_name(documents, "cut_windows")
    lists = copied.groupBy(F.col("doc_id").alias(key)).agg(F.collect_list("window").alias(cut))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cutting(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            yield _cut(texts.tolist(), found.tolist(), window)

    cutting = cutting.asNondeterministic()  # else a filter on the counts would cut every text once more
    done = free_name(documents, "cut_result")
    joined = documents.join(lists, documents["doc_id"] == lists[key], "left").withColumn(done, cutting("text", cut))
    others = [documents[c] if c != "text" else F.col(f"{done}.text").alias("text") for c in documents.columns if c not in ("n_words", "n_removed")]
    return joined.select(*others, f"{done}.n_words", f"{done}.n_removed")


def _cut(texts: list[str | None], found: list[np.ndarray | None], window: int) -> pd.DataFrame:
    out, counts, removed = list(texts), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for at, run in in_chunks(texts):
        words = Words(run)
        counts[at : at + len(run)] = words.counts()
        losing = [i for i in range(len(run)) if found[at + i] is not None]
        first, hashes = words.ngrams(window) if losing else (None, None)
        for i in losing:
            a, b = words.bounds[i], words.bounds[i + 1]
            x, y = np.searchsorted(first, (a, b))
            hit = first[x:y][np.isin(hashes[x:y].view(np.int64), found[at + i])] - a
            edges = np.zeros(b - a + 1, np.int64)
            np.add.at(edges, hit, 1)
            np.add.at(edges, hit + window, -1)
            gone = np.cumsum(edges[:-1]) > 0
            removed[at + i] = gone.sum()
            out[at + i] = _without(run[i], words.starts[a:b] - words.offsets[i], gone)
    return pd.DataFrame({"text": out, "n_words": counts, "n_removed": removed})


def _without(text: bytes, starts: np.ndarray, gone: np.ndarray) -> str:
    """The text without the marked words and the white space after them."""
    borders = np.flatnonzero(np.diff(np.r_[True, gone, True].astype(np.int8)))
    ends = np.r_[starts, len(text)]
    kept = [text[ends[a] : ends[b]] for a, b in borders.reshape(-1, 2)]
    if not gone[0] and kept:
        kept[0] = text[: starts[0]] + kept[0]
    return b"".join(kept).decode("utf-8", "surrogatepass")
