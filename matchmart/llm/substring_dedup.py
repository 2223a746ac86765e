"""Removal of passages that repeat across documents, however long the texts.

Every position of every text starts a suffix.  In a suffix tree of the corpus,
an inner node at a depth of ``window`` words or more is a passage that occurs
twice or more; all its occurrences but the earliest go.

One tree of the corpus would fit no machine, so it is built in parts.  A suffix
belongs to the part named by its anchor: of the shorter runs in its first
``window`` words the one with the smallest hash.  Equal passages have equal
anchors, and neighbouring suffixes mostly share theirs, so they travel together.
Where an anchor is so common that its suffixes would outgrow a task, all
``window`` words name the part instead.  Within a part, suffixes are sorted by the
hash of their path of ``window`` words, which brings the leaves below each such
node together.

Repeats within the same stretch of input are settled before the shuffle, so a
passage that a third of all documents carry travels once per stretch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.run_counts import bins, count_runs
from matchmart.llm.tables import free_name
from matchmart.llm.words import SPACES, WORD_STEP, covered, run_hashes, utf8, word_hashes

WINDOW = 50
WORD = re.compile(rb"[^ \t-\r]+")

# Bits of the table that tells common anchors.
ANCHOR_BITS = 18
# Bytes of a path's hash that tell apart suffixes with the same anchor.
PATH_BYTES = 5
# Suffixes a part should hold at most.
PART = 1_000_000
# Words whose suffixes a task gathers before it sends them on.
STRETCH = 1_000_000

SUFFIXES = "part bigint, ids array<bigint>, text_hashes array<bigint>, sizes binary, anchors binary, paths binary, starts binary"
REPEATS = "id bigint, text_hash bigint, starts binary"


def _repeats(paths: np.ndarray, *age: np.ndarray) -> np.ndarray:
    """Which suffixes share their path with an earlier one.

    ``age`` has the sort keys, most important first.  Suffixes of the same age
    do not count as earlier than each other.
    """
    order = np.argsort(paths, kind="stable")
    ranked = paths[order]
    same = np.zeros(len(paths) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    twice = order[same[1:] | same[:-1]]
    keys = [key[twice] for key in age]
    twice = twice[np.lexsort((*keys[::-1], paths[twice]))]
    first = np.ones(len(twice), bool)
    first[1:] = paths[twice[1:]] != paths[twice[:-1]]
    starts = np.flatnonzero(first)
    head = twice[np.repeat(starts, np.diff(np.append(starts, len(twice))))]
    later = np.zeros(len(twice), bool)
    for key in age:
        later |= key[twice] != key[head]
    repeated = np.zeros(len(paths), bool)
    repeated[twice[later]] = True
    return repeated


def _age(ids: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """Document ids as sort keys; documents without one come last."""
    return np.where(missing, np.iinfo(np.int64).max, ids)


def _pack_starts(starts: np.ndarray, sizes: np.ndarray) -> bytes:
    """Rising word numbers per document as steps, byte by byte: high bytes are mostly zero and shrink well."""
    steps = np.diff(starts, prepend=0)
    heads = np.cumsum(sizes) - sizes
    steps[heads] = starts[heads]
    return steps.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_starts(packed: bytes, sizes: np.ndarray) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)
    ends = np.cumsum(steps)
    heads = np.cumsum(sizes) - sizes
    return (ends - np.repeat(ends[heads] - steps[heads], sizes)).astype(np.uint32)


def _pack_paths(anchors: np.ndarray, paths: np.ndarray) -> tuple[bytes, bytes]:
    """Each anchor once with the number of suffixes in a row that have it, and the lower bytes of all paths."""
    edges = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])) if len(anchors) else np.empty(0, np.int64)
    runs = np.diff(np.append(edges, len(anchors))).astype("<u8")
    lower = paths.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PATH_BYTES]
    return anchors[edges].astype("<u8").tobytes() + runs.tobytes(), lower.tobytes()


def _unpack_paths(anchors: bytes, lower: bytes) -> np.ndarray:
    """Hashes that are equal for suffixes of equal anchor and equal lower bytes."""
    values, runs = np.frombuffer(anchors, "<u8").reshape(2, -1)
    paths = np.zeros((len(lower) // PATH_BYTES, 8), np.uint8)
    paths[:, :PATH_BYTES] = np.frombuffer(lower, np.uint8).reshape(-1, PATH_BYTES)
    return np.repeat(values * WORD_STEP, runs.astype(np.int64)) + paths.view("<u8").ravel()


def _rows(part: int, documents: list, which: np.ndarray, starts: np.ndarray, anchors: np.ndarray, paths: np.ndarray) -> tuple:
    """Suffixes in document order, packed into one row."""
    used, sizes = np.unique(which, return_counts=True)
    return (
        part,
        [documents[i][0] for i in used],
        [documents[i][1] for i in used],
        sizes.astype(np.uint32).tobytes(),
        *_pack_paths(anchors, paths),
        _pack_starts(starts, sizes),
    )


def anchor_length(window: int) -> int:
    """Words in the run that names the part of a suffix."""
    return (window + 1) // 2


def _suffixes(window: int, counts: np.ndarray, parts: int):
    """Function that turns rows of id, text hash and text into packed suffixes.

    Rows of parts 0 and up hold suffixes to compare.  Rows below 0 hold the
    starts of those already known to repeat an earlier one.
    """
    crowded = counts > PART

    def anchors_of(hashes: np.ndarray) -> np.ndarray:
        """The anchor of every suffix, by start."""
        length = anchor_length(window)
        runs = run_hashes(hashes, length)
        if len(runs) <= window - length:
            return np.empty(0, np.uint64)
        smallest = np.lib.stride_tricks.sliding_window_view(runs, window - length + 1).min(axis=1)
        common = crowded[bins(smallest, ANCHOR_BITS)]
        return np.where(common, run_hashes(hashes, window), smallest) if common.any() else smallest

    def pack(documents: list[tuple]) -> Iterator[tuple]:
        paths = np.concatenate([run_hashes(hashes, window) for _, _, hashes in documents])
        sizes = [max(0, len(hashes) - window + 1) for _, _, hashes in documents]
        anchors = np.concatenate([anchors_of(hashes) for _, _, hashes in documents])
        # Anchors are small hashes, so they are mixed before they are dealt out.
        part = ((anchors * WORD_STEP >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
        which = np.repeat(np.arange(len(documents)), sizes)
        starts = np.concatenate([np.arange(size) for size in sizes])
        missing = np.array([key is None for key, _, _ in documents])
        age = _age(np.array([key or 0 for key, _, _ in documents], np.int64), missing)
        text_hash = np.array([value for _, value, _ in documents], np.int64)
        known = _repeats(paths, age[which], text_hash[which], starts)
        part[known] = -1 - which[known] % parts
        order = np.argsort(part, kind="stable")
        edges = np.flatnonzero(np.diff(part[order], prepend=np.iinfo(np.int64).min))
        for chosen in np.split(order, edges[1:]) if len(order) else []:
            number = int(part[chosen[0]])
            own = chosen if number >= 0 else chosen[:0]
            yield _rows(number, documents, which[chosen], starts[chosen], anchors[own], paths[own])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "ids", "text_hashes", "sizes", "anchors", "paths", "starts"]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 4]

        def send(documents: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pack(documents))) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

        documents, size = [], 0
        for batch in batches:
            for key, value, text in zip(batch["id"].to_pylist(), batch["text_hash"].to_pylist(), utf8(batch["text"])):
                hashes = word_hashes(text)
                documents.append((key, value, hashes))
                size += len(hashes)
                if size >= STRETCH:
                    yield send(documents)
                    documents, size = [], 0
        if documents:
            yield send(documents)
        # Workers outlive their task, and what they keep adds to the next one's memory.
        pa.default_memory_pool().release_unused()

    return gather


def _compare(table: pa.Table) -> pa.Table:
    """The suffixes of one part that repeat an earlier one, by document."""
    keys = np.array([key or 0 for row in table["ids"].to_pylist() for key in row], np.int64)
    missing = np.array([key is None for row in table["ids"].to_pylist() for key in row], bool)
    text_hash = np.array([value for row in table["text_hashes"].to_pylist() for value in row], np.int64)

    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    sizes = joined("sizes", np.uint32)
    rows = zip(table["starts"].to_pylist(), table["sizes"].to_pylist())
    starts = np.concatenate([_unpack_starts(packed, np.frombuffer(own, np.uint32).astype(np.int64)) for packed, own in rows])
    which = np.repeat(np.arange(len(sizes)), sizes)
    if table["part"][0].as_py() >= 0:
        age = _age(keys, missing)
        packed = zip(table["anchors"].to_pylist(), table["paths"].to_pylist())
        paths = np.concatenate([_unpack_paths(*row) for row in packed])
        repeated = _repeats(paths, age[which], text_hash[which], starts)
        which, starts = which[repeated], starts[repeated]
    used, edges = np.unique(which, return_index=True)
    return pa.table(
        {
            "id": pa.array(keys[used], pa.int64(), mask=missing[used]),
            "text_hash": pa.array(text_hash[used], pa.int64()),
            "starts": pa.array([own.tobytes() for own in np.split(starts, edges[1:])] if len(used) else [], pa.binary()),
        }
    )


def cut_out(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without the words marked in ``gone`` and the white space after them."""
    starts = [word.start() for word in WORD.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
    kept, at = [], 0
    for begin, end in zip(edges[::2], edges[1::2]):
        kept.append(text[at : starts[begin]])
        at = starts[end]
    rest = b"".join([*kept, text[at:]])
    return rest.rstrip(SPACES) if gone[-1] else rest


def repeated_starts(rows: DataFrame, window: int) -> DataFrame:
    """Per ``id`` and ``text_hash`` the first words of repeated windows.

    ``rows`` has the columns ``id``, ``text_hash`` and ``text``.  ``starts`` is an
    array of packed 32-bit word numbers.
    """
    (counts,) = count_runs(rows.select("text"), (anchor_length(window),), ANCHOR_BITS)
    parts = 2 + int(counts.sum()) // PART
    suffixes = rows.mapInArrow(_suffixes(window, counts, parts), SUFFIXES)
    repeats = suffixes.groupBy("part").applyInArrow(_compare, REPEATS)
    return repeats.groupBy("id", "text_hash").agg(F.collect_list("starts").alias("starts"))


def remove_repeats(
    docs: DataFrame, into: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, layout: bool = False
) -> DataFrame:
    """``docs`` with struct ``into``: ``text``, ``n_words`` and ``n_removed``.

    A word goes if it lies in a run of ``window`` words that also starts earlier:
    in a document of smaller id, or further up in the same one.  All runs are
    judged on the texts as given.  The words left are joined by one space, or keep
    their white space with ``layout``.  Of rows with the same id the one with the smaller text hash comes first, and
    rows alike in both are one document.  Documents without an id come last.
    NULL counts as an empty text.
    """

    @F.arrow_udf("struct<text:string, n_words:bigint, n_removed:bigint>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        kept, counts, removed = [], [], []
        for value, found in zip(utf8(texts), starts.to_pylist()):
            words = value.split()
            if found:
                gone = covered(np.frombuffer(b"".join(found), np.uint32).astype(np.int64), window, len(words))
                left = cut_out(value, gone) if layout else b" ".join([word for word, drop in zip(words, gone.tolist()) if not drop])
                kept.append(left)
                removed.append(int(np.count_nonzero(gone)))
            else:
                kept.append(value if layout else b" ".join(words))
                removed.append(0)
            counts.append(len(words))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            names=["text", "n_words", "n_removed"],
        )

    # A filter on the result would otherwise cut every text twice, in two workers at once.
    cut_once = cut.asNondeterministic()
    text_hash = free_name(docs.columns, "text_hash")
    repeats = free_name([*docs.columns, text_hash], "repeats")
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    found = repeated_starts(rows, window).select(F.struct("id", "text_hash", "starts").alias(repeats))
    hashed = docs.withColumn(text_hash, F.xxhash64(text))
    match = hashed[doc_id].eqNullSafe(found[repeats].id) & (hashed[text_hash] == found[repeats].text_hash)
    return (
        hashed.join(found, match, "left")
        .withColumn(into, cut_once(F.col(text), F.col(repeats).starts))
        .drop(text_hash, repeats)
    )
