"""How often runs of words occur in a corpus, in a table of fixed size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchmart.llm.words import run_hashes, utf8, word_hashes


def bins(runs: np.ndarray, bits: int) -> np.ndarray:
    """The bin of each run hash: its leading ``bits`` bits."""
    return (runs >> np.uint64(64 - bits)).astype(np.int64)


def count_runs(texts: DataFrame, lengths: tuple[int, ...], bits: int) -> np.ndarray:
    """Occurrences of word runs over all texts, per length and bin of their hash.

    ``texts`` has one string column.  Runs that share a bin are counted
    together, so a count is never too low, and the table has the same size for
    any corpus.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(lengths), 1 << bits), np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                hashes = word_hashes(text)
                for row, length in enumerate(lengths):
                    np.add.at(counts[row], bins(run_hashes(hashes, length), bits), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts.ravel()[used])], names=["place", "n"])

    total = texts.mapInArrow(tally, "place bigint, n bigint").groupBy("place").agg({"n": "sum"}).toArrow()
    counts = np.zeros(len(lengths) << bits, np.int64)
    counts[total.column(0).to_numpy()] = total.column(1).to_numpy()
    return counts.reshape(len(lengths), -1)
