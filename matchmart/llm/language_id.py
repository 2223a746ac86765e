"""Language identification by rank-order n-gram profiles.

A language is described by its most frequent letter n-grams in order of
frequency.  A text gets the same kind of list, and the language whose list puts
the text's n-grams closest to where the text has them wins: the out-of-place
distance sums, over the text's n-grams, how many ranks apart the two lists are,
or the full depth for an n-gram that the language's list lacks.

Spark sums the n-gram counts of all training texts; only the finished profiles,
a few hundred n-grams per language, reach the driver and the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.words import PIECE

# N-grams of one to three letters; a word's edge counts as a letter.
LONGEST = 3
# N-grams per profile.
DEPTH = 400
UNKNOWN = "und"

Profiles = dict[str, list[int]]


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter n-grams of a text, as integers, and their counts.

    Letters are lower-cased; runs of anything else separate words.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = _is_letter()[codes]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.where(letter, codes, 0)
    codes = np.concatenate(([0], codes[letter | np.concatenate(([False], letter[:-1]))], [0]))
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    grams = [codes[codes > 0]]
    longer = codes
    for length in range(2, LONGEST + 1):
        longer = (longer[:-1] << 21) | codes[length - 1 :]
        # A word edge inside an n-gram would join two words.
        inner = np.ones(len(longer), bool)
        for place in range(1, length - 1):
            inner &= codes[place : place + len(longer)] > 0
        grams.append(longer[inner])
    return np.unique(np.concatenate(grams), return_counts=True)


def top_ngrams(text: str) -> np.ndarray:
    """The text's profile: its most frequent n-grams, ties by their value."""
    grams, counts = count_ngrams(text)
    return grams[np.lexsort((grams, -counts))][:DEPTH]


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_language: dict[str, list[str]] = {}
        for language, text in zip(*(column.to_pylist() for column in batch.columns)):
            by_language.setdefault(language, []).append(text)
        for language, texts in by_language.items():
            while texts:
                part, size = [], 0
                while texts and size < PIECE:
                    part.append(texts.pop())
                    size += len(part[-1])
                grams, counts = count_ngrams("\n".join(part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                    names=["language", "gram", "n"],
                )


def learn_profiles(labelled: DataFrame, text: str = "text", language: str = "lang") -> Profiles:
    """Profiles of every language in ``labelled``; rows with a NULL are skipped."""
    rows = labelled.select(F.col(language), F.col(text)).where(F.col(language).isNotNull() & F.col(text).isNotNull())
    counts = rows.mapInArrow(_tally, "language string, gram bigint, n bigint").groupBy("language", "gram")
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    ranked = counts.agg(F.sum("n").alias("n")).withColumn("place", F.row_number().over(order))
    found = ranked.where(F.col("place") <= DEPTH).orderBy("language", "place").collect()
    profiles: Profiles = {}
    for row in found:
        profiles.setdefault(row.language, []).append(row.gram)
    return profiles


def identify(text: Column, profiles: Profiles) -> Column:
    """Struct ``language`` and ``score`` of a text.

    The score compares the two closest languages: 0.5 for a tie, towards 1 the
    clearer the choice.  NULL, texts without letters and an empty ``profiles``
    give ``und`` and 0.
    """
    languages = sorted(profiles)
    known = np.unique(np.array([gram for name in languages for gram in profiles[name]], np.int64))
    places = np.full((len(languages), len(known) + 1), -1)
    for row, name in enumerate(languages):
        places[row, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def choose(value: str | None) -> tuple[str, float]:
        grams = top_ngrams(value or "")
        if not len(grams) or not languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(known, grams)
        at[known[np.minimum(at, len(known) - 1)] != grams] = len(known)
        there = places[:, at]
        distance = np.where(there < 0, DEPTH, np.abs(there - np.arange(len(grams)))).sum(axis=1)
        best = int(np.argmin(distance))
        if len(languages) == 1:
            return languages[0], 1.0
        second = np.partition(distance, 1)[1]
        return languages[best], float(second / max(distance[best] + second, 1)) if second else 0.5

    @F.arrow_udf("language string, score double")
    def column(texts: pa.Array) -> pa.Array:
        chosen = [choose(value) for value in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([name for name, _ in chosen], pa.string()), pa.array([score for _, score in chosen], pa.float64())],
            names=["language", "score"],
        )

    return column(text)
