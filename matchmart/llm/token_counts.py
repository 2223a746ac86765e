"""Token counts of whole texts, without moving words between tasks.

The tokenizer drops white space and never joins what it separates, so the count
of a text is the sum over its words.  Two tiers hold those counts:

1. the most frequent words of the corpus, encoded once on the driver and
   broadcast as one table of at most ``FREQUENT`` entries;
2. every other word, encoded when a worker first meets it and remembered there.

``frequent_words`` counts all texts, but a task reports only its own leading
words.  The choice of words decides how fast the count is, never its result.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.words import pieces, utf8

# Words in the broadcast table, and the most that a task counts at a time.
FREQUENT = 1 << 14
COUNTED = 1 << 18
# Words a worker remembers before the older half goes, and their largest size.
REMEMBERED = 1 << 18
LONGEST = 64


def frequent_words(texts: DataFrame, most: int = FREQUENT) -> list[bytes]:
    """The ``most`` most frequent words of a string column, by the tasks' leading words."""

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in utf8(batch.column(0)):
                for piece in pieces(text):
                    counts.update(piece.split())
                    if len(counts) > COUNTED:
                        counts = Counter(dict(counts.most_common(COUNTED // 2)))
        top = [(word, n) for word, n in counts.most_common(most) if len(word) <= LONGEST]
        words, numbers = zip(*top) if top else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(numbers, pa.int64())], names=["word", "n"])

    totals = texts.mapInArrow(leading, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(row.word) for row in totals.orderBy(F.desc("n"), "word").limit(most).select("word").collect()]


class Lengths:
    """Token counts of words by a tokenizer file of the ``tokenizers`` library."""

    def __init__(self, spec: str, frequent: dict[bytes, int]) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core.
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.frequent = frequent
        self.known = dict(frequent)
        self.older: dict[bytes, int] = {}

    def measure(self, words: list[bytes]) -> list[int]:
        """Tokens per word, by the tokenizer."""
        texts = [word.decode(errors="replace") for word in words]
        return [len(found.ids) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[bytes]) -> None:
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, dict(self.frequent)
        new = words.difference(self.known)
        again = {word: self.older[word] for word in new if word in self.older}
        self.known |= again
        new = list(new.difference(again))
        self.known.update(zip(new, self.measure(new)))

    def count(self, text: bytes) -> int:
        """Tokens of a whole text; only a piece of it is split at a time."""
        total = 0
        for piece in pieces(text):
            words = piece.split()
            try:
                total += sum(map(self.known.__getitem__, words))
            except KeyError:
                self._learn(set(words))
                total += sum(map(self.known.__getitem__, words))
                # Long words are rarely met again and would fill the memory.
                for word in [word for word in words if len(word) > LONGEST]:
                    self.known.pop(word, None)
        return total


@cache
def _lengths(table: Broadcast) -> Lengths:
    return Lengths(*table.value)


def count_tokens(docs: DataFrame, text: str, spec: str) -> Column:
    """Number of tokens of the column ``text`` of ``docs``; NULL and empty texts have none.

    ``spec`` is the text of a tokenizer file that drops white space.  Special
    strings inside texts count as the library counts them by default.
    """
    words = frequent_words(docs.select(text))
    table = docs.sparkSession.sparkContext.broadcast((spec, dict(zip(words, Lengths(spec, {}).measure(words)))))

    @F.arrow_udf("bigint")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array(map(_lengths(table).count, utf8(texts)), pa.int64())

    return column(F.col(text))
