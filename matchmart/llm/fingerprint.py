"""Fingerprints of texts that add up paragraph by paragraph.

A paragraph hashes to a wide vector of whole numbers, and a text's fingerprint
is the sum of its paragraphs' vectors, each number modulo a power of two.  The
order of paragraphs does not matter, equal texts have equal fingerprints, and
adding or taking away a paragraph's vector updates a fingerprint without the
rest of the text.

The first numbers are hashes of whole paragraphs and settle equality.  The rest
count, per bit of a hash, the word pairs of the paragraph that have the bit set.
Two fingerprints whose counts lean the same way share most of their word pairs,
which gives a likeness.

Only DataFrame operations and built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numbers modulo 2**32 that identify whole paragraphs.
WIDE = 4
# Hashes per word pair; each of their 64 bits has a count.
HASHES = 2
# Counts modulo 2**32, two packed into a number.
PACKED = 32
LOW = (1 << 32) - 1
PAIR_MASK = (1 << 32) | 1


def _bits(seed: int) -> list[Column]:
    """Per word pair 32 numbers, each with two bits of its hash in two halves."""
    hashed = F.xxhash64("before", "word", F.lit(seed))
    return [F.shiftrightunsigned(hashed, place).bitwiseAND(F.lit(PAIR_MASK)) for place in range(PACKED)]


def fingerprints(texts: DataFrame, key: list[str], text: str) -> DataFrame:
    """Rows of ``key`` with ``wide``, ``pairs`` and ``counts``, one per key.

    Rows with the same key add up.  ``wide`` identifies the multiset of
    paragraphs, ``pairs`` is the number of word pairs and ``counts`` how many of
    them have each bit set.  NULL and empty texts have one empty paragraph.
    Words end at ASCII white space; the first one pairs with the paragraph's
    start.
    """
    paragraphs = texts.select(*key, F.explode(F.split(F.coalesce(text, F.lit("")), "\n")).alias("paragraph"))
    words = F.filter(F.split("paragraph", r"[\x20\x09-\x0D]+"), lambda word: word != "")
    before = F.concat(F.array(F.lit("")), F.col("words"))
    # Paragraphs are hashed before their words spread over rows of their own.
    wide = [F.xxhash64("paragraph", F.lit(100 + i)).bitwiseAND(F.lit(LOW)).alias(f"wide{i}") for i in range(WIDE)]
    zipped = F.arrays_zip(F.slice(before, 1, F.size("words")).alias("before"), F.col("words").alias("word"))
    pairs = (
        paragraphs.select(*key, *wide, words.alias("words"))
        .select(*key, *[f"wide{i}" for i in range(WIDE)], F.posexplode_outer(zipped))
    )
    # The paragraph itself counts once, with its first pair.
    first = F.coalesce("pos", F.lit(0)) == 0
    flat = pairs.select(
        *key,
        F.col("col.before").alias("before"),
        F.col("col.word").alias("word"),
        F.col("col").isNotNull().cast("long").alias("one"),
        *[F.when(first, F.col(f"wide{i}")).alias(f"wide{i}") for i in range(WIDE)],
    )
    sums = [F.sum(f"wide{i}").alias(f"wide{i}") for i in range(WIDE)]
    packed = [F.when(F.col("one") == 1, column) for seed in range(HASHES) for column in _bits(seed)]
    names = [f"count{i}" for i in range(len(packed))]
    added = flat.groupBy(*key).agg(*sums, F.sum("one").alias("pairs"), *[F.sum(c).alias(n) for c, n in zip(packed, names)])
    number = [F.coalesce(name, F.lit(0)) for name in names]
    counts = [column.bitwiseAND(F.lit(LOW)) for column in number] + [F.shiftrightunsigned(column, 32) for column in number]
    return added.select(
        *key,
        F.array(*[F.col(f"wide{i}").bitwiseAND(F.lit(LOW)) for i in range(WIDE)]).alias("wide"),
        "pairs",
        F.array(*counts).alias("counts"),
    )


def as_text(wide: Column, pairs: Column, counts: Column) -> Column:
    """The fingerprint as hexadecimal numbers joined by dots."""
    return F.array_join(F.transform(F.concat(wide, F.array(pairs), counts), lambda number: F.lower(F.hex(number))), ".")


def _lean(pairs: Column, counts: Column) -> Column:
    """Per bit how many more word pairs have it set than not."""
    return F.transform(counts, lambda count: (2 * count - pairs).cast("double"))


def likeness(pairs: Column, counts: Column, other_pairs: Column, other_counts: Column) -> Column:
    """Share of word pairs in common, from 0 to 1, as estimated from the counts.

    Equal fingerprints give 1; a text without words is like no other.
    """
    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    one, two = _lean(pairs, counts), _lean(other_pairs, other_counts)
    size = F.sqrt(dot(one, one) * dot(two, two))
    return (
        F.when((pairs == other_pairs) & (counts == other_counts), 1.0)
        .when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(one, two) / size)))
        .otherwise(0.0)
    )
