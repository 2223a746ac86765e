"""Sources mixed to target weights by balanced sampling with the cube method.

Every source gets a target number of words, and with it a number of times each
of its documents should be taken, such as 1.3.  Taking each once and drawing
30 % at random would miss the target by chance.  The cube method draws so that
words and documents both come out as expected: it starts with the probability
0.3 for every document and moves a few probabilities at a time along directions
that leave both totals as they are, until each but a few is 0 or 1.

Large sources are drawn in blocks side by side.  What a block leaves open, at
most two documents, moves on to the next round, so the blocks shrink to one per
source.  There the last open documents land: they are rounded, and up to two
other documents of that last block change sides, whichever comes closest to the
target.  Draws depend on the documents alone, so reruns agree.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.tables import count_words, free_name, stored

MOST = 3.0
BLOCK = 8192
OPEN = 1e-9
# Units of the last block that may change sides at the landing.
LANDING = 256


def targets(sources: DataFrame, most: float = MOST) -> DataFrame:
    """Adds ``target``, in words, to rows of ``source``, ``size`` and ``weight``.

    Together the targets make up all words.  They follow the weights, but none
    exceeds ``most`` times its source's size; the excess goes to the others by
    weight.  With one row per source this is a small table.
    """
    order = Window.orderBy(F.col("size") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Words per unit of weight if all sources before this one are full; the
    # highest such level is the one at which the right sources are full.
    left = F.sum("size").over(everything) - F.coalesce(most * F.sum("size").over(before), F.lit(0.0))
    levels = sources.withColumn("level", left / F.sum("weight").over(rest))
    level = F.max("level").over(everything)
    return levels.withColumn("target", F.least(most * F.col("size"), level * F.col("weight"))).drop("level")


def fly(chance: np.ndarray, totals: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Chances moved to 0 or 1, all but two at most, with ``totals @ chance`` kept.

    ``totals`` has two rows: what each unit adds to either total.
    """
    chance = chance.copy()
    one, two = totals.tolist()
    values = chance.tolist()
    draws = random.random(len(values)).tolist()
    active: list[int] = []
    for unit in range(len(values)):
        if not OPEN < values[unit] < 1 - OPEN:
            continue
        active.append(unit)
        if len(active) < 3:
            continue
        a, b, c = active
        step = (
            one[b] * two[c] - one[c] * two[b],
            one[c] * two[a] - one[a] * two[c],
            one[a] * two[b] - one[b] * two[a],
        )
        if not any(step):
            step = (one[b], -one[a], 0.0)
        moves = [(values[i], s) for i, s in zip(active, step) if s]
        up = min((1 - v) / s if s > 0 else -v / s for v, s in moves)
        down = min(v / s if s > 0 else (v - 1) / s for v, s in moves)
        move = up if draws[unit] * (up + down) < down else -down
        for i, s in zip(active, step):
            values[i] = min(1.0, max(0.0, values[i] + move * s))
        active = [i for i in active if OPEN < values[i] < 1 - OPEN]
    return np.array(values)


def land(chance: np.ndarray, words: np.ndarray, expected: float, movable: np.ndarray) -> np.ndarray:
    """All chances rounded so that the words taken come closest to ``expected``."""
    unsettled = np.flatnonzero((chance > OPEN) & (chance < 1 - OPEN))
    settled = np.round(chance)
    pool = np.flatnonzero(movable & ~np.isin(np.arange(len(chance)), unsettled))[:LANDING]
    # Change in words if a unit changes sides; the zero stands for no change.
    change = np.append(np.where(settled[pool] > 0, -words[pool], words[pool]), 0.0)
    pairs = change[:, None] + change[None, :]
    np.fill_diagonal(pairs, np.inf)
    pairs[-1, -1] = 0.0
    best, chosen = np.inf, settled
    for sides in product((0.0, 1.0), repeat=len(unsettled)):
        tried = settled.copy()
        tried[unsettled] = sides
        off = np.abs(tried @ words + pairs - expected)
        at = np.unravel_index(np.argmin(off), off.shape)
        if off[at] < best:
            best, chosen = off[at], tried
            for side in at:
                if side < len(pool):
                    chosen[pool[side]] = 1 - chosen[pool[side]]
    return chosen


def _draw(table: pa.Table) -> pa.Table:
    """One block: rows in a fixed order, their chances moved."""
    table = table.sort_by([("id", "ascending"), ("text_hash", "ascending")])
    rows, words = (table[name].to_numpy().astype(float) for name in ("rows", "words"))
    chance = table["chance"].to_numpy()
    seed = table["text_hash"].to_numpy().view(np.uint64).sum(dtype=np.uint64)
    moved = fly(chance, np.stack([rows, words]), np.random.default_rng(int(seed)))
    if table["blocks"][0].as_py() == 1:
        moved = land(moved, words, float(chance @ words), (chance > OPEN) & (chance < 1 - OPEN))
    return table.set_column(table.column_names.index("chance"), "chance", pa.array(moved))


def mix(
    docs: DataFrame,
    weights: DataFrame,
    into: str,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    most: float = MOST,
) -> DataFrame:
    """``docs`` with struct ``into``: ``size``, ``source_size``, ``target``, ``copies``.

    ``weights`` has one row per source with its positive ``weight``.  ``copies``
    is how often the mix takes the document, at most ``most`` times rounded up.
    Rows alike in id, source and text are drawn together.  NULL is a source like
    any other; a NULL text has no words.  Documents of a source without a weight
    have NULLs in the struct and are not taken.
    """
    rows = docs.select(
        F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(source).alias("source"),
        count_words(F.col(text)).alias("size"),
    )
    units = stored(
        rows.groupBy("id", "text_hash", "source").agg(F.count("*").alias("rows"), F.sum("size").alias("words")), "mix-units"
    )
    sizes = units.groupBy("source").agg(F.count("*").alias("units"), F.sum("words").alias("size"))
    named = weights.select(F.col(weights.columns[0]).alias("name"), F.col(weights.columns[1]).alias("weight"))
    wanted = stored(targets(sizes.join(named, sizes.source.eqNullSafe(named.name)).drop("name"), most), "mix-targets")

    times = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(F.lit(0.0))
    plan = wanted.select(F.col("source").alias("name"), F.col("units"), times.alias("times"))
    current = units.join(plan, units.source.eqNullSafe(plan.name)).select(
        units["*"],
        F.floor("times").alias("whole"),
        (F.col("times") - F.floor("times")).alias("chance"),
        F.ceil(F.col("units") / BLOCK).alias("blocks"),
    )
    settled = None
    largest = wanted.agg(F.max("units")).first()[0] or 0
    while True:
        last = largest <= BLOCK
        block = F.pmod(F.xxhash64("id", "text_hash", F.lit(largest)), F.col("blocks"))
        drawn = stored(
            current.withColumn("block", block).groupBy("source", "block").applyInArrow(_draw, _schema(current)), "mix-round"
        )
        is_open = (F.col("chance") > OPEN) & (F.col("chance") < 1 - OPEN)
        done = drawn if last else drawn.where(~is_open)
        settled = done if settled is None else settled.unionByName(done)
        if last:
            break
        # Each block leaves two units at most; a source with one block has landed.
        largest = 2 * -(-largest // BLOCK)
        current = drawn.where(is_open).drop("block").withColumn("blocks", F.ceil(2 * F.col("blocks") / BLOCK))

    result = free_name(docs.columns, "drawn")
    text_hash = free_name([*docs.columns, result], "text_hash")
    copies = settled.select("id", "text_hash", "source", (F.col("whole") + F.round("chance")).cast("int").alias("copies"))
    summary = wanted.select(F.col("source").alias("name"), F.col("size").alias("source_size"), "target")
    found = copies.join(summary, copies.source.eqNullSafe(summary.name)).select(F.struct("*").alias(result))
    hashed = docs.withColumn(text_hash, F.xxhash64(text))
    match = (
        hashed[doc_id].eqNullSafe(found[result].id)
        & (hashed[text_hash] == found[result].text_hash)
        & hashed[source].eqNullSafe(found[result].source)
    )
    value = F.struct(
        count_words(F.col(text)).alias("size"), *[F.col(result)[name].alias(name) for name in ("source_size", "target", "copies")]
    )
    return hashed.join(found, match, "left").withColumn(into, value).drop(result, text_hash)


def _schema(current: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in [*current.dtypes, ("block", "bigint")])
