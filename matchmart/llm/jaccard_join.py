"""Near-duplicate groups by exact Jaccard similarity of word n-grams.

Two documents link when the sets of their word n-grams overlap enough.  The
join finds every link between different sets without comparing all pairs:

1. Documents with the same set form a class; one of them stands for all.
2. N-grams are dealt to groups by their hash, a few more groups than similar
   sets can differ in n-grams.  So at least one group is the same in both, and
   classes that agree in a whole group form small neighbourhoods.  Lines and
   passages that many documents carry fill no group of theirs, so they bring
   few together.
3. Inside a neighbourhood each set becomes a point: its n-grams are hashed into
   groups and counted per group.  The sum of the smaller count per group bounds
   the overlap of two sets from above.  Of the sets that agree with a given one
   in a whole group, an R-tree of the points leaves out whole boxes by this
   bound, then single points; what survives is compared exactly.  Where only
   groups are asked for, sets already joined through others are not compared again.

A neighbourhood larger than ``BLOCK`` classes is dealt to several tasks, block
by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.components import components
from matchmart.llm.tables import free_name, may_match, stored
from matchmart.llm.words import run_hashes, utf8, word_hashes

WORDS = 5
PERCENT = 80

# Dimensions of a point.
GROUPS = 64
# Points per box of the R-tree.
LEAF = 16
# Classes per block of a neighbourhood.  Every text goes to as many tasks as its
# neighbourhood has blocks; a task holds the sets of two.
BLOCK = 8192
# Sets compared before groups of n-grams that can bring no new link are forgotten.
TIDY = 256
# Keys that a task gathers before it passes them on.
KEYS = 1 << 18


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams, A-Z in lower case.

    A text of fewer words counts as one n-gram, a text without words has none.
    """
    hashes = word_hashes(text.lower())
    return np.unique(run_hashes(hashes, min(words, max(len(hashes), 1))))


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return numbers ^ (numbers >> np.uint64(28))


def class_of(found: np.ndarray) -> int:
    """A 64-bit number that equal sets share and different ones do not."""
    return int(_mixed(found).sum(dtype=np.uint64).astype(np.int64))


def group_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Numbers of which two similar sets have at least one in common.

    Sets are sorted into size classes so wide that similar sets are in the same
    or in neighbouring ones, and each set is dealt to the groups of its own
    class and of the next.  A key stands for the content of one group.
    """
    size = len(found)
    if not size:
        return found
    keys = []
    own = int(np.log(size) / np.log(100 / percent) + 1e-9)
    for label in (own, own + 1):
        largest = (100 / percent) ** (label + 1)
        differ = int(2 * largest * (100 - percent) / (100 + percent) + 1e-9)
        groups = differ + differ // 12 + 2
        dealt = (found % np.uint64(groups)).astype(np.int64)
        order = np.argsort(dealt, kind="stable")
        starts = np.flatnonzero(np.diff(dealt[order], prepend=-1))
        content = np.add.reduceat(_mixed(found[order]), starts)
        keys.append(_mixed(content + _mixed(dealt[order][starts].astype(np.uint64) + np.uint64(label << 32))))
        if groups - len(starts) >= groups - differ:
            # So many groups are empty that the equal ones may all be.  Two such
            # sets still share one of the n-grams that come first by hash.
            keys.append(found[: size + percent * size // -100 + 1])
    return np.concatenate(keys)


def boxes(points: np.ndarray) -> list[np.ndarray]:
    """The leaves of an R-tree: points split at the median of the widest dimension."""
    leaves, rest = [], [np.arange(len(points))]
    while rest:
        part = rest.pop()
        if len(part) <= LEAF:
            leaves.append(part)
            continue
        own = points[part]
        widest = np.argmax(own.max(axis=0) - own.min(axis=0))
        part = part[np.argsort(own[:, widest], kind="stable")]
        rest += [part[: len(part) // 2], part[len(part) // 2 :]]
    return leaves


class Postings:
    """The sets of a neighbourhood by the groups of n-grams they have in common.

    Similar sets agree in a whole group.  Most sets of a large neighbourhood do
    not: they are in it through others.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        keys = [group_keys(found, percent) for found in sets]
        member = np.repeat(np.arange(len(sets), dtype=np.int32), [len(own) for own in keys])
        values = np.concatenate(keys)
        del keys  # as large as the sets themselves
        order = np.argsort(values, kind="stable")
        values = values[order]
        edges = np.flatnonzero(values[1:] != values[:-1]) + 1
        sizes = np.diff(np.concatenate([[0], edges, [len(values)]]))
        self.count, self.member, self.sizes = len(sets), member[order], sizes[sizes > 0]
        self.keep_apart(np.arange(len(sets)))

    def keep_apart(self, joined: np.ndarray) -> None:
        """Forgets the groups whose sets all have the same number in ``joined``."""
        starts = np.cumsum(self.sizes) - self.sizes
        numbers = joined[self.member]
        apart = np.minimum.reduceat(numbers, starts) != np.maximum.reduceat(numbers, starts) if len(starts) else starts > 0
        self.member = self.member[np.repeat(apart, self.sizes)]
        self.sizes = self.sizes[apart]
        self.ends = np.cumsum(self.sizes)
        by_set = np.argsort(self.member, kind="stable")
        self.groups = np.repeat(np.arange(len(self.sizes)), self.sizes)[by_set]
        self.first = np.searchsorted(self.member[by_set], np.arange(self.count + 1))

    def sharing(self, one: int) -> np.ndarray:
        """The sets that have a group in common with set ``one``."""
        groups = self.groups[self.first[one] : self.first[one + 1]]
        sizes = self.sizes[groups]
        at = np.repeat(self.ends[groups] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        shared = np.zeros(self.count, bool)
        shared[self.member[at]] = True
        return np.flatnonzero(shared)


def links(sets: list[np.ndarray], percent: int, every: bool = False) -> list[tuple[int, int]]:
    """Pairs of similar sets: ``every`` one, or enough to connect all that are linked."""
    if len(sets) < 2:
        return []
    sizes = np.array([len(found) for found in sets])
    groups = [np.bincount((found % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for found in sets]
    points = np.stack(groups).astype(np.int32)
    # The size is a dimension of the boxes too, and usually the widest.
    leaves = boxes(np.column_stack([points, sizes]))
    corners = np.stack([points[leaf].max(axis=0) for leaf in leaves])
    smallest = np.array([sizes[leaf].min() for leaf in leaves])
    largest = np.array([sizes[leaf].max() for leaf in leaves])
    share = percent / (100 + percent) - 1e-9  # of both sizes together that the overlap must reach
    box = np.empty(len(sets), np.int64)
    for number, leaf in enumerate(leaves):
        box[leaf] = number
    joined = np.arange(len(sets))
    postings = Postings(sets, percent) if len(leaves) > 1 else None
    found = []
    for one, size in enumerate(sizes.tolist()):
        if postings and not every and one % TIDY == TIDY - 1:
            postings.keep_apart(joined)
        near = postings.sharing(one) if postings else np.arange(len(sets))
        near = near[(near > one) & (joined[near] != joined[one])]
        if not len(near):
            continue
        used = np.unique(box[near])
        used = used[(100 * smallest[used] * percent <= 10000 * size) & (100 * largest[used] >= percent * size)]
        bound = np.minimum(corners[used], points[one]).sum(axis=1)
        near = near[np.isin(box[near], used[bound >= share * (smallest[used] + size)])]
        bound = np.minimum(points[near], points[one]).sum(axis=1)
        for other in near[bound >= share * (sizes[near] + size)].tolist():
            if joined[other] == joined[one]:
                continue
            common = np.count_nonzero(np.isin(sets[one], sets[other], assume_unique=True))
            if 100 * common >= percent * (size + len(sets[other]) - common):
                if not every:
                    joined[joined == joined[other]] = joined[one]
                found.append((one, other))
    return found


def _describe(rows: DataFrame, words: int) -> DataFrame:
    """Per row ``id``, ``text_hash``, its set's size ``n`` and its ``class``."""

    @F.arrow_udf("struct<n:bigint, class:bigint>")
    def describe(texts: pa.Array) -> pa.Array:
        sets = [shingles(text, words) for text in utf8(texts)]
        sizes, classes = [len(found) for found in sets], [class_of(found) for found in sets]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(classes, pa.int64())], names=["n", "class"])

    return rows.select("id", F.xxhash64("text").alias("text_hash"), describe("text").alias("set")).select(
        "id", "text_hash", "set.*"
    )


def _neighbourhoods(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``class`` and ``hood`` of classes that agree in a whole group of n-grams."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, np.ndarray]] = []

        def send() -> pa.RecordBatch:
            classes = np.repeat(np.array([number for number, _ in held], np.int64), [len(own) for _, own in held])
            values = np.concatenate([np.empty(0, np.int64), *[own for _, own in held]])
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(values), pa.array(classes)], names=["key", "class"])

        for batch in batches:
            seen: set[int] = set()  # a class needs its keys once
            size = 0
            for text in utf8(batch.column(0)):
                found = shingles(text, words)
                number = class_of(found)
                if number not in seen:
                    seen.add(number)
                    held.append((number, group_keys(found, percent).view(np.int64)))
                    size += len(held[-1][1])
                if size > KEYS:
                    yield send()
                    size = 0
            yield send()

    # A window sorts the postings once; joining them with each key's first class reads and sorts them twice.
    first = F.min("class").over(Window.partitionBy("key")).alias("first")
    pairs = texts.mapInArrow(keys, "key bigint, class bigint").select("class", first).where("class > first")
    return components(pairs.distinct()).toDF("class", "hood")


def _placed(classes: DataFrame, percent: int) -> DataFrame:
    """``classes`` with the comparisons each takes part in, as the array ``places``.

    Numbers alone are grouped and joined here, so that texts move once, when
    they are compared.  A neighbourhood of up to ``BLOCK`` classes is one place.
    A larger one is split by size, then into blocks.
    """
    # Similar sets are in the same size class or in neighbouring ones.
    label = F.floor(F.log("n") / F.log(F.lit(100 / percent)) + 1e-9)
    labels = F.when(F.col("members") <= BLOCK, F.array(F.lit(-1).cast("bigint"))).otherwise(F.array(label, label + 1))
    hoods = classes.groupBy("hood").agg(F.count("*").alias("members"))
    sized = classes.join(hoods, "hood").withColumn("label", F.explode(labels))
    blocks = sized.groupBy("hood", "label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.hash("class"), F.col("blocks")).alias("own")
    place = F.struct("hood", "label", own, "blocks")
    return sized.join(blocks, ["hood", "label"]).groupBy("class", "id", "text_hash").agg(F.collect_list(place).alias("places"))


def _compare(members: DataFrame, words: int, percent: int, every: bool = False) -> DataFrame:
    """Links between the classes of every neighbourhood, some of them repeated."""
    dealt = (
        members.select("class", "text", F.explode("places").alias("place"))
        .select("class", "text", "place.*")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .select("hood", "label", "low", "high", "class", "text")
    )
    # The work lies in comparing, not in reading, so small partitions stay apart.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(table: pa.Table) -> pa.Table:
        numbers = table["class"].to_pylist()
        sets = [shingles(text, words) for texts in table["text"].chunks for text in utf8(texts)]
        pairs = links(sets, percent, every)
        return pa.table(
            {"a": pa.array([numbers[a] for a, _ in pairs], pa.int64()), "b": pa.array([numbers[b] for _, b in pairs], pa.int64())}
        )

    key = ["hood", "label", "low", "high"]
    return dealt.repartition(tasks, *key).groupBy(*key).applyInArrow(compare, "a bigint, b bigint")


def _classes(
    docs: DataFrame, doc_id: str, text: str, words: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every row's set, the classes of equal sets, and those to compare with a text of each."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    described = stored(_describe(rows, words), "shingle-sets")
    classes = described.where("n > 0").groupBy("class").agg(
        F.min(F.struct("id", "text_hash")).alias("row"), F.min("id").alias("id"), F.min("n").alias("n")
    )
    hoods = _neighbourhoods(rows.select("text"), words, percent)
    one_each = stored(_placed(classes.select("class", "n", "row.*").join(hoods, "class"), percent), "comparisons")
    # Most texts have no like and need not move.
    texts = may_match(rows.withColumn("text_hash", F.xxhash64("text")), one_each, ["id", "text_hash"], "compared").where("compared")
    chosen = texts["id"].eqNullSafe(one_each["id"]) & (texts["text_hash"] == one_each["text_hash"])
    members = texts.join(one_each, chosen).select("class", "places", "text")
    return described, classes, members


def similar_pairs(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Every link between documents, as pairs of classes and the rows of each class.

    Rows with the same n-gram set form a class and all link with each other.  The
    first result has each pair of linked classes once, ``a`` below ``b``.  The
    second has per row ``id``, ``text_hash``, ``n_shingles``, ``class`` and
    ``n_links``, the number of other rows it links with.  So copies of a text add
    rows, not pairs.  Texts without words have no class and no links.
    """
    described, classes, members = _classes(docs, doc_id, text, words, percent)
    # Rows alike in id and text all stand for their class; one is enough.
    found = _compare(members.dropDuplicates(["class"]), words, percent, every=True)
    pairs = stored(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "similar-pairs")
    sizes = described.where("n > 0").groupBy("class").agg(F.count("*").alias("rows"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(sizes.withColumnRenamed("class", "b"), "b").groupBy(F.col("a").alias("class")).agg(F.sum("rows").alias("near"))
    counts = sizes.join(near, "class", "left").select("class", (F.col("rows") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"))
    return pairs, described.join(counts, "class", "left").select(
        "id",
        "text_hash",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("class")).alias("class"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """Per row ``id``, ``text_hash``, ``n_shingles``, ``group`` and ``component_id``.

    Rows of one ``group`` are tied by links, and ``component_id`` is the smallest
    id among them.  Documents link when the shared part of their n-gram sets is at
    least ``percent`` of both together.  Texts without words, NULL among them,
    link with nothing: their group is NULL and their component their own id.  Rows with the same id and different texts are told apart
    by ``text_hash``; rows without an id link like others but give no component
    its name, unless it has no other.
    """
    described, classes, members = _classes(docs, doc_id, text, words, percent)
    linked = components(_compare(members, words, percent)).toDF("class", "root")
    ids = classes.select("class", "id").join(linked, "class", "left").withColumn("root", F.coalesce("root", "class"))
    named = ids.groupBy("root").agg(F.min("id").alias("component_id"))
    component = ids.select("class", "root").join(named, "root").select("class", F.col("root").alias("group"), "component_id")
    return described.join(component, "class", "left").select(
        "id",
        "text_hash",
        F.col("n").alias("n_shingles"),
        "group",
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def one_of_each(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates.

    The document of smallest id stays, and of several texts with that id the one
    of smallest text hash.  Texts without words are in no group and stay.  Rows
    alike in id and text stay once.
    """
    found = near_duplicates(docs, doc_id, text, words, percent).select(F.struct("id", "text_hash").alias("key"), "group")
    found = stored(found, "near-duplicates")
    first = F.min(F.struct(F.col("key.id").isNull().alias("last"), "key")).alias("first")
    leaders = found.where("group is not null").groupBy("group").agg(first).select("first.key")
    kept = leaders.unionByName(found.where("group is null").select("key").distinct())
    # Only texts that go, or that come more than once, have to be looked at again.
    rows = found.groupBy("key").agg(F.count("*").alias("rows")).join(kept.withColumn("stays", F.lit(True)), "key", "left")
    unsure = rows.where("stays is null or rows > 1")
    key = free_name(docs.columns, "key")
    flag = free_name([*docs.columns, key], "unsure")
    own = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"))
    # Of the very same type, or the join would deal rows out by a cast of the key.
    keyed = docs.withColumn(key, own.cast(found.schema["key"].dataType))
    told = may_match(keyed, unsure.select(F.col("key").alias(key)), [key], flag)
    # The join and the removal of repeated rows deal rows out by the same column, so texts move once.
    # No key is kept twice; a semi-join would be moved ahead of the flag and take every text along.
    once = told.where(flag).join(kept.select(F.col("key").alias(key)), key).dropDuplicates([key])
    return told.where(~F.col(flag)).unionByName(once).drop(key, flag)
