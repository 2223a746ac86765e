"""Quality rules whose limits follow each language and source.

A fixed cutoff suits one kind of text and misjudges the next.  Here every rule
measures a rate per document, and its limits come from how that rate is spread
among the documents of the same language and source: a rate further outside
the middle half than ``REACH`` times the width of that half is rejected.

The spread is read from quantile sketches: counts of documents per logarithmic
bucket of the rate, at most a few hundred buckets whatever the input size.
Sketches merge by adding counts, so Spark combines them before the shuffle, a
source that holds most documents costs nothing extra, the sketch of a language
is the sum of its sources' sketches, and reruns give the same limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.tables import free_name, stored
from matchmart.llm.text_stats import text_stats

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Rule: the two counts whose quotient is its rate, and the least width that the
# middle half counts as.  That width keeps a rate that is the same in nearly all
# documents, such as no symbols at all, from rejecting the first that differs.
# Good texts hardly vary in symbols, so that width is small: where most have none,
# one symbol in ten words is the limit.  Short good texts do vary in word length
# and repeated lines, and narrower widths would reject them.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.0125),
    "word_length": ("word_chars", "n_words", 0.5),
    "dup_lines": ("n_dup_lines", "n_lines", 0.05),
}
REACH = 8

# Every source counts as if it had this many more documents, spread like those of
# its language.  A small source thus follows its language, a large one itself.
SHARED_DOCS = 100

# Buckets are this fraction wide for rates well above BUCKET_FROM.
BUCKET_WIDTH = 0.02
BUCKET_FROM = 0.01


def _rate(stats: Column, rule: str) -> Column:
    part, whole, _ = RULES[rule]
    return stats[part] / F.greatest(stats[whole], F.lit(1))


def base_failed(stats: Column) -> Column:
    """True for a text of too few words or with too many repeated ones."""
    return (stats.n_words < MIN_WORDS) | (100 * stats.n_repeat_words > MAX_REPEAT_PERCENT * stats.n_words)


def sketches(measured: DataFrame, stats: str, groups: list[str]) -> DataFrame:
    """Documents per group, rule and bucket of the rule's rate.

    Texts that fail the base rules are left out.
    """
    width = F.log1p(F.lit(BUCKET_WIDTH))
    entries = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.round(F.log1p(_rate(F.col(stats), rule) / BUCKET_FROM) / width).cast("int").alias("bucket"),
        )
        for rule in RULES
    ]
    return (
        measured.where(~base_failed(F.col(stats)))
        .select(*groups, F.explode(F.array(*entries)).alias("entry"))
        .groupBy(*groups, F.col("entry.rule").alias("rule"), F.col("entry.bucket").alias("bucket"))
        .agg(F.count("*").alias("docs"))
    )


def limits(sketch: DataFrame, groups: list[str]) -> DataFrame:
    """Per group the accepted range of each rule, as ``limits``."""
    group = Window.partitionBy(*groups, "rule")
    ranked = (
        sketch.groupBy(*groups, "rule", "bucket")
        .agg(F.sum("docs").alias("docs"))
        .withColumn("up_to", F.sum("docs").over(group.orderBy("bucket")))
        .withColumn("docs", F.sum("docs").over(group))
        .withColumn("rate", F.expm1(F.col("bucket") * F.log1p(F.lit(BUCKET_WIDTH))) * BUCKET_FROM)
    )

    def quantile(rule: str, share: float) -> Column:
        reached = (F.col("rule") == rule) & (F.col("up_to") >= share * F.col("docs"))
        return F.min(F.when(reached, F.col("rate")))

    ranges = []
    for rule, (_, _, least) in RULES.items():
        low, high = quantile(rule, 0.25), quantile(rule, 0.75)
        reach = REACH * F.greatest(high - low, F.lit(least))
        ranges.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(rule))
    return ranked.groupBy(*groups).agg(F.struct(*ranges).alias("limits"))


def judge(measured: DataFrame, stats: str, into: str, language: str = "lang", source: str = "source") -> DataFrame:
    """``measured`` with boolean ``into``: whether the document is to be kept.

    ``stats`` names the struct of ``text_stats``.  Texts that fail the base
    rules go.  Any other text goes if one of its rates lies outside the limits
    of its language and source.
    NULL is a language and a source like any other.
    """
    keys = measured.select(F.col(language).alias("language"), F.col(source).alias("origin"), F.col(stats).alias("stats"))
    sketch = stored(sketches(keys, "stats", ["language", "origin"]), "rate-sketches")
    total = F.sum("docs").over(Window.partitionBy("language", "rule"))
    spread = sketch.groupBy("language", "rule", "bucket").agg(F.sum("docs").alias("docs")).select(
        F.col("language").alias("any_source"), "rule", "bucket", (SHARED_DOCS * F.col("docs") / total).alias("docs")
    )
    sources = sketch.select("language", "origin").distinct()
    shared = sources.join(spread, sources.language.eqNullSafe(spread.any_source)).drop("any_source")
    chosen = limits(sketch.unionByName(shared), ["language", "origin"])
    found = free_name(measured.columns, "found")
    # One row per language and source.  Once stored, its size is known before the join is
    # planned, so the documents stay where they are unless it outgrows a broadcast.
    chosen = stored(chosen.select(F.struct("language", "origin", "limits").alias(found)), "rate-limits")
    match = measured[language].eqNullSafe(chosen[found].language) & measured[source].eqNullSafe(chosen[found].origin)
    inside = ~base_failed(F.col(stats))
    for rule in RULES:
        accepted = F.col(found).limits[rule]
        inside = inside & _rate(F.col(stats), rule).between(accepted.low, accepted.high)
    return measured.join(chosen, match, "left").withColumn(into, inside).drop(found)


def keep_good(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """The documents that pass all rules, with the columns of ``docs``."""
    stats = free_name(docs.columns, "stats")
    kept = free_name([*docs.columns, stats], "kept")
    # Stored, so that the sketches, the verdict and the result measure a text once.
    measured = stored(docs.withColumn(stats, text_stats(F.col(text))), "measured-documents")
    return judge(measured, stats, kept, language, source).where(F.col(kept)).select(*map(_quoted, docs.columns))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
