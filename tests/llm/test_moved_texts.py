"""Long texts stay where they are unless they have a like, and are worked on once."""

import re

from pyspark.sql import functions as F

from matchmart.llm import jaccard_join, substring_dedup
from matchmart.llm.tables import may_match


def test_no_wanted_row_is_missed_and_few_others_are_flagged(spark):
    rows = spark.range(20000).select(F.when(F.col("id") != 7, F.col("id")).alias("id"), F.lit("x").alias("number"))
    wanted = rows.where("id is null or id % 10 = 0")
    told = may_match(rows, wanted, ["id"], "part")
    assert told.columns == ["id", "number", "part"]
    assert told.count() == 20000 and told.where("part is null").count() == 0
    assert told.where("(id is null or id % 10 = 0) and not part").count() == 0
    assert told.where("part").count() < 2100
    assert may_match(rows, wanted.limit(0), ["id"], "part").where("part").count() == 0


def test_texts_move_once_at_most(spark, capsys):
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(0), F.lit(30)), lambda n: F.concat("id", F.lit("x"), n)))
    docs = spark.range(50).select(F.col("id").alias("doc_id"), text.alias("text"))
    repeated = docs.unionByName(docs.where("doc_id < 5")).unionByName(docs.where("doc_id < 9").withColumn("doc_id", F.lit(None)))
    kept = jaccard_join.one_of_each(repeated)
    assert sorted(row.doc_id for row in kept.collect()) == list(range(50))
    # Small tables would be joined without moving either side.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        jaccard_join.one_of_each(repeated).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # A removal of repeated rows that moves them calls the text a first value.
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[.*\b(?:text|first)#", capsys.readouterr().out)
    assert len(moved) == 1


def test_a_filter_on_the_result_cuts_texts_once(spark):
    docs = spark.range(3).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"))
    left = substring_dedup.remove_repeats(docs, "cut", window=2).where("cut.n_removed < cut.n_words")
    assert [tuple(row) for row in left.select("doc_id", "cut.text").collect()] == [(0, "one two three")]
    assert left._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
