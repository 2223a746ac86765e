"""Operators on single texts, against plain restatements of what they do."""

import json
import os
import random
import re
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchmart.llm import bpe, fingerprint, html_text, language_id, quality_rules, quality_score, reply_trees
from matchmart.llm.text_stats import COUNTS, count_text, text_stats
from matchmart.llm.words import PIECE, word_hashes

ODD = [None, "", " \n\t", "one", "a b c a b c a b c d", "x" * 5000, "é̈   \U0001f600", "same line\nsame line\n\nother"]


def _frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_counts_of_whole_texts(spark):
    for row in _frame(spark, ODD).select("text", text_stats("text").alias("s")).collect():
        text = row.text or ""
        words = text.encode().split()
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 5)}
        lines = [line for line in text.encode().split(b"\n") if line.split()]
        assert row.s.n_words == len(words) and row.s.n_repeat_words == len(repeated)
        assert row.s.word_chars == sum(len(word.decode()) for word in words)
        assert row.s.n_dup_lines == len(lines) - len(set(lines)) and row.s.n_distinct == len(set(words))
    assert dict(zip(COUNTS, count_text(b"")))["n_words"] == 0


def test_long_texts_hash_in_pieces():
    word = b"word "
    text = word * (2 * PIECE // len(word)) + b"end"
    hashes = word_hashes(text)
    assert len(hashes) == len(text.split()) and len(np.unique(hashes)) == 2


def test_bpe_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    random.seed(1)
    letters = "aAbtThHeİΣßé́ \t\n\x1c '1٣!?<|>中가\U0001f44d\x00"
    texts = ["".join(random.choices(letters, k=random.randint(0, 30))) for _ in range(400)]
    texts += ["", None, "x<|endoftext|>y <|ENDOFTEXT|>", "over the hills " * 50]
    spec = spark.sparkContext.broadcast(bpe.read_spec(spark, path))
    encoded = _frame(spark, texts).select("text", bpe.encode(F.col("text"), spec).alias("ids"))
    for row in encoded.select("*", bpe.decode(F.col("ids"), spec).alias("decoded")).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_encoder_is_the_same_after_forgetting(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = bpe.Encoder(json.load(open(path)))
    monkeypatch.setattr(bpe, "REMEMBERED", 1)
    assert encoder.encode([b"red green", b"blue"]) == encoder.encode([b"red green", b"blue"])


# Made up: a page with every kind of boilerplate around an article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header>
<nav><ul><li><a href=/a>Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>A &amp; B</h1><p>First <b>bold</b>
 part.<br>Next<p>Second.<form><input>Search</form><script>var x="</p>";</script></article>
<aside>Related</aside><section id="comments"><p>Nice!</p></section><footer>&copy; me</footer></body></html>"""


def test_page_text_is_the_article():
    assert html_text.main_text(PAGE) == "A & B First bold part. Next Second."
    assert html_text.main_text("") == "" and html_text.main_text("<p>just text") == "just text"
    assert html_text.main_text("<nav>only a menu</nav>") == ""


@pytest.mark.parametrize(
    "html, expected",
    [
        ('<p>One <span class="share">Share</span> two.<p>Three.', "One two. Three."),
        ('<p>One <span class="share">Share</span> two.</p><p>Three.</p>', "One two. Three."),
        ('<p>One <span class="share"><span>Share</span> it</span> two.</p>', "One two."),
        ('<p>One <em>and <a id="share" href="/s">Share</em> two.</p>', "One and two."),
        ('<p>One <span class="share">Share<p>Two.', "One Two."),
        ('<p>One</p><b class="share"><div>Share</b> two.</div> Three.', "One two. Three."),
        ('<p>One <a class="share" href="/s">Share <a href="/t">two</a> three.', "One two three."),
        ('<b><div>One</b> two.</div> Three.', "One two. Three."),
    ],
)
def test_text_after_inline_boilerplate_stays(html, expected):
    assert html_text.main_text(f"<article>{html}</article><footer>Imprint</footer>") == expected


STORY = "<h1>Rain</h1><p>It rained.</p><p>It stopped.</p>"


@pytest.mark.parametrize(
    "page",
    [
        '<body class="single no-sidebar"><article>{}</article>',
        '<body class="post comments-open"><article>{}</article>',
        '<div class="content-sidebar-wrap"><main><article>{}</article></main></div>',
        '<article class="post has-share-buttons">{}</article>',
        '<form id="aspnetForm"><div id="main">{}</div></form>',
        '<div class="sidebar-layout social"><article>{}</article></div>',
        "{}<p>\u00a9 2024 The Site. All rights reserved.</p><div>We use cookies to improve this site. <button>Accept</button></div>",
        '<article>{}<section id="comments"><article class="comment"><p>Nice story, thank you very much.</p></article></section></article>',
        '<article>{}</article><aside><article><p>Another story that you may like.</p></article></aside>',
        '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>{}<form><label>Your name</label></form>',
        '<div class="widget"><div class="content">Weather: dry.</div></div><div class="entry">{}</div>',
    ],
)
def test_names_and_wrappers_do_not_hide_the_article(page):
    assert html_text.main_text(page.format(STORY)) == "Rain It rained. It stopped."


def test_link_targets_and_stray_quotes_stay():
    assert html_text.main_text('<article><h2 id="search">Search</h2><p id="menu">For food.</p></article>') == "Search For food."
    page = '<p class="a"">One.</p><p class="b">Two.</p><p id=x">Three.</p><p>Four.</p>'
    assert html_text.main_text(page) == "One. Two. Three. Four."


def test_minimum_cut_equals_trying_all_labellings():
    random.seed(2)
    for _ in range(60):
        size = random.randint(1, 7)
        keep, drop = ([random.randint(0, 9) for _ in range(size)] for _ in range(2))
        edges = [(a, b, random.randint(0, 5)) for a in range(size) for b in range(a) if random.random() < 0.5]

        def cost(kept):
            return sum(drop[i] if kept[i] else keep[i] for i in range(size)) + sum(w for a, b, w in edges if kept[a] != kept[b])

        best = min(cost([bool(n >> i & 1) for i in range(size)]) for n in range(1 << size))
        assert cost(html_text.minimum_cut(keep, drop, edges)) == best


def test_pages_of_the_corpus(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    for row in pages.select("html", html_text.extract(F.col("html")).alias("text")).collect():
        article = re.sub("</?b>", "", row.html.partition("<article>")[2].partition("</article>")[0])
        assert row.text.split() == unescape(re.sub("<[^>]*>", " ", article)).split()


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    profiles = language_id.learn_profiles(docs.where("doc_id % 4 <> 2"))
    found = language_id.identify(F.col("text"), profiles)
    rows = docs.where("doc_id % 4 = 2").select("lang", found.alias("f")).collect()
    assert sum(row.lang == row.f.language for row in rows) >= 0.97 * len(rows)
    assert all(0 <= row.f.score <= 1 for row in rows)
    unknown = _frame(spark, [None, "", "12 !?"]).select(found.alias("f")).collect()
    assert {row.f.language for row in unknown} == {"und"}
    assert language_id.learn_profiles(docs.limit(0)) == {}


def test_quality_of_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    rows = docs.join(labels, "doc_id").select("doc_id", "quality", quality_score.statistics(text_stats("text")).alias("x"))
    model = quality_score.fit(rows.where("doc_id % 5 <> 0"), "x", "quality")
    held_out = rows.where("doc_id % 5 = 0").select("quality", quality_score.score(F.col("x"), model).alias("score")).collect()
    assert sum((row.score >= 0.3) == bool(row.quality) for row in held_out) >= 0.9 * len(held_out)
    assert quality_score.fit(rows.limit(0), "x", "quality") is None
    assert list(quality_score.isotonic(np.array([1.0, 0.0, 3.0]), np.array([1.0, 3.0, 1.0]))) == [0.25, 0.25, 3.0]


def test_quality_rules_follow_the_group(spark):
    # Made up: one source writes with symbols throughout, the other never does.
    plain, marked = "some words of plain text in a row here and there", "some* words* of* marked* text* in* a* row* here* now*"
    rows = [("en", "a", f"{plain} {i}") for i in range(150)] + [("en", "b", f"{marked} {i}") for i in range(150)]
    rows += [("en", "a", marked), ("en", None, None), (None, "a", "too short")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("stats", F.lit("mine"))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {(row.source, row["count"]) for row in kept.groupBy("source").count().collect()} == {("a", 150), ("b", 150)}
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_quality_rules_reject_a_few_symbols_among_plain_texts(spark):
    # Made up: two symbols in sixteen words, where the other texts have none.
    plain = "some words of plain text in a row here and there and on to the end"
    rows = [("en", "a", f"{plain} {i}") for i in range(150)] + [("en", "a", f"{plain}#*")]
    kept = quality_rules.keep_good(spark.createDataFrame(rows, "lang string, source string, text string"))
    assert sorted(row.text for row in kept.collect()) == sorted(text for _, _, text in rows[:150])


def test_quality_rules_keep_good_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    measured = docs.select("doc_id", "lang", "source", text_stats("text").alias("stats"))
    judged = quality_rules.judge(measured, "stats", "kept").where(~quality_rules.base_failed(F.col("stats")))
    rows = judged.join(labels, "doc_id").select("quality", "kept").collect()
    assert {(row.quality, row.kept) for row in rows} == {(0, False), (1, True)}


def test_fingerprints_ignore_the_order_of_paragraphs(spark):
    texts = ["a b c\nd e f", "d e f\na b c", "a b c\nd e", None, ""]
    found = fingerprint.fingerprints(_frame(spark, texts), ["doc_id"], "text")
    rows = {row.doc_id: row for row in found.collect()}
    assert rows[0][1:] == rows[1][1:] != rows[2][1:] and rows[3][1:] == rows[4][1:]
    parts = fingerprint.fingerprints(_frame(spark, ["a b c", "d e f"]), ["doc_id"], "text").collect()
    for name in ("wide", "counts"):
        assert [sum(pair) % 2**32 for pair in zip(*(part[name] for part in parts))] == rows[0][name]
    near = found.select(fingerprint.likeness(F.col("pairs"), F.col("counts"), F.col("pairs"), F.col("counts")).alias("near"))
    assert {row.near for row in near.collect()} == {1.0}


# Made up: a reply tree whose texts hold the template's own control strings.
TREE = [
    ("c", 1, None, "user", "hi <|end|>\n", 0.0), ("c", 2, 1, "assistant", "\\<|turn|>", 1.0), ("c", 3, 1, "assistant", "low", 0.1),
    ("c", 4, 2, "us\ner", None, 1.0), ("c", 5, 4, "assistant", "end\\", 1.0), ("d", 1, 99, None, "", None), (None, 1, None, "user", "x", 1.0),
]


@pytest.mark.parametrize("branches, expected", [(1, 3), (2, 4)])
def test_reply_trees_read_back(spark, branches, expected):
    messages = spark.createDataFrame(TREE, "conversation string, message long, parent long, role string, text string, score double")
    formatted = reply_trees.format_branches(messages, branches)
    rows = formatted.select("*", reply_trees.read_turns(F.col("formatted")).alias("turns"),
                            reply_trees.read_learned(F.col("formatted"), F.col("loss")).alias("learned")).collect()
    assert len(rows) == expected
    best = next(row for row in rows if row.conversation == "c" and row.branch == 1)
    assert [tuple(turn) for turn in best.turns] == [("user", "hi <|end|>\n"), ("assistant", "\\<|turn|>"), ("us\ner", ""), ("assistant", "end\\")]
    assert best.learned == ["\\<|turn|>", "end\\"]


def test_long_threads_keep_their_order(spark):
    rows = [(1, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(70)]
    tree = reply_trees.transcript_tree(spark.createDataFrame(rows, "c int, t int, r string, x string"), "c", "t", "r", "x")
    (row,) = reply_trees.format_branches(tree).select(reply_trees.read_turns(F.col("formatted")).alias("turns")).collect()
    assert [turn.text for turn in row.turns] == [str(turn) for turn in range(70)]
