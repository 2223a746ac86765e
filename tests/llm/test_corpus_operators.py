"""Operators across documents, against brute force on small corpora."""

import random

import pytest
from pyspark.sql import functions as F

from matchmart.llm import jaccard_join, source_mix, substring_dedup
from matchmart.llm.components import components


def _corpus():
    """Made-up documents: copies, near copies, shared passages, repeats and odd rows."""
    random.seed(4)
    words = [f"w{i}" for i in range(400)]
    base = [random.choices(words, k=60) for _ in range(6)]
    rows = []
    for i in range(90):
        text = list(random.choice(base)) if i % 3 else random.choices(words, k=random.randint(0, 80))
        for _ in range(random.choice((0, 0, 1, 2, 5))):
            if text:
                text[random.randrange(len(text))] = random.choice(words)
        rows.append((i, "\n".join((" ".join(text[:20]), " ".join(text[20:]))), f"s{i % 3}"))
    return rows + [(90, None, "s1"), (91, "", None), (92, "Tiny", "s1"), (93, "tiny", "s2"), (5, "other text", "s0"), rows[4], rows[4]]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(_corpus(), "doc_id long, text string, source string").withColumn("text_hash", F.lit("mine"))


def _shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (1, 60)])
def test_near_duplicates_equal_all_pairs(corpus, words, percent):
    rows = _corpus()
    sets = [_shingles(text, words) for _, text, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b) > 0:
                group = [group[j] if g == group[i] else g for g in group]
    names = {g: min(row[0] for row, other in zip(rows, group) if other == g) for g in group}
    expected = sorted((row[0], len(s), names[g]) for row, s, g in zip(rows, sets, group))
    found = jaccard_join.near_duplicates(corpus, words=words, percent=percent)
    assert sorted((row.id, row.n_shingles, row.component_id) for row in found.collect()) == expected
    kept = jaccard_join.one_of_each(corpus, words=words, percent=percent)
    assert kept.columns == corpus.columns and kept.count() == len({g for g, s in zip(group, sets) if s}) + len({row for row, s in zip(rows, sets) if not s})


@pytest.mark.parametrize("words, percent", [(4, 85), (1, 60)])
def test_similar_pairs_are_all_there(corpus, words, percent):
    rows = _corpus()
    sets = [_shingles(text, words) for _, text, _ in rows]
    linked = [[100 * len(a & b) >= percent * len(a | b) > 0 for b in sets] for a in sets]
    pairs, members = jaccard_join.similar_pairs(corpus, words=words, percent=percent)
    expected = sorted((row[0], len(s), max(0, sum(near) - 1)) for row, s, near in zip(rows, sets, linked))
    assert sorted((row.id, row.n_shingles, row.n_links) for row in members.collect()) == expected
    different = {frozenset((frozenset(a), frozenset(b))) for a, near in zip(sets, linked) for b, yes in zip(sets, near) if yes and a != b}
    assert pairs.count() == len(different) and pairs.where("a >= b").count() == 0


@pytest.mark.parametrize("window, part", [(3, 1_000_000), (20, 1_000_000), (20, 3)])
def test_repeats_equal_a_plain_scan(corpus, monkeypatch, window, part):
    # Tiny parts and stretches exercise long prefixes and repeats across stretches.
    monkeypatch.setattr(substring_dedup, "PART", part)
    monkeypatch.setattr(substring_dedup, "STRETCH", 100 * part)
    rows = [row for row in set(_corpus()) if row[0] != 5]
    seen, expected = set(), {}
    for number, text, _ in sorted(rows):
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            gone |= set(range(i, i + window)) if run in seen else set()
            seen.add(run)
        expected[number] = (" ".join(word for i, word in enumerate(words) if i not in gone), len(words), len(gone))
    found = substring_dedup.remove_repeats(corpus.where("doc_id <> 5"), "cut", window=window)
    assert found.columns == [*corpus.columns, "cut"] and found.count() == len(_corpus()) - 2
    assert {row.doc_id: tuple(row.cut) for row in found.collect()} == expected


@pytest.mark.parametrize("block", [8192, 8])
def test_mix_meets_its_targets(spark, corpus, monkeypatch, block):
    monkeypatch.setattr(source_mix, "BLOCK", block)
    weights = spark.createDataFrame([("s0", 1), ("s1", 2), ("s2", 30), (None, 1)], "source string, weight int")
    rows = source_mix.mix(corpus, weights, "mix").collect()
    assert len(rows) == len(_corpus())
    assert sorted(rows, key=str) == sorted(source_mix.mix(corpus, weights, "mix").collect(), key=str)
    for source in ("s0", "s1", "s2"):
        own = [row.mix for row in rows if row.source == source]
        assert own[0].source_size == sum(mix.size for mix in own) and own[0].target <= 3 * own[0].source_size
        assert abs(sum(mix.size * mix.copies for mix in own) - own[0].target) <= 80
        assert all(0 <= mix.copies <= 3 for mix in own)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(41)] + [(i, 100) for i in range(100, 130)]
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_tables(corpus, spark):
    none = corpus.limit(0)
    weights = spark.createDataFrame([("s0", 1)], "source string, weight int")
    assert jaccard_join.one_of_each(none).count() == 0
    assert substring_dedup.remove_repeats(none, "cut").count() == 0
    assert source_mix.mix(none, weights, "mix").count() == 0


def test_cut_texts_keep_their_lines(spark):
    # Made up: a passage that comes again in the middle, at the start and at the end.
    passage = " ".join(f"p{i}" for i in range(6))
    texts = [passage, f"One.\n\n{passage}\n\n Two.\tThree\n", f"{passage}\nFour", f"Five\n{passage} \n", "a  b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = substring_dedup.remove_repeats(docs, "cut", window=6, layout=True).orderBy("doc_id").collect()
    assert [row.cut.text for row in found] == [passage, "One.\n\nTwo.\tThree\n", "Four", "Five", "a  b"]
