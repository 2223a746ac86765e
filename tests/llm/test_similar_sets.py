"""Links inside a neighbourhood against a comparison of all pairs."""

import numpy as np
import pytest

from matchmart.llm.jaccard_join import TIDY, links


def _neighbourhood(seed, families, copies):
    """Made-up sets: families of near copies, half of them with a passage in common."""
    rng = np.random.default_rng(seed)

    def numbers(count):
        return rng.integers(0, 2**64, count, dtype=np.uint64)

    passage, sets = numbers(60), []
    for family in range(families):
        base = np.concatenate([numbers(int(rng.integers(1, 300))), passage[: 60 * (family % 2)]])
        for _ in range(int(rng.integers(1, copies))):
            copy = base.copy()
            changed = rng.integers(0, len(copy), int(rng.integers(0, len(copy) // 8 + 1)))
            copy[changed] = numbers(len(changed))
            sets.append(np.unique(copy))
    return sets


def _all_links(sets, percent):
    plain = [set(found.tolist()) for found in sets]
    return {
        (a, b)
        for a, one in enumerate(plain)
        for b, other in enumerate(plain[:a])
        if 100 * len(one & other) >= percent * len(one | other) > 0
    }


def _groups(count, pairs):
    group = list(range(count))
    for a, b in pairs:
        ends = {group[a], group[b]}
        group = [min(ends) if own in ends else own for own in group]
    return group


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("seed, families, copies", [(1, 3, 4), (2, 12, 25), (3, 40, 25)])
def test_links_equal_all_pairs(seed, families, copies, percent):
    sets = _neighbourhood(seed, families, copies)
    assert len(sets) > TIDY or families < 40
    expected = _all_links(sets, percent)
    assert {(max(pair), min(pair)) for pair in links(sets, percent, every=True)} == expected
    assert _groups(len(sets), links(sets, percent)) == _groups(len(sets), expected)


def test_sets_without_ngrams_link_with_nothing():
    assert links([np.empty(0, np.uint64)] * 40, 80, every=True) == []
