"""The trie finds the same similar sets as comparing all pairs."""

import numpy as np
import pytest

from recall_lake.llm.shingle_join import SetTrie, connecting_links


def edited_copies(seed: int, count: int) -> list[np.ndarray]:
    """Made-up sets: three bases of different sizes, each copied with up to a sixth replaced."""
    rng = np.random.default_rng(seed)
    draw = lambda size: rng.integers(0, 1 << 63, size, dtype=np.uint64)
    bases = [np.unique(draw(size)) for size in (1, 40, 190)]
    sets = []
    for k in range(count):
        base = bases[k % 3]
        edits = int(rng.integers(0, len(base) // 6 + 1))
        sets.append(np.unique(np.concatenate([rng.permutation(base)[edits:], draw(edits)])))
    return sets


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b))
    return common * 100 >= percent * (len(a) + len(b) - common)


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("count", [1, 7, 90])
def test_trie_matches_all_pairs(percent, count):
    sets = edited_copies(count, count)
    trie = SetTrie(sets, percent)
    for own in sets:
        assert sorted(trie.similar(own).tolist()) == [k for k, other in enumerate(sets) if alike(own, other, percent)]


def test_connecting_links_join_what_all_links_join():
    sets = dict(enumerate(edited_copies(5, 60)))
    links = list(connecting_links(sets, sets, 85))
    assert all(alike(sets[a], sets[b], 85) for a, b in links)

    def classes(pairs):
        label = {k: k for k in sets}
        for a, b in pairs:
            old, new = label[a], label[b]
            label = {k: new if each == old else each for k, each in label.items()}
        return {frozenset(k for k in sets if label[k] == each) for each in label.values()}

    everything = [(a, b) for a in sets for b in sets if a < b and alike(sets[a], sets[b], 85)]
    assert classes(links) == classes(everything)
    assert len(links) == len(sets) - len(classes(everything))
