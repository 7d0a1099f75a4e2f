"""Spelling variants against a comparison of every word with every other."""

import random

import pytest

from marketflow.llm.spelling_variants import gram_dictionary, spelling_variants, vocabulary


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


@pytest.fixture(scope="module")
def counts():
    """Made-up words of few syllables with letters changed, added and removed, and some very short or long ones."""
    made = random.Random(7)
    words = {"".join(made.choices(["ka", "lon", "mi", "ner", "pü", "ra", "aa"], k=made.randint(2, 5))) for _ in range(150)}
    for word in sorted(words):
        at = made.randrange(len(word) + 1)
        words |= {word[:at] + "x" + word[at:], word[:at] + word[at + 1:], word[:at] + "y" + word[at + 1:]}
    words |= {"a", "b", "ab", "aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "z" * 5_000, "z" * 4_999}
    return {word: made.choice([2, 3, 30, 40, 400, 5_000]) for word in sorted(words) if word}


def test_variants_equal_brute_force(spark, counts):
    table = spark.createDataFrame([(w, n, "x", 1) for w, n in counts.items()] + [(None, 3, "x", 1)], "word string, n long, form string, key int")
    found = {r.word: r for r in spelling_variants(table).collect()}
    assert set(found) == set(counts)
    forms = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(near), forms[word]), word
        assert found[word].form_n == counts.get(forms[word])
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_dictionary_keeps_to_its_bound(spark, counts):
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    kept, extended = gram_dictionary(table)
    letters = sum(map(len, counts))
    assert extended <= set(kept) and all(n > 0.002 * letters for g, n in kept.items() if g in extended)


def test_vocabulary_and_empty_tables(spark):
    words = spark.createDataFrame([("spelling",), ("spelling",), ("spelled",), ("short",), ("short",), (None,), (None,)], "word string")
    assert [tuple(r) for r in vocabulary(words).collect()] == [("spelling", 2)]
    assert spelling_variants(vocabulary(words.limit(0))).count() == 0
