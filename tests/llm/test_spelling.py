import random
import re
from collections import Counter

import pytest

from assay.llm.letter_index import LetterIndex
from assay.llm.spelling import near_words, spelling_variants


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def invented_words(rnd, n, shortest=6):
    words = {"".join(rnd.choices("abé", k=rnd.randint(shortest, 9))) for _ in range(n)}
    return sorted(words | {"a" * 70, "a" * 71, "b" + "a" * 70, "a" * 3000, "a" * 3001})


def test_index_matches_all_pairs():
    words = invented_words(random.Random(1), 900, shortest=1)
    word, near = LetterIndex(words).pairs()
    got = sorted(zip(word.tolist(), near.tolist()))
    assert got == [(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_apart(a, b)]


@pytest.mark.parametrize("group", [3, 2048])
def test_near_words_match_all_pairs(spark, group):
    words = invented_words(random.Random(2), 150 if group == 3 else 700)
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = sorted((r.word, r.near, r.near_n) for r in near_words(table, group=group).collect())
    assert got == sorted((a, b, j) for a in words for j, b in enumerate(words) if one_apart(a, b))


def test_variants_follow_the_most_frequent_near_word(spark):
    rnd = random.Random(4)
    words = invented_words(rnd, 250)
    counts = {w: rnd.choice((4, 5, 9, 25, 130, 300)) for w in words}
    counts |= {"ababab" + "c" * i: 5 * 5**i for i in range(4)}  # a way of several steps
    tokens = [w.upper() if rnd.random() < 0.2 and "é" not in w else w for w, n in counts.items() for _ in range(n)]
    rnd.shuffle(tokens)
    texts = [rnd.choice((" ", "-", "1")).join(tokens[i : i + 50]) for i in range(0, len(tokens), 50)] + [None, "", "short one"]
    docs = spark.createDataFrame([(t, "mine") for t in texts], "text string, word string")
    n = {w: c for w, c in Counter(x for t in texts for x in re.findall("[a-zà-ÿ]+", (t or "").lower())).items() if len(w) > 5 and c > 4}
    form, near = {}, {}
    for w in n:
        near[w] = [x for x in n if one_apart(w, x)]
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    got = spelling_variants(docs).collect()
    assert {r.word for r in got} == set(n) and len(got) == len(n)
    steps = 0
    for r in got:
        root, way = r.word, 0
        while form[root]:
            root, way = form[root], way + 1
        steps = max(steps, way)
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form[r.word], root, n[r.word], len(near[r.word]), n.get(form[r.word]))
    assert steps >= 2


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
