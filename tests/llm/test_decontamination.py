import random
import re

import pytest

from assay.llm import decontamination
from assay.llm.decontamination import find_leaks, remove_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    words, hit, ids = words_of(text), set(), set()
    for item_id, item in items:
        item = words_of(item)
        k = min(len(item), 10)
        windows = {tuple(item[i : i + k]) for i in range(len(item) - k + 1)} if k else set()
        for i in range(len(words) - k + 1):
            if tuple(words[i : i + k]) in windows:
                hit.update(range(i, i + k))
                ids.add("" if item_id is None else str(item_id))
    return len(words), hit, ids


def invented_rows():
    """Random texts over few words, with passages of invented benchmark items in them."""
    rnd = random.Random(3)
    vocabulary = ["a", "B", "the", "é1", "日本", "x9", "of"]

    def words(n):
        return [rnd.choice(vocabulary) for _ in range(n)]

    items = [(i, " ".join(words(rnd.choice((4, 9, 10, 11, 30))))) for i in range(40)]
    items += [(3, "same id twice, other text here with more than ten words in it"), (None, "null id of this item"),
              (50, None), (51, ""), (52, " -- "), (53, "single")]
    docs = []
    for i in range(300):
        body = words(rnd.randint(0, 60))
        for _ in range(rnd.choice((0, 0, 1, 2))):
            item = (rnd.choice(items)[1] or "").split()
            a = rnd.randint(0, len(item))
            body[rnd.randint(0, len(body)) :] = item[a : a + 15] + words(5)
        docs.append((i, rnd.choice((" ", ", ", "\n")).join(body), "own", i))
    docs += [(300, None, None, 1), (301, "", "a", 1), (7, "SINGLE", "repeated id", 1), (None, "null-id of THIS item", "a", 1),
             (302, " ".join(words(50_000)) + " null id of this item", "a", 1)]
    return docs, items


@pytest.mark.parametrize("block_words", [1 << 20, 250])
def test_leaks_match_a_plain_search(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    rows, item_rows = invented_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, hits string, n_words long")
    items = spark.createDataFrame(item_rows, "item_id long, text string")
    got = find_leaks(docs, items).collect()
    clean = remove_leaks(docs, items)
    assert clean.columns == docs.columns and len(got) == len(rows)
    kept = [tuple(r) for r in clean.collect()]
    by_row = {(r.row.doc_id, r.row.hits, r.row.n_words): r for r in got}
    n_clean = 0
    for doc_id, text, name, n in rows:
        r = by_row[doc_id, name, n]
        n_words, hit, ids = expected(text, item_rows)
        covered = [i for a, b in zip(r.hits[::2], r.hits[1::2]) for i in range(a, b)]
        assert (r.n_words, covered, set(r.item_ids), len(r.item_ids)) == (n_words, sorted(hit), ids, len(ids))
        assert ((doc_id, text, name, n) in kept) == (not hit)
        n_clean += not hit
    assert len(kept) == n_clean and 20 < n_clean < len(rows) - 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_leaks(docs, items).collect()] == [((1,), 2, [], [])]
    assert remove_leaks(docs, items).count() == 1
    assert find_leaks(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
