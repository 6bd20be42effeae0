import math
import re

import numpy as np
import pytest

from assay.plans import translation as tr
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parallel_text_read_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(tr.parallel_text_read(spark, d), duck(d, tr.PARALLEL_TEXT_READ_SQL))


def _expected(words, cos, farthest=False):
    out = {}
    for i, w in enumerate(words):
        cand = [(round(cos[i, j], 9), words[j]) for j in range(len(words)) if j != i]
        cand.sort(key=lambda x: (x[0] if farthest else -x[0], x[1]))
        out[w] = [c for _, c in cand[:10]]
    return out


def _words(s, filters):
    for ch in filters:
        s = s.replace(ch, " ")
    return [w for w in s.lower().split(" ") if w]


def test_word_index_and_examples(spark, sf001):
    pairs = tr.parallel_text_read(spark, sf001).toPandas().sort_values("line_no")
    counts, first = {}, {}
    for ln, src in zip(pairs.line_no, pairs.source):
        for p, w in enumerate(_words(src.lower(), tr.SOURCE_FILTERS)):
            counts[w] = counts.get(w, 0) + 1
            first.setdefault(w, (ln, p))
    order = sorted(counts, key=lambda w: (-counts[w], first[w]))
    limit = int(0.8 * len(order))
    exp = {w: i + 1 for i, w in enumerate(order) if i + 1 < limit}
    got = {r.word: r.id for r in tr.source_word_index(spark, sf001).collect()}
    assert got == exp
    ex = tr.translation_examples(spark, sf001).toPandas().set_index("line_no")
    enc = {ln: [exp[w] for w in _words(s.lower(), tr.SOURCE_FILTERS) if w in exp]
           for ln, s in zip(pairs.line_no, pairs.source)}
    L = max(len(v) for v in enc.values())
    for ln, ids in list(enc.items())[:50]:
        assert list(ex.loc[ln, "encoder_input"]) == [0] * (L - len(ids)) + ids
    lens = {len(v) for v in ex.decoder_input} | {len(v) for v in ex.decoder_target}
    assert len(lens) == 1
    # The input starts with one mark and the target ends with another; between them are the same words.
    starts, ends = set(), set()
    for a, b in zip(ex.decoder_input, ex.decoder_target):
        a, b = [i for i in a if i], [i for i in b if i]
        assert a[1:] == b[:-1]
        starts.add(a[0])
        ends.add(b[-1])
    assert len(starts) == len(ends) == 1 and starts != ends


def test_sentence_translation_matches_a_plain_computation(spark, sf001):
    from collections import Counter, defaultdict
    pairs = tr.parallel_text_read(spark, sf001).toPandas().sort_values("line_no")
    sides = []
    for texts, filters in (([pairs.source], tr.SOURCE_FILTERS), (["<sos> " + pairs.target, pairs.target + " <eos>"], tr.TARGET_FILTERS)):
        counts = Counter(w for t in texts for s in t for w in _words(s.lower(), filters))  # ties keep the order of appearance
        ranked = [w for w, _ in counts.most_common()]
        ids = {w: i + 1 for i, w in enumerate(ranked) if i + 1 < int(0.8 * len(ranked)) and w not in ("<sos>", "<eos>")}
        plain = pairs.source if filters == tr.SOURCE_FILTERS else pairs.target
        sides.append((ids, [[ids[w] for w in _words(s.lower(), filters) if w in ids] for s in plain]))
    (_, source), (target_ids, target) = sides
    n_train = len(pairs) - math.ceil(0.2 * len(pairs))
    t = defaultdict(lambda: 1.0)
    for _ in range(10):
        shares, totals = defaultdict(float), defaultdict(float)
        for ss, fs in zip(source[:n_train], target[:n_train]):
            for f in fs:
                whole = sum(t[f, s] for s in ss)
                for s in ss:
                    shares[f, s] += t[f, s] / whole
                    totals[s] += t[f, s] / whole
        t = {k: v / totals[k[1]] for k, v in shares.items()}
    best = {}
    for (f, s), v in t.items():
        best[s] = min(best.get(s, (0, 0)), (-round(v, 9), f))
    word = {i: w for w, i in target_ids.items()}
    got = {r.line_no: (r.source, r.translation, r.expected) for r in tr.sentence_translation(spark, sf001).collect()}
    want = {ln: (text, " ".join(word[best[s][1]] for s in ss if s in best), " ".join(word[f] for f in fs))
            for ln, text, ss, fs in list(zip(pairs.line_no, pairs.source, source, target))[n_train:]}
    assert got == want
