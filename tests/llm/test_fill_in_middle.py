import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from assay.llm.fill_in_middle import fill_in_middle, restored_text

SPLIT = {"character": r"(?s).", "word": r"^[\x20\x09-\x0D]+|[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "line": r"[^\n]*\n|[^\n]+$"}


def expected(doc_id, text, unit):
    text = text or ""
    pieces = re.findall(SPLIT[unit], text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(pieces) + 1) for x in h[:2])
    p, m, s = "".join(pieces[:a]), "".join(pieces[a:b]), "".join(pieces[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(pieces), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(pieces), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(pieces), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("unit", ["character", "word", "line"])
def test_examples_match_a_plain_cut_and_give_the_text_back(spark, unit):
    rnd = random.Random(5)
    parts = ["a", "é", "日", "😀", " ", "\n", "<", "P", ">", "word", "\r", " ", "<S", "M>"]
    rows = [(i, "".join(rnd.choices(parts, k=rnd.randint(0, 40))), 1) for i in range(600)]
    rows += [(None, "no id", 1), (7, None, 1), (8, "", 1), (9, "é x\n" * 200_000, 1), (9, "same id", 1), (10, "a<M>b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output long")
    got = fill_in_middle(docs, unit).withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r, (doc_id, text, _) in zip(got, rows):
        assert (r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (doc_id, *expected(doc_id, text, unit))
        assert r.back == (text or "")


def test_empty_table_and_unknown_unit(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert fill_in_middle(docs).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle(docs, "page")
