"""The filter audit against running every order of filters one by one."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from feedline.llm import filter_audit

DOCS = "doc_id long, text string, lang string, mask int"
LABELS = "doc_id long, quality int, toxic int, lang string"


def failures(text, first, doc_id):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
             re.search("[#$%&*|]", text), first[text] < doc_id]
    return "".join(x for x, fails in zip("ABCDE", tests) if fails)


def by_brute_force(docs, labels):
    first = {}
    for doc_id, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    marks = {doc_id: (quality, toxic) for doc_id, quality, toxic, _ in labels}
    rows = [(lang or "", failures(text or "", first, i), *marks.get(i, (0, 0))) for i, text, lang, _ in docs]
    steps, total = {}, Counter()
    for part in {r[0] for r in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [r for r in rows if r[0] == part]
            for step, x in enumerate(order, 1):
                gone = [r for r in left if x in r[1]]
                left = [r for r in left if x not in r[1]]
                fail = [r for r in rows if r[0] == part and x in r[1]]
                steps[part, order, step] = [len(left), len(gone), len(fail) - len(gone), sum(r[1] == x for r in fail),
                                            sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)]
                total[part, x] += len(gone)
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in steps.items()}


def test_every_order_matches_brute_force(spark):
    many = " ".join(f"w{i}" for i in range(120))
    texts = ["", None, "short", "SHORT", many, many, many + " #", many.upper(), "a b " * 80, "A| B " * 80, many, "short", "\x0b\x0c " * 9,
             " ".join(f"w{i % 96}" for i in range(120)), "é" * 9 + "A", "é" * 8 + "AA"]
    docs = [(i, t, ["en", None, "", "de"][i % 4], 1) for i, t in enumerate(texts * 3)]
    labels = [(i, i % 2, None if i % 5 == 0 else i % 3 % 2, "xx") for i in range(0, 48, 2)]
    got = filter_audit.audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == by_brute_force(docs, labels)


def test_missing_and_repeated_ids(spark):
    """A NULL id is the largest, and one of the rows that repeat an id passes the filter of copies."""
    docs = [(None, "same", "en", 1), (2, "same", "en", 1), (2, "same", "en", 1)]
    labels = [(2, 0, 1, ""), (2, 1, None, ""), (None, 1, 1, "")]
    got = filter_audit.audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    row = got.where("filter_order = 'EABCD' and step = 1").first()
    assert (row.kept, row.removed, row.good_lost, row.toxic_lost) == (1, 2, 1, 1)


def test_no_documents(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).collect() == []
