"""The licence scan against a plain search through each text."""

from __future__ import annotations

import re
from collections import Counter

from crashlens.llm import licenses
from crashlens.llm.tables import corpus_table


def plain_scan(text, containment=0.9):
    words = [w for w in re.split(licenses.NOT_WORD, "".join(c.lower() if c.isascii() else c for c in text or "")) if w]
    places, labels = [], set()
    for phrase, label in licenses.PHRASES.items():
        phrase = phrase.split()
        found = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        places += found
        labels |= {label} if found else set()
    notices = [(label, licenses.template_words(t)) for label, t in licenses.NOTICES.items()]
    half = max(len(t) for _, t in notices)
    named, score = set(labels), float(bool(labels))
    for start in range(0, len(words), half):
        block = set(words[start : start + 2 * half])
        for label, template in notices:
            share = len(block & set(template)) / len(set(template))
            if share >= containment:
                named.add(label)
                score = max(score, share)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)),
            ",".join(sorted(named)), round(score, 9))


def check(documents):
    expected = Counter((r.doc_id, *plain_scan(r.text)) for r in documents.collect())
    assert Counter((*r[:-1], round(r.score, 9)) for r in licenses.scan_licenses(documents).collect()) == expected
    return expected


def test_scan_of_a_corpus(spark, sf001):
    expected = check(corpus_table(spark, sf001, "documents"))
    assert {"gpl", "apache", "cc-by", "mit"} <= {label for row in expected for label in row[5].split(",")}


def test_scan_of_odd_rows(spark, odd_documents, no_documents):
    check(odd_documents)
    assert licenses.scan_licenses(no_documents).count() == 0
    filler = " ".join(f"w{i}" for i in range(29))
    texts = [
        "MIT-License; mit license", f"{filler} Apache\nLicense {filler} cc-by", "the cc by cc by", "licensemit license mit",
        " ".join([filler] * 9) + " gnu general public license", "GNU general license public", "École MIT LİCENSE", "license " * 500,
        "mit license " * 100, "Permission is hereby granted free of charge to any person who gets a copy of this software " + licenses.NOTICES["mit-notice"],
    ]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(1, texts[1], "clash", 1), (None, texts[0], "clash", 1)]
    check(spark.createDataFrame(rows, "doc_id long, text string, word string, row int"))


def test_the_plan_runs_on_expressions_only(spark, sf0001):
    plan = licenses.scan_licenses(corpus_table(spark, sf0001, "documents"))._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas", "Cartesian"))
