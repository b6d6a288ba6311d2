"""URL rules, filter audits and spelling variants against brute-force versions, on small rows built here."""

from __future__ import annotations

import collections
import itertools
import random
import re

import pytest

from reelscope.llm import filter_audit, spelling, urls

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com", "block"), ("a.com/*/x^", "allow"), ("*ads*", "block")]


def _judged(spark, rows, rules=RULES, patterns=(("*^casino^", "block"),)):
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string, `a.b` int")
    kinds = "rule string, verdict string"
    return urls.judge_urls(pages, spark.createDataFrame(rules, kinds), spark.createDataFrame(list(patterns), kinds)).collect()


@pytest.mark.parametrize(
    "url,host,path,rule,verdict",
    [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://WWW.Example.ORG/es/a?q=/en/1#x", "www.example.org", "/es/a", "example.org/es/", "block"),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://b.com?x", "b.com", "", "com", "block"),
        ("http://b.com.net/", "b.com.net", "/", None, "allow"),
        ("http://a.com/1/2/x-y", "a.com", "/1/2/x-y", "a.com/*/x^", "allow"),
        ("http://a.com/1/xy", "a.com", "/1/xy", "com", "block"),
        ("http://c.net/myads1", "c.net", "/myads1", "*ads*", "block"),
        ("http://big-casino.net", "big-casino.net", "", None, "block"),
        ("http://casinos.net/" + "a/" * 5000, "casinos.net", "/" + "a/" * 5000, None, "allow"),
    ],
)
def test_url_rules(spark, url, host, path, rule, verdict):
    assert [tuple(r[:6]) for r in _judged(spark, [(1, url, "kept out", 0)])] == [(1, url, host, path, rule, verdict)]


def test_urls_repeated_rows_and_empty_tables(spark):
    rows = [(1, "http://a.org/", "", 0)] * 3 + [(None, None, None, None)] * 2
    assert sorted(r["verdict"] for r in _judged(spark, rows)) == ["allow"] * 5
    assert _judged(spark, []) == []
    assert {r["verdict"] for r in _judged(spark, rows, rules=[], patterns=[])} == {"allow"}


def test_rules_are_filed_by_their_rarest_whole_word(spark):
    rules = spark.createDataFrame([("example.org/en/1", "block", True), ("*ads*", "block", False)], "rule string, verdict string, site boolean")
    words = spark.createDataFrame([(w,) for w in ("example org en", "example org", "org 1") for w in w.split()], "word string")
    filed = urls.filed_by_rarest_word(urls.compiled_rules(rules), words).collect()
    assert {r["rule"]: r["word"] for r in filed} == {"example.org/en/1": "en", "*ads*": ""}


def _audit_by_hand(docs, labels):
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    found = collections.defaultdict(lambda: [0] * 6)
    overall = collections.Counter()
    for i, text, source in docs:
        text, part = text or "", source or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and first[text] < i,
        }
        good, toxic = labels.get(i, (0, 0))
        for order in map("".join, itertools.permutations("ABCDE")):
            removed = next((k for k, f in enumerate(order) if fails[f]), 5)
            for k, f in enumerate(order):
                row = found[part, order, k + 1]
                changes = [k < removed, k == removed, fails[f] and removed < k, fails[f] and sum(fails.values()) == 1]
                changes += [k == removed and good == 1, k == removed and toxic == 1]
                found[part, order, k + 1] = [a + b for a, b in zip(row, changes)]
            if removed < 5:
                overall[part, order[removed]] += 1
    return {(p, o, k, *v, overall[p, o[k - 1]]) for (p, o, k), v in found.items()}


def test_filter_audit(spark):
    rng = random.Random(4)
    vocabulary = "red green blue stone RIVER cloud paper #1 été wood salt sand light dark".split()
    docs = [(i, " ".join(rng.choices(vocabulary[: rng.choice([8, 14])] + [f"w{k}" for k in range(60)], k=rng.choice([5, 60, 80]))), rng.choice(["a", "b", None])) for i in range(40)]
    docs += [(100 + i, docs[i % 3][1], "b") for i in range(9)] + [(200, None, ""), (201, "", "a"), (202, "x " * 9000, "c"), (None, docs[0][1], "a"), docs[5]]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 110, 2)}
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, part int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(filter_audit.failure_counts(table, marks)).collect()
    assert len(found) == 4 * 600 and {tuple(r) for r in found} == _audit_by_hand(docs, labels)
    assert filter_audit.audit_filters(filter_audit.failure_counts(table.limit(0), marks)).count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    cut = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[cut + (len(a) == len(b)) :] == b[cut + 1 :]


def test_spelling_variants(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("aabcdeé", k=rng.randint(6, 9))) for _ in range(60)]
    for w in list(words):
        at = rng.randrange(len(w))
        words += [w[:at] + w[at + 1 :], w[:at] + rng.choice("abé") + w[at:], w[:at] + "c" + w[at + 1 :], w[::-1]]
    counts = collections.Counter({w: rng.choice([1, 2, 3, 25, 300]) for w in words})
    counts |= {"xylophone": 300, "xylophon": 25, "xylopho": 2}
    texts = [" ".join([w] * n) for w, n in counts.items()] + [None, "", "12 ÉTÉéééé ÉTÉéééé", "Z" * 5000 + "-" + "z" * 5000]
    counts |= {"ÉtÉéééé": 2, "z" * 5000: 2}
    n = {w: c for w, c in counts.items() if len(w) >= 7 and c > 1}
    near = {w: [x for x in n if _one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: x for w, x in best.items() if n[x] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    found = spelling.spelling_variants(spark.createDataFrame([(t, "x") for t in texts], "text string, word string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n), key=str)
    assert any(form[w] in form for w in form)
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
