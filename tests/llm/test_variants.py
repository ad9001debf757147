"""Spelling variants, addresses and reordered texts, against plain versions over small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from stockpulse.llm import bloom, fill_middle, spelling, url_filter

RULES = [("com", "/", "allow"), ("b.com", "/en/", "block"), ("a.b.com", "/en/", "allow"), ("net", "/e", "block"), ("net", "/e", "allow")]
PAGES = "id bigint, url string, host string, verdict string"


def test_filter_finds_all_and_little_else(spark):
    keys = spark.range(20_000).selectExpr("id * 7919 AS key")
    blocks = bloom.filled(keys)
    assert len(bloom.found(blocks, np.arange(20_000) * 7919)) == 20_000
    assert len(bloom.found(blocks, -1 - np.arange(100_000))) < 1_000
    assert len(bloom.found(bloom.filled(keys.limit(0)), np.arange(100))) == 0


def plain_verdict(url: str | None, listed: set[str]) -> tuple:
    after = (url or "").split("://", 1)
    host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", after[1], re.DOTALL).groups() if len(after) == 2 else ("", "")
    host = host.lower()
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    if fits:
        rule = max(fits, key=lambda r: (len(r[0] + r[1]), r[0].count("."), r[2]))
        return host, path, rule[0] + rule[1], rule[2]
    return host, path, None, "block" if (host.removeprefix("www.") + path.rstrip("/")) in listed else "allow"


def test_addresses_are_judged_as_by_a_plain_search(spark):
    rng = random.Random(3)
    hosts = ["com", "b.com", "A.b.com", "x.a.b.COM", "ab.com", "c.net", "net", "www.spam.org", "spam.org", ""]
    paths = ["", "/", "/en/", "/en", "/en/1.html", "/e/2", "/x/", "//"]
    urls = [f"{rng.choice(['http', 'https'])}://{h}{p}{q}" for h in hosts for p in paths for q in ("", "?a=/en/", "#x://y")]
    urls += [None, "", "no host", "http://" + "a." * 5_000 + "com/" + "x/" * 5_000, "http://net/e\n1", *urls[:5]]
    pages = spark.createDataFrame([(i, url, "clash", "clash") for i, url in enumerate(urls)], PAGES)
    rules = spark.createDataFrame(RULES + [(None, "/", "block")], "host string, path string, verdict string")
    listed = spark.createDataFrame([("https://www.spam.org/x?q=1",), ("http://spam.org:80/",), (None,)], "url string")
    got = {r.page.id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged(pages, rules, listed).collect()}
    want = {i: plain_verdict(url, {"spam.org/x", "spam.org"}) for i, url in enumerate(urls)}
    assert got == want
    kept = url_filter.allowed_pages(pages, rules, listed)
    assert kept.columns == pages.columns and kept.count() == sum(w[3] == "allow" for w in want.values())
    assert url_filter.judged(pages.limit(0), rules, listed).count() == 0
    alone = url_filter.judged(pages, rules.limit(0), listed.limit(0))
    assert {r.verdict for r in alone.collect()} == {"allow"} and alone.count() == len(urls)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spellings_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE_CHARS", 5)  # also cut within words
    rng = random.Random(5)
    words = {"".join(rng.choice("abié") for _ in range(rng.choice((6, 7, 7, 8, 9)))) for _ in range(400)}
    count = {w: rng.choice((1, 2, 2, 3, 20, 25, 300)) for w in sorted(words)}
    count |= {"followi": 2, "followin": 20, "following": 300, "followingz": 3_000, "z" * 300: 2, "z" * 301: 20}
    rows = spark.createDataFrame(list(count.items()), "word string, times int").selectExpr("explode(array_repeat(word, times)) AS word")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spellings(rows).collect()}
    count = {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}
    near = {a: [b for b in count if abs(len(a) - len(b)) < 2 and a != b and one_edit(a, b)] for a in count}
    best = {a: min(others, key=lambda b: (-count[b], b)) for a, others in near.items() if others}
    form = {a: b for a, b in best.items() if count[b] >= 10 * count[a]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    assert got == {a: (n, len(near[a]), form.get(a), count.get(form.get(a)), root(a)) for a, n in count.items()}
    assert any(form.get(b) for b in form.values()), "no form has a form itself"


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "Été ÉTÉ x9y"), (None, "ab-ab")], "doc_id bigint, text string")
    got = Counter((r.doc_id, r.run) for r in spelling.runs(docs).collect())
    assert got == {(3, "Été"): 1, (3, "ÉtÉ"): 1, (3, "x"): 1, (3, "y"): 1, (None, "ab"): 2}
    assert spelling.spellings(spelling.runs(docs).selectExpr("run AS word")).count() == 0
    long = spark.createDataFrame([("z" * 30_000,)] * 2 + [("z" * 30_001,)] * 20 + [(None,)], "word string")
    assert {(len(r.word), len(r.root)) for r in spelling.spellings(long).collect()} == {(30_000, 30_001), (30_001, 30_001)}


def test_reordered_texts_come_back(spark):
    texts = [None, "", " ", "word", "one <S> two", "<P", "a\nb  c" * 50, "é9" * 200_000, "x" * 300_000, "fin<"]
    rows = [(i % 40 or None, texts[i % len(texts)], "clash", 1) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, output string, n int")
    made = fill_middle.with_gaps(docs)
    got = made.withColumn("restored", fill_middle.restored(made.output, made.form)).collect()
    assert Counter((r.doc.doc_id, r.doc.text) for r in got) == Counter(row[:2] for row in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        text = r.doc.text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        assert (r.restored, r.n) == (text, len(units))
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None and r.middle_chars is None
            continue
        cuts = fill_middle.draws(r.doc.doc_id, 1)[:2]
        start, end = (sum(map(len, units[:cut])) for cut in sorted(c % (len(units) + 1) for c in cuts))
        assert (r.prefix_chars, r.middle_chars) == (start, end - start)
        prefix, middle, suffix = text[:start], text[start:end], text[end:]
        parts = {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}
        assert r.output == parts[r.form]
    assert fill_middle.with_gaps(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["<P>", "a<M>", "<S><S>"])
def test_texts_with_a_sentinel_stay_plain(text):
    assert fill_middle.reordered(text, [1, 2, 0, 0])[1:3] == ("plain", text)
