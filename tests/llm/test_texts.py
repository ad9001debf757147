"""Operators on texts, against plain re-implementations over small made-up rows.

``ODD`` holds null, empty, white, repeated, very long and clashing rows.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from stockpulse.llm import decontamination, language, mixing, personal_data, quality, repeats, simhash, token_counts, token_files
from stockpulse.llm.graphs import connected_components

LINE = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix potions near the old mill"
ODD = [
    (1, None, None, "a"),
    (2, "", "s", None),
    (3, " \n\t ", "s", "a"),
    (4, LINE, "s", "a"),
    (5, LINE, "t", "a"),
    (5, LINE, "t", "a"),
    (6, "Préface: " + LINE + " — fin.", None, "b"),
    (7, "word " * 30_000, "t", "b"),
    (8, "x" * 70_000, "t", "b"),
    (None, LINE, "s", "b"),
]
COLUMNS = "doc_id bigint, text string, source string, size string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_round_trip(spark, odd, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rows = token_files.tokenized_documents(odd).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 5, 6, 7, 8]
    place, texts = 0, {doc_id: text for doc_id, text, *_ in ODD}
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (place, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        place += len(ids)
    assert token_files.tokenized_documents(empty).count() == 0


def test_texts_are_encoded_as_in_one_piece(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "KNOWN_WORDS", 3)
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        saved = file.read()
    tokenizer, words = Tokenizer.from_str(saved), token_files.WordIds(saved)
    letters = st.sampled_from(" \n\t\x1c\x85\xa0\u2003'’.,-½²1٣aBéßñ漢字🙂") | st.characters(exclude_categories=["Cs"])
    pieces = st.sampled_from(["don't", " the", "<|endoftext|>", " a <|endoftext|> b", "  ", "é"]) | st.text(letters, max_size=9)

    @given(st.lists(pieces, max_size=9).map("".join))
    @settings(max_examples=400, deadline=None)
    def check(text):
        assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids

    check()
    assert len(tokenizer.encode("a <|endoftext|> b", add_special_tokens=False).ids) == 4


def test_punctuation_after_words_is_encoded_once():
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        words = token_files.WordIds(file.read())
    words.encode("Some words, others, more, and again, others.")
    assert words.tail_ids.cache_info().misses == 2


@pytest.mark.parametrize(
    "parts", [[""], ["a", "b\nc", "d"], ["a  b", "c"], ["a \n b", "c"], ["a\n b", "c"], ["a\u3000 b", "c"], ["é\x1c b", "c"]]
)
def test_texts_are_cut_between_words_only(parts):
    assert token_files.cut_at_spaces(" ".join(parts)) == parts


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), min_size=1, max_size=200))
@settings(max_examples=60, deadline=None)
def test_packed_ids_come_back(ids):
    assert token_files.unpack(*token_files.pack(np.array(ids, "<u4")), len(ids)).tolist() == ids


def test_four_byte_ranks_decode():
    ids = np.arange(70_000, dtype="<u4")
    assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


def test_token_counts_are_least_cost(odd, empty):
    costs = token_counts.piece_costs(vocabulary("byte_bpe_50k.tiktoken"))

    def fewest(word: bytes) -> int:
        best = [0]
        for end in range(1, len(word) + 1):
            best.append(min(best[i] + costs[word[i:end]] for i in range(end) if costs.get(word[i:end])))
        return best[-1] % token_counts.TOKEN_UNIT

    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(odd, vocabulary("byte_bpe_50k.tiktoken")).collect()}
    words = LINE.split(" ")
    assert got[4] == sum(fewest((" " * (i > 0) + w).encode()) for i, w in enumerate(words))
    assert got[1] == got[2] == 0 and got[8] > 0
    assert token_counts.count_tokens(empty, vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def test_quality_measures(odd, empty):
    rows = {r.doc.doc_id: r for r in quality.judged(odd, keep=("doc_id",)).collect()}
    assert tuple(rows[4][m] for m in quality.MEASURES) == (19, len(LINE.replace(" ", "")), 0, 0, 0)
    assert rows[7].n_repeat_words == 30_000 and rows[7].base_failed and not rows[7].kept
    assert rows[1].n_words == 0 and rows[1].base_failed
    assert rows[6].n_words == 22 and rows[6].kept
    assert quality.judged(empty).count() == 0
    assert quality.good_documents(odd).columns == odd.columns


@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=40))
@settings(max_examples=100, deadline=None)
def test_repeated_words_match_windows(words):
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(8)}
    assert quality.repeated_words(words) == len(covered)


def test_bad_host_takes_its_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, "junk", "bad") for i in range(50)] + [(50, good, "bad")] + [(100 + i, f"{good} {i}", f"h{i % 3}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = {r.doc_id for r in quality.good_documents(docs).collect()}
    assert kept == set(range(100, 160))
    judged = quality.judged(docs, keep=("doc_id",)).drop("host_rate")
    hosts = spark.createDataFrame([("bad", 0.9), ("h0", 0.1)], "host string, host_rate double")
    by_shuffle = quality.with_host_rates(judged, hosts, most_broadcast=0)
    assert sorted(by_shuffle.groupBy("host_rate").count().collect(), key=str) == sorted(
        quality.with_host_rates(judged, hosts).groupBy("host_rate").count().collect(), key=str
    )


def test_hosts_that_differ_by_chance_get_the_mean(spark):
    # Made-up verdicts: 10,000 hosts with one document each, 30% of which fail, and two larger hosts.
    chance = spark.range(10_000).selectExpr("concat('h', id) AS host", "id % 10 < 3 AS failed")
    rates = [r.shrunk_rate for r in quality.host_rates(chance).collect()]
    assert np.allclose(rates, 0.3)
    larger = spark.range(400).selectExpr("if(id < 200, 'junk', 'fine') AS host", "id < 200 AS failed")
    by_host = {r.host: r.shrunk_rate for r in quality.host_rates(chance.unionByName(larger)).collect()}
    assert by_host["junk"] > 0.95 and by_host["fine"] < 0.05


def test_symbols_and_repeated_lines_are_counted():
    text = "a #b\n\nx & y\n \na #b\nx & y\na #b\n"
    assert quality.measure(text) == (12, 15, 5, 3, 0)


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(words)
    hashes = [xxhash.xxh64(" ".join(run).encode(), seed=42).intdigest() for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@given(st.text(st.sampled_from("aBÉ \n\u00a0\x1c"), max_size=60))
@settings(max_examples=200, deadline=None)
def test_fingerprints_match_plain_counts(text):
    assert simhash.fingerprint(simhash.shingle_hashes(text)) == plain_fingerprint(text)


def test_one_row_of_each_group_stays(spark):
    other = " ".join(f"w{i}" for i in range(40))
    rows = [(1, LINE, "a"), (2, LINE, "b"), (2, other, "c"), (3, other, "d"), (4, other[:90], "e"), (4, other[:90], "e"), (None, LINE, "f")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, copy_id string")
    kept = sorted(simhash.without_near_copies(docs).collect())
    assert [(r.doc_id, r.copy_id) for r in kept] == [(1, "a"), (2, "c"), (4, "e")]


def test_buckets_are_read_whole():
    keys = np.repeat(np.arange(25), [3, 40, 1, 1, 7] + [4] * 20)
    table = pa.table({"mask": np.zeros(132, np.int64), "key": keys})
    parts = [t.column("key").to_pylist() for t in simhash.whole_buckets(table.to_batches(max_chunksize=4), rows=8)]
    assert sum(parts, []) == keys.tolist() and len(parts) > 5
    assert sum(len(set(part)) for part in parts) == 25


def test_near_copies_match_all_pairs(spark, odd, empty):
    random = np.random.default_rng(3)
    base = random.integers(0, 1 << 62, 20)
    prints = {int(b) ^ sum(1 << int(k) for k in random.integers(0, 64, random.integers(0, 5))) for b in base for _ in range(30)}
    signed = [(p - (1 << 64) if p >= 1 << 63 else p,) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint bigint"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    root = {p: p for (p,) in signed}
    for a in root:
        for b in root:
            if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    size = Counter(root.values())
    assert got == {k: v for k, v in root.items() if size[v] > 1}
    classes = {r.doc_id: r.component_id for r in simhash.near_copies(odd).collect()}
    assert classes[1] == classes[2] == classes[3] == 1 and classes[5] == 4
    assert simhash.near_copies(empty).count() == 0


def test_leaks_within_the_edit_budget(spark, odd, empty):
    item = LINE[:90]
    edited = item.replace("quick", "quikc").replace("lazy", "lzy")
    docs = spark.createDataFrame(
        [(1, f"zzz {edited.upper()} yyy"), (2, item[:60] + " entirely different ending of it"), (3, None), (4, f"a\n{item}")],
        "doc_id bigint, text string",
    )
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id bigint, text string")
    assert sorted(map(tuple, decontamination.benchmark_leaks(docs, benchmark).collect())) == [(1, 7, 3), (4, 7, 0)]
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {2, 3}
    assert decontamination.benchmark_leaks(odd, benchmark.where("item_id = 9")).count() == 0
    assert decontamination.benchmark_leaks(empty, benchmark).count() == 0


def test_leaks_equal_a_plain_edit_distance_search(spark):
    """Made-up texts of few letters around edited items, each searched with the whole table of edit distances."""
    random = np.random.default_rng(11)

    def letters(count: int) -> str:
        return "".join(random.choice(list("abcdefgh "), count))

    items = [" ".join(letters(size).split()) for size in (40, 64, 90, 120, 180)]
    texts = []
    for number in range(60):
        chars = list(items[number % 5])
        for place in random.choice(len(chars), number % 20, replace=False):
            chars[place] = random.choice(["", "x", chars[place] + "y"])
        texts.append(letters(80) + "".join(chars) + letters(50))

    def fewest_edits(item: str, text: str) -> int:
        row = [0] * (len(text) + 1)
        for i, char in enumerate(item, 1):
            before, row = row, [i]
            for j, other in enumerate(text, 1):
                row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (char != other)))
        return min(row)

    want = set()
    for doc, text in enumerate(texts):
        for number, item in enumerate(items):
            budget = max(0, min(int(len(item) * decontamination.EDIT_RATE), (len(item) - decontamination.Q) // decontamination.Q))
            edits = fewest_edits(item, " ".join(text.split()))
            if edits <= budget:
                want.add((doc, number, edits))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    assert set(map(tuple, decontamination.benchmark_leaks(docs, benchmark).collect())) == want
    assert 20 < len(want) < 60


def test_long_runs_of_one_character_are_searched(spark):
    item = "-" * 40 + " the rest of the question"
    docs = spark.createDataFrame([(1, "-" * 200_000), (2, "-" * 50_000 + " the rest of the question")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, item + str(i)) for i in range(3)], "item_id bigint, text string")
    assert {r.doc_id for r in decontamination.benchmark_leaks(docs, benchmark).collect()} == {2}


def test_copies_are_one_training_excerpt(spark):
    rows = [(f"text number {n}", lang) for n in range(8) for lang in ("en", "de") for _ in range(20)]
    got = language.training_excerpts(spark.createDataFrame(rows, "text string, lang string"), excerpts=5).collect()
    assert len(got) == len(set(got)) == 10 and Counter(row.lang for row in got) == {"en": 5, "de": 5}


def test_long_quotes_of_an_item_are_found(spark):
    # Made-up words, so that no part of the item recurs by chance.
    random = np.random.default_rng(5)
    item, other = (" ".join("".join(random.choice(list("abcdefghij"), 6)) for _ in range(60))[:300] for _ in range(2))
    texts = [item, other + item[:250], item[30:280] + other, other + item[50:] + other, item[:120] + other, other]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    assert sorted(map(tuple, decontamination.benchmark_leaks(docs, benchmark).collect())) == [(i, 1, 0) for i in range(4)]


def test_short_items_are_found(spark):
    docs = spark.createDataFrame(
        [(1, "So:  What is\n2 + 2? Four."), (2, "a concatenation"), (3, "the cat, again"), (4, "cat"), (5, "what was 2 - 2")],
        "doc_id bigint, text string",
    )
    benchmark = spark.createDataFrame([(1, "What is 2 + 2?"), (2, "Cat"), (3, " "), (4, "cat")], "item_id bigint, text string")
    leaks = [(1, 1, 0), (3, 2, 0), (3, 4, 0), (4, 2, 0), (4, 4, 0)]
    assert sorted(map(tuple, decontamination.benchmark_leaks(docs, benchmark).collect())) == leaks
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {2, 5}


def test_targets_are_reshared(spark, odd, empty):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 100), ("c", 0)], "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 1665 words; a and null stop at 20 and 200, c at 0, so b takes the rest.
    assert got == {"a": 20.0, "b": 1445.0, None: 200.0, "c": 0.0}
    rows = mixing.mix_copies(odd).collect()
    assert len(rows) == len(ODD) and all(0 <= r.copies <= 2 for r in rows)
    assert mixing.mixed(odd).columns == odd.columns
    assert mixing.mix_copies(empty).count() == 0


def test_copies_match_a_plain_walk_along_the_line(spark):
    random = np.random.default_rng(5)
    rows = [(i, "w " * int(n), f"s{i % 3}") for i, n in enumerate(random.integers(1, 60, 300))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix_copies(docs).collect()
    for source, copies in {r.doc.source: [x for x in got if x.doc.source == r.doc.source] for r in got}.items():
        each, place, expected = copies[0].target / copies[0].source_size, 0.0, {}
        offset = spark.range(1).selectExpr(f"pmod(xxhash64('={source}', 0), 1048576) / 1048576D").first()[0]
        for size, doc_id in sorted((r.size, r.doc.doc_id) for r in copies):  # one block, so sizes go up
            expected[doc_id] = int(offset + place + each) - int(offset + place)
            place += each
        assert sum(r.copies != expected[r.doc.doc_id] for r in copies) == 0
        assert abs(sum(r.size * r.copies for r in copies) - copies[0].target) <= 60


def test_passages_of_earlier_documents_go(spark, odd, empty):
    rows = {(r.doc_id, r.n_bytes): r for r in repeats.without_repeats(odd).collect()}
    size = len(LINE)
    assert bytes(rows[4, size].kept) == LINE.encode() and rows[5, size].n_removed == size
    around = "Préface:  — fin.".encode()
    assert bytes(rows[6, size + len(around)].kept) == around and rows[6, size + len(around)].n_spans == 1
    assert rows[7, 150_000].n_removed == rows[8, 70_000].n_removed == 0 and rows[None, size].n_removed == 0
    assert repeats.without_repeats(empty).count() == 0


def test_passages_match_a_plain_search(spark):
    # Made-up texts of pieces from a few passages, so that repeats overlap, nest and recur within a text.
    random = np.random.default_rng(3)
    passages = ["".join(random.choice(list("ab \u00e9"), 300)) for _ in range(4)] + ["ab" * 150]
    texts = []
    for _ in range(60):
        cuts = [(random.integers(5), *sorted(random.integers(0, 300, 2))) for _ in range(random.integers(1, 6))]
        texts.append("-".join(passages[which][low:high] for which, low, high in cuts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()}
    earlier = set()
    for doc_id, text in enumerate(texts):
        data = text.encode()
        strings = [data[i : i + repeats.LENGTH] for i in range(len(data) - repeats.LENGTH + 1)]
        gone = {i + k for i, string in enumerate(strings) if string in earlier for k in range(repeats.LENGTH)}
        kept = bytes(byte for i, byte in enumerate(data) if i not in gone)
        assert got[doc_id] == (len(gone), sum(i - 1 not in gone for i in gone), kept)
        earlier.update(strings)


def test_copies_of_a_passage_are_sent_once():
    line = np.frombuffer(LINE.encode(), np.uint8)

    def sent(copies: int) -> list[tuple]:
        share = repeats.Share.of(np.tile(line, copies), np.arange(1, copies + 1) * len(line), np.arange(copies) + 4, 3)
        return [(bucket, *(part.tolist() for part in repeats.unpack(content))) for bucket, content in share.packed()]

    assert sent(1) and sent(500) == sent(1)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str | None) -> str:
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(c) for c in match[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if (
                kind == "email"
                or kind == "ip" and all(int(part) <= 255 for part in match[0].split("."))
                or kind == "card" and 13 <= len(digits) <= 19 and luhn
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                found.append(f"{kind}:{match.start()}:{match.end()}")
    return ",".join(found)


def test_personal_data_matches_plain_patterns(spark, odd, empty):
    # Made-up identifiers; the card numbers are well-known test numbers.
    texts = [
        "a@b.com_x@y.org a@b 1.2.3.4.5.6.7.8 300.1.2.3 001.2.3.255 x@y..z@q.w",
        "+1 (499) 555-6503 4111 1111 1111 1111 4111-1111-1111-1112 é +12 ((( 5",
        "é😀 q@w.e 12",
        None,
    ]
    texts += [f"Please call me on +1 (499) 555-{6500 + i} or write" for i in range(12)]
    texts += ["You can call me on 499-555-7777 today.", "We met on 499-555-7777 days"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = personal_data.personal_data(docs)
    rows = spans.select("doc_id", personal_data.written(spans["base"]), personal_data.written(spans["learned"])).collect()
    assert {r[0]: r[1] for r in rows} == {i: plain_spans(t) for i, t in enumerate(texts)}
    assert {r[0]: r[2] for r in rows if r[2]} == {16: "phone:19:31"}
    assert personal_data.personal_data(odd).count() == len(ODD)
    assert personal_data.personal_data(empty).count() == 0


def test_trust_spreads_from_pattern_to_pattern(spark):
    # Made-up numbers.  One pattern reveals seven numbers; only with those is the second trusted, which reveals an eighth.
    local = [f"499-555-{7700 + i}" for i in range(20)]
    texts = [f"Please call me on +1 (499) 555-{6500 + i} or write" for i in range(70)]
    texts += [f"You may reach us at +1 (499) 555-{6500 + i} today" for i in range(20)]
    texts += [f"The part has code {number} in lists" for number in local]
    texts += [f"Please call me on {number} or write" for number in local[:7]]
    texts += [f"You may reach us at {number} today" for number in local[:8]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    learned = {r.doc_id for r in personal_data.personal_data(docs).where("size(learned) > 0").collect()}
    assert learned == set(range(110, 125))

    contexts = [("a", f"+{i}", 3) for i in range(90)] + [("a", n, None) for n in local[:9]]
    contexts += [("b", n, None) for n in local[:10]] + [("b", f"+{i}", 3) for i in range(5)]
    contexts += [("c", local[9], None)] + [("c", f"+{i}", 3) for i in range(9)] + [("d", n, None) for n in local[10:]]
    found = personal_data.learned_kinds(spark.createDataFrame(contexts, "pattern string, identifier string, kind int"))
    want = {("a", n) for n in local[:9]} | {("b", n) for n in local[:10]} | {("c", local[9])}
    assert {(r.pattern, r.identifier) for r in found.collect()} == want


def test_languages_of_held_out_documents(spark, odd, empty):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = docs.where(language.held_out(docs["doc_id"]))
    model = language.train_on(docs.where(~language.held_out(docs["doc_id"])))
    right = language.predict(held, model).join(held, "doc_id").where("lang = lang_pred").count()
    assert right >= 0.97 * held.count()
    rows = {r.doc_id: r for r in language.predict(odd, model).collect()}
    assert rows[1].lang_pred == rows[2].lang_pred == rows[3].lang_pred == "und" and rows[1].score == 0
    assert rows[4].lang_pred == "en" and 0.25 < rows[4].score <= 1
    signs = spark.createDataFrame([(1, "½ ² ① Ⅷ 7_")], "doc_id bigint, text string")
    assert language.predict(signs, model).first().lang_pred == "und"
    nothing = language.train_on(empty.selectExpr("text", "source AS lang"))
    assert {r.lang_pred for r in language.predict(odd, nothing).collect()} == {"und"}


def test_forward_backward_sums_over_all_paths():
    from itertools import product

    random = np.random.default_rng(1)
    scores, move = random.normal(size=(1, 4, 3)), random.normal(size=(3, 3))
    weights = {
        path: np.exp(sum(scores[0, t, s] for t, s in enumerate(path)) + sum(move[a, b] for a, b in zip(path, path[1:], strict=False)))
        for path in product(range(3), repeat=4)
    }
    got, joint = language.marginals(scores, move, np.array([4]))
    for t, s in product(range(4), range(3)):
        assert np.isclose(got[0, t, s], sum(w for p, w in weights.items() if p[t] == s) / sum(weights.values()))
    assert np.isclose(joint.sum(), 3)
