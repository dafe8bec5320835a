"""Corpus operators against plain Python, with odd rows that each test builds."""

import gzip
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hostpulse.llm import bpe, exact_dedup, fingerprints, jaccard_join, source_mixing, suffix_dedup, token_lengths, toxicity, url_filter, warc
from hostpulse.llm.components import connected_components
from hostpulse.llm.jobs import URL_RULES, fingerprint_stability_job, word_tokenizer

WORDS = [f"word{i}" for i in range(400)]
LONG = " ".join(WORDS)
# Made-up texts: copies, near copies, nulls, blanks, short texts and repeated rows.
TEXTS = [
    LONG, LONG, LONG.replace(" ", "\n"), LONG.replace("word7 ", "other "), LONG.upper(), None, "", " \t\n", "a b", "A  b", "a b c",
    " ".join(WORDS[:100]), "é " * 150, "ab" * 300, "x" + "ab" * 300, "İ ΟΔΟΣ 漢字 👍 <|endoftext|> it's", " ".join(reversed(WORDS)),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, copies string, root string"


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    rows = [(i, t, "en", None if i % 4 == 0 else f"s{i % 3}", 0, "extra", "extra", "extra") for i, t in enumerate(TEXTS)]
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    odd = [rows[3], (None, "no id", None, None, None, None, None, None)]
    spark.createDataFrame([*rows, *odd], SCHEMA).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_in(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_exact_duplicates(documents, empty):
    groups = {}
    for row in documents.collect():
        groups.setdefault("".join(words_in(row.text)), []).append(row)
    found = exact_dedup.duplicate_groups(documents).collect()
    assert len(found) == documents.count() and sum(r.kept for r in found) == len(groups)
    by_digest = {hashlib.sha256(text.encode()).hexdigest(): rows for text, rows in groups.items()}
    for row in found:
        rows = by_digest[row.text_sha256]
        assert row.group_size == len(rows)
        assert row.keep_id == min(rows, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id)).doc_id
    kept = exact_dedup.drop_copies(documents)
    assert kept.columns == documents.columns and kept.count() == len(groups)
    assert exact_dedup.duplicate_groups(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def test_source_mix(spark, empty):
    rows = [(i, "w " * (i % 7 + 1), "en", ["a", "b", "c", None][i % 4 if i % 5 else 0], 0, "", "", "") for i in range(2000)]
    documents = spark.createDataFrame([*rows, (5000, None, "", "blank", 0, "", "", "")], SCHEMA)
    weights = spark.createDataFrame([("a", 1.0), ("b", 5.0), ("c", 1.0), (None, 2.0), ("blank", 9.0)], "source string, weight double")
    mixed = source_mixing.mix_sources(documents, weights).collect()
    sizes = Counter()
    for row in mixed:
        sizes[row.source] += row.words
    open_, budget, targets = {"a": 1, "b": 5, "c": 1, None: 2}, 1.5 * sum(sizes.values()), {"blank": 0}
    while clamped := [s for s, w in open_.items() if budget * w / sum(open_.values()) >= 2 * sizes[s]]:
        for s in clamped:
            targets[s] = 2 * sizes[s]
            budget -= targets[s]
            del open_[s]
    targets |= {s: budget * w / sum(open_.values()) for s, w in open_.items()}
    taken = Counter()
    for row in mixed:
        taken[row.source] += row.words * row.copies
        assert row.copies <= 2 and row.source_words == sizes[row.source] and row.target == pytest.approx(targets[row.source])
    assert all(abs(taken[s] - targets[s]) <= 30 for s in targets)
    again = source_mixing.mix_sources(documents.repartition(5), weights)
    assert {r.doc_id: r.copies for r in again.collect()} == {r.doc_id: r.copies for r in mixed}
    repeated = source_mixing.repeat_copies(again)
    assert repeated.count() == sum(r.copies for r in mixed) and set(repeated.columns) == set(SCHEMA.replace(" long", "").replace(" string", "").split(", ")) - {"copies"}
    assert source_mixing.mix_sources(empty, weights).count() == 0


def test_tokens_equal_the_library(documents, empty):
    definition = word_tokenizer()
    library = Tokenizer.from_str(definition)
    encoded = bpe.encode_documents(documents, definition)
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for row in bpe.decode_documents(encoded, definition).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.text == library.decode(ids, skip_special_tokens=False)
    lengths = [r.n_tokens for r in encoded.collect()]
    histogram = token_lengths.length_histogram(documents, definition)
    for row in histogram.collect():
        assert row.truncated_tokens == sum(min(n, row.n_tokens) for n in lengths)
        assert row.at_least == sum(n >= row.n_tokens for n in lengths)
    assert token_lengths.tokens_within(histogram, 50).first().tokens == sum(min(n, 50) for n in lengths)
    assert token_lengths.length_histogram(empty, definition).count() == 0


def shingle_set(text):
    words = words_in(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_jaccard_components(documents, empty):
    rows = documents.where("doc_id is not null").collect()
    sets = {r.doc_id: shingle_set(r.text) for r in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_components(documents).collect()}
    assert {i: found[i] for i in sets} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert jaccard_join.drop_similar(documents).where("doc_id is not null").select("doc_id").distinct().count() == len(set(root.values()))
    assert jaccard_join.similar_components(empty).count() == 0


def test_jaccard_links_copies_where_nothing_else_is_similar(spark):
    rows = [(3, LONG), (5, LONG), (8, LONG.upper().replace(" ", "\n")), (9, "a b"), (10, None), (11, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_components(documents).collect()}
    assert found == {3: 3, 5: 3, 8: 3, 9: 9, 10: 10, 11: 11}
    assert sorted(r.doc_id for r in jaccard_join.drop_similar(documents).collect()) == [3, 9, 10, 11]


def test_jaccard_join_around_one_passage(spark):
    """Made-up texts around one common passage, most of them not similar."""
    draw = np.random.default_rng(8)
    texts = [" ".join([*(f"own{i}x{k}" for k in range(draw.integers(1, 40))), *WORDS[:80]]) for i in range(400)]
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(texts)))
    links = [(a, b) for a in root for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert 1000 < len(links) < 20_000
    while any(root[a] != root[b] for a, b in links):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_components(documents).collect()}
    assert found == dict(enumerate(root))


def test_jaccard_links_through_a_text_without_id(spark):
    first, between, last = (" ".join(f"word{i}" for i in range(start, start + 400)) for start in (0, 50, 100))
    rows = [(1, first), (None, between), (None, between), (7, last), (None, "a b")]
    found = jaccard_join.similar_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == {(1, 1): 1, (7, 1): 1, (None, 1): 2, (None, None): 1}


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(40) if i % 10] + [(100, 5), (7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "one long, other long")).collect()}
    assert found[100] == found[9] == 1 and found[39] == 31 and 7 in found and 1 not in found


def test_suffix_order_and_repeats(documents, empty):
    for text in (b"", b"a", b"banana", b"mississippi", b"abababab", b"zzzzz", bytes(range(200)) * 2):
        assert suffix_dedup.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])
    for text in (b"a", b"mississippi", b"\0\0a\0" * 9, b"one two three, one two four " * 3, bytes(range(200)) * 2):
        longer = text + text[-1:]
        assert suffix_dedup.suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: longer[i:])
    rows = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    for width in (50, 200):
        seen = Counter(data[i : i + width] for _, data in rows for i in range(len(data) - width + 1))
        want = []
        for doc_id, data in rows:
            covered = bytearray(len(data))
            for i in range(len(data) - width + 1):
                if seen[data[i : i + width]] > 1:
                    covered[i : i + width] = b"\1" * width
            want.append((doc_id, len(data), sum(covered), len(re.findall(b"\1+", covered)), bytes(x for x, c in zip(data, covered) if not c)))
        found = [(*r[:4], bytes(r.kept)) for r in suffix_dedup.remove_repeats(documents, width).collect()]
        assert sorted(found, key=str) == sorted(want, key=str)
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_fingerprints(documents, empty):
    texts = [r.text or "" for r in documents.where("doc_id is not null").dropDuplicates(["doc_id"]).orderBy(F.desc("doc_id")).collect()]
    single = documents.where("doc_id is not null").dropDuplicates(["doc_id"]).repartition(3)
    found = {r.doc_id: r for r in fingerprints.compare_with_next(single).collect()}
    for i, text in enumerate(texts):
        edited = fingerprints.with_tail_of(text, texts[(i + 1) % len(texts)])
        row = found[len(texts) - 1 - i]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == fingerprints.fingerprint(text).hex()
    assert found[0].fingerprint == found[1].fingerprint and found[0].near_edited > found[0].near_next - 0.5
    prints = fingerprints.fingerprint_documents(documents)
    distinct = sorted({bytes.fromhex(r.fingerprint) for r in prints.collect()})
    near = lambda a, b: (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    want = {(a.hex(), b.hex(), near(a, b)) for a in distinct for b in distinct if a < b and near(a, b) <= 8}
    assert {tuple(r) for r in fingerprints.near_fingerprints(prints, 8).collect()} == want
    assert fingerprints.compare_with_next(empty).count() == 0


def test_fingerprint_job_counts_near_ones(spark, scratch):
    texts = [LONG, LONG, *(LONG.replace(f"word{i} ", "other ") for i in range(100, 140)), "a b", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    prints = [int.from_bytes(fingerprints.fingerprint(t or "")) for t in texts]
    want = {i: sum(0 < (p ^ q).bit_count() <= fingerprints.NEAR for q in set(prints)) for i, p in enumerate(prints)}
    found = {r.doc_id: r.n_near for r in fingerprint_stability_job(spark, scratch).collect()}
    assert found == want and max(want.values()) > 1 and want[len(texts) - 1] == 0


def test_toxicity_on_held_out_texts(spark, data_root, empty):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    learnable = F.col("doc_id") % 5 != 0
    classifier = toxicity.fit(documents.where(learnable), labels.where(learnable))
    held_out = toxicity.score_documents(documents.where(~learnable), classifier).join(labels, "doc_id")
    right = held_out.groupBy("toxic").agg(F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int")).alias("share"))
    shares = {r.toxic: r.share for r in right.collect()}
    assert shares[0] > 0.99 and shares[1] > 0.9  # learned from some 350 toxic texts
    assert toxicity.drop_toxic(empty, classifier).count() == 0
    nothing = toxicity.fit(documents, labels.where("toxic = 0"))
    assert nothing.score("any text") == 0 and 0 <= classifier.score(None) < 0.5


def test_archives_round_trip(spark, scratch):
    # Made-up pages; two have payloads that look like record boundaries.
    html = ["<p>é</p>", "<p>é</p>", None, "", "WARC/1.1\r\n\r\n", "a\r\n\r\nb", "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\nX: y", h) for i, h in enumerate(html)] + [(None, None, "z")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives")
    found = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert len(found) == 8 and not any(r.problem for r in found.values())
    assert [found[f"<urn:page:{i}>"].refers_to for i in range(7)] == [None, "<urn:page:0>", None, "<urn:page:2>", None, None, "<urn:page:0>"]
    assert found["<urn:page:5>"].payload == b"a\r\n\r\nb" and found["<urn:page:6>"].payload_bytes == 9
    data = b"".join(open(f"{scratch}/archives/{f}", "rb").read() for f in sorted(os.listdir(f"{scratch}/archives")) if f.startswith("part-"))
    records = [data[r["offset"] : r["offset"] + r["length"]] for r in warc.salvage(data)]
    # Deliberately damaged archives: a broken record between good ones.
    for pack in (bytes, gzip.compress):
        good = [pack(r) for r in records]
        broken = good[1][:-12] + good[1][-8:]
        rows = list(warc.salvage(good[0] + broken + b"junk" + good[2]))
        assert [bool(r.get("problem")) for r in rows] == [False, True, False]
        assert rows[1]["offset"] == len(good[0]) and rows[1]["length"] == len(broken) + 4


def test_archives_keep_pages_with_long_addresses(spark, scratch):
    long = "http://a/" + "x" * 100_000
    pages = spark.createDataFrame([(1, long, "<p>one</p>"), (2, "http://a/2", "<p>two</p>")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives")
    found = {r.target_uri: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert found.keys() == {long, "http://a/2"} and found[long].payload == b"<p>one</p>"
    # A deliberately damaged archive: a header that is cut off before a whole record.
    whole = b"WARC/1.1\r\nContent-Length: 1\r\n\r\nz\r\n\r\n"
    rows = list(warc.salvage(b"WARC/1.1\r\nWARC-Type: response\r\n" + whole))
    assert [bool(r.get("problem")) for r in rows] == [True, False] and rows[1]["length"] == len(whole)


def test_url_verdicts(spark):
    urls = {
        "http://WWW.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/1?x=/": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://a.com?x": ("a.com", "", None, None),
        "http://b.a.net/es/#/": ("b.a.net", "/es/", "net/es/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, verdict string")
    for row in url_filter.judge_urls(pages, URL_RULES).collect():
        host, path, rule, verdict = urls[row.url]
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict in ([verdict] if verdict else ["allow", "block"])
    assert url_filter.judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_copies_leave_without_a_shuffle_of_whole_texts(spark):
    """Made-up texts: two that differ in white space, two near copies, and others."""
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), "  ".join(words), " ".join([*words, "end"]), *(" ".join(f"{i}x{k}" for k in range(30)) for i in range(5))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        for drop, kept in ((exact_dedup.drop_copies, [1, 2, 3, 4, 5, 6, 7]), (jaccard_join.drop_similar, [0, 3, 4, 5, 6, 7])):
            left = drop(documents)
            assert "hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
            assert sorted(r.doc_id for r in left.collect()) == kept
    finally:
        spark.conf.set(limit, before)
