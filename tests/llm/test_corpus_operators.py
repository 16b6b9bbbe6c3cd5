"""Corpus operators against plain re-implementations, on rows made up for the tests and on the small tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import (
    byte_bpe, components, decontamination, exact_dedup, line_chunks, sentence_spans, simhash, token_files, toxicity,
    url_templates, warc,
)
from strata.llm.texts import KeyFilter, later_places, table_at
from strata.llm.tokenizer_files import vocabulary_text
from tests.oracle import assert_same, duckdb_over

DOCS = "doc_id long, text string, digest string, slice int, run string, ranges string"
ODD_TEXTS = [None, "", " ", "\n\n", "one", "One  two\tthree", "One two three", "a" * 30_000, "é ß\x1c 日本語",
             "<|endoftext|> in  text", "One two three"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeats, and columns named like the operators' own."""
    return spark.createDataFrame([(i, t, None, 1, "x", None) for i, t in enumerate(ODD_TEXTS)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


# Exact copies


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_exact_groups_match_sql(spark, name):
    assert_same(exact_dedup.exact_groups_at(spark, folder(name)), duckdb_over(folder(name)), exact_dedup.EXACT_GROUPS_SQL)


def test_copies_of_a_frequent_text_meet_again_after_slicing(spark):
    rows = [(i, "often  seen") for i in range(400)] + [(1000 + i, f"text {i % 7}") for i in range(60)]
    found = exact_dedup.exact_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["keep_id"], r["group_size"]) for r in found if r["doc_id"] < 1000} == {(0, 400)}
    assert len(found) == 460 and sum(r["kept"] for r in found) == 8


def test_exact_groups_of_odd_rows(odd_docs, no_docs):
    keep = {r["doc_id"]: r["keep_id"] for r in exact_dedup.exact_groups(odd_docs).collect()}
    assert keep == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9, 10: 5}
    assert exact_dedup.drop_exact_copies(odd_docs).columns == odd_docs.columns
    assert exact_dedup.exact_groups(no_docs).count() == 0


# Near copies


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_match_a_comparison_of_all_pairs(spark, odd_docs, no_docs):
    rng = random.Random(4)
    texts = {i: " ".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for i in range(20, 160)}
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    prints = {i: plain_fingerprint(t or "") for i, t in [*enumerate(ODD_TEXTS), *texts.items()]}
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    root = plain_components(prints)
    assert found == {i: (f"{p:016x}", root[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("crowd", [4, 10**9])
def test_links_are_the_same_for_crowded_anchors(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(5)
    base = rng.getrandbits(63)
    prints = sorted({base ^ 1 << a ^ 1 << b for a in range(12) for b in range(a)} | {rng.getrandbits(63) for _ in range(50)}
                    | {base ^ 0b11111 << 40, base ^ 0b111 << 40})
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, print long")
    found = dict(components.connected_components(simhash.fingerprint_links(nodes)).collect())
    assert {i: found.get(i, i) for i in range(len(prints))} == plain_components(dict(enumerate(prints)))


def test_copies_around_anchors_are_never_broadcast(spark, scratch):
    spark.range(3000).select(F.col("id").alias("node"), F.xxhash64("id").alias("print")).write.parquet(scratch + "/nodes")
    links = simhash.fingerprint_links(spark.read.parquet(scratch + "/nodes"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[anchor#\d+L\], \[anchor#\d+L\], Inner", plan)
    assert not re.search(r"BroadcastHashJoin \[anchor#\d+L\], \[anchor#\d+L\], Inner", plan)


def test_tables_that_grow_with_the_corpus_are_never_broadcast(spark, scratch, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 0)
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.concat(F.lit("a b c d "), F.col("id") % 9).alias("text"))
    plan = simhash.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "BroadcastHashJoin" not in plan
    spark.range(200).select(F.col("id").alias("node"), F.col("id").alias("print")).write.parquet(scratch + "/nodes")
    links = simhash.fingerprint_links(spark.read.parquet(scratch + "/nodes"))
    assert not re.search(r"BroadcastHashJoin \[word#", links._jdf.queryExecution().executedPlan().toString())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(5, 5), (100, 101), (101, 100)], "a long, b long")
    found = dict(components.connected_components(links).collect())
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


# Tokens


def test_byte_bpe_equals_the_library(spark, odd_docs, no_docs):
    vocabulary, known = vocabulary_text(byte_bpe.VOCABULARY), library(byte_bpe.VOCABULARY)
    docs = odd_docs.select("doc_id", "text").union(table_at(spark, folder("sf0.001"), "documents").selectExpr("doc_id + 100", "text"))
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, vocabulary), vocabulary).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert len(found) == len(texts)
    for row in found:
        assert np.frombuffer(row["ids"], "<u4").tolist() == known.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["text"] == texts[row["doc_id"]]
    both = byte_bpe.encode_and_decode(docs, vocabulary).collect()
    assert {tuple(r) for r in both} == {tuple(r) for r in found}
    assert byte_bpe.encode_and_decode(no_docs, vocabulary).count() == 0


def test_byte_bpe_equals_the_library_on_random_strings():
    rng, known = random.Random(6), library(byte_bpe.VOCABULARY)
    encoder = byte_bpe.Encoder(vocabulary_text(byte_bpe.VOCABULARY))
    parts = ["a", "aa", " ", "  ", "\n", "\t", "é", "'s", "the", ".", ",", "12", "日本", "\u00a0", "\x1c", "ing", "----", "\r\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 20)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == known.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_token_files_hold_the_librarys_ids_in_order(spark, scratch, name):
    known, docs = library(token_files.VOCABULARY), table_at(spark, folder(name), "documents")
    path = f"{scratch}/tokens"
    token_files.write_token_files(docs, path, vocabulary_text(token_files.VOCABULARY))
    found = token_files.read_token_files(spark, path).select("*", token_files.ids_crc32("ids").alias("crc")).orderBy("start").collect()
    start = 0
    for row, doc in zip(found, docs.orderBy("doc_id").collect(), strict=True):
        ids = [*known.encode(doc["text"] or "", add_special_tokens=False).ids, 1]
        assert (row["doc_id"], row["start"], row["n_tokens"], row["ids"]) == (doc["doc_id"], start, len(ids), ids)
        assert row["crc"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_odd_rows(spark, scratch, odd_docs, no_docs):
    vocabulary = vocabulary_text(token_files.VOCABULARY)
    token_files.write_token_files(odd_docs, f"{scratch}/odd", vocabulary)
    token_files.write_token_files(no_docs, f"{scratch}/none", vocabulary)
    sizes = {r["doc_id"]: r["n_tokens"] for r in token_files.read_token_files(spark, f"{scratch}/odd").collect()}
    assert len(sizes) == len(ODD_TEXTS) and sizes[0] == sizes[1] == sizes[2] == 1
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


# Archive


@pytest.fixture(scope="module")
def odd_pages(spark):
    long, other = "é" * 700, "y" * 1000
    rows = [(1, "http://a/", long), (2, "http://b/\r\nX: y", long), (3, None, long), (4, "http://c/", "small"),
            (5, "http://d/", "small"), (6, "http://e/", None), (7, "http://f/", ""), (8, "http://g/", other), (9, "h", other[:-1])]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archive_returns_every_record_exactly(spark, scratch, odd_pages):
    warc.write_archive(odd_pages, f"{scratch}/w")
    rows = {r["record_id"]: r for r in warc.read_archive(spark, f"{scratch}/w").collect()}
    html = {r["page_id"]: (r["html"] or "").encode() for r in odd_pages.collect()}
    assert {i: bytes(r["payload"]) for i, r in rows.items()} == html and all(r["intact"] for r in rows.values())
    assert {i for i, r in rows.items() if "WARC-Type: revisit" in r["header"]} == {1, 2}
    assert spark.read.parquet(f"{scratch}/w/payloads").count() == len(set(html.values()))
    records = {r["record_id"]: bytes(r["record"]) for r in warc.original_records(spark, f"{scratch}/w").collect()}
    for i, record in records.items():
        head, _, rest = record.partition(b"\r\n\r\n")
        size = int(head.rpartition(b"Content-Length: ")[2])
        assert rest == (b"" if i in (1, 2) else html[i]) + b"\r\n\r\n" and size == len(rest) - 4
    warc.export_warc(spark, f"{scratch}/w", f"{scratch}/out")
    files = spark.read.format("binaryFile").load(f"{scratch}/out").collect()
    import gzip
    content = b"".join(gzip.decompress(bytes(f["content"])) for f in files if f["length"])
    assert sorted(content.split(b"WARC/1.1\r\n")[1:]) == sorted(r[len(b"WARC/1.1\r\n"):] for r in records.values())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_archived_pages_match_sql(spark, name):
    assert_same(warc.archived_pages_at(spark, folder(name)), duckdb_over(folder(name)), warc.ARCHIVED_PAGES_SQL)


# URL filters


def test_rules_hosts_and_paths(spark):
    urls = {"https://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
            "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
            "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
            "http://x.net/fr/9#/": ("x.net", "/fr/9", "net/fr/", "block"), "http://x.com": ("x.com", "", None, "allow"),
            "a?b://c.net/es/": ("c.net", "/es/", "net/es/", "block"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_templates.judge_urls(pages).collect()}
    assert rows == dict(enumerate(urls.values()))
    assert url_templates.judge_urls(pages.limit(0)).count() == 0


def test_templates_learn_from_labels(spark):
    rows = [(f"http://h.org/{part}/{i}", {"spam": False, "ads": False, "news": True}.get(part) if i % 2 else None)
            for part in ("spam", "ads", "news", "other") for i in range(40)]
    pages = spark.createDataFrame([(i, u, g) for i, (u, g) in enumerate(rows)], "page_id long, url string, known boolean")
    found = url_templates.judge_urls(pages, rules=[], good=pages["known"]).collect()
    blocked = {r["template"] for r in found if r["verdict"] == "block"}
    assert blocked == {"/spam/*", "/ads/*"} and {r["template"] for r in found} == blocked | {"/news/*", "/other/*"}


def test_templates_without_labels_follow_other_hosts(spark):
    urls = [(f"http://h{host}.org/{part}/{i}", part == "news" if host else None)
            for host in range(3) for part in ("spam", "news") for i in range(30)]
    pages = spark.createDataFrame([(i, u, g) for i, (u, g) in enumerate(urls)], "page_id long, url string, known boolean")
    found = url_templates.judge_urls(pages, rules=[], good=pages["known"]).where("host = 'h0.org'").collect()
    assert {(r["template"], r["verdict"]) for r in found} == {("/spam/*", "block"), ("/news/*", "allow")}


def test_templates_are_as_deep_as_paths_and_keep_what_stands_out(spark):
    deep = [(f"http://d.org/a/b/c/d/{part}/{i}/", part == "good") for part in ("bad", "good") for i in range(20)]
    wide = [(f"http://w.org/{i}", True) for i in range(3000)] + [(f"http://w.org/bad/{i}", False) for i in range(50)]
    alone = [("http://l.org/x/" + "y/" * 1000 + "z", None), ("http://l.org/x/", None), ("http://l.org/x", None)]
    urls = [*deep, *wide, *alone, alone[0]]
    pages = spark.createDataFrame([(i, u, g, 1) for i, (u, g) in enumerate(urls)], "page_id long, url string, known boolean, host int")
    rows = url_templates.judge_urls(pages, rules=[], good=pages["known"]).collect()
    assert len(rows) == len(urls)
    found = {(r["template"], r["verdict"]) for r in rows}
    assert found == {("/a/b/c/d/bad/*", "block"), ("/a/b/c/d/good/*", "allow"), ("/*", "allow"), ("/bad/*", "block"),
                     ("/x", "allow"), ("/x/y" + "/*" * 1000, "allow")}


# Toxicity


def test_toxicity_on_held_out_rows(spark):
    scores = toxicity.toxicity_scores_at(spark, folder("sf0.1"))
    labels = table_at(spark, folder("sf0.1"), "labels").select("doc_id", "toxic")
    held = scores.where("held_out").join(labels, "doc_id").toPandas()
    clean, toxic = held[held["toxic"] == 0], held[held["toxic"] == 1]
    assert clean["predicted"].mean() < 0.02 and toxic["predicted"].mean() > 0.7
    assert scores.where("score IS NULL OR score < 0 OR score > 1").count() == 0


def test_toxicity_without_labels_and_of_odd_rows(spark, odd_docs, no_docs):
    none = toxicity.train(no_docs.selectExpr("doc_id", "text", "slice AS toxic"))
    assert toxicity.drop_toxic(odd_docs, none).count() == len(ODD_TEXTS)
    assert toxicity.drop_toxic(no_docs, none).columns == no_docs.columns


# Repeated passages and lines


def sentences(rng: random.Random, count: int) -> str:
    return " ".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randint(6, 14))) + "." for _ in range(count))


def test_repeated_passages_keep_their_first_place(spark, odd_docs, no_docs):
    rng = random.Random(7)
    passage, texts = sentences(rng, 6), [sentences(rng, 8) for _ in range(5)]
    rows = [(0, texts[0]), (1, f"{texts[1]} {passage} {texts[2]}"), (2, f"{passage} {texts[3]}"), (3, f"{texts[4]}\n{passage}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_spans(docs).collect()}
    assert found == {0: rows[0][1], 1: rows[1][1], 2: texts[3], 3: texts[4] + "\n"}
    kept = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_spans(odd_docs).collect()}
    assert kept == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert sentence_spans.remove_repeated_spans(no_docs).count() == 0


def test_repeated_passages_go_that_begin_and_end_within_a_sentence(spark):
    rng = random.Random(10)

    def prose(count: int, longest: int) -> list[str]:
        words = []
        while len(words) < count:
            words += [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(1, longest))]
            words[-1] += "."
        return words[:count]

    rows, passages = [], []
    for size in range(51, 71):
        for longest in (3, 20, 24, 200):
            passage = prose(size, longest)
            for _ in range(2):
                rows.append((len(rows), [prose(rng.randint(1, 30), 20), passage, prose(rng.randint(1, 30), 20)]))
                passages.append(set(passage))
    docs = spark.createDataFrame([(k, " ".join(sum(parts, []))) for k, parts in rows], "doc_id long, text string")
    found = {r["doc_id"]: r["text"].split() for r in sentence_spans.remove_repeated_spans(docs).collect()}
    for k, (before, passage, after) in rows:
        if k % 2 == 0:
            assert found[k] == before + passage + after
        else:
            left = [word for word in found[k] if word in passages[k]]
            assert [word for word in found[k] if word not in passages[k]] == before + after
            assert len(left) <= 3 * sentence_spans.WINDOW


def test_a_repeated_passage_of_one_word_goes(spark):
    rows = [(0, "a b c"), (1, "d " + "ha " * 60 + "e"), (2, "f g " + "ha " * 60 + "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"].split() for r in sentence_spans.remove_repeated_spans(docs).collect()}
    assert found[0] == ["a", "b", "c"] and found[1].count("ha") >= sentence_spans.LEAST_WORDS
    assert found[2].count("ha") <= 2 * sentence_spans.WINDOW and found[2][:2] + found[2][-1:] == ["f", "g", "h"]


def test_repeated_line_chunks_keep_their_first_place(spark, odd_docs, no_docs):
    rng = random.Random(8)
    lines = lambda n: [f"line {rng.random()}" for _ in range(n)]
    block, rows = lines(40), [(0, "\n".join(lines(30)))]
    rows += [(i, "\n".join([*lines(5 + i), *block, *lines(4)])) for i in (1, 2, 3)]
    found = {r["doc_id"]: r for r in line_chunks.remove_repeated_chunks(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0]["text"] == rows[0][1] and found[1]["text"] == rows[1][1]
    for i in (2, 3):
        left, own = found[i]["text"].split("\n"), rows[i][1].split("\n")
        assert [x for x in own if x not in block] == [x for x in left if x not in block]
        assert found[i]["removed"] == len(own) - len(left) >= 20
    assert line_chunks.remove_repeated_chunks(odd_docs).count() == len(ODD_TEXTS)
    assert line_chunks.remove_repeated_chunks(no_docs).count() == 0


def test_short_blocks_of_lines_go_in_any_surroundings(spark):
    rng = random.Random(9)
    lines = lambda n: [f"line {rng.random()}" for _ in range(n)]
    rows, left = [], {}
    for size in (2, 3, 4, 5, 6, 40) * 5:
        block = lines(size)
        for copy in range(3):
            before, after, k = lines(rng.randint(0, 4)), lines(rng.randint(1, 4)), len(rows)
            rows.append((k, "\n".join([*before, *block, *after])))
            left[k] = "\n".join([*before, *after]) if copy else rows[k][1]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(docs).collect()} == left


def test_single_lines_stay_and_first_places_stay_whole(spark):
    a, b, c, d, e, f, g, h, x, title = (letter * 30 for letter in "abcdefghxt")
    rows = [(0, f"{a}\n\n{title}\n\n{b}"), (1, f"{c}\n\n{title}\n\n{d}"), (2, f"{x}\n{x}\n{x}\n{x}"),
            (3, f"{e}\n\n{f}\n{g}"), (4, f"{h}\n{e}\n\n{f}\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(docs).collect()}
    assert found == dict(rows) | {2: f"{x}\n{x}", 4: f"{h}\n"}


def test_code_keeps_its_closing_braces_and_tables_their_short_rows(spark):
    code = [f"int {name}(int n) {{\n  if (n > {k}) {{\n    n = {name}(n - {k});\n  }}\n}}" for k, name in enumerate(("fib", "gcd", "pow"))]
    rows = list(enumerate([*code, "0,0\n0,0\n0,0"]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(docs).collect()} == dict(rows)


def without_later_places(texts: list[list[str]], runs) -> list[list[str]]:
    """Units of each text that no run covers which stands earlier; ``runs`` lists (start, end) of a text."""
    first, left = {}, []
    for k, units in enumerate(texts):
        gone = set()
        for start, end in sorted(runs(units)):
            where, until = first.setdefault(tuple(units[start:end]), ((k, start), end))
            if where != (k, start):
                gone |= set(range(max(start, until) if where[0] == k else start, end))
        left.append([unit for i, unit in enumerate(units) if i not in gone])
    return left


def test_repeated_chunks_match_brute_force(spark):
    rng = random.Random(21)
    pool = ["".join(rng.choices("abc xyz", k=rng.choice((1, 3, 8, 15, 30)))).strip() or "-" for _ in range(12)]
    texts = [[rng.choice(pool) for _ in range(rng.randint(0, 25))] for _ in range(60)]

    def chunks(lines: list[str]) -> set[tuple[int, int]]:
        borders = {0, len(lines)}
        for k, line in enumerate(lines):
            if (xxhash.xxh64_intdigest(line.encode()) >> 32) % line_chunks.SURE_BORDER < len(line):
                borders |= {k, k + 1}
        whole = [(s, e) for s in borders for e in borders if e - s >= line_chunks.LEAST_LINES
                 and sum(map(len, lines[s:e])) >= line_chunks.LEAST_TEXT]
        return {(s, min(e for t, e in whole if t == s)) for s, _ in whole} | {
            (max(s for s, t in whole if t == e), e) for _, e in whole}

    docs = spark.createDataFrame([(k, "\n".join(lines)) for k, lines in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(docs).collect()}
    assert found == {k: "\n".join(lines) for k, lines in enumerate(without_later_places(texts, chunks))}


def test_runs_of_sentences_match_brute_force(spark):
    rng = random.Random(22)
    pool = [" ".join(rng.choices(("ash", "birch", "elm", "oak"), k=rng.randint(1, 4))) + "." for _ in range(9)]
    texts = [[rng.choice(pool) for _ in range(rng.randint(0, 6))] for _ in range(80)]
    assert all(len(" ".join(text).split()) < sentence_spans.LEAST_WORDS for text in texts)
    kept = without_later_places(texts, lambda units: [(s, s + 3) for s in range(len(units) - 2)])
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"].split() for r in sentence_spans.remove_repeated_spans(docs).collect()}
    assert found == {k: " ".join(text).split() for k, text in enumerate(kept)}


def test_short_sentences_go_together_and_a_single_one_stays(spark):
    short, single = "We met at noon. Nobody spoke. Then it rained.", " ".join(f"w{k}" for k in range(17)) + " end."
    rows = [(0, f"First. {short}"), (1, f"{short} Last."), (2, f"One. {single} Two."), (3, f"Three. {single} Four.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_spans(docs).collect()}
    assert found == dict(rows) | {1: "Last."}


def test_places_of_a_frequent_key_are_all_found(spark, scratch):
    rows = [("often", k, 0, 2) for k in range(3000)] + [(f"key {k % 900}", k, 5, 7) for k in range(1800)]
    spark.createDataFrame(rows, "run string, doc_id long, start long, end long").write.parquet(f"{scratch}/places")
    found = later_places(spark.read.parquet(f"{scratch}/places"), "run").collect()
    assert sorted(map(tuple, found)) == sorted([(k, 0, 2) for k in range(1, 3000)] + [(k, 5, 7) for k in range(900, 1800)])


# Benchmark passages


def test_contained_items_also_in_another_order(spark, odd_docs, no_docs):
    rng = random.Random(9)
    words = lambda n: [f"v{rng.randrange(10**6)}" for _ in range(n)]
    item, other = words(30), words(20)
    docs = {0: words(80), 1: [*words(9), *item, *words(9)], 2: [*item[15:], *words(20), *item[:15]],
            3: [*words(5), *item[:20], *words(30)], 4: [w.upper() + "," for w in [*item[:12], "new", *item[13:]]]}
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, "two words"), (10, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (round(r["cover"], 3), r["tiles"]) for r in decontamination.contained_items(rows, items).collect()}
    assert found == {(1, 7): (1.0, 1), (2, 7): (1.0, 2), (4, 7): (0.967, 2)}
    assert decontamination.drop_contaminated(odd_docs, items).count() == len(ODD_TEXTS)
    assert decontamination.contained_items(no_docs, items).count() == decontamination.contained_items(rows, items.limit(0)).count() == 0


def test_key_filter_never_misses(spark):
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 3000)
    table = KeyFilter.build(spark.createDataFrame([(int(k),) for k in keys], "k long"), "k")
    assert table.has(keys.view(np.uint64)).all()
    assert table.has(np.random.default_rng(2).integers(0, 2**63, 10_000).astype(np.uint64)).mean() < 0.01


def test_pipeline_keeps_one_clean_copy(spark):
    import corpus_pipeline

    assert [name for name, _ in corpus_pipeline.STAGES][0] == "toxicity"
    base = folder("sf0.01")
    found = corpus_pipeline.run(spark, base)
    ids = {r["doc_id"] for r in found.select("doc_id").collect()}
    assert 0 < len(ids) == found.count() < table_at(spark, base, "documents").count()
    near = simhash.near_duplicates(table_at(spark, base, "documents").where("doc_id IN (%s)" % ",".join(map(str, ids))))
    assert near.where("doc_id != component_id").count() == 0
    digest = {r["doc_id"]: hashlib.sha256((r["text"] or "").encode()).hexdigest() for r in found.collect()}
    assert len(set(digest.values())) == len(digest)
