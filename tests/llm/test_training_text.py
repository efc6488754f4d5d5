"""Training-text operators on small made-up rows, odd ones included."""

import glob
import hashlib
import itertools
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layerkit.llm.chat import conversation_digests, format_conversations, format_turn, parse_turns
from layerkit.llm.decontaminate import best_window, find_passages
from layerkit.llm.hidden_markov import Model, expected_counts, log_likelihoods, score_texts
from layerkit.llm.license_scan import NOTICES, PHRASES, scan_licenses, templates_table
from layerkit.llm.line_dedup import dedup_lines
from layerkit.llm.near_dedup import near_duplicates
from layerkit.llm.packing import SumOfSquares, pack_documents
from layerkit.llm.quality import quality_verdicts
from layerkit.llm.url_rules import judge_urls, rules_table
from layerkit.llm.warc import read_archives, write_archives

# Names that the operators also use inside; they must not get in the way.
DOCS = "doc_id long, text string, source string, words string, at string, _id string, n long, band long"


def docs(spark, *rows):
    return spark.createDataFrame([(i, t, "host", "w", "x", "y", 1, 2) for i, t in rows], DOCS)


def words(first, last):
    return " ".join(f"word{i}" for i in range(first, last))


def test_lines_within_one_word_of_an_earlier_line_go(spark):
    line = words(0, 10)
    rows = docs(spark, (1, f"{line}\nshort"), (2, f"{line} more\nshort\n{words(20, 30)}"), (3, line.replace("word4", "other")),
                (4, line.replace("word4", "a").replace("word7", "b")), (5, None), (6, ""), (7, line.replace("word0 ", "")))
    got = {r.doc_id: (r.text, r.n_removed) for r in dedup_lines(rows).collect()}
    assert got == {1: (f"{line}\nshort", 0), 2: (f"short\n{words(20, 30)}", 1), 3: ("", 1),
                   4: (line.replace("word4", "a").replace("word7", "b"), 0), 5: (None, 0), 6: ("", 0), 7: ("", 1)}
    assert dedup_lines(rows.limit(0)).count() == 0


def test_lines_of_few_words_go_too(spark):
    # "The weather is very good today, we go to the park for a walk.", then with another last character.
    chinese = "今天天气很好我们去公园散步吧"
    notice = "Licensed under the Apache License, Version 2.0."
    rows = docs(spark, (1, f"{notice}\n{chinese}\nContents\nInternationalisation"), (2, f"{notice}\n{chinese}\nContents"),
                (3, f"{notice.replace('2.0', '2.1')}\n{chinese[:-1]}呢\nUncharacteristically"))
    assert {r.doc_id: r.text for r in dedup_lines(rows).where("doc_id > 1").collect()} == {2: "Contents", 3: "Uncharacteristically"}


def test_repeated_rows_do_not_hide_near_copies(spark):
    line, other = words(0, 10), words(20, 30)
    rows = docs(spark, (1, line), (1, line), (1, other), (2, line.replace("word4", "x")), (3, other.replace("word24", "x")),
                (None, words(40, 50)), (4, words(40, 50)))
    got = sorted((r.doc_id or 0, r.text) for r in dedup_lines(rows).collect())
    assert got == [(0, words(40, 50)), (1, line), (1, line), (1, other), (2, ""), (3, ""), (4, "")]


def test_repeated_lines_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    texts = ["\n".join(" ".join(draw.choice("abc") for _ in range(draw.randint(7, 11))) for _ in range(4)) for _ in range(40)]
    texts += [texts[0]] * 3

    def one_word_apart(x, y):
        while x and y and x[0] == y[0]:
            x, y = x[1:], y[1:]
        while x and y and x[-1] == y[-1]:
            x, y = x[:-1], y[:-1]
        return max(len(x), len(y)) <= 1

    earlier, want = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            line_words = line.split()
            if len(line_words) < 8 or not any(one_word_apart(line_words, e) for e in earlier):
                kept.append(line)
            if len(line_words) >= 8:
                earlier.append(line_words)
        want[i] = "\n".join(kept)
    assert {r.doc_id: r.text for r in dedup_lines(docs(spark, *enumerate(texts))).collect()} == want


def test_near_duplicates_form_groups(spark):
    text = words(0, 100)
    rows = docs(spark, (1, text), (2, text.upper()), (3, text.replace("word50", "x")), (4, words(200, 300)), (5, None), (6, " "),
                (7, "two words"), (8, "Two  words"), (None, text))
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(rows).collect()}
    assert got == {1: (1, True), 2: (1, False), 3: (1, False), 4: (4, True), 5: (5, True), 6: (6, True), 7: (7, True), 8: (7, False)}


def test_quality_measures(spark):
    repeated = " ".join([words(0, 10)] * 4)
    rows = docs(spark, (1, words(0, 40)), (2, repeated), (3, None), (4, "é# |\né# |"))
    got = {r.doc_id: r for r in quality_verdicts(rows).collect()}
    assert [got[i].kept for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert got[2].n_repeat_words == 40
    assert (got[4].n_words, got[4].word_chars, got[4].n_symbols, got[4].n_dup_lines) == (4, 6, 4, 1)


def test_clear_faults_count_on_any_host_and_slight_ones_on_bad_hosts(spark):
    # Made-up documents of 40 words, the first few of which end in a symbol.
    hosts = [("good", 0)] * 30 + [("good", 5), ("good", 20)] + [("bad", 20)] * 30 + [("bad", 5), (None, 5), (None, 20)]
    rows = spark.createDataFrame([(i, " ".join(f"word{k}" + "#" * (k < n) for k in range(40)), host)
                                  for i, (host, n) in enumerate(hosts)], "doc_id long, text string, source string")
    kept = {hosts[r.doc_id]: r.kept for r in quality_verdicts(rows).collect()}
    assert kept == {("good", 0): True, ("good", 5): True, ("good", 20): False, ("bad", 20): False, ("bad", 5): False,
                    (None, 5): True, (None, 20): False}


def test_longest_url_rule_wins(spark):
    urls = ["https://A.example.org/es/x", "http://example.org/en/12?q", "http://example.org", "http://x.com/de/", "http://notcom/de/",
            None, "plain"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules_table(spark)).collect()}
    assert got == {0: ("a.example.org", "/es/x", "example.org/es/", "block"), 1: ("example.org", "/en/12", "example.org/en/1", "block"),
                   2: ("example.org", "", None, "allow"), 3: ("x.com", "/de/", "com/de/", "block"),
                   4: ("notcom", "/de/", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow")}


def test_license_phrases_and_notices(spark):
    notice = "permission is hereby granted, free of charge, to any person obtaining one copy of this software"
    rows = docs(spark, (1, "The MIT License. MIT license"), (2, notice), (3, None), (4, "license mit"))
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in
           scan_licenses(rows, templates_table(spark)).collect()}
    assert got == {1: (2, 1, 3, "mit", "mit"), 2: (0, None, None, "", "mit"), 3: (0, None, None, "", ""), 4: (0, None, None, "", "")}


def test_whole_license_texts_and_rows_without_an_id_of_their_own(spark):
    whole = max(NOTICES, key=len)
    rows = docs(spark, (None, "the MIT License"), (1, "under the Apache License"), (1, "no license here"), (None, None),
                (2, f"{words(0, 50_000)} {whole[:500]} or so {whole[500:]} {words(0, 9)}"), (3, whole[200:]))
    got = Counter((r.doc_id, r.base_labels, r.labels) for r in scan_licenses(rows, templates_table(spark)).collect())
    assert got == Counter([(None, "mit", "mit"), (1, "apache", "apache"), (1, "", ""), (None, "", ""), (2, "", "mit"), (3, "", "mit")])
    assert scan_licenses(rows.limit(0), templates_table(spark)).count() == 0


def test_license_phrases_equal_a_plain_search(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    want = Counter()
    for r in rows.collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or ""))
        starts = sorted((i, label) for phrase, label in PHRASES.items() for k in [phrase.split()]
                        for i in range(len(found)) if found[i:i + len(k)] == k)
        want[r.doc_id, len(found), len(starts), starts[0][0] if starts else None, starts[-1][0] if starts else None,
             ",".join(sorted({label for _, label in starts}))] += 1
    got = scan_licenses(rows, templates_table(spark)).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert Counter(map(tuple, got.collect())) == want


@pytest.mark.parametrize("text", ["", "\\", "</turn>", "\\\\</turn>", " </turn>\n### user: x </turn>\n", "\\### ### </turn>\\"])
def test_turns_read_back_whatever_they_hold(text):
    # Made-up turns that imitate the template.
    for role in ("user", "a:b", "a\\", "\n", "", "### "):
        assert parse_turns(format_turn(role, text)[0] * 2) == [(role, text)] * 2


def test_conversation_digests(spark):
    # A made-up conversation out of order, with a null text.
    turns = spark.createDataFrame([(1, 1, "assistant", "b</turn>"), (1, 0, "user", None), (2, 0, "assistant", "é")],
                                  "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(format_conversations(turns)).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\n\nassistant\nb</turn>\n").hexdigest()
    assert (got[1].loss_chars, got[2].loss_sha256) == (8, hashlib.sha256("é".encode()).hexdigest())


def test_archives_round_trip(spark, scratch):
    html = "<p>" + "é" * 100
    long = "<p>made-up" * 1_700_000
    pages = spark.createDataFrame(
        [(5, "http://a/\nb", html, "x"), (7, None, html, "x"), (20_001, "u", html, "x"), (8, "u", "x", None), (9, "u", "x", None),
         (10, "u", None, "x"), (11, "u", long, "x"), (None, "u", html, "x"), (10, "u", None, "x")],
        "page_id long, url string, html string, digest string")
    manifest = write_archives(pages, f"{scratch}/warc", max_file_bytes=600).collect()
    got = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in read_archives(spark, f"{scratch}/warc").collect())
    assert got == Counter([(5, 203, "response", None), (7, 203, "revisit", 5), (20_001, 203, "revisit", 5), (8, 1, "response", None),
                           (9, 1, "response", None), (10, 0, "response", None), (10, 0, "response", None),
                           (11, 17_000_000, "response", None), (None, 203, "response", None)])
    assert len(manifest) > 3 and sum(r.n_records for r in manifest) == 9
    files = glob.glob(f"{scratch}/warc/archives/file=*/*.txt")
    assert len(files) == len(manifest)
    os.truncate(files[0], 10)
    with pytest.raises(ValueError, match="manifest"):
        read_archives(spark, f"{scratch}/warc")
    write_archives(pages.limit(0), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_archived_pages_with_spread_ids_share_files_whatever_the_partitions(spark, scratch):
    pages = spark.range(300).select((F.col("id") * 1_000_003).alias("page_id"), F.lit("u").alias("url"), F.sha2(F.col("id").cast("string"), 256).alias("html"))
    kept = []
    for n in (1, 7):
        write_archives(pages.repartition(n), f"{scratch}/{n}", max_file_bytes=30_000)
        kept.append({f.split("/")[-2]: open(f, "rb").read() for f in glob.glob(f"{scratch}/{n}/archives/file=*/*.txt")})
    assert kept[0] == kept[1] and 3 <= len(kept[0]) <= 8


def test_packed_pieces_fill_sequences_without_gaps(spark):
    rows = docs(spark, *((i, words(0, i)) for i in range(60)), (100, None), (101, "a  b \n c"))
    got = pack_documents(rows, os.environ["TOKENIZER_DIR"], size=64).collect()
    for _, pieces in itertools.groupby(sorted(got, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for p in pieces:
            assert p.offset == end
            end += p.length
        assert end <= 64
    assert {r.doc_id for r in got} == {*range(60), 100, 101}
    assert [r.length for r in got if r.doc_id == 100] == [1]
    bins = SumOfSquares(10)
    assert [bins.place(n) for n in (7, 7, 3, 3, 10)] == [(0, 0), (1, 0), (1, 7), (0, 7), (2, 0)]


def test_added_tokens_inside_texts_are_one_token(spark):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    # Made-up texts around the end-of-text token.
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|><|endoftext|>\n y", "a <|endoftext| > b"]
    want = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4") for i, t in enumerate(texts)}
    got = pack_documents(docs(spark, *enumerate(texts)), os.environ["TOKENIZER_DIR"]).collect()
    assert {r.doc_id: (r.length, r.ids_crc32) for r in got} == {i: (len(x), zlib.crc32(x.tobytes())) for i, x in want.items()}


def test_quoted_benchmark_items_are_found(spark):
    item = words(0, 30)
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    rows = docs(spark, (1, f"{words(50, 90)} {item.upper()}, {words(90, 99)}"), (2, words(50, 120)), (3, None), (4, item.replace("word1 ", "")))
    got = {(r.doc_id, r.item_id): (r.start, r.similarity) for r in find_passages(rows, benchmark).collect()}
    assert got[1, 1] == (40, 1.0) and not {d for d, _ in got} - {1, 4}
    assert find_passages(rows, benchmark.limit(0)).count() == 0


def test_items_that_overlap_are_all_found(spark):
    benchmark = spark.createDataFrame([(1, words(0, 54)), (2, words(25, 79)), (3, words(30, 50))], "item_id long, text string")
    got = find_passages(docs(spark, (1, words(12, 79)), (2, words(100, 150))), benchmark).collect()
    assert {(r.doc_id, r.item_id): (r.start, r.similarity) for r in got if r.similarity == 1} == {(1, 2): (13, 1.0), (1, 3): (18, 1.0)}


def test_best_window_matches_a_comparison_of_all_windows():
    rng = np.random.default_rng(3)
    for _ in range(300):
        text, wanted = rng.integers(0, 6, rng.integers(1, 30)), rng.integers(0, 4, rng.integers(1, 12))
        places = np.flatnonzero(text < 5)
        want = []
        for a in range(max(1, len(text) - len(wanted) + 1)):
            x, y = Counter(text[a:a + len(wanted)].tolist()), Counter(wanted.tolist())
            want.append((x & y).total() / (x | y).total())
        assert best_window(len(text), places, text[places], wanted) == (want.index(max(want)), pytest.approx(max(want)))


def test_model_matches_enumeration_of_all_paths():
    rng = np.random.default_rng(0)
    m = Model(*(x / x.sum(axis=a, keepdims=True) for x, a in ((rng.random(3), 0), (rng.random((3, 3)), 1), (rng.random((5, 3)), 0))))
    seen = np.array([4, 0, 2, 2, 1])
    paths = {}
    for z in itertools.product(range(3), repeat=len(seen)):
        p = m.start[z[0]] * m.emit[seen[0], z[0]]
        for t in range(1, len(seen)):
            p *= m.move[z[t - 1], z[t]] * m.emit[seen[t], z[t]]
        paths[z] = p
    total = sum(paths.values())
    bounds = np.array([0, len(seen)])
    assert log_likelihoods(m, seen, bounds)[0] == pytest.approx(np.log10(total))
    start, moves, emissions = expected_counts(m, seen, bounds)
    assert start[1] == pytest.approx(sum(p for z, p in paths.items() if z[0] == 1) / total)
    assert moves[0, 2] == pytest.approx(sum(p * sum(a == (0, 2) for a in zip(z, z[1:])) for z, p in paths.items()) / total)
    assert emissions[2, 0] == pytest.approx(sum(p * (z[2:4].count(0)) for z, p in paths.items()) / total)


def test_latent_states_help_on_held_out_text(spark):
    # Two made-up vocabularies that never mix within a text.
    rng = np.random.default_rng(1)
    rows = docs(spark, *((i, " ".join(f"{'ab'[i % 2]}{w}" for w in rng.integers(0, 30, 60))) for i in range(200)), (900, None))
    got = score_texts(rows, states=2, rounds=8).collect()
    held = [r for r in got if r.held_out and r.n_tokens > 1]
    assert len(got) == 201 and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_long_runs_of_backslashes_are_escaped_quickly():
    text = "\\" * 300_000 + "### x" + "\\" * 300_000
    start = time.perf_counter()
    formatted = format_turn("user", text)[0]
    assert parse_turns(formatted) == [("user", text)]
    assert time.perf_counter() - start < 10


def test_archiving_keeps_no_work_table_of_digests_or_sizes(spark, scratch):
    from glob import glob

    from layerkit.llm import warc
    from layerkit.workspace import work_root

    def kept():
        root = work_root(spark).removeprefix("file:")
        return {f for name in ("digests", "sizes") for f in glob(f"{root}/layerkit/warc-{name}-*")}

    before = kept()
    pages = spark.createDataFrame([(n, f"https://a.example/{n}", "x" * 200) for n in range(3)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc")
    assert kept() == before
    assert [r.record_type for r in warc.read_archives(spark, f"{scratch}/warc").orderBy("page_id").collect()] == ["response", "revisit", "revisit"]
