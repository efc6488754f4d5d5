"""Whole stored tables judged by plain Python, row by row, next to the Spark jobs."""

import re
from collections import Counter

from layerkit.llm.quality import document_quality
from layerkit.llm.url_rules import page_url_verdicts

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def test_url_rules_equal_a_search_of_all_rules(spark, data_root):
    want = Counter()
    for r in spark.read.parquet(f"{data_root}/odd/pages.parquet").collect():
        _, found, rest = (r.url or "").partition("://")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), re.match("[^/?#]*", rest)[0]) if found else ""
        path = re.match("[^?#]*", rest[len(host):])[0] if found else ""
        fits = [(len(h + p), h + p, verdict) for h, p, verdict in RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want[r.page_id, host, path, *(max(fits)[1:] if fits else (None, None))] += 1
    got = Counter((r.page_id, r.host, r.path, r.rule, r.verdict if r.rule else None)
                  for r in page_url_verdicts(spark, f"{data_root}/odd").collect())
    assert set(got) == set(want)


def test_quality_counts_equal_a_plain_count(spark, data_root):
    want = Counter()
    for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        want[r.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
             len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words)] += 1
    got = document_quality(spark, f"{data_root}/odd").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(map(tuple, got.collect())) == want
