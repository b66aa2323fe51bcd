"""Quality rules against a plain version of them."""

import itertools
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopsignal.llm.quality import SYMBOLS, judge, judge_documents

WORD = re.compile("[^\\x20\\x09-\\x0D]+")


def figures(text):
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    triples = Counter(itertools.pairwise(itertools.pairwise(words)))
    again = {i + j for i, t in enumerate(itertools.pairwise(itertools.pairwise(words))) if triples[t] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in SYMBOLS), len(lines) - len(set(lines)), len(again))


def expected(rows, most, least):
    """Verdicts on (host, text) rows."""
    def name(line):
        return tuple(re.sub("[A-Z]", lambda c: c[0].lower(), word) for word in WORD.findall(line))

    holders = defaultdict(set)
    for host, text in rows:
        for line in text.split("\n"):
            holders[host, name(line)].add(text)
    for host, text in rows:
        left = [line for line in text.split("\n") if not name(line) or len(holders[host, name(line)]) <= most]
        found = figures(text)
        n = len(WORD.findall("\n".join(left)))
        failed = found[0] < least or 2 * found[4] > found[0]
        yield (host, "\n".join(left), found, failed, found[0] - n, not failed and n >= least and 2 * n >= found[0])


@pytest.mark.parametrize(("table", "most", "least"), [
    ("documents", 3, 50), ("odd_documents", 1, 3), ("odd_documents", 10, 50), ("no_documents", 1, 5)])
def test_verdicts_equal_plain_rules(table, most, least, request):
    docs = request.getfixturevalue(table).withColumn("kept", F.lit("clash"))
    host = "source" if table == "documents" else "lang"
    given = [(r[host], r["text"] or "") for r in docs.collect()]
    found = [(r[host], r["text"] or "", tuple(r["figures"]), r["base_failed"], r["n_removed"], r["kept"])
             for r in judge(docs, host, most, least).collect()]
    assert sorted(found, key=str) == sorted(expected(given, most, least), key=str)


def test_boilerplate_goes_and_its_documents_stay(spark):
    """Pages made up for the test: a menu on every page of one host, and one page that is little else."""
    menu = "Home  About Contact"
    pages = [(i, "a", f"{menu}\n" + " ".join(f"w{i}x{j}" for j in range(60))) for i in range(12)]
    pages += [(12, "a", "\n".join([menu.upper()] * 30) + "\n" + " ".join(f"z{j}" for j in range(60))), (13, "b", f"{menu}\nb")]
    found = {r["doc_id"]: r for r in judge(spark.createDataFrame(pages, "doc_id long, source string, text string")).collect()}
    assert all(found[i]["kept"] and found[i]["n_removed"] == 3 and "\n" not in found[i]["text"] for i in range(12))
    assert found[12]["n_removed"] == 90 and not found[12]["kept"]
    assert found[13]["text"] == f"{menu}\nb"


def test_registered_query(spark, sf_small):
    found = judge_documents(spark, sf_small)
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert found.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                 "base_failed", "kept"]
    rows = {r["doc_id"]: tuple(r)[1:6] for r in found.collect()}
    assert rows == {r["doc_id"]: figures(r["text"] or "") for r in docs.collect()}
