"""Collocations against plain counting."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopsignal.llm.phrases import Summary, collocations


def expected(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", text):
            words = re.findall("[^\\x20\\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inside = {}
        for p, a in often.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(a, inside.get(p[i:i + size], 0))
        ranked = []
        for p, a in often.items():
            if 100 * inside.get(p, 0) >= 80 * a:
                continue
            score, _, left, right = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                        for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize(("table", "top", "least"), [
    ("documents", 2000, 30), ("documents", 50, 4), ("odd_documents", 2000, 2), ("no_documents", 10, 30)])
def test_collocations_equal_plain_counting(table, top, least, request):
    docs = request.getfixturevalue(table)
    given = [(r["lang"], r["text"]) for r in docs.collect()]
    found = collocations(docs, top, least=least)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(given, top, least))


@pytest.mark.parametrize("capacity", [64, 7_000])
def test_summary_keeps_every_frequent_item(capacity):
    random = np.random.default_rng(5)
    items = np.concatenate([np.repeat(np.arange(40), 30), random.integers(100, 60_000, 200_000), np.zeros(50_000, int)])
    random.shuffle(items)
    summary = Summary(30, capacity)
    for part in np.array_split(items, 50):
        summary.add(*np.unique(part, return_counts=True))
    names, counts = np.unique(items, return_counts=True)
    assert set(names[counts >= 30]) <= set(summary.frequent())
    assert 0 < summary.lowered < 30 and len(summary.items) <= summary.capacity
    # The 200,000 rare items weigh under 30 times 7,000, which is then enough.
    assert capacity == 64 or summary.capacity == capacity
