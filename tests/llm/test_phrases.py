"""Phrase counts and scores against plain loops. All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arenaflow.llm.phrases import collocations, scored

DOCUMENTS = "text string, lang string, phrase string, n long"


def expected(rows, least, most, share, top):
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            got = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(got)
            for k in range(1, most + 1):
                counts.update((lang, tuple(got[i : i + k])) for i in range(len(got) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= least}
    out = []
    for (lang, p), a in frequent.items():
        if len(p) == 1:
            continue
        inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        if any(x == lang and len(q) > len(p) and 100 * b >= share * a and inside(q) for (x, q), b in frequent.items()):
            continue
        score, _, l, r = min((1000 * a * words[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k, counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p)))
        out.append((lang, -score, -a, " ".join(p).encode(), l, r, words[lang]))
    out.sort()
    ranked, last = [], None
    for lang, score, a, phrase, l, r, n in out:
        last = (lang, last[1] + 1) if last and last[0] == lang else (lang, 1)
        if last[1] <= top:
            ranked.append((lang, last[1], phrase.decode(), -a, l, r, n, -score))
    return ranked


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["the", "of", "New", "york", "é", "a", "b", "Straße", "\u00a0x", "san", "jose"]
    out = []
    for i in range(120):
        parts = [rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". "]) for _ in range(rng.randint(0, 60))]
        out.append(("".join(parts), rng.choice(["en", "de", None, "und"])))
    # frequent in a single text only, so a sample of texts mostly misses it
    return out + [("rare words stay together here " * 30, "de"), ("x x x x x x x x x", "en"), ("", "en"), (None, "fr"), ("  .. ", None), ("end", "en"), ("start", "en")]


def table(spark, rows):
    return spark.createDataFrame([(t, lang, "mine", 1) for t, lang in rows], DOCUMENTS).repartition(3)


@pytest.mark.parametrize("least, share, top, sample", [(5, 100, 1000, 0.3), (12, 60, 7, 0.05), (5, 100, 50, 1.0), (3, 100, 1000, 0.0)])
def test_matches_plain_counts(spark, rows, least, share, top, sample):
    got = collocations(spark, table(spark, rows), least=least, most=5, share=share, top=top, sample=sample, bits=1 << 16)
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows, least, 5, share, top))


def test_a_full_field_changes_nothing(spark, rows):
    got = collocations(spark, table(spark, rows), least=5, most=4, top=1000, bits=64)
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows, 5, 4, 100, 1000))


def test_text_longer_than_a_slice(spark):
    rows = [("alpha beta gamma. " * 200_000, "en"), ("alpha beta", "en")]
    got = collocations(spark, table(spark, rows), least=100, most=5)
    assert sorted(map(tuple, got.collect())) == expected(rows, 100, 5, 100, 2000)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3_000_000_000_000_001
    rows = [("en", 0, "", 9 * 10**17), ("en", 1, "a", big + 7), ("en", 1, "b", big + 3), ("en", 2, "a b", big)]
    got = scored(spark.createDataFrame(rows, "lang string, size int, phrase string, n long")).first()
    assert got.score == 1000 * big * 9 * 10**17 // ((big + 7) * (big + 3))


def test_empty_table(spark):
    assert collocations(spark, table(spark, []).where(F.lit(True))).collect() == []
