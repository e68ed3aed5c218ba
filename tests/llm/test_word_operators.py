"""Resampling, quality votes and repeated words against plain versions that read one text at a time."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from cardscreen.llm import quality_votes, repetition, resampling
from cardscreen.llm.word_batches import NOT_ALPHANUMERIC, WordBatch
from cardscreen.session import ship_package

# All texts here are made up for the tests.
ODD_TEXTS = [None, "", " \n\t ", "one", "É b É b", "A a_B\x00c\n\n a  a\r\nb", "x " * 5000, "#$ 12,5% <b>|</b>\n#$ 12,5% <b>|</b>\n\n\n"]


def made_up_texts(count: int = 150) -> list[str | None]:
    rng = random.Random(5)
    words = ["the", "of", "été", "Run", "b2", "x", "zebra", "ÄÖ,", "end."]
    texts = [" ".join(rng.choices(words, [9, 7, 3, 3, 2, 2, 1, 1, 2], k=rng.randint(0, 120))) for _ in range(count)]
    return [re.sub("end. the", "end.\nthe", t) for t in texts] + ODD_TEXTS


def table(spark, texts: list[str | None]):
    """Texts with ids, a repeated row, a row without an id, and columns named like the results."""
    ship_package(spark)
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    return spark.createDataFrame([(i, t, "mine", -1) for i, t in rows], "doc_id long, text string, score string, rank int").repartition(3)


def plain_features(text: str | None) -> tuple[int, list[bytes]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [f.encode() for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_drawn_documents_equal_a_plain_version(spark):
    texts = made_up_texts()
    target = ["the zebra of the Run", None, "zebra the x", "b2 b2 b2"]
    docs = table(spark, texts)
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()

    def totals(all_texts):
        return Counter(crc32(f) % 10000 for t in all_texts for f in plain_features(t)[1])

    rows = docs.select("doc_id", "text").collect()
    ours, theirs = totals(r.text for r in rows), totals(target)
    s_all, t_all = sum(ours.values()), sum(theirs.values())
    expected = []
    for doc_id, text in rows:
        n_words, features = plain_features(text)
        gains = [math.floor(1000 * math.log((theirs[b] + 1) * (s_all + 10000) / ((ours[b] + 1) * (t_all + 10000)))) for b in (crc32(f) % 10000 for f in features)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        expected.append((n_words >= 20, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), doc_id, len(features), weight))
    eligible = sorted((e for e in expected if e[0]), key=lambda e: (-e[1], e[2] is None, e[2]))
    drawn = eligible[: 25 * len(eligible) // 100]
    assert drawn
    ranked = sorted((r for r in found if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1))
    assert [(r.score, r.doc_id) for r in ranked] == [(e[1], e[2]) for e in drawn]
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in found) == Counter((e[2], e[3], e[4], e[1]) for e in expected)


def test_head_only_saves_time():
    """Buckets are the same with all, some or none of the words and pairs in the head."""
    texts = pa.array(made_up_texts(30))
    batch = WordBatch(texts, NOT_ALPHANUMERIC, lower=True)
    words = batch.dictionary.to_pylist()
    for known in (0, 3, len(words)):
        numbers = {w: i for i, w in enumerate(words[:known])}
        pairs = {a * known + b: crc32(words[a] + b" " + words[b]) % 10000 for a in range(known) for b in range(0, known, 2)}
        head = resampling.Head({w: crc32(w) for w in numbers}, numbers, np.array(sorted(pairs), dtype=np.int64), np.array([pairs[k] for k in sorted(pairs)], dtype=np.int64))
        n_words, buckets, ends = resampling.feature_buckets(texts, head)
        for text, n, features in zip(texts.to_pylist(), n_words.tolist(), np.split(buckets, ends[:-1])):
            count, plain = plain_features(text)
            assert n == count
            assert Counter(features.tolist()) == Counter(crc32(f) % 10000 for f in plain)


def test_frequent_features_keep_a_counter():
    counts = np.array([50, 1, 1, 1, 30, 1, 2])
    assert resampling._surplus(counts, 2).tolist() == [48, -1, -1, -1, 28, -1, 0]
    assert resampling._surplus(counts, 7).tolist() == counts.tolist()


def plain_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_equal_a_plain_version(spark):
    docs = table(spark, [*made_up_texts(60), "a b c d e f g h i\n" * 4])
    found = quality_votes.judge(docs).collect()
    assert Counter((r.doc_id, *(r[c] for c in quality_votes.COUNTS)) for r in found) == Counter((d, *plain_counts(t)) for d, t in docs.select("doc_id", "text").collect())
    for r in found:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed and r.quality >= 0.5)


def test_rules_learn_from_each_other():
    """A rule that often disagrees with the others counts for less; documents that most rules blame are bad."""
    rng = np.random.default_rng(3)
    good = rng.random(20_000) < 0.8
    right = np.array([0.95, 0.95, 0.9, 0.55, 0.9, 0.9, 0.95, 0.9, 0.9, 0.9])[: len(quality_votes.RULES)]
    votes = np.where((rng.random((len(good), len(right))) < right) == good[:, None], 2, 1)
    votes[rng.random(votes.shape) < 0.2] = 0
    patterns, inverse, counts = np.unique(votes @ 3 ** np.arange(len(right))[::-1], return_inverse=True, return_counts=True)
    chances = quality_votes.chances(patterns, counts.astype(float))
    assert ((chances[inverse] >= 0.5) == good).mean() > 0.98
    alone = 2 * 3 ** np.arange(len(right))[::-1]
    by_rule = quality_votes.chances(np.append(patterns, alone), np.append(counts.astype(float), np.zeros(len(alone))))[len(patterns) :]
    assert by_rule[3] < by_rule[0]


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    runs, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            stretch = words[start : i + q]
            smaller = any(all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, q))
            if len(stretch) >= max(6, 4 * q) and not smaller:
                runs.append((start, len(stretch), q))
            i += 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repeating_words(rng: random.Random) -> list[str]:
    words = [rng.choice("abcdef"[: rng.choice([1, 2, 2, 3, 6])]) for _ in range(rng.randint(0, 90))]
    if len(words) > 8 and rng.random() < 0.7:
        start = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - start) // 3))
        words = [words[start + (i - start) % period] if i > start else w for i, w in enumerate(words)]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(11)
    for _ in range(150):
        batch = [repeating_words(rng) for _ in range(8)]
        expected = [plain_runs(words) for words in batch]
        assert repetition.runs_of(pa.array([None, *map(" ".join, batch)])) == [[], *expected]
        for words, runs in zip(batch, expected):
            catcher = repetition.SquareCatcher()
            for word in words:
                catcher.append(ord(word))
            assert catcher.finish() == runs


def test_runs_of_a_table(spark):
    rng = random.Random(2)
    docs = table(spark, [*ODD_TEXTS, *(" ".join(repeating_words(rng)) for _ in range(40))])
    found = {r.doc_id: r for r in repetition.find_runs(docs).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in found[doc_id].runs] == runs
        assert found[doc_id].collapsed_text == " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("operator", [repetition.find_runs, quality_votes.judge, lambda docs: resampling.resample(docs, docs)])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(table(spark, ODD_TEXTS).limit(0)).collect() == []
