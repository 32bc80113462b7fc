"""Importance resampling against a plain calculation. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from zestline.llm import resampling

ODD = [None, "", "\n", "A-b c", "Straße ŒUVRE 漢字 漢字", "x" * 100_000, "\x00a\x00b"]


def features(text, longest_run):
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda one: one[0].lower(), text or ""))
    return words, [" ".join(words[at:at + size]) for size in range(1, longest_run + 1) for at in range(len(words) - size + 1)]


@pytest.mark.parametrize("longest_run", [1, 3])
def test_weights_and_draw_equal_a_plain_calculation(spark, longest_run):
    draw = random.Random(8)
    words = "north south east west river hill lake field Barn MILL 7 42".split()
    texts = ODD + [" ".join(draw.choices(words[:draw.randint(2, 12)], k=draw.randint(1, 60))) for _ in range(150)]
    target = [" ".join(draw.choices(words[:4], k=30)) for _ in range(5)] + [None]
    bucket = lambda feature: zlib.crc32(feature.encode()) % 50
    corpus = Counter(bucket(one) for text in texts for one in features(text, longest_run)[1])
    wanted = Counter(bucket(one) for text in target for one in features(text, longest_run)[1])
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 50) / ((corpus[b] + 1) * (wanted.total() + 50)))) for b in range(50)]
    expected = {}
    for i, text in enumerate(texts):
        own, found = features(text, longest_run)
        weight = sum(gain[bucket(one)] for one in found) // len(found) if found else 0
        share = (int(hashlib.sha256(f"s:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        expected[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share))), len(own) >= 5)
    order = sorted((i for i in expected if expected[i][3]), key=lambda i: (-expected[i][2], i))
    rank = {i: at + 1 for at, i in enumerate(order[:30 * len(order) // 100])}
    docs = spark.createDataFrame([(i, text, None, 1) for i, text in enumerate(texts)], "doc_id long, text string, score string, rank int")
    found = resampling.resample(docs.repartition(4), spark.createDataFrame([(text,) for text in target], "text string"), percent=30,
                                least_words=5, longest_run=longest_run, buckets=50, seed="s").collect()
    assert {row.doc_id: tuple(row[1:]) for row in found} == {i: (*expected[i][:3], rank.get(i)) for i in expected}
    assert len(found) == len(texts)


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    text = "one two three four"
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    none = docs.where("doc_id > 9")
    found = resampling.resample(docs, none, percent=100, least_words=2).collect()
    assert sorted(row["rank"] for row in found if row.doc_id is not None) == [1, 2, 3]
    assert [(row.score, row["rank"]) for row in found if row.doc_id is None] == [(None, None)]
    assert resampling.resample(none, docs).count() == 0
