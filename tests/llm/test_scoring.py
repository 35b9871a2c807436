"""Quality, language and token counts: held-out accuracy on made-up text, and the tokenizer's own counts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm.language import ContextTrees, language_identifier, sample_texts
from kerbside.llm.quality import compressor, quality_scorer, size_difference, train_dictionary
from kerbside.llm.token_counts import token_counter
from tests.llm.texts import SCHEMA, made_up_documents


def babble(letters: str, seed: int, count: int, words: int = 60) -> list[str]:
    """Texts of words invented from a few syllables of ``letters``."""
    rng = random.Random(seed)
    syllables = ["".join(rng.choice(letters) for _ in range(3)) for _ in range(30)]
    return [" ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(words)) for _ in range(count)]


def test_languages_are_told_apart_on_texts_not_learned_from(spark):
    known = [("x", t) for t in babble("abcdefg", 1, 80)] + [("y", t) for t in babble("abcdefg", 2, 80)] + [(None, "abc"), ("x", None), ("y", "")]
    rows = spark.createDataFrame(known, "lang string, text string").withColumn("n", F.monotonically_increasing_id())
    identify = language_identifier(rows.where("n % 2 = 0"))
    held_out = rows.where("n % 2 = 1 and length(text) > 3").select("lang", identify(F.col("text")).alias("found")).collect()
    assert len(held_out) > 70 and sum(r.lang == r.found.lang for r in held_out) >= 0.97 * len(held_out)
    odd = spark.createDataFrame([(None,), ("",), ("12 ! \n",), ("éé" * 50000,), ("a",)], "text string").select(identify(F.col("text")).alias("f")).collect()
    assert [r.f.lang for r in odd[:3]] == ["und"] * 3 and all(r.f.lang in "xy" and 0 <= r.f.score <= 1 for r in odd[3:])
    assert odd[3].f.bits_per_byte > 8  # letters that neither language has


def test_a_language_of_few_long_texts_is_learned(spark):
    known = [("x", t) for t in babble("abcdefg", 1, 300)] + [("y", t) for t in babble("abcdefg", 2, 20, words=5000)] + [("z", babble("abcdefg", 3, 1, words=5000)[0])]
    rows = spark.createDataFrame(known, "lang string, text string")
    size = 8000
    sample = sample_texts(rows, "text", "lang", size)
    assert sorted(sample) == ["x", "y", "z"] and len(sample["y"]) >= 8
    assert all(0.5 * size < sum(map(len, texts)) < 2 * size for texts in sample.values())
    assert sample["z"][0][-100:].decode().split()[1] in known[-1][1][-len(known[-1][1]) // 16:]
    held_out = spark.createDataFrame([(t,) for t in babble("abcdefg", 2, 40)[20:]], "text string")
    found = held_out.select(language_identifier(rows, sample_bytes=size)(F.col("text"))["lang"].alias("lang")).collect()
    assert sum(r.lang == "y" for r in found) >= 19


def plain_code_length(text: bytes, sample: bytes, longest: int, fewest: int) -> float:
    """Bits of a text by asking the sample anew for every byte."""
    pad = b"\n" * longest
    sample, text = pad + sample, pad + text

    def chances(context: bytes) -> list[float]:
        following = Counter(sample[i + len(context)] for i in range(longest - len(context), len(sample) - len(context)) if sample.startswith(context, i))
        shorter = chances(context[1:]) if context else [1 / 256] * 256
        if context and following.total() < fewest:
            return shorter
        escape, rest = len(following), sum(p for b, p in enumerate(shorter) if b not in following)
        return [following[b] / (following.total() + escape) if b in following else p * escape / (following.total() + escape) / rest for b, p in enumerate(shorter)]
    return sum(-math.log2(chances(text[i - longest:i])[text[i]]) for i in range(longest, len(text)))


def test_code_lengths_equal_a_plain_calculation_whatever_else_is_learned():
    samples = {lang: [" ".join(babble("abcdefg", seed, 8)).encode()] for lang, seed in (("x", 1), ("y", 2), ("z", 3))}
    texts = [t.encode() for t in babble("abcdefgh", 1, 3, words=8)] + [b"a", "é\n".encode(), b""]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    found = ContextTrees(samples, longest=3, fewest=5).code_lengths(data, offsets)
    for k, lang in enumerate(samples):
        assert found[:, k] == pytest.approx([plain_code_length(t, samples[lang][0], 3, 5) for t in texts], rel=2e-3)
    alone = ContextTrees({"x": samples["x"]}, longest=3, fewest=5).code_lengths(data, offsets)
    assert (alone[:, 0] == found[:, 0]).all()


def test_without_labelled_text_every_language_is_unknown(spark):
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    assert docs.select(language_identifier(docs)(F.col("text"))["lang"]).first()[0] == "und"


def test_quality_follows_labels_on_texts_not_learned_from(spark):
    good, bad = babble("abcdefgh", 3, 120), [t.upper().replace(" ", "!! ") for t in babble("abcdefgh", 3, 120)]
    rows = spark.createDataFrame([(1, t) for t in good] + [(0, t) for t in bad] + [(None, "x"), (1, None)], "quality int, text string")
    rows = rows.withColumn("n", F.monotonically_increasing_id())
    rows = spark.createDataFrame(rows.collect(), rows.schema)  # fixed ids
    score = quality_scorer(rows.where("n % 2 = 0"), rows, id_col="n")
    held_out = rows.where("n % 2 = 1 and length(text) > 3").select("quality", score("text").alias("score")).collect()
    assert sum((r.score >= 0.5) == r.quality for r in held_out) >= 0.95 * len(held_out)
    odd = spark.createDataFrame([(None,), ("",), ("long " * 100000,)], "text string").select(score("text").alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)


def test_all_of_a_long_text_counts_for_its_quality():
    sides = [[t.encode() for t in babble("abcdefgh", seed, 1200)] for seed in (3, 4)]
    good, bad = (compressor(train_dictionary(side[:600])) for side in sides)
    for side, sign in zip(sides, (1, -1)):
        part = size_difference([b"\n".join(side[600:608])], good, bad)[0]
        whole = size_difference([b"\n".join(side[600:])], good, bad)[0]
        assert sign * whole > 0.5 * sign * part > 0


@pytest.mark.parametrize("labels, low, high", [([], 0.5, 0.5), ([1, 1, 1], 0.5, 1)])
def test_quality_without_both_labels_is_constant(spark, labels, low, high):
    rows = spark.createDataFrame([(i, q, f"text {i}") for i, q in enumerate(labels)], "doc_id long, quality int, text string")
    scored = spark.createDataFrame([("a",), ("b b b",)], "text string").select(quality_scorer(rows, rows)("text").alias("s")).distinct().collect()
    assert len(scored) == 1 and low <= scored[0].s <= high


def test_token_counts_equal_the_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows = made_up_documents(seed=5) + [(1, "a<|endoftext|>b <|endoftext|>", None, None, 1), (2, " \n \n  it's 123!?  x ", None, None, 1)]
    rng = random.Random(6)
    rows += [(i, "".join(rng.choice("ab '\n\t é½\x1c\x85  s3!語") for _ in range(30)), None, None, 1) for i in range(300)]
    got = spark.createDataFrame(rows, SCHEMA).select("text", token_counter(spark, path)("text").alias("n")).collect()
    for row in got:
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text
