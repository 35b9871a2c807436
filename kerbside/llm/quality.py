"""Score text quality by how well good and bad example text compress it.

Two compression dictionaries are trained, one from texts labelled good and one
from texts labelled bad.  A text is compressed with each, in pieces that all
start afresh from the dictionary, so that every part of a long text counts alike;
the difference of the two sizes, over the size of the text, says which examples it
resembles.  A
logistic curve, fitted to labelled texts that no dictionary has seen, turns the
difference into the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Mean bytes of labelled text of each kind that the dictionaries and the curve are fitted to.
SAMPLE_BYTES = 8 << 20
#: What a text counts in the sample besides its bytes.
ROW_BYTES = 64
#: Bytes of a dictionary.
DICTIONARY = 1 << 18
#: Texts are cut into samples of this many bytes to train a dictionary.
SAMPLE = 2000
LEVEL = 3
#: Bytes of text compressed at a time; further on, a text's own history would outweigh the dictionary.
PIECE = 1 << 12
#: Added to a text's size, so that a few bytes say little.
PRIOR = 200


def sample_labelled(docs: DataFrame, labels: DataFrame, size: int) -> tuple[dict[bool, list[bytes]], dict[bool, int]]:
    """About ``size`` bytes of whole texts of each label, ordered by their hash, and the number of texts with each label.

    The sample is drawn from ids and text sizes alone, so that only its own
    texts, whose number is bounded by ``size``, ever move.
    """
    narrow = docs.where("text != ''").select("id", (F.octet_length("text") + ROW_BYTES).alias("size")).join(labels, "id")
    totals = narrow.groupBy("label").agg(F.count("*").alias("count"), (F.lit(float(size)) / F.sum("size")).alias("share")).collect()  # two rows
    share = F.coalesce(*[F.when(F.col("label") == r["label"], F.lit(r["share"])) for r in totals], F.lit(0.0))
    chosen = narrow.where((F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 20)) + 0.5) / (1 << 20) < share).select("id", "label")
    texts: dict[bool, list[bytes]] = {}
    for label, _, text in sorted(docs.join(F.broadcast(chosen), "id").where("text != ''").select("label", F.xxhash64("text"), "text").distinct().collect()):
        texts.setdefault(label, []).append(text.encode())
    return texts, {r["label"]: r["count"] for r in totals}


def train_dictionary(texts: list[bytes]) -> bytes:
    """A compression dictionary of the strings that recur in ``texts``."""
    try:
        return zstandard.train_dictionary(DICTIONARY, [t[i:i + SAMPLE] for t in texts for i in range(0, len(t), SAMPLE)]).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few texts to count what recurs: take them as they are
        return b"\n".join(texts)[-DICTIONARY:]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if data:
        data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False, write_checksum=False)


def size_difference(texts: Iterator[bytes], good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    """How much smaller each text gets with the good dictionary than with the bad one, by its size."""
    def difference(text: bytes) -> int:
        pieces = [text[i:i + PIECE] for i in range(0, len(text), PIECE)]
        return sum(len(bad.compress(p)) - len(good.compress(p)) for p in pieces)

    return np.array([difference(t) / (len(t) + PRIOR) for t in texts])


def fit_curve(x: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a weighted logistic curve, by Newton's method with a weak prior."""
    columns, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(columns @ beta, -30, 30)))
        gradient = columns.T @ (weight * (good - p)) - 1e-3 * beta
        step = np.linalg.solve((columns * (weight * p * (1 - p))[:, None]).T @ columns + 1e-3 * np.eye(2), gradient)
        beta += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def quality_scorer(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                   sample_bytes: int = SAMPLE_BYTES):
    """Learn from the texts of ``docs`` by their ``labels`` (1 is good, 0 is bad) and return a function from a text column to a score.

    The score lies between 0 and 1; higher means label 1 is likelier.  Null and
    empty texts get the score of a text that resembles neither side.  All of a
    text counts, however long it is.  Without labels of both kinds every score is the share of
    good labels (0.5 without any).
    """
    texts, totals = sample_labelled(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                                    labels.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("label")).where("label is not null"), sample_bytes)
    sides = [texts.get(True, []), texts.get(False, [])]
    dictionaries, curve = [b"", b""], (0.0, 0.0)
    if all(len(side) > 1 for side in sides):
        dictionaries = [train_dictionary(side[::2]) for side in sides]
        unseen = [size_difference(side[1::2], *map(compressor, dictionaries)) for side in sides]
        weight = np.concatenate([np.full(len(x), totals[k] / len(x)) for x, k in zip(unseen, (True, False))])
        curve = fit_curve(np.concatenate(unseen), np.repeat([1.0, 0.0], [len(x) for x in unseen]), weight)
    elif totals:
        share = (totals.get(True, 0) + 0.5) / (sum(totals.values()) + 1)
        curve = float(np.log(share / (1 - share))), 0.0

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        good, bad = map(compressor, dictionaries)
        for batch in batches:
            x = size_difference((t.as_py() or b"" for t in batch.cast(pa.binary())), good, bad)
            yield pa.array(1 / (1 + np.exp(-np.clip(curve[0] + curve[1] * x, -500, 500))))

    return F.arrow_udf(score, "double")
