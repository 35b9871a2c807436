"""Identify languages by prediction by partial matching.

Each language gets a tree of byte contexts of varying length, built from a
bounded sample of labelled text and then frozen.  A context predicts the next
byte from what followed it in the sample; bytes it has not seen share its escape
probability in the proportions of the next shorter context, down to all bytes
being alike.  The code length of a text is the sum of -log2 of these
probabilities, and the language with the shortest code wins.

Each tree keeps its own contexts, whatever other languages there are, and takes a
few megabytes at most.  A text is followed once through the contexts of all trees
together, and each of these points to the longest one that a language has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.arrays import text_bytes

#: Mean bytes of labelled text that the tree of a language is built from.
SAMPLE_BYTES = 1 << 20
#: Texts of each language that are always in the sample, and pieces that are taken from a long one.
LEAST_TEXTS = 8
SPREAD = 16
#: Longest context in bytes, fewest times it must occur, and the most contexts of a language, half a kilobyte each.
LONGEST = 4
FEWEST = 16
CONTEXTS = 8192
UNKNOWN = "und"
#: Stands before the first byte of every text.
START = 10
PIECE = 1 << 16
RESULT = "lang string, score double, bits_per_byte double"


def sample_texts(labelled: DataFrame, text_col: str, label_col: str, size: int) -> dict[str, list[bytes]]:
    """About ``size`` bytes of texts of each label, chosen and ordered by their hash.

    The few texts with the least hash are always among them, so that no label
    goes without.  Where a label has more than ``size`` bytes, pieces from all
    over a long text stand for it.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).where("text != '' and label is not null")
    share = rows.groupBy("label").agg((F.lit(float(size)) / F.sum(F.octet_length("text"))).alias("share"))
    hashes = rows.select("label", F.xxhash64("text").alias("hash")).distinct()
    nth = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    least = hashes.withColumn("nth", nth).where(F.col("nth") <= LEAST_TEXTS).groupBy("label").agg(F.max("hash").alias("least"), F.max("nth").alias("texts"))
    drawn = (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 20)) + 0.5) / (1 << 20) < F.col("share")
    chosen = rows.join(F.broadcast(share.join(least, "label")), "label").where(drawn | (F.xxhash64("text") <= F.col("least")))
    part = size / F.col("texts") / F.octet_length("text")  # of a long text
    step = F.char_length("text") / SPREAD
    pieces = F.transform(F.sequence(F.lit(0), F.lit(SPREAD - 1)), lambda i: F.substring("text", (i * step).cast("int") + 1, F.ceil(step * part).cast("int")))
    text = F.when((F.col("share") < 1) & (part < 1), F.concat_ws("\n", pieces)).otherwise(F.col("text"))
    texts: dict[str, list[bytes]] = {}
    for label, _, text in sorted(chosen.select("label", F.xxhash64("text"), text.alias("text")).distinct().collect()):
        texts.setdefault(label, []).append(text.encode())
    return texts


def _codes(data: np.ndarray, width: int) -> np.ndarray:
    """Every ``width``-byte string as a number, the last byte lowest."""
    out = np.zeros(len(data) - width + 1, np.int64)
    for k in range(width):
        out = out << 8 | data[k:k + len(out)]
    return out


class ContextTrees:
    """Code lengths of the next byte, by context and language."""

    def __init__(self, texts: dict[str, list[bytes]], longest: int = LONGEST, fewest: int = FEWEST):
        self.languages, self.longest = sorted(texts), longest
        trees = [self._tree(texts[language], fewest) for language in self.languages]
        kept = sorted(set().union(*[numbers for numbers, _ in trees], [(0, 0)]))
        numbers = {context: i for i, context in enumerate(kept)}
        self.bits = np.concatenate([bits for _, bits in trees]).ravel() if trees else np.zeros(0, np.float16)
        # rows[k][i]: where language k keeps the longest context it has that context i ends with
        self.rows, before = [], 0
        for own, bits in trees:
            row = np.zeros(len(kept), np.int64)
            for i, (order, context) in enumerate(kept):  # shorter contexts come first
                row[i] = own[order, context] + before if (order, context) in own else row[numbers[self._shorter(order, context)]]
            self.rows.append(row * 256)
            before += len(bits)
        # steps[k]: number of the first context of k bytes, and each of these made longer by the byte before it, if kept
        self.steps = []
        for order in range(longest):
            same = [i for i, context in enumerate(kept) if context[0] == order]
            first = same[0] if same else len(kept)
            step = np.repeat(np.arange(first, first + len(same), dtype=np.int32), 256)
            for (size, context), i in numbers.items():
                if size == order + 1:
                    step[(numbers[self._shorter(size, context)] - first) * 256 + (context >> 8 * order)] = i
            self.steps.append((first, step))

    @staticmethod
    def _shorter(order: int, context: int) -> tuple[int, int]:
        """A context without its first byte."""
        return order - 1, context & (1 << 8 * (order - 1)) - 1

    def _tree(self, texts: list[bytes], fewest: int) -> tuple[dict[tuple[int, int], int], np.ndarray]:
        """Contexts of one language with their rows, and the bits of each next byte."""
        pad = bytes([START]) * self.longest
        data = np.frombuffer(pad + pad.join(texts), np.uint8)
        tables, totals = [], {(0, 0): len(data)}
        for order in range(self.longest + 1):
            codes, counts = np.unique(_codes(data[self.longest - order:], order + 1), return_counts=True)
            tables.append((codes, counts))
            contexts, at = np.unique(codes >> 8, return_index=True)
            totals |= {(order, c): n for c, n in zip(contexts.tolist(), np.add.reduceat(counts, at).tolist()) if order and n >= fewest}
        # A context is never rarer than one that extends it, so the shorter ones are kept first.
        numbers: dict[tuple[int, int], int] = {}
        for context in sorted(sorted(totals, key=lambda c: (-totals[c], c))[:CONTEXTS]):
            if not context[0] or self._shorter(*context) in numbers:
                numbers[context] = len(numbers)
        chance = np.empty((len(numbers), 256))
        for (order, context), i in numbers.items():
            codes, counts = tables[order]
            a, b = np.searchsorted(codes, [context << 8, (context + 1) << 8])
            shorter = chance[numbers[self._shorter(order, context)]] if order else np.full(256, 1 / 256)
            chance[i] = self._predict(codes[a:b] & 255, counts[a:b], shorter)
        return numbers, -np.log2(chance).astype(np.float16)

    @staticmethod
    def _predict(seen: np.ndarray, counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        if not len(seen):
            return shorter
        rest = shorter.copy()
        rest[seen] = 0
        escape = len(seen) if len(seen) < 256 else 0
        out = rest * (escape / (counts.sum() + escape) / max(rest.sum(), 1e-300))
        out[seen] = counts / (counts.sum() + escape)
        return out

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each text under each language."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        for at in range(0, len(data), PIECE):
            stop = min(at + PIECE, len(data))
            rows = np.arange(np.searchsorted(offsets, at, "right") - 1, np.searchsorted(offsets, stop))
            rows = rows[offsets[rows + 1] > offsets[rows]]  # texts with a byte in this piece
            begins = offsets[rows]
            context = np.zeros(stop - at, np.int64)
            for back, (longer, step) in enumerate(self.steps, 1):
                before = np.full(stop - at, START, np.int64)
                before[max(0, back - at):] = data[max(0, at - back):stop - back]
                for near in range(back):  # the first bytes of a text have no earlier ones
                    first = begins + near - at
                    before[first[(first >= 0) & (first < len(before))]] = START
                grows = np.flatnonzero(context >= longer)
                context[grows] = step[(context[grows] - longer) * 256 + before[grows]]
            for k, row in enumerate(self.rows):
                out[rows, k] += np.add.reduceat(self.bits[row[context] + data[at:stop]], np.maximum(begins - at, 0), dtype=np.float64)
        return out


def language_identifier(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_bytes: int = SAMPLE_BYTES):
    """Learn the languages of ``labelled`` and return a function from a text column to a prediction.

    The prediction is a struct: ``lang`` (a learned language, or ``und`` for
    null texts and texts without a letter), ``score`` (its probability among the
    learned languages, 0 for ``und``) and ``bits_per_byte`` (code length under
    that language; text like none of the samples needs 8 or more).  Of equal code
    lengths the first language in order wins.  Without labelled text all is ``und``.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte"))
    texts = sample_texts(labelled, text_col, lang_col, sample_bytes)
    if not texts:
        return lambda text: unknown
    model = labelled.sparkSession.sparkContext.broadcast(ContextTrees(texts))

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = model.value
        for batch in batches:
            data, offsets = text_bytes(batch)
            bits = trees.code_lengths(data, offsets)
            best = bits.argmin(axis=1)
            least = bits[np.arange(len(bits)), best]
            score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
            yield pa.StructArray.from_arrays([
                pa.DictionaryArray.from_arrays(pa.array(best), pa.array(trees.languages, pa.string())).cast(pa.string()),
                pa.array(score), pa.array(least / np.maximum(np.diff(offsets), 1))], ["lang", "score", "bits_per_byte"])

    predicting = F.arrow_udf(predict, RESULT)

    def identify(text: Column) -> Column:
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicting(text)).otherwise(unknown)
    return identify
