"""Documents rearranged for models that learn to fill in the middle of a text.

Each chosen text is cut into a prefix, a middle and a suffix at the borders of
words or lines, and written in the order in which a model is to read it. The
borders come from a wavelet matrix over the classes of all characters of a
batch: ranks of a class count the borders before any place, and bisection on
these ranks finds the place of a border by its number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolstar.llm.tables import slices

# Classes of characters: inside a word, its last one, a line feed, other white space.
INNER, LAST, LINE_FEED, SPACE = range(4)
# The classes that end a unit of text; what follows the last end is a unit of its own.
UNITS = {"word": (LAST,), "line": (LINE_FEED,)}
MARKS = ("<P>", "<S>", "<M>")
# Characters of text indexed at once; a longer document is indexed alone.
BATCH_CHARS = 2_000_000


class Bits:
    """A row of bits that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        data = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
        data[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self.words = data.view("<u8")
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class WaveletMatrix:
    """Small numbers, with the count of each value before any position."""

    def __init__(self, values: np.ndarray, bits: int = 2):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones), len(ones) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How many of the values before each position are ``value``."""
        at = np.append(0, at)
        for bit, ones, zeros in self.levels:
            at = zeros + ones.ones(at) if value >> bit & 1 else at - ones.ones(at)
        return at[1:] - at[0]


class Borders:
    """The units of many texts: how many each has, and where a given number of them ends."""

    def __init__(self, texts: list[str], unit: str):
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        self.begins = np.cumsum([0, *map(len, texts)])
        self.begins, self.ends = self.begins[:-1], self.begins[1:]
        space = (chars == 32) | ((chars >= 9) & (chars <= 13))
        word_end = np.append(space[1:], True)[: len(chars)]
        word_end[self.ends[self.ends > self.begins] - 1] = True
        classes = np.where(space, np.where(chars == 10, LINE_FEED, SPACE), np.where(word_end, LAST, INNER)).astype(np.uint8)
        self.matrix, self.classes = WaveletMatrix(classes), UNITS[unit]
        self.first = self.rank(self.begins)
        self.closed = self.rank(self.ends) - self.first
        # A text that doesn't end with a border has one more unit.
        filled = self.ends > self.begins
        self.counts = self.closed + (filled & ~np.isin(classes[np.maximum(self.ends, 1) - 1] if len(classes) else filled, self.classes))

    def rank(self, at: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(value, at) for value in self.classes)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """Characters that the first ``units`` of each text take."""
        low, high = self.begins.copy(), self.ends.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            enough = self.rank(middle) - self.first >= units
            low, high = np.where(open_ & ~enough, middle + 1, low), np.where(open_ & enough, middle, high)
        return np.where(units > self.closed, self.ends, low) - self.begins


def fill_in_middle(docs: DataFrame, unit: str = "word", share: int = 50, spm_share: int = 80, seed: int = 42) -> DataFrame:
    """``docs`` as (doc_id, n, form, prefix_chars, middle_chars, output).

    ``n`` counts the units of the text. ``share`` percent of the documents are
    rearranged, ``spm_share`` percent of these with the suffix first; all
    choices follow from ``seed`` and doc_id, so equal ids are cut alike and rows
    without an id too. NULL texts count as empty; these and texts that hold a
    mark stay ``plain``, with NULL lengths.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), draws[0].alias("a"), draws[1].alias("b"),
        (draws[2] % 100 < share).alias("chosen"), (draws[3] % 100 < spm_share).alias("spm"),
    )

    def rearrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, BATCH_CHARS):
                ids, texts, a, b, chosen, spm = part.columns
                texts = texts.to_pylist()
                borders = Borders(texts, unit)
                a, b = (h.to_numpy() % (borders.counts + 1) for h in (a, b))
                first, second = borders.cut(np.minimum(a, b)), borders.cut(np.maximum(a, b))
                forms, outputs = [], []
                for text, i, j, use, suffix_first in zip(texts, first, second, chosen.to_pylist(), spm.to_pylist(), strict=True):
                    prefix, middle, suffix = text[:i], text[i:j], text[j:]
                    if not text or not use or any(mark in text for mark in MARKS):
                        forms.append("plain")
                        outputs.append(text)
                    elif suffix_first:
                        forms.append("spm")
                        outputs.append(f"<S>{suffix}<P>{prefix}<M>{middle}")
                    else:
                        forms.append("psm")
                        outputs.append(f"<P>{prefix}<S>{suffix}<M>{middle}")
                plain = np.array([form == "plain" for form in forms])
                sizes = [pa.array(size, mask=plain) for size in (first, second - first)]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(borders.counts), pa.array(forms), *sizes, pa.array(outputs)],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(rearrange, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "<[PSM]>")
    psm = F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2)))
    spm = F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle_report(docs: DataFrame) -> DataFrame:
    """How each document was cut, with digests of the output and of the text restored from it."""
    cut = fill_in_middle(docs)
    restored = original_text(F.col("output"), F.col("form"))
    return cut.select(*cut.columns[:-1], F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
