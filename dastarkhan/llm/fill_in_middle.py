"""Documents rearranged so that a model learns to fill in the middle, cut at line ends.

A text's lines and characters are counted over fixed blocks of its bytes and kept in a Fenwick tree. Going
down the tree finds the block that holds a cut, and only this block is searched for the line's end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 4096

_CUTS = "struct<n: bigint, first: bigint, second: bigint, first_chars: bigint, second_chars: bigint>"


class LineTree:
    """Line ends and code points of a UTF-8 text, summed over blocks in a Fenwick tree."""

    def __init__(self, data: np.ndarray, block: int = BLOCK_BYTES):
        self.data, self.block = data, block
        at = np.arange(0, len(data), block)
        # Every byte but a continuation byte begins a code point.
        self.begins = (data & 0xC0) != 0x80
        self.ends = data == 10
        self.lines, self.chars = ([0, *np.add.reduceat(x, at, dtype=np.int64).tolist()] if len(at) else [0] for x in (self.ends, self.begins))
        self.total_chars = sum(self.chars)
        full = sum(self.lines)
        #: Lines, the last one also without a line end.
        self.n = full + bool(len(data) and data[-1] != 10)
        for i in range(1, len(self.lines)):
            if (parent := i + (i & -i)) < len(self.lines):
                self.lines[parent] += self.lines[i]
                self.chars[parent] += self.chars[i]

    def cut(self, lines: int) -> tuple[int, int]:
        """Bytes and code points of the first ``lines`` lines."""
        if not lines:
            return 0, 0
        if lines == self.n:
            return len(self.data), self.total_chars
        before, chars = 0, 0
        for step in (1 << k for k in reversed(range(len(self.lines).bit_length()))):
            if before + step < len(self.lines) and self.lines[before + step] < lines:
                before += step
                lines -= self.lines[before]
                chars += self.chars[before]
        start = before * self.block
        end = start + int(np.flatnonzero(self.ends[start : start + self.block])[lines - 1]) + 1
        return end, chars + int(np.count_nonzero(self.begins[start:end]))


def _cuts(text: Column, one: Column, other: Column) -> Column:
    """Where a text is cut: after ``one`` and ``other`` lines, each modulo the number of lines and one."""

    def find(texts: pa.Array, ones: pa.Array, others: pa.Array) -> pa.Array:
        rows = []
        for data, a, b in zip(texts, ones.to_pylist(), others.to_pylist()):
            tree = LineTree(np.frombuffer(data.as_buffer(), np.uint8))
            (first, first_chars), (second, second_chars) = (tree.cut(k) for k in sorted((a % (tree.n + 1), b % (tree.n + 1))))
            rows.append((tree.n, first, second, first_chars, second_chars))
        names = ["n", "first", "second", "first_chars", "second_chars"]
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return F.arrow_udf(find, _CUTS)(text, one, other)


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, text, output`` for every document.

    ``text`` has ``n`` lines and is cut twice at line ends, by a hash of ``seed`` and ``doc_id``. ``percent`` of the texts are
    rearranged: form ``psm`` has prefix, suffix, middle, and ``spm`` the suffix first, each part behind its mark. Other
    texts keep the form ``plain``, as do empty ones and those that hold a mark, so ``restored`` gives back every text. NULL
    texts count as empty. Rows with equal ids are cut by the same numbers; a missing id counts as an empty one.
    Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), _cuts(text.cast("binary"), *draws[:2]).alias("cut"), *[d.alias(f"draw{k}") for k, d in enumerate(draws[2:])])
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (F.col("draw0") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("draw1") % 100 < suffix_first_percent, "spm").otherwise("psm")

    data, first, second = F.col("text").cast("binary"), F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX).cast("binary"), F.substring(data, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE).cast("binary"), F.substring(data, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX).cast("binary"), F.substring(data, second + 1, F.octet_length("text") - second))
    output = F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
    moved = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "doc_id",
        "cut.n",
        "form",
        F.when(moved, F.col("cut.first_chars")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second_chars") - F.col("cut.first_chars")).alias("middle_chars"),
        "text",
        F.coalesce(output.cast("string"), F.col("text")).alias("output"),
    )


def restored(output: str, form: str) -> Column:
    """The text that ``fill_in_middle`` gave this output and form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    text = F.when(F.col(form) == "psm", F.concat(first, middle, second)).when(F.col(form) == "spm", F.concat(second, middle, first))
    return F.coalesce(text, F.col(output))
