"""Quality rules on repetition: how much of a text lies inside repeated word runs and lines.

Words are runs without ASCII white space.  A rolling hash gives every window of n words a
64-bit value, each length from the one before; the characters of all words inside a window that
occurred earlier in the text are set against the characters of all words.
"""

import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.shipping import ship_with_functions

ship_with_functions(sys.modules[__name__])

# Largest share of characters inside windows seen earlier in the text, by words a window.
WINDOW_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_CHARS_LIMIT = 0.20  # largest share of characters in lines that repeat an earlier one
MIN_WORDS = 20
BASE_WINDOW, BASE_PERCENT = 8, 30  # windows of eight words may repeat over 30 % of all words

SYMBOLS = b"#*$%&|<>"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SCHEMA = pa.struct(
    [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("dup_line_share", pa.float64())]
    + [(f"dup_{n}gram_share", pa.float64()) for n in WINDOW_LIMITS]
)
DDL = "struct<" + ",".join(f"{f.name}:{'long' if f.type == pa.int64() else 'double'}" for f in SCHEMA) + ">"


def words_inside(windows: np.ndarray, count: int, size: int) -> np.ndarray:
    """Which of ``count`` words lie in a window of ``size`` words that starts at ``windows``."""
    edges = np.zeros(count + 1, np.int64)
    edges[windows] = 1
    begun = np.cumsum(edges)
    open_windows = begun.copy()
    open_windows[size:] -= begun[:-size]
    return open_windows[:-1] > 0


def repeated_windows(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of windows equal to an earlier one, and of windows equal to a later one."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    return order[1:][same], order[:-1][same]


def measure(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    data = text.encode()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    chars = int(lengths.sum())
    seen: Counter[str] = Counter()
    repeated_lines = repeated_chars = 0
    for line in text.split("\n"):
        if line.strip(" \t\n\v\f\r"):
            if seen[line]:
                repeated_lines += 1
                repeated_chars += sum(map(len, WORD.findall(line)))
            seen[line] += 1
    shares = dict.fromkeys(WINDOW_LIMITS, 0.0)
    in_base = 0
    values = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolling = values
    for size in range(2, max(WINDOW_LIMITS) + 1):
        if len(words) < size:
            break
        rolling = rolling[:-1] * MULTIPLIER + values[size - 1 :]
        if size in shares or size == BASE_WINDOW:
            again, before = repeated_windows(rolling)
            if not len(again):
                break  # a longer window repeats only where a shorter one does
            if size in shares:
                shares[size] = int(lengths[words_inside(again, len(words), size)].sum()) / chars
            if size == BASE_WINDOW:
                in_base = int(words_inside(np.concatenate([again, before]), len(words), size).sum())
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return (len(words), chars, symbols, repeated_lines, in_base, repeated_chars / chars if chars else 0.0, *shares.values())


def repetition_measures(texts: pa.Array) -> pa.Array:
    rows = [measure(t.as_py()) for t in texts]
    columns = zip(*rows, strict=True) if rows else [[] for _ in SCHEMA]
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA, strict=True)], fields=list(SCHEMA))


def score_repetition(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each input row: its id, the measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated windows of eight.
    ``kept``: not failed, and no share of characters in repeated windows or lines is over its limit.
    NULL and empty texts have no words and fail.  Repeated rows and ids are scored row by row; other
    columns don't matter.  An empty table gives an empty table.
    """
    scored = docs.select(F.col(doc_id).alias("doc_id"), F.arrow_udf(repetition_measures, DDL)(F.col(text)).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > BASE_PERCENT * F.col("n_words"))
    fits = F.col("dup_line_share") <= LINE_CHARS_LIMIT
    for size, limit in WINDOW_LIMITS.items():
        fits = fits & (F.col(f"dup_{size}gram_share") <= limit)
    return scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fits)
