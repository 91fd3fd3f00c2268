"""Fill-in-the-middle transformation: texts cut in three parts, the middle one moved to the end.

A model trained on such texts learns to write what is missing between a beginning and an end.  Each text
is moved in place: its bytes go into a bytearray, the markers are put in at the cuts, and neighbouring
blocks change places by three reversals (each block, then both together).  The same reversals restore
the text exactly.
"""

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.shipping import ship_with_functions
from lakeprep.llm.common import slices, temporary_name

ship_with_functions(sys.modules[__name__])

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

LETTER = np.zeros(256, bool)
LETTER[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True
CONTINUES = np.zeros(256, bool)  # bytes inside a UTF-8 character
CONTINUES[0x80:0xC0] = True


class Moved(NamedTuple):
    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: str


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where the units of a text begin: runs of the letters A to Z, and single other characters."""
    letter = LETTER[data]
    starts = ~letter & ~CONTINUES[data]
    starts[:1] |= letter[:1]
    starts[1:] |= letter[1:] & ~letter[:-1]
    return np.flatnonzero(starts)


def exchange(data: bytearray, start: int, border: int, end: int) -> None:
    """Let the blocks before and after ``border`` change places."""
    view = np.frombuffer(data, np.uint8)
    for low, high in ((start, border), (border, end), (start, end)):
        view[low:high] = view[low:high][::-1].copy()


def characters(data: bytes | bytearray) -> int:
    return len(data) - int(np.count_nonzero(CONTINUES[np.frombuffer(data, np.uint8)]))


def move_middle(text: str, draws: tuple[int, int, int, int], plain_percent: int, suffix_first_percent: int) -> Moved:
    """``draws`` are random numbers: two for the cuts, one for leaving the text plain, one for the form."""
    raw = text.encode()
    starts = unit_starts(np.frombuffer(raw, np.uint8))
    n = len(starts)
    if not raw or any(marker in raw for marker in MARKERS) or draws[2] % 100 >= 100 - plain_percent:
        return Moved(n, PLAIN, None, None, text)
    first, second = (int(starts[k]) if k < n else len(raw) for k in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    prefix_chars, middle_chars = characters(raw[:first]), characters(raw[first:second])
    data = bytearray(raw)
    data[second:second] = SUFFIX
    data[first:first] = MIDDLE
    data[:0] = PREFIX
    middle = first + len(PREFIX)
    suffix = second + len(PREFIX) + len(MIDDLE)
    exchange(data, middle, suffix, len(data))
    suffix_first = draws[3] % 100 < suffix_first_percent
    if suffix_first:
        exchange(data, 0, middle, middle + len(data) - suffix)
    return Moved(n, SUFFIX_FIRST if suffix_first else PREFIX_FIRST, prefix_chars, middle_chars, data.decode())


def restore(output: str, form: str) -> str:
    """The text that :func:`move_middle` was given."""
    if form == PLAIN:
        return output
    data = bytearray(output.encode())
    middle = data.index(MIDDLE)
    if form == SUFFIX_FIRST:
        exchange(data, 0, data.index(PREFIX), middle)
    exchange(data, data.index(SUFFIX), middle, len(data))
    for marker in (SUFFIX, MIDDLE, PREFIX):
        at = data.index(marker)
        del data[at : at + len(marker)]
    return data.decode()


def mover(plain_percent: int, suffix_first_percent: int) -> Callable:
    kind = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])

    @F.arrow_udf("struct<n:long,form:string,prefix_chars:long,middle_chars:long,output:string>")
    def move(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, digests in batches:
            for text_slice, digest_slice in zip(slices([texts]), slices([digests]), strict=True):
                rows = [
                    move_middle(text or "", tuple(int(digest[i : i + 8], 16) for i in range(0, 32, 8)), plain_percent, suffix_first_percent)
                    for text, digest in zip(text_slice.to_pylist(), digest_slice.to_pylist(), strict=True)
                ]
                yield pa.array([row._asdict() for row in rows], kind)

    return move


def restorer() -> Callable:
    """Column function: the whole text from what was made of it and its form."""

    @F.arrow_udf("string")
    def back(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            for output_slice, form_slice in zip(slices([outputs]), slices([forms]), strict=True):
                yield pa.array(map(restore, output_slice.to_pylist(), form_slice.to_pylist()), pa.string(), size=len(output_slice))

    return back


def draw_digest(doc_id: Column, seed: int) -> Column:
    """The hexadecimal digest whose groups of eight digits are a document's random numbers."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)


def move_middles(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    moved: str = "moved",
    seed: int = 1,
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Add ``moved``: a struct of ``n`` (units of the text), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``.

    The two cuts fall between units, at places that depend on the id and ``seed`` only.  Form psm is
    ``<P>``prefix``<S>``suffix``<M>``middle; spm is ``<S>``suffix``<P>``prefix``<M>``middle.  Texts that are
    NULL, empty or hold a marker already, and a share of the others, stay plain, with NULL lengths (NULL
    becomes empty).  Texts of any length are moved whole.  Rows without an id take the cuts of an empty
    one; repeated rows are cut alike.  Other columns stay, and a column named ``moved`` is replaced.  An
    empty table gives an empty table.
    """
    return docs.withColumn(moved, mover(plain_percent, suffix_first_percent)(F.col(text), draw_digest(F.col(doc_id), seed)))


def restore_texts(docs: DataFrame, moved: str = "moved", restored: str = "restored") -> DataFrame:
    """Add ``restored``: the texts from the output and form in ``moved``."""
    kept = temporary_name("kept")
    back = restorer()(F.col(moved)["output"], F.col(moved)["form"])
    return docs.withColumn(kept, back).drop(restored).withColumnRenamed(kept, restored)
