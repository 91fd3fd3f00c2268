"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is cut into units that no vocabulary piece crosses: runs of spaces with the word that
follows them, and line breaks.  Each distinct unit is encoded once per task: all adjacent
symbol pairs that form a piece wait in an agenda ordered by score, then position; the best
pair merges and its new neighbour pairs join the agenda.  Every distinct unit is also encoded by
the ``sentencepiece`` library in the same Arrow batch, and a difference stops the job.
"""

import heapq
import re
import sys
from collections.abc import Callable, Iterator
from operator import add

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.shipping import ship_with_functions
from lakeprep.llm.common import slices, temporary_name

ship_with_functions(sys.modules[__name__])

SPACE = "▁"
NO_PIECE = float("inf")
LISTED_SYMBOLS = 32
CACHED_UNITS = 600_000  # distinct units remembered by a task; beyond that the memory starts anew
CACHED_UNIT_CHARS = 64  # longer units are encoded again when they recur


def merge_pairs(unit: str, cost: dict[str, float]) -> list[str]:
    """Pieces of one unit: merge the adjacent pair of lowest cost, the leftmost among equals,
    until no adjacent pair forms a piece.

    For the few pairs of a usual word a plain list is the fastest agenda; long units take a heap.
    """
    return merge_from_list(unit, cost) if len(unit) <= LISTED_SYMBOLS else merge_from_heap(unit, cost)


def merge_from_list(unit: str, cost: dict[str, float]) -> list[str]:
    symbols = list(unit)
    agenda = [cost.get(pair, NO_PIECE) for pair in map(add, symbols, symbols[1:])]
    while agenda:
        best = min(agenda)
        if best == NO_PIECE:
            break
        at = agenda.index(best)
        merged = symbols[at] + symbols[at + 1]
        symbols[at] = merged
        del symbols[at + 1], agenda[at]
        if at:
            agenda[at - 1] = cost.get(symbols[at - 1] + merged, NO_PIECE)
        if at < len(agenda):
            agenda[at] = cost.get(merged + symbols[at + 1], NO_PIECE)
    return symbols


def merge_from_heap(unit: str, cost: dict[str, float]) -> list[str]:
    symbols: list[str | None] = list(unit)
    size = len(symbols)
    following = list(range(1, size + 1))
    preceding = list(range(-1, size - 1))
    agenda = []
    for i in range(size - 1):
        pair = unit[i : i + 2]
        if pair in cost:
            agenda.append((cost[pair], i, pair))
    heapq.heapify(agenda)
    while agenda:
        _, left, pair = heapq.heappop(agenda)
        first, right = symbols[left], following[left]
        # An entry is stale once either of its symbols has merged with another.
        if first is None or right >= size or len(pair) == len(first) or first + symbols[right] != pair:
            continue
        symbols[left], symbols[right] = pair, None
        after, before = following[right], preceding[left]
        following[left] = after
        if after < size:
            preceding[after] = left
            wider = pair + symbols[after]
            if wider in cost:
                heapq.heappush(agenda, (cost[wider], left, wider))
        if before >= 0:
            wider = symbols[before] + pair
            if wider in cost:
                heapq.heappush(agenda, (cost[wider], before, wider))
    return [s for s in symbols if s is not None]


class PieceCodec:
    """Encodes and decodes with one merge-type vocabulary; ids are packed as little-endian
    unsigned 32-bit integers."""

    def __init__(self, model: bytes, verify: bool = True):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.verify = verify
        lib = self.library
        ids = range(lib.get_piece_size())
        text_ids = [i for i in ids if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))]
        self.cost = {lib.id_to_piece(i): -lib.get_score(i) for i in text_ids}
        self.packed = {lib.id_to_piece(i): i.to_bytes(4, "little") for i in text_ids}
        byte_ids = {int(lib.id_to_piece(i)[3:5], 16): i for i in ids if lib.is_byte(i)}
        if len(byte_ids) != 256:
            raise ValueError("the vocabulary has no piece for every byte")
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.cost):
            raise ValueError("the vocabulary has pieces across words or lines")
        self.byte_packed = [byte_ids[b].to_bytes(4, "little") for b in range(256)]
        self.begin = lib.bos_id().to_bytes(4, "little")
        self.end = lib.eos_id().to_bytes(4, "little")
        self.content = [b""] * len(ids)
        for piece, packed in self.packed.items():
            self.content[int.from_bytes(packed, "little")] = piece.replace(SPACE, " ").encode()
        for value, i in byte_ids.items():
            self.content[i] = bytes([value])
        self.content[lib.unk_id()] = " ⁇ ".encode()
        self.leading = {i for i in text_ids if lib.id_to_piece(i).startswith(SPACE)}
        self.units: dict[str, bytes] = {}
        self.find_units = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n").findall

    def encode_unit(self, unit: str) -> bytes:
        out = []
        for piece in merge_pairs(unit, self.cost):
            known = self.packed.get(piece)
            out.append(known if known is not None else b"".join(self.byte_packed[b] for b in piece.encode()))
        return b"".join(out)

    def check_units(self, units: dict[str, bytes]) -> None:
        # After a line break a unit stands as it is, without the space the library puts first.
        expected = self.library.encode(["\n" + u for u in units], num_threads=1)
        for (unit, packed), ids in zip(units.items(), expected, strict=True):
            if memoryview(packed).cast("I").tolist() != ids[2:]:
                raise ValueError(f"encoding differs from the sentencepiece library on {unit[:80]!r}")

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text, with the begin and end ids; NULL counts as empty."""
        if len(self.units) > CACHED_UNITS:
            self.units.clear()
        known, fresh, out = self.units, {}, []
        for text in texts:
            # One text at a time: its units take far more memory than the text.
            units = self.find_units(SPACE + text.replace(" ", SPACE)) if text else []
            for unit in units:
                if unit not in known:
                    known[unit] = fresh[unit] = self.encode_unit(unit)
            out.append(b"".join([self.begin, *map(known.__getitem__, units), self.end]))
        if self.verify and fresh:
            self.check_units(fresh)
        for unit in fresh:
            if len(unit) > CACHED_UNIT_CHARS:
                del known[unit]
        return out

    def decode(self, packed: bytes) -> str:
        """Text of packed ids; the space put before the first piece goes, and a byte that is no
        part of a character becomes U+FFFD."""
        ids = memoryview(packed).cast("I")
        data = b"".join(map(self.content.__getitem__, ids))
        if next((i for i in ids if self.content[i]), None) in self.leading:
            data = data[1:]
        return re.sub("[\udc80-\udcff]", "\ufffd", data.decode("utf-8", "surrogateescape"))


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encoder(model_path: str) -> Callable:
    """Column function: text to packed ids (binary, four little-endian bytes an id)."""
    model = read_model(model_path)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for texts in slices(batches):
            yield pa.array(codec.encode_batch(texts.to_pylist()), pa.binary())

    return encode


def decoder(model_path: str) -> Callable:
    """Column function: packed ids to text; NULL stays NULL."""
    model = read_model(model_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for ids in slices(batches):
            yield pa.array([None if x is None else codec.decode(x) for x in ids.to_pylist()], pa.string())

    return decode


def encode_and_decode(
    docs: DataFrame, model_path: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded"
) -> DataFrame:
    """Add the packed token ids of ``text`` and the text they decode to.

    NULL and empty texts give the begin and end ids alone and decode to an empty text.  Repeated
    rows are encoded alike; other columns stay, and columns named ``ids`` or ``decoded`` are
    replaced.  An empty table gives an empty table.
    """
    model = read_model(model_path)

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for texts in slices(batches):
            packed = codec.encode_batch(texts.to_pylist())
            back = pa.array(map(codec.decode, packed), pa.string(), size=len(packed))
            yield pa.StructArray.from_arrays([pa.array(packed, pa.binary()), back], ["ids", "decoded"])

    both = temporary_name("coded")
    coded = docs.withColumn(both, code(F.col(text)))
    kept = [c for c in docs.columns if c not in (ids, decoded)]
    return coded.select(*kept, F.col(both)["ids"].alias(ids), F.col(both)["decoded"].alias(decoded))
