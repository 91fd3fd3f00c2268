"""Benchmark items that leaked into texts, also when some of their words were changed.

Texts and items are sequences of lower-case words.  A random walk (the CGK embedding) copies a
sequence to a longer one, repeating or leaving each word by random bits that depend on the word and
the step; short sequences a few edits apart then agree in most places.  Long items are cut into pieces,
as edits add up along a walk.  The words at a few random places of the walk form a key, and windows of
a text that share a key with a piece of their size are candidates.  Independent walks are added until
they find the share ``TARGET_RECALL`` of the pieces with the most edits; the exact edit distance of the
whole item decides.  Windows with too few words of any item cannot be within the distance and start no
walk.  Items too short for edits are sought word for word.

In scripts without spaces between words, each character counts as a word.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.shipping import ship_with_functions
from lakeprep.llm.common import temporary_name

ship_with_functions(sys.modules[__name__])

MAX_DISTANCE = 0.15  # edits of words, as a share of the item's words
MIN_EDITED_WORDS = 7  # shorter items must stand unedited
PIECE_WORDS = 12  # items of twice this size and more are sought by pieces
TARGET_RECALL = 0.99  # share of the pieces with the most allowed edits that the walks find
SAMPLES = 2000  # random sequences on which the recall is measured
SAMPLE_WORDS = 5000
SAMPLED_PLACES = 6
SIZE_CLASS = 1.1  # sizes of the pieces of one class differ by at most this factor
BLOCK_CHARS = 8 << 20  # items sought in one pass over the texts
GROUP_WORDS = 1 << 20
WINDOW_BLOCK = 1 << 15

# Chinese characters, kana, Thai, Lao, Burmese and Khmer, with their vowel signs.
UNSPACED = (
    "\u3005-\u3007\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\uff66-\uff9f"
    "\u0e01-\u0e3a\u0e40-\u0e4e\u0e50-\u0e59\u0e81-\u0edf\u1000-\u1049\u1050-\u109f\u1780-\u17d3\u17e0-\u17e9"
)
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
LEAKS = "array<struct<item_id:string,distance:int,item_words:int,first_word:int>>"
LEAKS_TYPE = pa.list_(pa.struct([("item_id", pa.string()), ("distance", pa.int32()), ("item_words", pa.int32()), ("first_word", pa.int32())]))


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def allowed_edits(size: int) -> int:
    return int(MAX_DISTANCE * size) if size >= MIN_EDITED_WORDS else 0


def pieces_of(size: int) -> list[tuple[int, int]]:
    """First word and size of the nearly equal pieces of an item.  If the whole item is within its
    allowed distance, at least one piece is within its own."""
    count = max(1, size // PIECE_WORDS)
    cuts = [size * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:], strict=False)]


def closest_passage(masks: dict[int, int], size: int, text: list[int]) -> tuple[int, int]:
    """Fewest word edits between an item and any passage of ``text``, and the first place where such a
    passage starts.  One number holds a whole column of the distance table, a bit for each word of the
    item, and the text is read from its end (Myers' algorithm); ``masks`` has the places of each word."""
    every, last = (1 << size) - 1, 1 << (size - 1)
    more, less, distance = every, 0, size
    best = (size, 0)
    for at in range(len(text) - 1, -1, -1):
        same = masks.get(text[at], 0)
        across = (((same & more) + more) ^ more) | same
        up, down = less | (every & ~(across | more)), more & across
        distance += bool(up & last) - bool(down & last)
        up, down, same = up << 1 & every, down << 1 & every, same | less
        more, less = down | (every & ~(same | up)), up & same
        if distance <= best[0]:
            best = (distance, at)
    return best


def walk_keys(words: np.ndarray, starts: np.ndarray, bits: np.ndarray, places: dict[int, np.ndarray], factors: np.ndarray) -> dict[int, np.ndarray]:
    """Keys of the windows at ``starts`` under one walk, for each size class that has places in it."""
    wanted = {c: np.full(len(starts), factors[c, -1]) for c in places}
    at = defaultdict(list)
    for c, sampled in places.items():
        for factor, place in zip(factors[c], sampled, strict=False):
            at[int(place)].append((c, factor))
    position = starts.copy()
    for step in range(max(at) + 1):
        here = words[position]
        for c, factor in at.get(step, ()):
            # Odd factors and a rotation keep both word and place in the key.
            wanted[c] = (wanted[c] ^ (here.astype(np.uint64) + np.uint64(1)) * factor) * np.uint64(0x9E3779B97F4A7C15)
            wanted[c] ^= wanted[c] >> np.uint64(29)
        position += (bits[here] >> np.uint64(step % 64) & np.uint64(1)).astype(np.int64)
    return wanted


def edited_samples(random: np.random.Generator, size: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Random sequences of ``size`` words, and the same after ``edits`` random edits, each with other
    words behind it: two arrays with a row for each sequence."""
    width = 3 * size
    plain = random.integers(1, SAMPLE_WORDS, (SAMPLES, width), np.int32)
    edited = []
    for row in plain[:, :size].tolist():
        for kind in random.integers(0, 3, edits).tolist():
            at = int(random.integers(0, len(row)))
            row[at : at + (kind != 0)] = [] if kind == 1 else [int(random.integers(1, SAMPLE_WORDS))]
        edited.append(row + random.integers(1, SAMPLE_WORDS, width - len(row)).tolist())
    return plain, np.array(edited, np.int32)


class ShortItems:
    """Items sought word for word: the numbers of their beginnings, by length."""

    def __init__(self, items: dict[int, list[int]], vocabulary: int):
        self.width = vocabulary + 1
        self.levels: list[tuple[np.ndarray, dict[int, list[int]]]] = []  # beginnings, items that end there
        begun = dict.fromkeys(items, 0)
        while begun:
            size = len(self.levels)
            longer = {n: start * self.width + items[n][size] for n, start in begun.items()}
            codes = np.unique(np.array(list(longer.values()), np.int64))
            numbers = dict(zip(longer, np.searchsorted(codes, list(longer.values())).tolist(), strict=True))
            ends = defaultdict(list)
            for n, number in numbers.items():
                if len(items[n]) == size + 1:
                    ends[number].append(n)
            self.levels.append((codes, dict(ends)))
            begun = {n: number for n, number in numbers.items() if len(items[n]) > size + 1}

    def first_places(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, item and first word of the first copy of each item in each text.  The texts begin at
        ``starts``, and each ends with an unknown word."""
        places, begun = np.flatnonzero(words), 0
        for size, (codes, ends) in enumerate(self.levels):
            wanted = begun * self.width + words[places + size].astype(np.int64)
            numbers = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
            same = codes[numbers] == wanted
            places, begun = places[same], numbers[same]
            ended = np.isin(begun, list(ends))
            owners = np.searchsorted(starts, places[ended], "right") - 1
            _, first = np.unique(owners * len(codes) + begun[ended], return_index=True)
            for owner, number, at in zip(owners[first].tolist(), begun[ended][first].tolist(), places[ended][first].tolist(), strict=True):
                for n in ends[number]:
                    yield owner, n, at - int(starts[owner])


class ItemIndex:
    """Keys of the pieces of benchmark items under all walks, and the items too short for edits."""

    def __init__(self, items: list[tuple[str | None, list[str]]], seed: int = 7):
        self.ids = [i for i, words in items]
        self.vocabulary = {w: n for n, w in enumerate(sorted({w for _, words in items for w in words}), 1)}
        self.items = [[self.vocabulary[w] for w in words] for _, words in items]
        self.masks: dict[int, dict[int, int]] = {}
        self.short = ShortItems({n: i for n, i in enumerate(self.items) if len(i) < MIN_EDITED_WORDS}, len(self.vocabulary))
        long = [n for n, item in enumerate(self.items) if len(item) >= MIN_EDITED_WORDS]
        pieces = sorted((size, n, first) for n in long for first, size in pieces_of(len(self.items[n])))
        self.pieces = [(n, first) for _, n, first in pieces]
        self.classes: list[tuple[int, int, list[int]]] = []  # smallest size, most edits, pieces
        for piece, (size, _, _) in enumerate(pieces):
            if not self.classes or size > self.classes[-1][0] * SIZE_CLASS:
                self.classes.append((size, 0, []))
            least, _, members = self.classes[-1]
            members.append(piece)
            self.classes[-1] = (least, allowed_edits(size), members)
        self.padding = 2 * max((least for least, _, _ in self.classes), default=0)
        self.walks: list[tuple[np.ndarray, dict[int, np.ndarray], np.ndarray, np.ndarray]] = []  # bits, places, keys, pieces
        if long:
            self.add_walks(np.random.default_rng(seed))

    def add_walks(self, random: np.random.Generator) -> None:
        """Add walks until each size class finds ``TARGET_RECALL`` of random samples that have as many
        edits as its pieces may have."""
        self.factors = random.integers(0, 1 << 63, (len(self.classes), SAMPLED_PLACES + 1), np.uint64) | np.uint64(1)
        flat = np.concatenate([np.array(i + [0] * self.padding, np.int32) for i in self.items])
        item_starts = np.cumsum([0] + [len(i) + self.padding for i in self.items[:-1]])
        starts = np.array([item_starts[n] + first for n, first in self.pieces])
        samples = {c: edited_samples(random, least, edits) for c, (least, edits, _) in enumerate(self.classes)}
        missed = {c: np.ones(SAMPLES, bool) for c in samples}
        while missed:
            places = {c: np.sort(random.integers(0, int(1.5 * self.classes[c][0]), SAMPLED_PLACES)) for c in missed}
            bits = random.integers(0, 1 << 64, len(self.vocabulary) + 1, np.uint64, endpoint=False)
            found = {c: walk_keys(flat, starts[self.classes[c][2]], bits, {c: places[c]}, self.factors)[c] for c in missed}
            keys = np.concatenate(list(found.values()))
            order = np.argsort(keys, kind="stable")
            self.walks.append((bits, places, keys[order], np.concatenate([self.classes[c][2] for c in found])[order]))
            sample_bits = random.integers(0, 1 << 64, SAMPLE_WORDS, np.uint64, endpoint=False)
            for c in places:
                rows = np.arange(SAMPLES) * samples[c][0].shape[1]
                plain, edited = (walk_keys(side.reshape(-1), rows, sample_bits, {c: places[c]}, self.factors)[c] for side in samples[c])
                missed[c] &= plain != edited
                if missed[c].mean() <= 1 - TARGET_RECALL:
                    del missed[c]

    def candidates(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window starts and the pieces that share a key with them."""
        known = np.concatenate([[0], np.cumsum(words > 0)])
        fits = np.zeros((len(self.classes), len(words)), bool)
        for c, (least, edits, _) in enumerate(self.classes):
            if len(words) >= least:
                fits[c, : len(words) - least + 1] = known[least:] - known[:-least] >= least - edits
        found = [np.empty(0, np.int64)]
        padded = np.concatenate([words, np.zeros(self.padding, np.int32)])
        for bits, places, index, pieces in self.walks:
            starts = np.flatnonzero(fits[list(places)].any(axis=0))
            for low in range(0, len(starts), WINDOW_BLOCK):
                block = starts[low : low + WINDOW_BLOCK]
                for c, keys in walk_keys(padded, block, bits, places, self.factors).items():
                    first = np.searchsorted(index, keys)
                    hits = np.flatnonzero((index[np.minimum(first, len(index) - 1)] == keys) & fits[c, block])
                    first, count = first[hits], np.searchsorted(index, keys[hits], "right") - first[hits]
                    each = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    found.append(np.repeat(block[hits], count) * len(self.pieces) + pieces[np.repeat(first, count) + each])
        return np.divmod(np.unique(np.concatenate(found)), max(1, len(self.pieces)))

    def leaks(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text the items in it, each with its closest passage."""
        out: list[list[dict]] = []
        group, size = [], 0
        for text in texts:
            found = words_of(text)
            group.append(np.fromiter((self.vocabulary.get(w, 0) for w in found), np.int32, len(found)))
            size += len(found)
            if size >= GROUP_WORDS:
                out += self.leaks_in(group)
                group, size = [], 0
        return out + self.leaks_in(group)

    def passage_near(self, n: int, text: np.ndarray, firsts: list[int]) -> tuple[int, int]:
        """Distance and first word of the passage closest to an item, among those that start near one
        of the ascending ``firsts``."""
        item, most = self.items[n], allowed_edits(len(self.items[n]))
        if n not in self.masks:
            masks: dict[int, int] = defaultdict(int)
            for place, word in enumerate(reversed(item)):
                masks[word] |= 1 << place
            self.masks[n] = dict(masks)
        spans: list[list[int]] = []
        for first in firsts:
            low, high = max(0, first - most), first + len(item) + most
            if spans and low <= spans[-1][1]:
                spans[-1][1] = high
            else:
                spans.append([low, high])
        best = (len(item), 0)
        for low, high in spans:
            distance, at = closest_passage(self.masks[n], len(item), text[low:high].tolist())
            best = min(best, (distance, low + at))
            if distance == 0:
                break
        return best

    def leaks_in(self, texts: list[np.ndarray]) -> list[list[dict]]:
        if not texts:
            return []
        # Unknown words between texts keep windows from reaching into the next one.
        gap = np.zeros(max((edits for _, edits, _ in self.classes), default=0) + 1, np.int32)
        joined = np.concatenate([part for text in texts for part in (text, gap)])
        starts = np.cumsum([0] + [len(t) + len(gap) for t in texts])
        near = defaultdict(set)
        windows, pieces = self.candidates(joined)
        owners = np.searchsorted(starts, windows, "right") - 1
        for owner, at, piece in zip(owners.tolist(), (windows - starts[owners]).tolist(), pieces.tolist(), strict=True):
            n, first = self.pieces[piece]
            near[owner, n].add(at - first)
        best = {(owner, n): (0, first) for owner, n, first in self.short.first_places(joined, starts)}
        best |= {(owner, n): self.passage_near(n, texts[owner], sorted(firsts)) for (owner, n), firsts in near.items()}
        out: list[list[dict]] = [[] for _ in texts]
        for (owner, n), (distance, first) in sorted(best.items()):
            size = len(self.items[n])
            if distance <= allowed_edits(size):
                out[owner].append({"item_id": self.ids[n], "distance": distance, "item_words": size, "first_word": first})
        return out


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str | None, list[str]]]]:
    """Items with words, in blocks of bounded size."""
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        words = words_of(row[1])
        if words:
            block.append((row[0], words))
            size += len(row[1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def search_for(index: ItemIndex) -> Callable:
    @F.arrow_udf(LEAKS)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(index.leaks(texts.to_pylist()), LEAKS_TYPE)

    return search


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", leaks: str = "leaks") -> DataFrame:
    """Add the benchmark items that occur in ``text`` with at most 15 % of their words edited:
    (item_id, distance, item_words, first_word), one entry an item, with its closest passage.

    Items go through the driver in blocks of bounded size, each of which is sought in all texts.
    NULL and empty texts, and texts without leaks, get an empty array; items of fewer than seven
    words are found only unedited, and items without words never.  Very long texts are searched whole,
    in time proportional to their length.  Repeated rows are searched alike, and repeated items are
    reported each.  Of equally close passages the first is given.  Other columns stay, and a column named
    ``leaks`` is replaced.  Without texts or items the result has no rows or no leaks.
    """
    found = []
    out = docs
    for block in item_blocks(items, item_id, item_text):
        found.append(temporary_name("leaks"))
        out = out.withColumn(found[-1], search_for(ItemIndex(block))(F.col(text)))
    every = F.concat(*map(F.col, found)) if found else F.array().cast(LEAKS)
    return out.withColumn(leaks, every).drop(*found)
