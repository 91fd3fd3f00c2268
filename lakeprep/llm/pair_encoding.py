"""Byte-pair encoding and decoding by dynamic programming over the prefixes of each word.

Merging pairs leaves one token at the end of every prefix of a word, whatever follows the prefix.  So a
word is encoded from left to right: a suffix automaton of the vocabulary gives the tokens that end at each
place, longest first, and the one that fits the last token of the prefix before it is the prefix's last
token.  Two tokens fit if merging, done for both side by side, never joins them where they meet.  Back
pointers from the end then give the tokens.  The time is linear in the length of a word.
"""

import json
import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.shipping import ship_with_functions
from lakeprep.llm.common import slices, temporary_name
from lakeprep.llm.token_counts import drops_white_space

ship_with_functions(sys.modules[__name__])

NEVER = 1 << 60
SYMBOL_BITS = 10  # a symbol is one of 256 bytes, inside a word or at its end
TOKEN_BITS = 24
ASCII = bytes(range(0x20, 0x7F))
MARK = "\x00"  # stands between texts that go to the library together
CACHED_PIECES = 600_000  # distinct pieces remembered by a task; beyond that the memory starts anew
CACHED_PIECE_BYTES = 64  # longer pieces are encoded again when they recur


class Automaton(NamedTuple):
    """Suffix automaton of the vocabulary's tokens as arrays that tasks receive.

    A state stands for strings that end at the same places inside tokens; ``size`` is the length of the
    longest and ``token`` the token that it is, or -1.  ``shorter`` leads to the state of the longest
    proper suffix that stands elsewhere too, ``next_token`` to the nearest such state with a token.
    """

    keys: np.ndarray  # state << SYMBOL_BITS | symbol
    targets: np.ndarray
    size: np.ndarray
    shorter: np.ndarray
    token: np.ndarray
    next_token: np.ndarray


def suffix_automaton(tokens: list[tuple[int, ...]]) -> Automaton:
    """The automaton of ``tokens``, each a sequence of symbols."""
    steps: list[dict[int, int]] = [{}]
    size, shorter = array("i", [0]), array("i", [-1])

    def copy(state: int, length: int) -> int:
        steps.append(dict(steps[state]))
        size.append(length)
        shorter.append(shorter[state])
        return len(steps) - 1

    def split(before: int, symbol: int) -> int:
        """The state that ``symbol`` leads to from ``before``, made to hold no longer strings than that."""
        state = steps[before][symbol]
        if size[state] == size[before] + 1:
            return state
        own = copy(state, size[before] + 1)
        while before >= 0 and steps[before].get(symbol) == state:
            steps[before][symbol] = own
            before = shorter[before]
        shorter[state] = own
        return own

    ends = {}
    for number, symbols in enumerate(tokens):
        last = 0
        for symbol in symbols:
            if symbol in steps[last]:
                last = split(last, symbol)
                continue
            steps.append({})
            size.append(size[last] + 1)
            shorter.append(0)
            added, before = len(steps) - 1, last
            while before >= 0 and symbol not in steps[before]:
                steps[before][symbol] = added
                before = shorter[before]
            if before >= 0:
                shorter[added] = split(before, symbol)
            last = added
        ends[last] = number
    # A split moves no end: a whole token is the longest string of its state.
    token = np.full(len(steps), -1, np.int32)
    token[list(ends)] = list(ends.values())
    next_token = np.zeros(len(steps), np.int32)
    for state in np.argsort(size, kind="stable")[1:].tolist():
        above = shorter[state]
        next_token[state] = above if token[above] >= 0 else next_token[above]
    keys = np.fromiter((state << SYMBOL_BITS | symbol for state, out in enumerate(steps) for symbol in out), np.int64)
    targets = np.fromiter((target for out in steps for target in out.values()), np.int32)
    return Automaton(keys, targets, np.array(size, np.int32), np.array(shorter, np.int32), token, next_token)


class Vocabulary(NamedTuple):
    """A merge-type vocabulary; its tokens are numbered by age: single symbols, then merges in order."""

    spec: str
    ids: np.ndarray
    left: np.ndarray  # the two tokens that a token was merged from; -1 for single symbols
    right: np.ndarray
    singles: int
    symbols: dict[str, int]
    automaton: Automaton


def read_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary file of the ``tokenizers`` library: byte-level pairs with marked word ends."""
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    content = json.loads(spec)
    model = content["model"]
    word_end = model["end_of_word_suffix"]
    known = model["vocab"]
    if not drops_white_space(spec) or content["decoder"] or content["post_processor"]:
        raise ValueError("only vocabularies that drop white space and add nothing to texts or tokens are supported")
    if not word_end or any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "ignore_merges", "byte_fallback")):
        raise ValueError("only plain pair merging with marked word ends is supported")
    pairs = [tuple(p) if isinstance(p, list) else tuple(p.split(" ")) for p in model["merges"]]
    merged = {a + b for a, b in pairs}
    singles = [t for t in known if t not in merged]
    age = {t: i for i, t in enumerate([*singles, *(a + b for a, b in pairs)])}
    if len(age) != len(singles) + len(pairs) or any(max(age[a], age[b]) >= age[a + b] for a, b in pairs):
        raise ValueError("every merge must make a new token from older ones")
    characters = sorted({t.removesuffix(word_end) for t in singles})
    if len(characters) != 256 or any(len(c) != 1 or c not in age or c + word_end not in age for c in characters):
        raise ValueError("the vocabulary must have every byte, inside words and at their end")
    symbols = {c: i for i, c in enumerate(characters)} | {c + word_end: i + 256 for i, c in enumerate(characters)}

    def spelled(token: str) -> tuple[int, ...]:
        body = token.removesuffix(word_end) if token != word_end else token
        plain = [symbols[c] for c in body]
        return tuple(plain if body == token else [*plain[:-1], plain[-1] + 256])

    none = [-1] * len(singles)
    return Vocabulary(
        spec,
        np.array([known[t] for t in age], np.int32),
        np.array(none + [age[a] for a, _ in pairs], np.int32),
        np.array(none + [age[b] for _, b in pairs], np.int32),
        len(singles),
        symbols,
        suffix_automaton([spelled(t) for t in age]),
    )


class PairEncoder:
    def __init__(self, vocabulary: Vocabulary):
        from tokenizers import Tokenizer

        parts = vocabulary.automaton
        size, shorter, token, next_token = (a.tolist() for a in parts[2:])
        self.left, self.right, self.singles = vocabulary.left.tolist(), vocabulary.right.tolist(), vocabulary.singles
        # What a place in the automaton offers stands together, for speed: the tokens that end there as a
        # chain of (size, token, fits, next shorter), with ``fits`` by the token before.
        by_size = np.argsort(parts.size, kind="stable").tolist()
        ending: list = [None] * len(size)
        self.places: list = [None] * len(size)
        for state in by_size:
            below = ending[next_token[state]] if state else None
            ending[state] = (size[state], token[state], {}, below) if token[state] >= 0 else below
            self.places[state] = (state << SYMBOL_BITS, size[state], ending[state], below, self.places[shorter[state]] if state else None)
        self.steps = dict(zip(parts.keys.tolist(), map(self.places.__getitem__, parts.targets.tolist()), strict=True))
        self.fits = [found[2] for found in ending if found]
        pairs = zip(self.left[self.singles :], self.right[self.singles :], strict=True)
        self.joined = {a << TOKEN_BITS | b: made for made, (a, b) in enumerate(pairs, self.singles)}
        self.symbols = vocabulary.symbols
        self.packed = [i.to_bytes(4, "little") for i in vocabulary.ids.tolist()]
        library = Tokenizer.from_str(vocabulary.spec)
        self.normalize, self.cut_words = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.mark = self.cut_words(MARK)[0][0]
        # Printable ASCII text is cut here by the vocabulary's own pattern, which spares most calls of the library.
        splits = [s["pattern"]["Regex"] for s in json.loads(vocabulary.spec)["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
        self.find_words = regex.compile(splits[0]).findall
        self.lower = bytes.maketrans(ASCII, b"".join(self.normalize(chr(c)).encode() for c in ASCII))
        letters = bytes(c for c in ASCII if chr(c).isalpha()).translate(self.lower).decode()
        if len(splits) != 1 or self.find_words(letters) != [letters] or [w for c in ASCII[1:] for w, _ in self.cut_words(chr(c))] != [*ASCII[1:].decode()]:
            raise ValueError("ASCII text must be cut by one pattern, letters form words, and characters stand for themselves")
        self.special = {t["content"]: t["id"].to_bytes(4, "little") for t in json.loads(vocabulary.spec)["added_tokens"]}
        self.find_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.words: dict[str, bytes] = {}
        self.pieces: dict[bytes, bytes] = {}

    def fit(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` apart.

        Merges are taken back, the latest first, to see every pair that met at the border and until
        when; an older merge of such a pair would have joined them.  Equal merges go from left to right.
        """
        until = NEVER
        while True:
            if self.joined.get(left << TOKEN_BITS | right, NEVER) < until:
                return False
            if max(left, right) < self.singles:
                return True
            if left > right:
                until, left = left, self.right[left]
            else:
                until, right = right + 1, self.left[right]

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its packed ids.  The words are taken in order, so that one goes on from the
        prefix that it shares with the word before it."""
        step, find, packed = self.steps.get, self.symbols.__getitem__, self.packed
        before: list[int] = []
        last, start, places, lengths = [-1], [0], [self.places[0]], [0]  # of each prefix: last token, where it begins, place in the automaton
        for word in sorted(words):
            symbols = list(map(find, word))
            symbols[-1] += 256
            shared = 0
            for old, new in zip(before, symbols):
                if old != new:
                    break
                shared += 1
            for prefixes in (last, start, places, lengths):
                del prefixes[shared + 1 :]
            before, place, length = symbols, places[shared], lengths[shared]
            for end, symbol in enumerate(symbols[shared:], shared + 1):
                while (target := step(place[0] | symbol)) is None:
                    place = place[4]
                    length = place[1]
                place, length = target, length + 1
                _, longest, found, below, _ = place
                if length < longest:
                    found = below
                while True:
                    size, token, fits, below = found
                    begin = end - size
                    if not begin:
                        break
                    left = last[begin]
                    fit = fits.get(left)
                    if fit is None:
                        fit = fits[left] = self.fit(left, token)
                    if fit:
                        break
                    found = below
                last.append(token)
                start.append(begin)
                places.append(place)
                lengths.append(length)
            out, at = [], len(symbols)
            while at:
                out.append(packed[last[at]])
                at = start[at]
            yield word, b"".join(reversed(out))

    def words_of(self, texts: list[str]) -> Iterator[list[str]]:
        """The words of each text, as the library cuts them; all texts go to it at once."""
        own: list[str] = []
        for word, _ in self.cut_words(self.normalize(f" {MARK} ".join(texts))):
            if word == self.mark:
                yield own
                own = []
            else:
                own.append(word)
        yield own

    def cut_texts(self, texts: set[str]) -> dict[str, list[str]]:
        """The words of each text."""
        # The mark between texts can't stand in one: there it is a word among others.
        plain = [t for t in texts if MARK not in t]
        together = dict(zip(plain, self.words_of(plain), strict=True)) if plain else {}
        return together | {t: [w for w, _ in self.cut_words(self.normalize(t))] for t in texts if MARK in t}

    def encode_pieces(self, pieces: set[bytes]) -> dict[bytes, bytes]:
        """Packed ids of texts without white space."""
        # Letters alone are one word.
        single = {piece: piece.translate(self.lower).decode() for piece in pieces if piece.isalpha()}
        cut: dict[bytes, list[str]] = {}
        mixed: dict[bytes, list[str]] = {}
        for piece in pieces - single.keys():
            text = piece.decode()
            parts = self.find_special.split(text)
            if len(parts) == 1 and piece.isascii() and text.isprintable():
                cut[piece] = self.find_words(piece.translate(self.lower).decode())
            else:
                mixed[piece] = parts
        words_in = self.cut_texts({t for parts in mixed.values() for t in parts[::2]})
        known = self.words
        words = {w for own in (*cut.values(), *words_in.values()) for w in own}.union(single.values())
        known.update(self.encode_words(words - known.keys()))
        ids = {piece: known[word] for piece, word in single.items()}
        ids |= {piece: b"".join([known[w] for w in own]) for piece, own in cut.items()}
        for piece, parts in mixed.items():
            # Every other part is the string of a special token.
            ids[piece] = b"".join([self.special[t] if i % 2 else b"".join([known[w] for w in words_in[t]]) for i, t in enumerate(parts)])
        for word in words:
            if len(word) > CACHED_PIECE_BYTES:
                del known[word]
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; NULL counts as empty."""
        known = self.pieces
        if max(len(known), len(self.words)) > CACHED_PIECES:
            for memory in (known, self.words, *self.fits):
                memory.clear()
        cut = [t.encode().split() if t else [] for t in texts]
        fresh = set().union(*cut) - known.keys()
        known.update(self.encode_pieces(fresh))
        out = [b"".join(map(known.__getitem__, pieces)) for pieces in cut]
        for piece in fresh:
            if len(piece) > CACHED_PIECE_BYTES:
                del known[piece]
        return out


def encoder(vocabulary: Vocabulary) -> Callable:
    """Column function: text to token ids."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PairEncoder(vocabulary)
        for texts in slices(batches):
            packed = codec.encode(texts.to_pylist())
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))

    return encode


def decoder(spec: str) -> Callable:
    """Column function: token ids to text, special tokens included; NULL stays NULL."""
    content = json.loads(spec)
    tokens = content["model"]["vocab"] | {t["content"]: t["id"] for t in content["added_tokens"]}
    by_id = {i: t for t, i in tokens.items()}
    listed = [by_id.get(i) for i in range(max(by_id) + 1)]

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array(listed, pa.string())
        for ids in slices(batches):
            lengths = ids.value_lengths().fill_null(0).to_numpy()
            texts = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), table.take(ids.flatten()))
            yield pc.if_else(ids.is_valid(), pc.binary_join(texts, " "), None)

    return decode


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text``, without added ones, as the ``tokenizers`` library gives them.

    NULL, empty and white-space texts have no ids.  Texts and words may have any length.  Repeated rows
    are encoded alike; other columns stay, and a column named ``ids`` is replaced.  An empty table gives
    an empty table.
    """
    return docs.withColumn(ids, encoder(vocabulary)(F.col(text)))


def decode_ids(docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for: the tokens with their marks of word ends, spaces between them.

    No ids give an empty text, NULL gives NULL.  Other columns stay, and a column named ``decoded`` is
    replaced.
    """
    kept = temporary_name("kept")
    return docs.withColumn(kept, decoder(vocabulary.spec)(F.col(ids))).drop(decoded).withColumnRenamed(kept, decoded)
