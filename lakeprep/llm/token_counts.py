"""Token counts of whole texts with a vocabulary of the ``tokenizers`` library.

The count of a text is the sum over its pieces between ASCII white space, which the
vocabulary's rules drop before they cut words, so a text of any length is split safely there.
In each Arrow batch the distinct pieces go to the library in groups of a set number of bytes, and
only lengths come back.
"""

import json
import os
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.shipping import ship_with_functions
from lakeprep.llm.common import slices

ship_with_functions(sys.modules[__name__])

GROUP_BYTES = 1 << 18
CACHED_PIECES = 300_000  # distinct pieces remembered by a task; beyond that the memory starts anew
CACHED_PIECE_BYTES = 64  # longer pieces are counted again when they recur


def groups_by_bytes(pieces: Iterable[bytes], limit: int) -> Iterator[list[str]]:
    """Cut ``pieces`` into runs of about ``limit`` bytes; a longer piece ends its run."""
    group, size = [], 0
    for piece in pieces:
        group.append(piece.decode())
        size += len(piece) + 16
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def drops_white_space(vocabulary: str) -> bool:
    """Whether white space always separates words and no special token holds any."""
    spec = json.loads(vocabulary)
    splits = [spec["pre_tokenizer"], *(spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
    removed = any(s and s.get("type") == "Split" and s["behavior"] == "Removed" and s["invert"] for s in splits)
    tokens = spec["added_tokens"]
    return removed and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["content"].split() != [t["content"]] for t in tokens)


class PieceCounter:
    def __init__(self, vocabulary: str, group_bytes: int = GROUP_BYTES):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.group_bytes = group_bytes
        self.lengths: dict[bytes, int] = {}

    def count_batch(self, texts: list[str | None]) -> list[int]:
        cut = [t.encode().split() if t else [] for t in texts]
        if len(self.lengths) > CACHED_PIECES:
            self.lengths.clear()
        known = self.lengths
        fresh = dict.fromkeys(piece for pieces in cut for piece in pieces if piece not in known)
        sizes: list[int] = []
        for group in groups_by_bytes(fresh, self.group_bytes):
            sizes += map(len, self.tokenizer.encode_batch_fast(group, add_special_tokens=False))
        known.update(zip(fresh, sizes, strict=True))
        out = [sum(map(known.__getitem__, pieces)) for pieces in cut]
        for piece in fresh:
            if len(piece) > CACHED_PIECE_BYTES:
                del known[piece]
        return out


def token_counter(vocabulary_path: str) -> Callable:
    """Column function: number of tokens of a text, without added ones; NULL counts as empty."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    if not drops_white_space(vocabulary):
        raise ValueError("texts can be split at white space only for a vocabulary that drops it")

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(vocabulary)
        for texts in slices(batches):
            yield pa.array(counter.count_batch(texts.to_pylist()), pa.int64())

    return count


def with_token_counts(docs: DataFrame, vocabulary_path: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Add the token count of ``text``.

    NULL, empty and white-space texts count 0.  Repeated rows count alike; other columns stay, and
    a column named ``count`` is replaced.  An empty table gives an empty table.
    """
    return docs.withColumn(count, token_counter(vocabulary_path)(F.col(text)))
