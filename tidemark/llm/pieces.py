"""Token ids of whole texts through a table of distinct pieces.

Texts are cut at spaces.  Each distinct piece gets a row in a table and is encoded once by
the tokenizers library; the ids of a text are the rows of its pieces, joined by position.
A Python worker keeps its table between tasks, so common words are encoded once per worker.
Most distinct pieces are rare, so a full table keeps only those in frequent use.
"""

from __future__ import annotations

import functools
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: A worker's table is full with this many pieces, or with so many characters in them.
TABLE_PIECES = 300_000
TABLE_CHARS = 8_000_000
#: Texts are encoded in groups of about this many bytes, and new pieces in groups of this many pieces.
GROUP_BYTES = 8_000_000
NEW_PIECES = 20_000
#: So many new pieces are joined to one text.
JOINED = 200
SPACE_AFTER_TEXT = re.compile(r"(?<=\S)(?= )")


class Pieces(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __init__(self) -> None:
        self.new: list[str | tuple[str]] = []

    def __missing__(self, piece: str | tuple[str]) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class PieceEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    ``spaced`` says that a piece keeps the space before it, as byte-level vocabularies need.
    Without it, spaces only separate words.
    """

    def __init__(self, vocabulary: str, spaced: bool) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spaced = spaced
        #: A byte-level token has one character for each byte.
        self.lengths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.clear()

    def clear(self) -> None:
        self.pieces = Pieces()
        self.chars = 0
        self.uses = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)
        #: Pieces that end in white space: the library may join it to the space that follows.
        self.open = np.zeros(0, bool)

    def keep_frequent(self) -> None:
        """Forget the pieces that were used once, and the less used half of a full table."""
        often = np.flatnonzero(self.uses > 1)
        often = np.sort(often[np.argsort(-self.uses[often], kind="stable")[: TABLE_PIECES // 2]])
        names, uses, ids, ends, ended = list(self.pieces), self.uses, self.ids, self.ends, self.open
        self.clear()
        chars = np.cumsum([len(names[k]) if isinstance(names[k], str) else len(names[k][0]) for k in often.tolist()])
        often = often[: np.searchsorted(chars, TABLE_CHARS // 2)]
        for k in often.tolist():
            self.pieces[names[k]] = len(self.pieces)
        self.chars = int(chars[len(often) - 1]) if len(often) else 0
        sizes = np.diff(ends)[often]
        self.ends = np.append(0, np.cumsum(sizes))
        self.ids = ids[np.repeat(ends[often] - self.ends[:-1], sizes) + np.arange(self.ends[-1])]
        self.uses, self.open = uses[often] // 2, ended[often]

    def learn(self) -> None:
        """Encode the pieces that have no ids yet."""
        new, self.pieces.new = self.pieces.new, []
        if not new:
            return
        # A tuple holds text that is encoded as it stands.
        texts = [p[0] if isinstance(p, tuple) else " " + p if self.spaced else p for p in new]
        ended = [t[-1:].isspace() for t in texts]
        flat, sizes = [self.ids], []
        for at in range(0, len(texts), NEW_PIECES):
            ids, lengths = self.encode_pieces(texts[at : at + NEW_PIECES], ended[at : at + NEW_PIECES])
            flat.append(ids)
            sizes.append(lengths)
        self.ids = np.concatenate(flat)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])
        self.open = np.concatenate([self.open, ended])
        self.uses = np.concatenate([self.uses, np.zeros(len(texts), np.int64)])
        self.chars += sum(map(len, texts))

    def encode_pieces(self, texts: list[str], ended: list[bool]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some pieces in a row, and the number of ids of each.

        Runs of pieces that start with a space and don't end in white space are encoded as one
        text, which is faster, and cut at the pieces' lengths in bytes.
        """
        joins = [self.spaced and t[:1] == " " and not e for t, e in zip(texts, ended)]
        starts = [k for k in range(len(texts)) if k % JOINED == 0 or not joins[k] or not joins[k - 1]]
        groups = ["".join(texts[a:b]) for a, b in zip(starts, [*starts[1:], len(texts)])]
        ids = self.encode_each(groups)[0]
        wanted = np.cumsum([len(t) if t.isascii() else len(t.encode()) for t in texts])
        reached = np.cumsum(self.lengths[ids])
        ends = np.searchsorted(reached, wanted)
        if len(ids) and reached[-1] == wanted[-1] and (reached[ends] == wanted).all():
            return ids, np.diff(ends + 1, prepend=0)
        return self.encode_each(texts)  # the vocabulary changes texts, so lengths tell nothing

    def encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each text; null counts as empty."""
        texts = texts.fill_null("")
        reached = np.cumsum(pc.binary_length(texts).to_numpy()) // GROUP_BYTES
        cuts = np.flatnonzero(np.diff(reached, prepend=-1)).tolist()
        found = [self.encode_group(texts[start:end]) for start, end in zip(cuts, [*cuts[1:], len(texts)])]
        flat, sizes = zip(*found) if found else ([np.zeros(0, np.int32)], [np.zeros(0, np.int64)])
        return np.concatenate(flat), np.concatenate(sizes)

    def numbers(self, pieces: list) -> np.ndarray:
        return np.fromiter(map(self.pieces.__getitem__, pieces), np.int64, len(pieces))

    def encode_group(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.pieces) > TABLE_PIECES or self.chars > TABLE_CHARS:
            self.keep_frequent()
        parts = pc.split_pattern(texts, " ")
        sizes = pc.list_value_length(parts).to_numpy().astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        words = parts.flatten()
        # Only the distinct words of the group become Python strings.
        distinct = words.dictionary_encode()
        rows = self.numbers(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()]
        if self.spaced:
            rows[starts] = self.numbers([(first,) for first in words.take(pa.array(starts)).to_pylist()])
        self.learn()
        if self.spaced:
            joined = self.open[rows]
            joined[starts + sizes - 1] = False
            texts_of = np.unique(np.repeat(np.arange(len(sizes)), sizes)[joined]).tolist()
            if texts_of:
                each = np.split(rows, starts[1:])
                for k in texts_of:
                    each[k] = self.numbers([(p,) for p in SPACE_AFTER_TEXT.split(texts[k].as_py())])
                self.learn()
                rows, sizes = np.concatenate(each), np.array([len(r) for r in each])
                starts = np.cumsum(sizes) - sizes
        self.uses += np.bincount(rows, minlength=len(self.uses))
        first, count = self.ends[rows], self.ends[rows + 1] - self.ends[rows]
        before = np.cumsum(count) - count
        return self.ids[np.repeat(first - before, count) + np.arange(count.sum())], np.add.reduceat(count, starts)


@functools.lru_cache(maxsize=2)
def piece_encoder(vocabulary: str, spaced: bool) -> PieceEncoder:
    """The worker's encoder for a vocabulary, given as the text of a tokenizers file."""
    # Spark keeps the cores busy with tasks; threads inside each of them only add memory and time.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(vocabulary, spaced)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
