"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

Text is encoded word by word with a memory of the words met before.  A stretch
without white space may be any length, so long ones are encoded by tree
concatenation: the stretch is halved until the pieces are short, the pieces are
encoded in parallel, and neighbours are joined by encoding a window around the
join again, growing it until its first and last token agree with both sides.
As an encoding is right whenever every pair of neighbouring tokens is, the
joined result equals the encoding of the whole stretch.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulon.llm.texts import map_texts
from tabulon.sources.tables import read_table

# A piece of more bytes than this is encoded by tree concatenation.
LONG_PIECE = 512

# Bytes in a leaf of the tree.
LEAF = 256

# Encoded words remembered by each Python worker; twice as many are held at most.
REMEMBERED = 250_000

# Stands for the end of a word. No UTF-8 text has this byte.
_END = b"\xff"

# Below this character, letters, digits and cases are the same in every Unicode version.
_SETTLED = "\u0250"


class TreeEncoder:
    """Encodes and decodes as the vocabulary file's own library does, whatever the length of a word.

    The file holds a byte-level BPE that drops white space and may mark word ends.
    """

    def __init__(self, vocabulary: str, long_piece: int = LONG_PIECE, leaf: int = LEAF):
        with open(vocabulary, encoding="utf-8") as file:
            spec = json.load(file)
        self.library = Tokenizer.from_str(json.dumps(spec))
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        self.byte_of = _byte_alphabet()
        ranks = {self._bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.length = {i: len(t) for t, i in ranks.items()}
        self.pairs = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = re.compile("|".join(f"({re.escape(s)})" for s in self.special) or "(?!)")
        self.plain_join = spec["decoder"] is None
        size = 1 + max(self.library.get_vocab(with_added_tokens=True).values())
        self.tokens = pa.array([self.library.id_to_token(i) or "" for i in range(size)])
        self.long_piece, self.leaf = long_piece, leaf
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def _bytes(self, token: str) -> bytes:
        """The bytes that a token stands for, with the mark of a word's end."""
        if self.suffix and token.endswith(self.suffix) and token != self.suffix:
            return self._bytes(token.removesuffix(self.suffix)) + _END
        return bytes(self.byte_of[c] for c in token)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The token ids of each UTF-8 text."""
        split = [t.split() for t in texts]
        if len(self.known) > REMEMBERED:
            self.before, self.known = self.known, {}
        for word in set().union(*split) - self.known.keys():
            self.known[word] = self.before.get(word) or np.array(self.encode_word(word.decode()), np.int32).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, ws)), np.int32) for ws in split]

    def encode_word(self, word: str) -> list[int]:
        """The ids of one text without ASCII white space."""
        ids: list[int] = []
        for part in filter(None, self.at_special.split(word)) if "<" in word else (word,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            for piece in self._pieces(part):
                data = piece + _END if self.suffix else piece
                ids += self._tree(data) if len(data) > self.long_piece else self.pairs._encode_single_piece(data)
        return ids

    def _pieces(self, part: str) -> list[bytes]:
        """What the vocabulary splits a text into before merging."""
        if part.isascii() or max(part) < _SETTLED and unicodedata.is_normalized("NFC", part):
            return [p.encode() for p in self.pieces(part.lower())]
        split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
        return [bytes(map(self.byte_of.__getitem__, p)) for p, _ in split]

    def _tree(self, piece: bytes) -> list[int]:
        """The ids of a piece that may be merged anywhere, from those of its leaves."""
        leaves = [piece[i : i + self.leaf] for i in range(0, len(piece), self.leaf)]
        with ThreadPoolExecutor() as pool:
            parts = list(pool.map(self.pairs._encode_single_piece, leaves))
        size = self.leaf
        while len(parts) > 1:
            middles = range(size, len(piece), 2 * size)
            joined = [self._join(piece, at, *parts[2 * i : 2 * i + 2]) for i, at in enumerate(middles)]
            parts = joined + parts[2 * len(joined) :]
            size *= 2
        return parts[0]

    def _join(self, piece: bytes, middle: int, left: list[int], right: list[int]) -> list[int]:
        """One encoding from those of two neighbours that meet at ``middle``."""
        width = 4
        while True:
            a, b = left[-width:], right[:width]
            start, end = (middle + sign * sum(map(self.length.__getitem__, x)) for sign, x in ((-1, a), (1, b)))
            window = self.pairs._encode_single_piece(piece[start:end])
            if (len(a) == len(left) or window[0] == a[0]) and (len(b) == len(right) or window[-1] == b[-1]):
                return left[: len(left) - len(a)] + window + right[len(b) :]
            width *= 2

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, special tokens included."""
        if self.plain_join:
            flat = self.tokens.take(ids.flatten())
            return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, flat), " ")
        return pa.array(self.library.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())


def _byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> TreeEncoder:
    return TreeEncoder(vocabulary)


def default_vocabulary() -> str:
    """The public vocabulary with word ends, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_and_decode(docs: DataFrame, vocabulary: str, *, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``token_ids`` of each whole text and the ``decoded`` text of those ids.

    ``vocabulary`` is the path of a tokenizer JSON file, the same on every
    machine.  A null or empty text has no ids and decodes to an empty text;
    the strings of special tokens in a text become those tokens; repeated rows
    stay; columns named ``token_ids`` or ``decoded`` are replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoder = _encoder(vocabulary)
        ids = encoder.encode(texts.cast(pa.binary()).to_pylist())
        offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids]))
        return [lists, encoder.decode(lists)]

    return map_texts(docs, compute, "token_ids array<int>, decoded string", text=text, keep=keep)


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document.

    The digests let two runs, or two tokenizer versions, be compared without
    keeping the tokens: equal digests mean equal ids and equal decoded texts.
    ``vocabulary`` defaults to the word-level file in the folder ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or default_vocabulary()
    docs = encode_and_decode(read_table(spark, tables_dir, "documents"), vocabulary, keep=["doc_id"])
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
