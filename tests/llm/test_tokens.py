"""Encoding against the tokenizers library, the tree against whole pieces, and flat token files."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabulon.llm.bpe import TreeEncoder, token_digests
from tabulon.llm.token_files import count_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(VOCABULARY)
SMALL_LEAVES = TreeEncoder(VOCABULARY, long_piece=12, leaf=5)


def same_as_library(encoder: TreeEncoder, text: str) -> bool:
    return encoder.encode([text.encode()])[0].tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("abeinorst'sS1éßİΣ́ \n !#<|>中😀"), max_size=120))
def test_encodes_like_the_library(text):
    assert same_as_library(SMALL_LEAVES, text)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab", min_size=1, max_size=300))
def test_joins_of_repetitive_words(text):
    assert same_as_library(SMALL_LEAVES, text)


def test_special_tokens_and_long_words():
    for text in ("a<|endoftext|>b <|startoftext|>", "x" * 5000, "abcde" * 3000 + " end", ""):
        assert same_as_library(TreeEncoder(VOCABULARY), text)


def test_digests_of_documents(spark, small_dir):
    import hashlib

    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for row in token_digests(spark, small_dir).collect():
        ids = LIBRARY.encode(docs[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = LIBRARY.decode(ids, skip_special_tokens=False)
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_counts_across_blocks(spark, scratch):
    folder = os.path.join(scratch, "token-files")
    os.makedirs(folder)
    rng = np.random.default_rng(3)
    expected = []
    for name, ending in (("a", True), ("b", False), ("c", True)):
        sizes = rng.choice([0, 1, 5, 400], 60).tolist() + ([] if ending else [7])
        ids = [np.append(rng.integers(10, 60_000, n), 9) for n in sizes]
        flat = np.concatenate(ids)[: None if ending else -1].astype("<u2")
        flat.tofile(os.path.join(folder, name))
        starts = np.cumsum([0, *(n + 1 for n in sizes)])
        expected += [(name, i, int(starts[i]), n) for i, n in enumerate(sizes)]
    open(os.path.join(folder, "empty"), "w").close()
    found = count_tokens(spark, folder, 9, block_bytes=101).collect()
    assert sorted((r[0].rsplit("/", 1)[1], *r[1:]) for r in found) == expected


def test_file_that_ends_within_a_token(spark, scratch):
    folder = os.path.join(scratch, "cut-token-file")
    os.makedirs(folder)
    with open(os.path.join(folder, "a"), "wb") as file:
        file.write(b"\x01\x00\x02")
    with pytest.raises(Exception, match="ends within a token"):
        count_tokens(spark, folder, 2).collect()
