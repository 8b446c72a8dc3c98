"""Readers for vocabulary files of byte-level tokenizers.

Both take a path that every executor can open and keep what they read for the
life of the Python process, so a worker reads a file once."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import tiktoken
import tokenizers

# How these vocabularies split a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


def default_file(name: str) -> str:
    """The named file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def read_tokenizer(path: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE file in the format of the
    tokenizers library, its special tokens included."""
    with open(path, encoding="utf-8") as text:
        stored = json.load(text)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): rank
             for token, rank in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _reference_tokenizer(path: str, special: bool) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special
    return tokenizer


def token_ids(text: str, path: str, special: bool) -> list[int]:
    """The text's ids by a byte-level BPE file in the format of the tokenizers
    library.  The strings of special tokens stand for them if ``special``, else
    they are text like any other."""
    encoding = read_tokenizer(path)
    try:
        return encoding.encode(text, allowed_special="all" if special else set(), disallowed_special=())
    except ValueError:  # white space too long for the fast encoder
        return _reference_tokenizer(path, special).encode(text, add_special_tokens=False).ids
