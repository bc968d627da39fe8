"""Token ids of a public byte-level BPE vocabulary. Its end-of-text marker is one token of its own."""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np

# The split pattern of the vocabulary. It splits texts as the one published with it does, but never
# goes back over a run of characters.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
ADDED_TOKENS = {"<|endoftext|>": 50256}


@cache
def encoding(folder: str):
    """The vocabulary in ``folder``, loaded once per process."""
    import tiktoken

    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)


def token_counts(texts: list[str], folder: str) -> list[int]:
    encode, special = encoding(folder).encode, set(ADDED_TOKENS)
    return [len(encode(text, allowed_special=special, disallowed_special=())) for text in texts]


def token_ids(text: str, folder: str) -> np.ndarray:
    return np.array(encoding(folder).encode(text, allowed_special="all"), "<u4")
