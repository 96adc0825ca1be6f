"""Token ids of whole texts under a public byte-level vocabulary."""

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k"
# How that vocabulary cuts text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache
def encoder(vocabulary: str = VOCABULARY, folder: str | None = None) -> tiktoken.Encoding:
    """The vocabulary ``<folder>/<vocabulary>.tiktoken``; the folder defaults to TOKENIZER_DIR.

    Special tokens are none: their strings are ordinary text.  Loaded once per process.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{vocabulary}.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(vocabulary, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str | None, vocabulary: str = VOCABULARY, folder: str | None = None) -> np.ndarray:
    """The text's ids; none for a null or empty text."""
    if not text:
        return np.zeros(0, np.uint32)
    return np.asarray(encoder(vocabulary, folder).encode_to_numpy(text, disallowed_special=()), np.uint32)
