"""Byte-level BPE token ids of texts, from the rank file of a public vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

#: How this vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY = 50_257


def ranks_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default that named by TOKENIZER_DIR on the machine of the task."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


@lru_cache(maxsize=1)
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_ids(texts: list[str], path: str) -> list[np.ndarray]:
    """Ids of each text; strings that look like special tokens are ordinary text."""
    own = encoding(path)
    return [own.encode_to_numpy(t, disallowed_special=()) for t in texts]
