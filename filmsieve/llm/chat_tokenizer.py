"""A byte-level BPE tokenizer with token offsets and special tokens for the chat template markers."""

from base64 import b64decode
from pathlib import Path
from typing import NamedTuple

import numpy as np
from tiktoken import Encoding

from filmsieve.llm.chat_template import CONTROL_STRINGS

END_OF_TEXT = "<|endoftext|>"

# Pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace. Whitespace
# is matched in bounded chunks because a very long run would overflow the regex engine.
SPLIT_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s{1,65536}(?!\S)|\s"


class ChatVocabulary(NamedTuple):
    """A vocabulary's merge ``ranks``, ``special`` token ids and pre-tokenization ``pattern``."""

    ranks: dict[bytes, int]
    special: dict[str, int]
    pattern: str


def read_chat_vocabulary(
    path: str | Path, pattern: str = SPLIT_PATTERN
) -> ChatVocabulary:
    """Read a tiktoken rank file and assign the next ids to the end-of-text token and the markers."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in entries}
    special_tokens = enumerate((END_OF_TEXT, *CONTROL_STRINGS), max(ranks.values()) + 1)
    return ChatVocabulary(
        ranks, {token: token_id for token_id, token in special_tokens}, pattern
    )


class ChatTokenizer:
    """Encodes and decodes rendered conversations."""

    def __init__(self, vocabulary: ChatVocabulary) -> None:
        ranks, special, pattern = vocabulary
        self._bpe = Encoding(
            "chat", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special
        )
        token_to_id = ranks | {
            token.encode(): token_id for token, token_id in special.items()
        }
        continuation_bytes = bytes(range(0x80, 0xC0))
        self._new_characters = np.zeros(self._bpe.n_vocab, np.int32)
        self._begins_midway = np.zeros(self._bpe.n_vocab, np.int32)
        for token, token_id in token_to_id.items():
            self._new_characters[token_id] = len(
                token.translate(None, continuation_bytes)
            )
            self._begins_midway[token_id] = token != token.lstrip(continuation_bytes)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids and the start and end offsets of the code points each one overlaps."""
        ids = self._bpe.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        ends = np.cumsum(self._new_characters[ids])
        return ids, ends - self._new_characters[ids] - self._begins_midway[ids], ends

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens."""
        return self._bpe.decode(ids.tolist())
