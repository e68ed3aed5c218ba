"""Byte-level BPE ids of whole texts, as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"
#: How a byte-level vocabulary writes a space.
SPACE = "Ġ"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordwiseEncoder:
    """Runs a byte-level BPE tokenizer once for each distinct word it meets.

    The tokenizer's split pattern always cuts in front of a space that has a
    visible character on both sides, and merges never cross a cut.  So a text's
    ids are those of its first word followed by those of each further word with
    its leading space.  A text with white space elsewhere next to a space is
    encoded in one piece.  Special tokens written in a text are ordinary text.
    """

    def __init__(self, path: str, max_words: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.max_words = max_words
        self.spaced: dict[str, bytes | None] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.starts_with_space = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.starts_with_space[[i for token, i in vocabulary.items() if token[0] == SPACE]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _spaced_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a space in front; words that hold no space are encoded in long runs and told apart by it."""
        out = []
        for start in range(0, len(words), 1000):
            (ids,) = self._ids([" " + " ".join(words[start : start + 1000])])
            cuts = (4 * np.nonzero(self.starts_with_space[np.frombuffer(ids, dtype="<u4")])[0]).tolist()
            out += [ids[a:b] for a, b in zip(cuts, [*cuts[1:], len(ids)])]
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a NULL text has none."""
        split = [(text or "").split(" ") for text in texts]
        if len(self.spaced) > self.max_words:
            self.spaced.clear()
        known = self.spaced
        new = list({word for words in split for word in words[1:] if word not in known})
        plain = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        known.update(dict.fromkeys(new))
        known.update(zip(plain, self._spaced_ids(plain)))
        firsts = self._ids([words[0] for words in split])
        out = []
        for text, words, first in zip(texts, split, firsts):
            try:
                if len(words) > 1 and words[0][-1:].isspace():
                    raise TypeError
                out.append(first + b"".join(map(known.__getitem__, words[1:])))
            except TypeError:  # a word without ids of its own
                out.append(self._ids([text])[0])
        return out


_ENCODERS: dict[str, WordwiseEncoder] = {}


def encoder(path: str) -> WordwiseEncoder:
    """This Python worker's encoder for ``path``, kept from task to task."""
    if path not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS[path] = WordwiseEncoder(path)
    return _ENCODERS[path]
