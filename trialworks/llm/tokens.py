"""Token ids of whole texts, from the file of a public tokenizer."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Timer

from tokenizers import Tokenizer

_MOST_WORDS = 600_000
_IDLE_SECONDS = 5.0
_ODD = re.compile(r" (?:\s|$)")
_WORDS = re.compile(r" (?=\S)")


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, as ``tokenizer.encode`` without special tokens does.

    A byte-level BPE tokenizer never joins a space that comes before a visible character to
    what stands before it.  Texts are therefore cut there, and each distinct word is encoded
    once, with its space; this dictionary holds the ids.  It takes in ``most`` words, and encodes
    others each time they come.  Texts go to any other kind of tokenizer as a whole.
    """

    def __init__(self, path: str, most: int = _MOST_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        kind = str(self.tokenizer.pre_tokenizer)
        self.by_word = self.tokenizer.normalizer is None and kind.startswith("ByteLevel(add_prefix_space=False") and "use_regex=True" in kind

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(" " + word)
        if len(self) < self.most:
            self[word] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """The ids of ``text``; none for null."""
        if not text or not self.by_word:
            return self._encode(text) if text else b""
        first, *rest = _WORDS.split(text) if _ODD.search(text) else text.split(" ")
        return self._encode(first) + b"".join(map(self.__getitem__, rest))


_encoders: dict[str, TextEncoder] = {}
_cleanup: dict[str, Timer] = {}


@contextmanager
def encoder(path: str) -> Iterator[TextEncoder]:
    """This Python process's encoder for the tokenizer file at ``path``.

    Tasks that follow each other share it.  The process may go on to run other work for a long
    time, so the words are forgotten once no task has used them for some seconds.
    """
    if path in _cleanup:
        _cleanup.pop(path).cancel()
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    try:
        yield _encoders[path]
    finally:
        _cleanup[path] = Timer(_IDLE_SECONDS, _encoders[path].clear)
        _cleanup[path].daemon = True
        _cleanup[path].start()
