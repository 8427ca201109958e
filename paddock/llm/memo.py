"""Splitting text into chunks that can be processed on their own, and remembering their results."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import regex


class Memo(dict):
    """Results of ``compute`` by chunk. A full memo starts afresh, so its memory stays bounded."""

    def __init__(self, compute: Callable, size: int = 1 << 19, longest: int = 40):
        super().__init__()
        self.compute, self.size, self.longest = compute, size, longest

    def __missing__(self, chunk):
        value = self.compute(chunk)
        if len(chunk) <= self.longest:
            if len(self) >= self.size:
                self.clear()
            self[chunk] = value
        return value


def chunks(text: str) -> list[str]:
    """The text between blanks, tabs and line ends. Chunks may be empty.
    """
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


_kept: dict = {}


def keep(key: object, make: Callable):
    """What ``make`` returned when this process first asked for ``key``.

    Python workers serve many tasks, so models and memos need not be built for each.
    """
    if key not in _kept:
        if len(_kept) >= 2:
            _kept.clear()
        _kept[key] = make()
    return _kept[key]


def splits_into_words(spec: dict) -> bool:
    """Whether a tokenizer file lower-cases texts, drops white space, and keeps letters apart from other signs.

    Then results of chunks add up, and those of ``plain_words`` too.
    """
    def parts(node: dict | None, inside: str) -> list[dict]:
        return [] if node is None else node[inside] if node["type"] == "Sequence" else [node]

    steps = [n["type"] for n in parts(spec["normalizer"], "normalizers")]
    first = next(iter(parts(spec["pre_tokenizer"], "pretokenizers")), {})
    if steps != ["NFC", "Replace", "Lowercase"] or (first.get("type"), first.get("behavior"), first.get("invert")) != (
            "Split", "Removed", True):
        return False
    return regex.findall(first["pattern"]["Regex"], "one\ntwo, 'x") == ["one", "two", ",", "'", "x"]


def plain_words(chunk: str) -> list[str]:
    """The lower-case word, and the punctuation mark after it, that most chunks consist of; nothing for others."""
    word, mark = (chunk, "") if chunk.isalpha() else (chunk[:-1], chunk[-1:])
    low = word.lower()
    if not low.isalpha() or mark not in ".,;:!?" or "Σ" in word or not unicodedata.is_normalized("NFC", chunk):
        return []
    return [low, mark] if mark else [low]
