"""Splitting web pages into text blocks, each with its tag path and text features."""

from __future__ import annotations

import re
import zlib
from html import unescape

import numpy as np

#: Elements whose text is never part of a page's text.
_HIDDEN = "script|style|template|title|textarea|iframe|noscript|svg"
#: Elements that do not end a block.
_INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(
    # An svg element may close itself; the other hidden ones run on to their end tag.
    rf"""<!--.*?(?:-->|\Z)|<svg(?:\s[^>]*)?/>|<(?P<hidden>{_HIDDEN})(?=[\s/>]).*?(?:</(?P=hidden)\s*>|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*(?:>|\Z))""",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

PATH, WORDS = 256, 32
FEATURES = PATH + WORDS + 4


def _bucket(token: str) -> int:
    return zlib.crc32(token.encode()) % PATH


class PathFeatures:
    """Vectors of tag paths; nearer ancestors weigh more. Paths met before are looked up."""

    def __init__(self):
        self.vectors = [np.zeros(PATH, np.float32)]
        self.known: dict[tuple[int, str, str], int] = {}

    def child(self, parent: int, tag: str, attributes: str) -> int:
        key = parent, tag, attributes
        if key not in self.known:
            names = " ".join("".join(x) for x in _NAMES.findall(attributes)).lower()
            vector = self.vectors[parent] * 0.9
            for token in (f"<{tag}", *re.findall("[a-z]{2,}", names)):
                vector[_bucket(token)] = 1
            self.known[key] = len(self.vectors)
            self.vectors.append(vector)
        return self.known[key]


def page_blocks(html: str, paths: PathFeatures) -> tuple[list[str], np.ndarray]:
    """The non-empty text blocks of a page in order, and a feature row for each.

    Character references are decoded and white space is single. Broken markup is
    read as browsers do in the common cases: paragraphs and list items close
    themselves, stray end tags are ignored.
    """
    stack: list[tuple[str, int]] = [("", 0)]
    texts, places, linked = [], [], []
    parts: list[str] = []
    links = at = 0

    def close() -> None:
        nonlocal links
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                texts.append(text)
                places.append(stack[-1][1])
                linked.append(min(1.0, links / len(text)))
            parts.clear()
            links = 0

    for found in _MARKUP.finditer(html):
        if found.start() > at:
            parts.append(html[at : found.start()])
            if any(tag == "a" for tag, _ in stack[-3:]):
                links += found.start() - at
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            close()
        if found["end"]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag not in _VOID:
            if tag not in _INLINE:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == "p" or stack[k][0] == tag == "li":
                        del stack[k:]
                        break
                    if stack[k][0] not in _INLINE:
                        break
            stack.append((tag, paths.child(stack[-1][1], tag, found["attributes"])))
    if at < len(html):
        parts.append(html[at:])
    close()
    return texts, _features(texts, places, linked, paths)


def _features(texts: list[str], places: list[int], linked: list[float], paths: PathFeatures) -> np.ndarray:
    rows = np.zeros((len(texts), FEATURES), np.float32)
    if not texts:
        return rows
    rows[:, :PATH] = np.stack([paths.vectors[k] for k in places])
    data = np.frombuffer(("\n".join(texts) + "\n ").encode(), np.uint8).astype(np.int64)
    # A word's bucket comes from its first bytes; a block's words are counted by bucket.
    starts = np.flatnonzero((data[:-1] > 32) & (np.concatenate([[10], data[:-2]]) <= 32))
    block = np.cumsum(data == 10)[starts]
    buckets = (data[starts] * 31 + data[starts + 1] * 7) % WORDS
    counts = np.bincount(block * WORDS + buckets, minlength=len(texts) * WORDS).reshape(-1, WORDS)
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    rows[:, PATH : PATH + WORDS] = counts / total
    lengths = np.array([len(x) for x in texts])
    rows[:, -4] = np.log1p(lengths) / 8
    rows[:, -3] = linked
    rows[:, -2] = [x[-1] in ".!?" for x in texts]
    rows[:, -1] = np.log1p(total[:, 0]) / 6
    return rows
