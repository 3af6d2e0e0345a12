"""Cutting and editing JSON texts by the places of their brackets, without decoding or re-encoding their values.

Spark's parser takes documents up to a nesting depth and a size. A larger one is cut here into pieces that the parser
accepts, and their paths are joined again when the records are flattened. The same places serve to take members out of
a document while every other byte stays as delivered.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

#: Levels of containers in one piece.
PIECE_LEVELS = 100
PIECE = "struct<path:string,depth:int,text:string>"
_MARKS = np.isin(np.arange(256), list(b"{}[],:"))


@dataclass(frozen=True)
class Places:
    """Places of a document's quotes and of its brackets, commas and colons outside strings, with the level of each.

    A container's own brackets, commas and colons share its level, which is 1 for the outermost.
    """

    data: bytes
    quotes: np.ndarray
    at: np.ndarray
    mark: np.ndarray
    level: np.ndarray

    def key_before(self, colon: int) -> tuple[int, int]:
        """Places of the quotes around the key whose colon is the mark number ``colon``."""
        after = np.searchsorted(self.quotes, self.at[colon])
        return int(self.quotes[after - 2]), int(self.quotes[after - 1])

    def key(self, colon: int) -> str:
        first, last = self.key_before(colon)
        return json.loads(self.data[first:last + 1])

    def end_of(self, opening: int) -> int:
        """Mark number of the bracket that closes the one numbered ``opening``."""
        same = np.flatnonzero(self.level[opening + 1:] == self.level[opening])
        closing = np.isin(self.mark[opening + 1:][same], list(b"]}"))
        return opening + 1 + int(same[np.argmax(closing)])


def places(data: bytes) -> Places | None:
    """Places of the document's marks; None where its quotes or brackets do not match up."""
    codes = np.frombuffer(data, np.uint8)
    slashes, quotes = np.flatnonzero(codes == ord("\\")), np.flatnonzero(codes == ord('"'))
    if len(slashes):
        starts = np.flatnonzero(np.diff(slashes, prepend=-2) > 1)
        place = np.arange(len(slashes)) - np.repeat(starts, np.diff(starts, append=len(slashes)))
        quotes = quotes[~np.isin(quotes, slashes[place % 2 == 0] + 1, assume_unique=True)]
    at = np.flatnonzero(_MARKS[codes])
    at = at[np.searchsorted(quotes, at) % 2 == 0]
    mark = codes[at]
    opens, closes = np.isin(mark, list(b"[{")), np.isin(mark, list(b"]}"))
    depth = np.cumsum(opens.astype(np.int64) - closes)
    if len(quotes) % 2 or len(at) and (depth[-1] or depth.min() < 0):
        return None
    return Places(data, quotes, at, mark, depth + closes)


def member_array(found: Places, name: str) -> tuple[int, int] | None:
    """Mark numbers of the brackets around the array that the document's own member ``name`` holds, if it does."""
    if not len(found.at) or found.mark[0] != ord("{"):
        return None
    for colon in np.flatnonzero((found.level == 1) & (found.mark == ord(":"))):
        if found.mark[colon + 1] == ord("[") and found.key(colon) == name:
            return int(colon) + 1, found.end_of(int(colon) + 1)
    return None


def elements(found: Places, array: tuple[int, int]) -> list[tuple[int, int]]:
    """Where the text of each element of an array starts and ends."""
    first, last = array
    inner = np.arange(first + 1, last)
    commas = inner[(found.level[inner] == found.level[first]) & (found.mark[inner] == ord(","))]
    bounds = found.at[np.concatenate([[first], commas, [last]])].tolist()
    spans = [(start + 1, end) for start, end in zip(bounds, bounds[1:])]
    return [] if len(spans) == 1 and not found.data[slice(*spans[0])].strip() else spans


def pieces(data: bytes, path: str = "", depth: int = 0) -> list[tuple[str, int, str]]:
    """(path, depth, text) of the pieces of one value, each of at most ``PIECE_LEVELS`` levels.

    The first is the value itself. Where it goes deeper, an empty object stands for the container, which is a piece of
    its own and knows its path.
    """
    whole, todo = [], [(path, depth, data)]
    while todo:
        path, depth, data = todo.pop()
        found = places(data)
        deep = [] if found is None else np.flatnonzero(
            (found.level == PIECE_LEVELS + 1) & np.isin(found.mark, list(b"[{"))).tolist()
        kept, end = [], 0
        for opening in deep:
            closing = found.end_of(opening)
            start, stop = int(found.at[opening]), int(found.at[closing]) + 1
            todo.append((".".join([*([path] if depth else []), *_steps(found, opening)]), depth + PIECE_LEVELS, data[start:stop]))
            kept += [data[end:start], b"{}"]
            end = stop
        whole.append((path, depth, b"".join([*kept, data[end:]]).decode()))
    return whole


def _steps(found: Places, opening: int) -> list[str]:
    """Keys and positions that lead from the outermost container to the one opened by the mark ``opening``."""
    steps = []
    for level in range(1, int(found.level[opening])):
        own = np.flatnonzero(found.level[:opening] == level)
        parent = own[np.isin(found.mark[own], list(b"[{"))][-1]
        inside = own[own > parent]
        if found.mark[parent] == ord("["):
            steps.append(str(len(inside)))
        else:
            steps.append(found.key(inside[found.mark[inside] == ord(":")][-1]))
    return steps


def cut_document(text: str, name: str) -> dict | None:
    """The document in pieces: its frame, the pieces of each element of its array ``name``, and those of the rest.

    The frame is the document with that array emptied. ``records`` is None where the document has no such array.
    """
    data = text.encode()
    found = places(data)
    if found is None:
        return None
    array = member_array(found, name)
    if array:
        first, last = (int(found.at[mark]) for mark in array)
        deep = found.at[found.level > PIECE_LEVELS + 2]
        cut = lambda start, end: np.searchsorted(deep, start) < np.searchsorted(deep, end)
        records = [pieces(data[start:end]) if len(deep) and cut(start, end) else [("", 0, data[start:end].decode())]
                   for start, end in elements(found, array)]
        data = data[:first + 1] + data[last:]
    frame, *rest = pieces(data)
    return {"frame": frame[2], "records": records if array else None, "rest": [piece[2] for piece in rest]}


def cut_documents(name: str):
    """Column function that cuts documents into pieces; see :func:`cut_document`."""
    @F.pandas_udf(f"frame string, records array<array<{PIECE}>>, rest array<string>")
    def cut(bodies: pd.Series) -> pd.DataFrame:
        rows = [isinstance(body, str) and cut_document(body, name) or {} for body in bodies]
        return pd.DataFrame({c: pd.Series([row.get(c) for row in rows], dtype=object) for c in ("frame", "records", "rest")})

    return cut


def without_member(text: str, name: str, member: str) -> tuple[str, int]:
    """The document without ``member`` in the objects of its array ``name``, and how many objects had it.

    Deeper members of that name stay. A key counts by what it spells, also where it is written with escapes.
    """
    found = places(text.encode())
    array = found and member_array(found, name)
    if not array:
        return text, 0
    inner = np.arange(array[0] + 1, array[1])
    own = inner[found.level[inner] == 3]
    colons = own[found.mark[own] == ord(":")]
    after = np.searchsorted(found.quotes, found.at[colons])
    first, last = found.quotes[after - 2], found.quotes[after - 1]
    plain = member.encode()
    others = own[found.mark[own] != ord(":")]
    kept, end, removed = [], 0, 0
    for i in np.flatnonzero(last - first > len(plain)).tolist():
        key = found.data[first[i] + 1:last[i]]
        if key != plain and (b"\\" not in key or json.loads(b'"' + key + b'"') != member):
            continue
        following = np.searchsorted(others, colons[i])
        before, behind = others[following - 1], others[following]
        if found.mark[behind] == ord(","):
            start, stop = first[i], found.at[behind] + 1
        else:
            start, stop = found.at[before] + (found.mark[before] != ord(",")), found.at[behind]
        kept.append(found.data[end:start])
        end, removed = stop, removed + 1
    return b"".join([*kept, found.data[end:]]).decode(), removed


def without_elements(text: str, name: str, positions: list[int]) -> str:
    """The document without the elements at ``positions`` of its array ``name``."""
    found = places(text.encode())
    array = member_array(found, name)
    gone = set(positions)
    stay = [found.data[start:end] for i, (start, end) in enumerate(elements(found, array)) if i not in gone]
    return b"".join([found.data[:found.at[array[0]] + 1], b",".join(stay), found.data[found.at[array[1]]:]]).decode()
