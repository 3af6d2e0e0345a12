"""Finding and redacting secrets with one combined deterministic automaton.

All rules are compiled together: regular expressions become one nondeterministic
automaton, subset construction makes it deterministic, and partition refinement
minimises it into a transition array over byte classes. A text is then read once,
byte by byte, whatever the number of rules. Bytes that send every state back to
the start cut the input into independent lanes, so numpy advances thousands of
lanes per step. The few lanes in which a rule accepted are looked at again with
that rule's expression, which gives the exact leftmost matches.

Null texts count as empty. Offsets are code points with exclusive ends.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userfeed.sources.tables import read_table

SEPARATOR = b"\n"
LANE_BYTES = 4096
BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class Rule:
    """One kind of secret.

    ``pattern`` gives the leftmost non-overlapping matches; those whose ``group``
    is shorter than ``shortest`` bytes are dropped. ``probe`` is a cheaper
    expression for the automaton that matches inside every kept match; it
    defaults to ``pattern``. No match may cross a line feed.
    """

    kind: str
    pattern: bytes
    shortest: int = 1
    group: int = 0
    probe: bytes | None = None


RULES = (
    Rule("assign",
         rb"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
         shortest=12, group=2,
         probe=rb"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]"),
    Rule("access", rb"AKIA[A-Z0-9]+", shortest=18, probe=rb"AKIA[A-Z0-9]"),
    Rule("hex", rb"[0-9a-f]+", shortest=16, probe=rb"[0-9a-f]{16}"),
    Rule("github", rb"gh[pousr]_[A-Za-z0-9]+", shortest=40, probe=rb"gh[pousr]_[A-Za-z0-9]"),
    Rule("jwt", rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", shortest=30,
         probe=rb"eyJ[A-Za-z0-9_-]+\.eyJ"),
    Rule("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("url_login", rb"://[A-Za-z0-9._~-]+:[A-Za-z0-9._~!$&*+=%-]+@"),
)
BASE_KINDS = ("assign", "access", "hex")


class _Nfa:
    """Epsilon-automaton over bytes, built from Python's own parse of each expression."""

    def __init__(self) -> None:
        self.epsilon: list[list[int]] = []
        self.edges: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.epsilon.append([])
        self.edges.append([])
        return len(self.edges) - 1

    def add(self, items, at: int, fold: bool) -> int:
        """Append the parsed ``items`` after state ``at``; returns the state reached."""
        for op, arg in items:
            if op in (sre.LITERAL, sre.IN):
                end = self.state()
                self.edges[at].append((_byte_set(op, arg, fold), end))
                at = end
            elif op is sre.SUBPATTERN:
                at = self.add(arg[3], at, (fold or bool(arg[1] & re.I)) and not arg[2] & re.I)
            elif op is sre.BRANCH:
                end = self.state()
                for branch in arg[1]:
                    self.epsilon[self.add(branch, at, fold)].append(end)
                at = end
            elif op is sre.MAX_REPEAT:
                low, high, body = arg
                for _ in range(low):
                    at = self.add(body, at, fold)
                if high is sre.MAXREPEAT:
                    loop, end = self.state(), self.state()
                    self.epsilon[at].append(loop)
                    self.epsilon[self.add(body, loop, fold)].append(loop)
                    self.epsilon[loop].append(end)
                    at = end
                else:
                    end = self.state()
                    for _ in range(high - low):
                        self.epsilon[at].append(end)
                        at = self.add(body, at, fold)
                    self.epsilon[at].append(end)
                    at = end
            else:
                raise ValueError(f"expressions with {op} are not regular enough to compile")
        return at

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.epsilon[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def _byte_set(op, arg, fold: bool) -> frozenset[int]:
    found: set[int] = set()
    negate = False
    for kind, value in [(op, arg)] if op is sre.LITERAL else arg:
        if kind is sre.LITERAL:
            found.add(value)
        elif kind is sre.RANGE:
            found.update(range(value[0], value[1] + 1))
        elif kind is sre.NEGATE:
            negate = True
        else:
            raise ValueError(f"character classes with {kind} are not supported")
    if fold:
        found |= {ord(c) for b in found if b < 128 for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(set(range(256)) - found if negate else found)


@dataclass(frozen=True)
class Automaton:
    """``step[state * classes + byte_class[b]]`` is the next state; state 0 is the start.

    ``accepts[state]`` has bit i set when rule i just matched; ``resets`` marks
    the bytes after which nothing read before matters.
    """

    step: np.ndarray
    byte_class: np.ndarray
    classes: int
    accepts: np.ndarray
    resets: np.ndarray


def compile_rules(patterns: Sequence[bytes]) -> Automaton:
    """One minimal automaton that recognises every pattern at every position."""
    nfa = _Nfa()
    start = nfa.state()
    final = {nfa.add(sre_parser.parse(p), start, False): i for i, p in enumerate(patterns)}
    sets = sorted({s for edges in nfa.edges for s, _ in edges}, key=sorted)
    seen: dict[tuple[bool, ...], int] = {}
    byte_class = np.array([seen.setdefault(tuple(b in s for s in sets), len(seen)) for b in range(256)], np.int32)
    sample = [int(np.flatnonzero(byte_class == c)[0]) for c in range(len(seen))]

    first = nfa.closure([start])
    ids, order, rows = {first: 0}, [first], []
    for current in order:
        row = []
        for b in sample:
            nxt = nfa.closure([start, *(t for s in current for chars, t in nfa.edges[s] if b in chars)])
            if nxt not in ids:
                ids[nxt] = len(order)
                order.append(nxt)
            row.append(ids[nxt])
        rows.append(row)
    step = np.array(rows, np.int64)
    accepts = np.array([sum(1 << final[s] for s in states if s in final) for states in order], np.int64)

    block = np.unique(accepts, return_inverse=True)[1]
    while True:
        refined = np.unique(np.column_stack([block, block[step]]), axis=0, return_inverse=True)[1].ravel()
        if refined.max() == block.max():
            break
        block = refined
    # The start state gets number 0.
    block = np.where(block == block[0], 0, np.where(block < block[0], block + 1, block))
    members = np.unique(block, return_index=True)[1]
    step, accepts = block[step[members]].astype(np.int32), accepts[members]
    resets = (step == 0).all(axis=0)[byte_class]
    return Automaton(step.ravel(), byte_class, len(sample), accepts, resets)


def _advance(automaton: Automaton, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray,
             state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State at the end of each lane, entered in ``state``, and the rule bits accepted on the way; all lanes move together."""
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths, state = starts[order], (ends - starts)[order], state[order]
    found = np.zeros(len(starts), np.int64)
    live = len(starts)
    for i in range(int(lengths.max(initial=0))):
        while live and lengths[live - 1] <= i:
            live -= 1
        moved = automaton.step[state[:live] * automaton.classes + codes[starts[:live] + i]]
        state[:live] = moved
        found[:live] |= automaton.accepts[moved]
    back = np.argsort(order)
    return state[back], found[back]


def scan_lanes(automaton: Automaton, data: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, accepted rule bits) of each stretch of ``data`` in which some rule matched.

    Where no byte resets the automaton for long, the lane is cut into pieces.
    They are read from every state in which some piece ends, and then chained.
    """
    cuts = np.flatnonzero(automaton.resets[data]) + 1
    at = np.searchsorted(cuts, np.arange(0, len(data), LANE_BYTES))
    bounds = np.unique(np.concatenate([[0], cuts[at[at < len(cuts)]], [len(data)]]))
    starts, ends = bounds[:-1], bounds[1:]
    codes = automaton.byte_class[data]
    cut = ends - starts > 4 * LANE_BYTES
    state, found = _advance(automaton, codes, starts, np.where(cut, starts + LANE_BYTES, ends), np.zeros(len(starts), np.int32))
    pieces = [(lane, at) for lane in np.flatnonzero(cut).tolist()
              for at in range(int(starts[lane]) + LANE_BYTES, int(ends[lane]), LANE_BYTES)]
    if pieces:
        lane, first = np.array(pieces).T
        last = np.minimum(first + LANE_BYTES, ends[lane])
        read: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        new = np.unique(state[cut])
        while len(new):
            left, bits = _advance(automaton, codes, np.tile(first, len(new)), np.tile(last, len(new)), np.repeat(new, len(first)))
            read |= zip(new.tolist(), zip(left.reshape(len(new), -1), bits.reshape(len(new), -1)))
            new = np.setdiff1d(left, list(read)).astype(np.int32)
        for i, (own, _) in enumerate(pieces):
            left, bits = read[int(state[own])]
            state[own] = left[i]
            found[own] |= bits[i]
    hit = np.flatnonzero(found)
    return list(zip(starts[hit].tolist(), ends[hit].tolist(), found[hit].tolist()))


def find_spans(texts: Sequence[str | None], rules: Sequence[Rule], automaton: Automaton) -> list[list[tuple[int, int, int]]]:
    """Spans (start, rule number, end) of every text, in code points, sorted."""
    spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    expressions = [re.compile(r.pattern) for r in rules]
    block: list[bytes] = []
    first = size = 0

    def scan(first: int, block: list[bytes]) -> None:
        joined = SEPARATOR.join(block) + SEPARATOR
        data = np.frombuffer(joined, np.uint8)
        begins = np.cumsum([0, *(len(b) + 1 for b in block)])
        lanes = scan_lanes(automaton, data)
        # Code points begun up to each byte; continuation bytes begin none.
        begun = np.cumsum((data & 0xC0) != 0x80, dtype=np.int64) if lanes else None
        for lo, hi, bits in lanes:
            for k, rule in enumerate(rules):
                if not bits >> k & 1:
                    continue
                for m in expressions[k].finditer(joined, lo, hi):
                    if m.end(rule.group) - m.start(rule.group) < rule.shortest:
                        continue
                    doc = int(np.searchsorted(begins, m.start(), side="right")) - 1
                    start = int(begun[m.start()] - begun[begins[doc]])
                    spans[first + doc].append((start, k, start + len(m[0])))

    for i, text in enumerate(texts):
        block.append((text or "").encode())
        size += len(block[-1])
        if size >= BLOCK_BYTES or i == len(texts) - 1:
            scan(first, block)
            first, block, size = i + 1, [], 0
    for found in spans:
        found.sort()
    return spans


def _text(value) -> str:
    return value if isinstance(value, str) else ""


SPANS = "spans array<struct<kind: string, start: bigint, end: bigint>>"


def secret_spans(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``, the secrets of its text: an array of (kind, start, end) ordered by start, then by rule.

    Null and empty texts have no spans; a column that is already called ``spans`` is replaced; all rows stay.
    """
    automaton = compile_rules([r.probe or r.pattern for r in rules])

    @F.pandas_udf(SPANS.removeprefix("spans "))
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in one]
                          for one in find_spans([_text(t) for t in texts], rules, automaton)])

    return docs.withColumn("spans", scan.asNondeterministic()(docs[text_col]))


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``[kind]``; all rows and columns stay.

    Overlapping spans are replaced together, under the kind that starts first. Null texts stay null.
    """
    automaton = compile_rules([r.probe or r.pattern for r in rules])

    @F.pandas_udf("string")
    def redact(column: pd.Series) -> pd.Series:
        texts = [t if isinstance(t, str) else None for t in column]
        for i, found in enumerate(find_spans(texts, rules, automaton)):
            parts, done = [], 0
            for start, k, end in found:
                if start >= done:
                    parts += [texts[i][done:start], f"[{rules[k].kind}]"]
                done = max(done, end)
            if found:
                texts[i] = "".join([*parts, texts[i][done:]])
        return pd.Series(texts, dtype=object)

    return docs.withColumn(text_col, redact(docs[text_col]))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans as text."""
    found = secret_spans(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
