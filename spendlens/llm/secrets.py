"""Credentials in texts, found by one automaton for all rules.

The rules' patterns are read backwards and compiled together: subset
construction turns them into one deterministic automaton, which is then
minimised and stored as an array of transitions.  Scanning a text once, from
its last byte to its first, shows every byte at which a match of some rule
begins.  Each match is then read forwards to its longest end.

Matches of one rule do not overlap: the leftmost begins first, and the next
one begins after its end.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  ``pattern`` may hold ASCII characters, classes, groups,
    ``|`` and the repetitions ``? * + {m} {m,} {m,n}``.  A match counts only if
    its group ``group`` (0: all of it) has at least ``least`` characters; one
    that does not still takes its place, so nothing inside it is tried again."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False


#: Assignments to names of secrets, cloud access keys, and digests or keys in hexadecimal digits.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

#: Publicly documented forms of tokens, keys and passwords.
MORE_RULES = (
    Rule("repository", r"(gh[opsur]|github_pat)_[A-Za-z0-9_]+", 40),
    Rule("chat", r"xox[abeoprs]-[A-Za-z0-9-]+", 20),
    Rule("payment", r"[rs]k_(live|test)_[A-Za-z0-9]+", 24),
    Rule("cloud", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("signed", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("bearer", r"bearer\x20+([A-Za-z0-9+/_.~=-]+)", 20, 1, True),
    Rule("url", r"[A-Za-z][A-Za-z0-9+.-]*://[A-Za-z0-9_.%-]+:[A-Za-z0-9_.%!$*+=-]+@[A-Za-z0-9.-]+"),
    Rule("key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
)

#: What a letter stands for after a backslash.
CLASSES = {"n": b"\n", "r": b"\r", "t": b"\t", "d": b"0123456789", "s": b" \t\n\v\f\r", "w": bytes(c for c in range(128) if chr(c).isalnum() or c == 95)}
ALL = frozenset(range(256))


class Patterns:
    """The states of all patterns: ``moves[s]`` is (bytes, next state) or None,
    ``free[s]`` the states reached without a byte."""

    def __init__(self, backwards: bool):
        self.backwards, self.moves, self.free = backwards, [], []

    def state(self, move: tuple[frozenset, int] | None = None, free: tuple[int, ...] = ()) -> int:
        self.moves.append(move)
        self.free.append(list(free))
        return len(self.moves) - 1

    def add(self, rule: Rule) -> tuple[int, int]:
        """First and last state of a rule."""
        self.left, self.any_case = re.findall(r"\\x[0-9a-fA-F]{2}|\\.|\{\d+(?:,\d*)?\}|\(\?:|.", rule.pattern, re.DOTALL), rule.any_case
        end, part = self.state(), self.choice()
        if self.left:
            raise ValueError(f"cannot read {''.join(self.left)!r} in {rule.pattern!r}")
        return part(end), end

    # Each part of a pattern is a function from the state after it to the state before it.

    def choice(self) -> Callable[[int], int]:
        options = [self.sequence()]
        while self.left[:1] == ["|"]:
            self.left.pop(0)
            options.append(self.sequence())
        return options[0] if len(options) == 1 else lambda after: self.state(free=tuple(o(after) for o in options))

    def sequence(self) -> Callable[[int], int]:
        parts = []
        while self.left and self.left[0] not in ("|", ")"):
            part = self.one()
            while self.left and (self.left[0] in ("?", "*", "+") or len(self.left[0]) > 2 and self.left[0][0] == "{"):
                part = self.repeated(part, self.left.pop(0))
            parts.append(part)

        def before(after: int) -> int:
            for part in parts if self.backwards else reversed(parts):
                after = part(after)
            return after

        return before

    def repeated(self, part: Callable[[int], int], times: str) -> Callable[[int], int]:
        least, _, most = {"?": "0,1", "*": "0,", "+": "1,"}.get(times, times.strip("{}")).partition(",")
        most = most if "," in times or times in "?*+" else least

        def before(after: int) -> int:
            if most:
                for _ in range(int(most) - int(least)):
                    after = self.state(free=(part(after), after))
            else:
                loop = self.state(free=(after,))
                self.free[loop].append(part(loop))
                after = loop
            for _ in range(int(least)):
                after = part(after)
            return after

        return before

    def one(self) -> Callable[[int], int]:
        token = self.left.pop(0)
        if token in ("(", "(?:"):
            inner = self.choice()
            if self.left[:1] != [")"]:
                raise ValueError("a group is not closed")
            self.left.pop(0)
            return inner
        found = self.members() if token == "[" else ALL - {10} if token == "." else self.literal(token)
        if self.any_case:
            found = found | {c ^ 32 for c in found if c < 128 and chr(c).isalpha()}
        return lambda after: self.state((found, after))

    def literal(self, token: str) -> frozenset:
        if token in ("?", "*", "+", "^", "$") or not token.isascii():
            raise ValueError(f"{token!r} is not supported here")
        if token[0] != "\\":
            return frozenset(token.encode())
        return frozenset([int(token[2:], 16)] if token[1] == "x" and len(token) == 4 else CLASSES.get(token[1], token[1].encode()))

    def members(self) -> frozenset:
        found, other = set(), self.left[0] == "^"
        if other:
            self.left.pop(0)
        while (token := "".join(self.left.pop(0))) != "]":
            own = self.literal(token) if token not in "?*+$^" else frozenset(token.encode())
            if self.left[0] == "-" and self.left[1] != "]":
                self.left.pop(0)
                own = range(min(own), min(self.literal(self.left.pop(0))) + 1)
            found.update(own)
        return ALL - found if other else frozenset(found)


@dataclass
class Automaton:
    """``step[state + kind]`` is the next state, ``kinds`` maps a byte to its
    kind; ``rules[state]`` lists the rules matched there.  States from ``marked`` on match some."""

    step: list[int]
    kinds: bytes
    rules: dict[int, list[int]]
    marked: int
    start: int


def compiled(rules: tuple[Rule, ...], backwards: bool) -> Automaton:
    """The minimal automaton of ``rules``: backwards, it finds matches that end
    anywhere; forwards, those that begin at the first byte."""
    patterns = Patterns(backwards)
    ends = [patterns.add(rule) for rule in rules]
    last = {end: i for i, (_, end) in enumerate(ends)}

    @cache
    def reached(state: int) -> frozenset:
        seen, todo = {state}, [state]
        while todo:
            new = set(patterns.free[todo.pop()]) - seen
            seen |= new
            todo += new
        return frozenset(s for s in seen if patterns.moves[s] or s in last)

    # bytes that no pattern tells apart are of one kind
    used = sorted({m[0] for m in patterns.moves if m}, key=sorted)
    member = np.array([[b in u for u in used] for b in range(256)])
    _, example, kinds = np.unique(member, axis=0, return_index=True, return_inverse=True)

    first = frozenset().union(*(reached(start) for start, _ in ends))
    number, table = {first: 0}, []
    for states in (todo := [first]):
        row = []
        for byte in example.tolist():
            after = frozenset().union(*(reached(m[1]) for s in states if (m := patterns.moves[s]) and byte in m[0]))
            after = after | first if backwards else after
            if after not in number:
                number[after] = len(number)
                todo.append(after)
            row.append(number[after])
        table.append(row)

    # states are alike until the rules they match, or the next states, differ
    hits = [tuple(sorted(last[s] for s in states if s in last)) for states in todo]
    table, group = np.array(table), np.array([sorted(set(hits)).index(h) for h in hits])
    while True:
        _, finer = np.unique(np.column_stack((group, group[table])), axis=0, return_inverse=True)
        if finer.max() == group.max():
            break
        group = finer.ravel()
    _, example = np.unique(group, return_index=True)
    order = sorted(range(len(example)), key=lambda g: bool(hits[example[g]]))  # those that match come last
    place, width = np.argsort(order), table.shape[1]
    step = (place[group[table[example[order]]]] * width).ravel().tolist()
    rules_at = {at * width: list(hits[example[g]]) for at, g in enumerate(order)}
    marked = min((s for s, r in rules_at.items() if r), default=len(step))
    return Automaton(step, bytes(kinds.ravel().tolist()), rules_at, marked, int(place[group[0]]) * width)


def stuck(a: Automaton) -> int:
    """The state that no byte leaves and that matches nothing; -1 if there is none."""
    width = max(a.kinds) + 1
    return next((s for s in range(0, a.marked, width) if set(a.step[s : s + width]) == {s}), -1)


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules, self.all = rules, compiled(rules, backwards=True)
        self.each = [compiled((rule,), backwards=False) for rule in rules]
        self.dead = [stuck(a) for a in self.each]
        self.checks = [re.compile(r.pattern.encode(), re.IGNORECASE if r.any_case else 0) for r in rules]

    def beginnings(self, data: bytes) -> list[tuple[int, list[int]]]:
        """Every place at which matches begin, with their rules, from left to right."""
        a, found = self.all, []
        step, state, marked = a.step, a.start, a.marked
        for back, kind in enumerate(data.translate(a.kinds)[::-1], 1):
            state = step[state + kind]
            if state >= marked:
                found.append((len(data) - back, a.rules[state]))
        return found[::-1]

    def end(self, rule: int, data: bytes, start: int) -> int:
        """Where the longest match of a rule that begins at ``start`` ends."""
        a = self.each[rule]
        state, end, kinds = a.start, start, a.kinds
        dead = self.dead[rule]
        for at in range(start, len(data)):
            state = a.step[state + kinds[data[at]]]
            if state >= a.marked:
                end = at + 1
            elif state == dead:
                break
        return end

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """(start, rule, end) of all matches that count, in code points, in this order."""
        data, free, found = (text or "").encode("utf-8", "replace"), [0] * len(self.rules), []
        for start, rules in self.beginnings(data):
            for i in rules:
                if start < free[i]:
                    continue
                free[i] = end = self.end(i, data, start)
                rule = self.rules[i]
                if not rule.least or len(self.checks[i].fullmatch(data, start, end)[rule.group]) >= rule.least:
                    found.append((start, i, end))
        if found and not data.isascii():
            points = np.append(0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)).tolist()
            found = [(points[s], i, points[e]) for s, i, e in found]
        return found


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (exclusive, in code points)
    of every secret in the whole text, by start and then by the order of ``rules``.

    A null or empty text has none.  A column of this name is replaced."""
    made: list[Scanner] = []  # one for each Python worker

    def search(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Scanner(rules))
        found = [[{"kind": rules[i].kind, "start": s, "end": e} for s, i, e in made[0].spans(t.as_py())] for t in texts]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return docs.withColumn("secrets", F.arrow_udf(search, "array<struct<kind: string, start: bigint, end: bigint>>")(F.col(text)))


def listed(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """The spans, of some kinds or all, as text: ``kind:start:end``, comma-joined."""
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
