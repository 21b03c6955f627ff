"""Plain single-process versions of the text operators, to compare small results with."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import pairwise
from math import floor, log, log10
from zlib import crc32

SPACE = " \t\n\x0b\x0c\r"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    w = words(lower(text))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def near_copy_groups(docs: dict[int, str | None]) -> dict[int, int]:
    """The smallest id reachable from each document over links of 75% similarity."""
    sets = {d: shingles(t) for d, t in docs.items()}
    holders, root = defaultdict(list), {d: d for d in docs}

    def find(d: int) -> int:
        while root[d] != d:
            d = root[d]
        return d

    for d in sorted(docs):
        shared = Counter(o for s in sets[d] for o in holders[s])
        for o, n in shared.items():
            if 100 * n >= 75 * (len(sets[d]) + len(sets[o]) - n):
                a, b = sorted((find(d), find(o)))
                root[b] = a
        for s in sets[d]:
            holders[s].append(d)
    return {d: find(d) for d in docs}


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    w = words(text)
    seen = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    covered = {i + k for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(w), sum(map(len, w)), n_symbols, len(lines) - len(set(lines)), len(covered)


def mixing_targets(sizes: dict[str | None, int], weights=(5, 2, 1), most=3) -> dict[str | None, float]:
    """Share the total by weight; hand on what is above ``most`` times a size, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full = dict.fromkeys(order, 0.0), set()
    while True:
        left = sum(sizes.values()) - sum(target[s] for s in full)
        open_ = [s for s in order if s not in full]
        for s in open_:
            target[s] = left * weight[s] / sum(weight[o] for o in open_)
        above = {s for s in open_ if target[s] > most * sizes[s]}
        if not above:
            return target
        for s in above:
            target[s] = float(most * sizes[s])
        full |= above


def ppm_scorer(texts: list[str], order: int = 5):
    """A function that gives a text's logarithm by all contexts of the training texts."""
    follow = defaultdict(Counter)

    def padded(text: str) -> bytes:
        return b"\n" * order + b" ".join(text.encode().lower().split()) + b"\r"

    for data in map(padded, texts):
        for i in range(order, len(data)):
            for k in range(order + 1):
                follow[data[i - k : i]][data[i]] += 1

    @cache
    def chance(context: bytes, byte: int) -> float:
        def shorter(b: int) -> float:
            return chance(context[1:], b) if context else 1 / 256

        seen = follow.get(context)
        if not seen:
            return shorter(byte)
        if byte in seen:
            return (2 * seen[byte] - 1) / (2 * seen.total())
        return shorter(byte) * len(seen) / (2 * seen.total()) / (1 - sum(map(shorter, seen)))

    def score(text: str) -> float:
        data = padded(text)
        return sum(log10(chance(data[i - order : i], data[i])) for i in range(order, len(data)))

    return score


def without_repeated_runs(docs: list[list[str]], least: int, chars: int = 40) -> list[list[str]]:
    """The units left after deleting every run that stands at an earlier place as a whole."""
    seen, left = set(), []
    for units in docs:
        gone = set()
        for i in range(len(units)):
            for j in range(i + least, len(units) + 1):
                run = tuple(units[i:j])
                if sum(map(len, run)) >= chars:
                    gone |= set(range(i, j)) if run in seen else set()
                    seen.add(run)
        left.append([u for i, u in enumerate(units) if i not in gone])
    return left


def run_counts(text: str | None) -> Counter:
    """How many runs of one to three words fall into each of 10,000 buckets."""
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    runs = [" ".join(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)]
    return Counter(crc32(run.encode()) % 10_000 for run in runs)


def resampled(docs: list[tuple[int, str | None]], target: list[str | None]) -> dict[int, tuple]:
    """Runs, weight, score and rank of each document, by adding up the gains one by one."""
    counts = {d: run_counts(t) for d, t in docs}
    all_, wanted = sum(counts.values(), Counter()), sum(map(run_counts, target), Counter())
    s_all, t_all = all_.total(), wanted.total()
    found = {}
    for d, t in docs:
        weight = 0
        for b, n in counts[d].items():
            weight += n * floor(1000 * log((wanted[b] + 1) * (s_all + 10_000) / ((all_[b] + 1) * (t_all + 10_000))))
        h = int(sha256(f"42:{d}".encode()).hexdigest()[:8], 16)
        score = weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))
        n_words = len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t)))
        found[d] = [counts[d].total(), weight, score, None, n_words]
    long_enough = sorted((-f[2], d) for d, f in found.items() if f[4] >= 20)
    for rank, (_, d) in enumerate(long_enough[: 5 * len(long_enough) // 100], 1):
        found[d][3] = rank
    return {d: tuple(f[:4]) for d, f in found.items()}


def repaired(rows: list[tuple]) -> tuple:
    """Faults, cost, audit and transcript of a conversation's (turn, role, text), by trying the edits of
    one message after the other and keeping the cheapest for each role that they end with."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    faults, seen = [], set()
    for _, role, text in rows:
        visible = text.strip(SPACE)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated"
        faults.append(None if fault == "truncated" and visible[-1] in ".!?" else fault)
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows))

    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    names = {"u": "user", "a": "assistant"}

    def inserted(ways: dict) -> dict:
        for _ in range(2):
            for state, (cost, audit, lines) in list(ways.items()):
                for letter, name in names.items():
                    if (state, letter) in after:
                        way = (cost + 5, audit + "I", [*lines, f"{name}:"])
                        ways[letter] = min(way, ways.get(letter, way))
        return ways

    ways = {"": (0, "", [])}
    for (_, role, text), fault in zip(rows, faults, strict=True):
        then: dict = {}
        for state, (cost, audit, lines) in inserted(ways).items():
            options = [(state, 2, "D", [])]
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                if (state, role[:1]) in after:
                    options.append((role[:1], more, "K", [f"{role}:{text}"]))
                options += [(x, 1 + more, "R", [f"{names[x]}:{text}"]) for x in names if (state, x) in after]
            for new, price, initial, line in options:
                way = (cost + price, audit + initial, lines + line)
                then[new] = min(way, then.get(new, way))
        ways = then
    ends = inserted(ways)
    cost, audit, lines = min(ends[state] for state in ("", "a") if state in ends)
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, "\n".join(lines)
