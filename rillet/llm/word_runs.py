"""Find stretches of text that repeat with a fixed period, and collapse them to their first period.

A run is a stretch of words in which words ``period`` apart are equal, as long as it can be, at least
``MIN_WORDS`` words and ``MIN_PERIODS`` periods. Each text is compressed with Re-Pair: its most frequent
pair of neighbours becomes a new symbol, over and over. What repeats in a text is then one symbol, and
the runs that cross the middle of a symbol are sought once and copied to all places where it stands.
The symbols that are left form a balanced tree, whose nodes are searched in the same way.

Spark spreads the texts; a task works on the arrays of a slice of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3
#: Any run has this many equal words on one side of each place in it, a period away.
ANCHOR = 4
#: Words, and pairs of places, that are handled at once. A longer text is a slice of its own.
SLICE_WORDS = 1 << 18
SLICE_PAIRS = 1 << 20
#: Prime moduli of the fingerprints, and a base for each.
FINGERPRINTS = ((2147483647, 1103515245), (2147483629, 69069069))


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where the groups of equal neighbours start."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes: each member's group, and its number within it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def re_pair(symbols: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, ...]:
    """Replace frequent pairs by new symbols until no pair occurs twice.

    ``symbols`` are small integers, no two texts sharing any, and ``joined`` says whether a symbol's
    right neighbour belongs to the same text. One pass replaces every pair that is more frequent than
    all others with a symbol in common. Returns the rule, start, middle and end of each replacement.
    """
    start, end = np.arange(len(symbols)), np.arange(1, len(symbols) + 1)
    used, found = int(symbols.max(initial=-1)) + 1, []
    while True:
        near = joined | np.r_[False, joined[:-1]]
        symbols, start, end, joined = symbols[near], start[near], end[near], joined[near]
        at = np.flatnonzero(joined)
        if not len(at):
            return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 4
        left, right = symbols[at], symbols[at + 1]
        # Of overlapping pairs of one symbol, every other one counts.
        fresh = np.r_[True, (at[1:] != at[:-1] + 1) | (left[1:] != left[:-1])] | (left != right)
        odd = (np.arange(len(at)) - np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))) % 2 == 1
        pair = left * used + right
        order = np.argsort(pair, kind="stable")
        first = _starts(pair[order])
        group = np.empty(len(at), np.int64)
        group[order] = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(at)]))
        count = np.bincount(group[~odd], minlength=len(first))
        joined[at[count[group] < 2]] = False
        rank = np.empty(len(first), np.int64)
        shuffled = pair[order[first]].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # else equally frequent pairs would go one by one
        rank[np.lexsort((shuffled, count))] = np.arange(len(first))
        best = np.full(used, -1)
        a, b = left[order[first]], right[order[first]]
        np.maximum.at(best, a, rank)
        np.maximum.at(best, b, rank)
        chosen = (count >= 2) & (best[a] == rank) & (best[b] == rank)
        taken = chosen[group] & ~odd
        if not taken.any():
            continue
        new, here = used + np.cumsum(chosen)[group[taken]] - 1, at[taken]
        found.append((new, start[here], start[here + 1], end[here + 1]))
        symbols[here], end[here], joined[here] = new, end[here + 1], joined[here + 1]
        used += int(chosen.sum())
        left_over = np.ones(len(symbols), bool)
        left_over[here + 1] = False
        symbols, start, end, joined = symbols[left_over], start[left_over], end[left_over], joined[left_over]


def _top_nodes(inner: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, middle and end of the nodes of a balanced tree over the symbols that are left in each text.

    ``inner`` marks places that lie within such a symbol; ``bounds`` are the texts' starts and the end.
    """
    cuts = np.flatnonzero(~inner)
    first = np.searchsorted(cuts, bounds)
    text, number = _spread(np.diff(first))
    width = number & -number  # the symbols under each half of a node
    middle, offset = number > 0, first[text]
    low, high = offset + number - width, np.minimum(offset + number + width, first[text + 1])
    return cuts[low[middle]], cuts[(offset + number)[middle]], np.r_[cuts, bounds[-1]][high[middle]]


class Fingerprints:
    """Compares stretches of ``symbols`` through sums of powers, whatever their length."""

    def __init__(self, symbols: np.ndarray):
        self.sums = []
        for prime, base in FINGERPRINTS:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(symbols):
                powers = np.r_[powers, powers * (int(powers[-1]) * base % prime) % prime]
            values = (symbols + 1) * 40503 % prime * powers[:len(symbols)] % prime
            self.sums.append((prime, powers, np.r_[0, np.cumsum(values)] % prime))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches from ``a`` and from ``b``, which is later, are the same."""
        same = np.ones(len(a), bool)
        for prime, powers, sums in self.sums:
            same &= (sums[a + length] - sums[a]) % prime * powers[b - a] % prime == (sums[b + length] - sums[b]) % prime
        return same

    def reach(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, forward: bool) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` on, or before them, up to ``limit``."""
        done, step = np.zeros(len(a), np.int64), 1 << int(limit.max(initial=0)).bit_length()
        while step := step >> 1:
            longer = done + step
            fits = np.flatnonzero(longer <= limit)
            back = 0 if forward else longer[fits]
            good = fits[self.equal(a[fits] - back, b[fits] - back, longer[fits])]
            done[good] += step
        return done


def _crossing(symbols: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """The node, start, end and period of the runs that cross the middle of a node, as far as it reaches."""
    n = len(symbols)
    grams = np.full(n, -1)
    size = n - ANCHOR + 1
    code = symbols[:size].astype(np.uint64)
    for k in range(1, ANCHOR):
        code = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + symbols[k:k + size].astype(np.uint64)
    order = np.argsort(code, kind="stable")
    first = _starts(code[order])
    grams[order] = np.repeat(np.arange(len(first)), np.diff(np.r_[first, size]))
    placed = grams[order] * n + order  # ascending by words, then place
    found = []
    prints = None
    for after in (True, False):
        anchor = middle if after else middle - ANCHOR
        nodes = np.flatnonzero((high - low >= MIN_WORDS) & (anchor >= low) & (anchor + ANCHOR <= high))
        at, farthest = anchor[nodes], (high - low)[nodes] // MIN_PERIODS
        here = np.searchsorted(placed, grams[at] * n + at)
        if after:
            begin, stop = here + 1, np.searchsorted(placed, grams[at] * n + np.minimum(at + farthest, high[nodes] - ANCHOR), "right")
        else:
            begin, stop = np.searchsorted(placed, grams[at] * n + np.maximum(at - farthest, low[nodes])), here
        counts = np.maximum(stop - begin, 0)
        some = np.flatnonzero(counts)
        for part in np.split(some, _starts(np.cumsum(counts[some]) // SLICE_PAIRS)[1:]):
            which, number = _spread(counts[part])
            row = part[which]
            other = order[begin[row] + number]
            if not len(row):
                continue
            prints = prints or Fingerprints(symbols)
            a, b, node = np.minimum(at[row], other), np.maximum(at[row], other), nodes[row]
            start = a - prints.reach(a, b, a - low[node], False)
            end = b + prints.reach(a, b, high[node] - b, True)
            long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * (b - a))
            found.append((node[long], start[long], end[long], (b - a)[long]))
    if not found:
        return (np.empty(0, np.int64),) * 4
    node, start, end, period = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((period, end, start, node))
    node, start, end, period = (x[order] for x in (node, start, end, period))
    least = np.r_[True, (node[1:] != node[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(node)]
    return node[least], start[least], end[least], period[least]


def find_runs(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, by start, then period.

    ``bounds`` are the starts of the texts and the end; no two texts have a symbol in common.
    """
    if len(symbols) < MIN_WORDS:
        return (np.empty(0, np.int64),) * 3
    joined = np.ones(len(symbols), bool)
    joined[bounds[1:][np.diff(bounds) > 0] - 1] = False
    rule, low, middle, high = re_pair(symbols, joined)
    inner = np.zeros(len(symbols), bool)
    inner[middle] = True
    order = np.argsort(rule, kind="stable")
    rule, low, middle, high = (x[order] for x in (rule, low, middle, high))
    first = _starts(rule)
    top = _top_nodes(inner, bounds)
    node, start, end, period = _crossing(symbols, *(np.r_[x[first], t] for x, t in zip((low, middle, high), top)))
    # A symbol's runs stand wherever it does.
    copies = np.r_[np.diff(np.r_[first, len(rule)]), np.ones(len(top[0]), np.int64)]
    row, number = _spread(copies[node])
    place = np.r_[first, len(rule) + np.arange(len(top[0]))][node[row]]
    places = np.r_[low, top[0]]
    shift = places[place + number] - places[place]
    start, end, period = start[row] + shift, end[row] + shift, period[row]
    # A symbol may hold only a part of a run; the whole one was found further up.
    order = np.lexsort((-end, start, period))
    start, end, period = (x[order] for x in (start, end, period))
    reached = np.maximum.accumulate(period * (len(symbols) + 1) + end)
    whole = np.r_[True, reached[1:] > reached[:-1]][:len(end)]
    start, end, period = (x[whole] for x in (start, end, period))
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _collapse(texts: list[list[bytes]]) -> list[tuple[list[tuple[int, int, int]], str]]:
    """The runs of each list of words, and the words left of it."""
    sizes = np.array([len(t) for t in texts])
    bounds = np.r_[0, np.cumsum(sizes)]
    words = np.array([w for t in texts for w in t] + [b""], object)[:-1]
    codes, known = pd.factorize(words)
    text = np.repeat(np.arange(len(texts)), sizes)
    symbols = pd.factorize(text * max(len(known), 1) + codes)[0]
    start, end, period = find_runs(symbols, bounds)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    kept = np.cumsum(depth[:-1]) == 0
    run = np.searchsorted(start, bounds)
    out = []
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        own = slice(run[k], run[k + 1])
        left = texts[k] if run[k] == run[k + 1] else words[a:b][kept[a:b]]
        out.append((list(zip((start[own] - a).tolist(), (end[own] - start[own]).tolist(), period[own].tolist())), b" ".join(left).decode()))
    return out


def _runs(texts: pd.Series) -> pd.DataFrame:
    out, part, held = [], [], 0
    for text in texts:
        part.append(text.encode("utf-8", "replace").split() if text else [])
        held += len(part[-1])
        if held >= SLICE_WORDS:
            out += _collapse(part)
            part, held = [], 0
    out += _collapse(part) if part else []
    return pd.DataFrame(out, columns=["runs", "text"])


def without_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` collapsed, and a column ``runs`` of ``(start, length, period)`` in words.

    A run keeps its first period; words that any run repeats go, and those left are joined by one
    space. Runs are ordered by start, then period. A null or empty text has no runs and becomes empty.
    Each row is judged alone, so repeated rows, ids and nulls elsewhere don't matter. All other columns
    stay; one named ``runs`` is replaced.
    """
    find = F.pandas_udf(_runs, "runs array<struct<start: long, length: long, period: long>>, text string")
    rows = docs.select(F.struct("*").alias("row"), find("text").alias("found"))
    kept = [F.col("found.text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != "runs"]
    return rows.select(*kept, F.col("found.runs"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one with the most periods, and digests of all and of the text left.

    ``exponent_milli`` is length by period in thousandths, rounded down. Among runs with as many periods
    the earliest counts, then the one with the shortest period.
    """
    found = without_runs(docs.select("doc_id", "text"))
    best = F.expr("array_max(transform(runs, r -> struct(r.length / r.period as exponent, -r.start as start, -r.period as period, r.length as length)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
