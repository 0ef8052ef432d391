"""Runs of words that repeat with a period, as in "no no no no no no".

A suffix automaton of the words tells, for each place, where the longest
sequences that end there ended last.  If a sequence of ``n`` words ended ``q``
words earlier and n >= q, both together repeat with period ``q``.  Each word
walks the path from its place in the automaton to the root and gives all of it
a new colour, its own place; what it finds there are segments of equal old
colour, one for each earlier end.  Paths are kept in solid parts, so that a word
meets few segments even in texts that repeat throughout.

Most texts repeat nothing nearby.  A run's short word sequences all occurred
one period earlier, so only stretches of recent sequences go into an automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MIN_WORDS = 6
MIN_PERIODS = 4

RESULT = "n_words long, runs array<struct<start long, length long, period long>>, collapsed string"


def _solid_paths(link: list[int], length: list[int]) -> tuple[list[int], list[int], list[int], list[list[int]]]:
    """Parts the link tree into solid paths that follow the larger subtree.

    Gives each state's path and place on it, and each path's parent state and
    lengths from its top down.
    """
    order = np.argsort(np.array(length), kind="stable").tolist()
    weight, heavy = [1] * len(link), [-1] * len(link)
    for v in reversed(order[1:]):
        weight[link[v]] += weight[v]
    for v in order[1:]:
        up = link[v]
        if heavy[up] < 0 or weight[v] > weight[heavy[up]]:
            heavy[up] = v
    path, place = [0] * len(link), [0] * len(link)
    parent, lengths = [], []
    for v in order:  # parents first
        up = link[v]
        if up >= 0 and heavy[up] == v:
            path[v] = path[up]
            place[v] = place[up] + 1
            lengths[path[v]].append(length[v])
        else:
            path[v] = len(parent)
            parent.append(up)
            lengths.append([length[v]])
    return path, place, parent, lengths


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton: links, lengths, and the state of each prefix."""
    link, length, follow, ends = [-1], [0], [{}], []
    last = 0
    for word in words:
        new = len(link)
        link.append(0)
        length.append(length[last] + 1)
        follow.append({})
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at >= 0:
            old = follow[at][word]
            if length[old] != length[at] + 1:
                copy = len(link)
                link.append(link[old])
                length.append(length[at] + 1)
                follow.append(follow[old].copy())
                while at >= 0 and follow[at].get(word) == old:
                    follow[at][word] = copy
                    at = link[at]
                link[old] = copy
                old = copy
            link[new] = old
        ends.append(new)
        last = new
    return link, length, ends


def _repetitions(words: list[int], periods: int) -> Iterator[tuple[int, int]]:
    """(place, period) wherever ``periods`` or more repetitions of a smallest period end."""
    link, length, ends = _automaton(words)
    path, place, parent, lengths = _solid_paths(link, length)
    colours: list[list[tuple[int, int]]] = [[] for _ in parent]  # (lowest place, last end), the top segment last
    for now, state in enumerate(ends):
        own, low = path[state], place[state]
        while True:
            segments, size = colours[own], lengths[own]
            while segments:
                bottom, end = segments[-1]
                if size[min(bottom, low)] >= (periods - 1) * (now - end):
                    yield now, now - end
                if bottom <= low:
                    segments.pop()
                if bottom >= low:
                    break
            segments.append((low, now))
            if (state := parent[own]) < 0:
                break
            own, low = path[state], place[state]


def _likely(ids: np.ndarray, min_words: int, periods: int) -> list[tuple[int, int]]:
    """Parts of a text, apart from each other, that together hold every run whole."""
    n = len(ids)
    size = min(3, *(max(min_words, periods * q) - q for q in range(1, min_words + 1)))  # of a sequence
    if n < max(min_words, periods):
        return []
    key = ids.astype(np.int64)
    for k in range(1, size):
        key = key[:-1] * np.int64(0x5851F42D4C957F2D) + ids[k:]
    order = np.argsort(key, kind="stable")
    ago = np.full(len(key), n)
    again = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    ago[order[again + 1]] = order[again + 1] - order[again]
    found, reach = [], 1
    while reach <= 2 * (n // periods):
        q = reach // 2 + 1  # the smallest period looked for with this reach
        edge = np.flatnonzero(np.diff(np.concatenate([[False], ago <= reach, [False]])))
        first, last = edge[::2], edge[1::2]
        long = last - first >= max(min_words, periods * q) - q - size + 1
        found += zip(np.maximum(first[long] - reach, 0).tolist(), (last[long] + size - 1).tolist())
        reach *= 2
    parts: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if parts and a < parts[-1][1]:
            parts[-1] = (parts[-1][0], max(b, parts[-1][1]))
        else:
            parts.append((a, b))
    return parts


def _same_until(ids: np.ndarray, at: int, period: int, step: int) -> int:
    """First place from ``at`` on, going by ``step`` (1 or -1), whose word differs from that a period behind it."""
    width = 64
    while True:
        a = ids[at:at + width] if step > 0 else ids[max(0, at - width + 1):at + 1][::-1]
        other = at - step * period
        b = ids[other:other + width] if step > 0 else ids[max(0, other - width + 1):other + 1][::-1]
        size = min(len(a), len(b)) if at >= 0 else 0
        differ = np.flatnonzero(a[:size] != b[:size])
        if len(differ):
            return at + step * int(differ[0])
        at += step * size
        if size < width:
            return at
        width *= 2


def find_runs(ids: np.ndarray, min_words: int = MIN_WORDS, periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """All runs of a sequence of numbered words: (start, length, period), in order.

    A run has at least ``min_words`` words and ``periods`` periods, is as long as
    its smallest period allows, and may overlap others.
    """
    runs = set()
    for first, last in _likely(ids, min_words, periods):
        done: dict[int, int] = {}  # where the last run of each period ends
        for at, period in _repetitions(ids[first:last].tolist(), periods):
            at += first
            if at < done.get(period, 0):
                continue
            end = done[period] = _same_until(ids, at, period, 1)
            start = _same_until(ids, at - period, period, -1) + 1
            if end - start >= min_words:
                runs.add((start, end - start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats from its first period."""
    drop = np.zeros(len(words), bool)
    for start, length, period in runs:
        drop[start + period:start + length] = True
    return [words[i] for i in np.flatnonzero(~drop)]


def periodic_runs(text: Column | str, min_words: int = MIN_WORDS, periods: int = MIN_PERIODS) -> Column:
    """Column with the periodic runs of each whole text: n_words, runs, collapsed.

    Words are parted by ASCII white space and numbered from 0.  ``runs`` lists
    start, length and period by start, then period.  ``collapsed`` holds the
    words with one blank between them, of each run only the first period.
    Null, empty and blank texts have no words, no runs and an empty ``collapsed``.
    """
    if periods < 2 or min_words < 2:
        raise ValueError("a run has at least two periods and two words")

    @arrow_udf(RESULT)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, runs, ends, left = [], [], [0], []
            for text in texts:
                words = (text.as_py() or "").encode().split()
                number = {w: i for i, w in enumerate(dict.fromkeys(words))}
                own = find_runs(np.fromiter(map(number.__getitem__, words), np.int32, len(words)), min_words, periods)
                sizes.append(len(words))
                runs += own
                ends.append(len(runs))
                left.append(b" ".join(_without_repeats(words, own) if own else words))
            start, length, period = np.array(runs, np.int64).reshape(-1, 3).T
            rows = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in (start, length, period)], ["start", "length", "period"])
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows), pa.array(left, pa.binary()).cast(pa.string())],
                ["n_words", "runs", "collapsed"])

    return apply.asNondeterministic()(text)
