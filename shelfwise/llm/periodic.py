"""Periodic runs of words: stretches of a text that repeat the same words over and over.

Every run is made of equal Lyndon words, under the usual order of symbols or the reversed one. The first phase of
Baier's suffix sorter finds them: it groups all suffixes by their longest Lyndon prefix, so a group
is such a word and its members are the word's places. Where members of one group follow each other
directly, a run begins; comparing symbols one period apart gives its full extent.

Only parts of a text that may hold a run are sorted. In a run of p periods every three neighbouring
words occur at least p - 1 times, and one counting pass over a whole batch of texts rules out nearly all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from shelfwise.llm.groups import limit_batches
from shelfwise.llm.words import numbered_words, slices

RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
FOUND = StructType().add("runs", ArrayType(RUN)).add("collapsed", StringType())
ARROW = pa.struct([("runs", pa.list_(pa.struct([(f, pa.int64()) for f in RUN.names]))), ("collapsed", pa.string())])
ODD = (np.random.default_rng(17).integers(0, 1 << 63, 4, np.uint64) * np.uint64(2) + np.uint64(1)).tolist()
PASSES = 8


def lyndon_groups(x: list[int]) -> tuple[list[int], list[int]]:
    """For every suffix of ``x``: the length of its longest Lyndon prefix, and a number that equal prefixes share.

    Groups start as single symbols and are taken from the highest down. A suffix in front of members of the
    current group continues with their word, once or several times, so it moves to a new group right above its old one.
    """
    n = len(x)
    before, after, size = list(range(-1, n - 1)), list(range(1, n + 1)), [0] * n
    places: dict[int, list[int]] = {}
    for i, v in enumerate(x):
        places.setdefault(v, []).append(i)
    members = [places[v] for v in sorted(places)]
    group = [0] * n
    for g, rows in enumerate(members):
        for i in rows:
            group[i] = g
    above, below = list(range(1, len(members) + 1)), list(range(-1, len(members) - 1))
    now = len(members) - 1
    while now >= 0:
        rows = [i for i in members[now] if group[i] == now]
        members[now] = []
        for i in rows:
            size[i] = after[i] - i
        moved: dict[int, int] = {}
        for i in rows:  # in ascending order, so the members to the left are gone already
            left, right = before[i], after[i]
            if right < n:
                before[right] = left
            if left >= 0:
                after[left] = right
                moved[left] = moved.get(left, 0) + 1
        targets: dict[tuple[int, int], list[int]] = {}
        for i, times in moved.items():
            targets.setdefault((times, group[i]), []).append(i)
        for times, old in sorted(targets, reverse=True) if len(targets) > 1 else targets:
            new, up = len(members), above[old]
            members.append(targets[times, old])
            for i in members[new]:
                group[i] = new
            above.append(up)
            below.append(old)
            above[old] = new
            below[up] = new
        now = below[now]
    return size, group


def find_runs(x: list[int], periods: int, length: int) -> list[tuple[int, int, int]]:
    """All maximal runs (start, length, period) of at least ``periods`` periods and ``length`` symbols."""
    n, found = len(x), set()
    for y in (x, [-v for v in x]):
        size, group = lyndon_groups(y)
        for i, q in enumerate(size):
            g, end = group[i], i + q
            if end >= n or group[end] != g or i >= q and group[i - q] == g:
                continue
            while end < n and group[end] == g:
                end += q
            while end < n and x[end] == x[end - q]:
                end += 1
            while i and x[i - 1] == x[i - 1 + q]:
                i -= 1
            if end - i >= max(length, periods * q):
                found.add((i, end - i, q))
    return sorted(found)


def candidates(word: np.ndarray, text: np.ndarray, periods: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may lie in runs, and the number of the stretch that each belongs to.

    A stretch is cut where three neighbours are too rare within it, until nothing more falls away. Triples are
    counted by hash; words that share one by chance only stay longer.
    """
    place, part = np.arange(len(word)), text
    for turn in range(PASSES):
        if len(place) < length:
            return place[:0], part[:0]
        a, b, c, d = (np.uint64(k) for k in np.roll(ODD, turn))
        w = word[place].astype(np.uint64)
        key = ((w[:-2] * a ^ w[1:-1]) * b ^ w[2:]) * c ^ part[2:].astype(np.uint64) * d
        key = (key ^ key >> np.uint64(32)) * a
        inside = part[:-2] == part[2:]
        bits = int(len(key) * 4).bit_length()
        slot = (key >> np.uint64(64 - bits)).astype(np.int64)
        often = inside & (np.bincount(slot[inside], minlength=1 << bits)[slot] >= periods - 1)
        edge = np.flatnonzero(np.diff(np.concatenate([[0], often.view(np.int8), [0]])))
        # Triples that follow each other may still belong to two stretches.
        cuts = np.flatnonzero(part[1:len(often)] != part[:len(often) - 1]) + 1
        cuts = cuts[often[cuts] & often[cuts - 1]]
        first, last = np.sort(np.append(edge[::2], cuts)), np.sort(np.append(edge[1::2], cuts))
        long = last - first >= length - 2
        first, count = first[long], last[long] - first[long] + 2
        ends = np.cumsum(count)
        kept = np.repeat(first - ends + count, count) + np.arange(int(ends[-1]) if len(ends) else 0)
        same = len(kept) == len(place)
        place, part = place[kept], np.repeat(np.arange(len(first)), count)
        if same:
            break
    return place, part


def runs_of_texts(texts: pa.Array, periods: int, length: int) -> list[dict]:
    """Each text's runs, and its words without the repetitions."""
    known, word, begins = numbered_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(begins))
    place, part = candidates(word, text, periods, length)
    runs: list[list[dict]] = [[] for _ in range(len(texts))]
    kept = np.ones(len(word), bool)
    edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part)).tolist()
    for i, j in zip(edges, edges[1:]):
        at, own = int(place[i]), text[place[i]]
        for start, size, period in find_runs(word[place[i:j]].tolist(), periods, length):
            runs[own].append({"start": at + start - int(begins[own]), "length": size, "period": period})
            kept[at + start + period:at + start + size] = False
    words, ends = known[word[kept]], np.append(0, np.cumsum(kept))[begins].tolist()
    return [{"runs": sorted(r, key=lambda r: (r["start"], r["period"])), "collapsed": " ".join(words[i:j])}
            for r, i, j in zip(runs, ends, ends[1:])]


def periodic_runs(docs: DataFrame, periods: int = 4, length: int = 6) -> DataFrame:
    """The periodic runs of words in every text of ``docs`` (doc_id, text), and the text without repetitions.

    A run is a stretch of at least ``length`` words and ``periods`` times its smallest period that neither
    neighbouring word continues. Returns per row: doc_id, ``runs`` (start, length, period, in words, by start and
    period) and ``collapsed``, the words joined by single spaces without those that a run contains after its first period.
    A null or empty text has no runs and collapses to an empty one. Repeated rows are treated
    alike, and other columns are ignored. Needs at least 3 periods and more words than periods.
    """
    if periods < 3 or length <= periods:
        raise ValueError("runs need at least 3 periods and more words than periods")
    limit_batches(docs.sparkSession)

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        parts = [pa.array(runs_of_texts(t, periods, length), ARROW) for _, t in slices(texts, texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], ARROW)

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")
