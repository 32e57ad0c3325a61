"""Allow or block urls: explicit host and path rules first, a naive Bayes classifier for the rest.

Names in a host run together (``cheappills``), so they are first split into words by a unigram
Viterbi search. Its word frequencies start from a list of words; the hosts are split by them, the words
counted, and the hosts split again. The classifier is multinomial naive Bayes over host words and path tokens; its training labels are weak,
as a url counts as unwanted when a segmented word is in the list of unwanted words.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

BUCKETS = 1 << 18
LONGEST_WORD = 24
KNOWN_WORDS = 200_000
ROUNDS = 5

#: Words that mark advertising, gambling, adult, pharmacy and spam hosts.
UNWANTED = ("ads", "adult", "advert", "banner", "bet", "bets", "betting", "bingo", "casino", "click", "clickbait",
            "dating", "escort", "gambling", "hookup", "jackpot", "lottery", "malware", "nude", "payday", "pharma",
            "phishing", "pill", "pills", "poker", "popup", "porn", "replica", "sex", "sexy", "slots", "spam",
            "spyware", "track", "tracker", "tracking", "viagra", "warez", "xxx")
#: Common words of host names, so that names which run together split at the right place.
PLAIN = ("app", "best", "blog", "book", "business", "buy", "cheap", "city", "cloud", "data", "day", "farm", "film",
         "food", "forum", "free", "game", "games", "get", "home", "info", "job", "jobs", "learn", "life", "live",
         "mail", "market", "media", "money", "music", "my", "net", "new", "news", "now", "online", "page", "photo",
         "pro", "school", "server", "shop", "site", "sport", "store", "super", "tech", "the", "top", "travel", "tv",
         "video", "web", "win", "wiki", "world", "x", "your")

WORDS = re.compile(r"[^\W\d_]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def bucket(word: str) -> int:
    return zlib.crc32(word.encode()) % BUCKETS


def url_host(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url if isinstance(url, Column) else F.col(url), F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column | str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url if isinstance(url, Column) else F.col(url), F.lit("")),
                            "://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (``host/path``) that fits a host or a subdomain of it and the start of the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = (host == name) | host.endswith("." + name)
        found = F.when(fits & path.startswith("/" + start), F.lit(rule)).otherwise(found)
    return found


class Segmenter:
    """Splits names into words by the most probable sequence under unigram frequencies.

    Half of the probability is shared by the listed words and half goes by the counts, so a split does not
    depend on how many urls were counted. A name that known words do not make up is one word.
    """

    def __init__(self, counts: dict[str, int], listed: frozenset[str]):
        total, share = max(1, sum(counts.values())), 1 / max(1, len(listed))
        self.costs = {w: -math.log((counts.get(w, 0) / total + share * (w in listed)) / 2)
                      for w in listed.union(w for w in counts if len(w) > 2)}
        self.split = lru_cache(maxsize=50_000)(self._split)

    def _split(self, name: str) -> tuple[str, ...]:
        best, cut = [0.0], [0]
        for j in range(1, len(name) + 1):
            cost, i = min((best[i] + self.costs.get(name[i:j], math.inf), i) for i in range(max(0, j - LONGEST_WORD), j))
            best.append(cost)
            cut.append(i)
        if best[-1] >= self.costs.get(name, 9.2 + 2.3 * len(name)):
            return (name,)
        words, j = [], len(name)
        while j:
            words.append(name[cut[j]:j])
            j = cut[j]
        return tuple(reversed(words))

    def words(self, host: str) -> list[str]:
        return [w for name in WORDS.findall(host.lower()) for w in self.split(name)]

    def tokens(self, host: str, path: str) -> list[str]:
        """The words of the host and, marked as such, the tokens of the path."""
        return self.words(host) + ["/" + w for w in WORDS.findall(path.lower())]


def total_by_bucket(rows: DataFrame, n: int) -> np.ndarray:
    """Sums of the columns after ``bucket``; at most ``BUCKETS`` rows reach Spark's driver."""
    sums = rows.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in rows.columns[1:])).toPandas()
    out = np.zeros((n, BUCKETS + 1))
    out[:, sums.bucket.to_numpy(int)] = sums.iloc[:, 1:].to_numpy(float).T
    return out


def count_words(hosts: DataFrame, listed: frozenset[str]) -> dict[str, int]:
    """How often each word occurs in ``hosts`` (host, n) once their names are split; the most frequent
    ``KNOWN_WORDS`` of them. A name made up of listed words never counts as a word itself."""
    sc, counts = hosts.sparkSession.sparkContext, {}
    for _ in range(ROUNDS):
        known = sc.broadcast(counts)

        def split(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            cut = Segmenter(known.value, listed)
            for b in batches:
                held = Counter()
                for host, n in zip(b[0].to_pylist(), b[1].to_pylist()):
                    for w in cut.words(host):
                        held[w] += n
                yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                                 ["word", "n"])

        found = hosts.mapInArrow(split, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
        before, counts = counts, {r.word: r.n for r in found.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).collect()}
        if counts == before:
            break
    return counts


def judge_urls(pages: DataFrame, rules: dict[str, str], unwanted: Sequence[str] = UNWANTED,
               plain: Sequence[str] = PLAIN) -> DataFrame:
    """Judge the ``url`` of every row of ``pages``; ``rules`` maps ``host/path`` to ``allow`` or ``block``.

    Returns page_id, host, path, rule (null if none fits), ``score`` (log-odds of being unwanted) and
    verdict. A url that is null or has no ``://`` has an empty host and path. Other columns are ignored.
    """
    sc = pages.sparkSession.sparkContext
    split = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    listed, marked = frozenset([*unwanted, *plain]), frozenset(unwanted)

    hosts = cut_lineage(split.groupBy("host").agg(F.count("*").alias("n")))
    segmenter = sc.broadcast(count_words(hosts, listed))

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, held = Segmenter(segmenter.value, listed), np.zeros((2, BUCKETS + 1), np.int64)
        for b in batches:
            for host, path in zip(b[0].to_pylist(), b[1].to_pylist()):
                tokens = cut.tokens(host, path)
                kind = int(not marked.isdisjoint(tokens))
                for t in tokens:
                    held[kind][bucket(t)] += 1
                held[kind][BUCKETS] += 1
        seen = np.flatnonzero(held.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[0][seen]), pa.array(held[1][seen])],
                                         ["bucket", "wanted", "unwanted"])

    seen = total_by_bucket(split.select("host", "path").mapInArrow(
        count_tokens, "bucket long, wanted long, unwanted long"), 2)
    met = np.flatnonzero(seen[:, :BUCKETS].sum(axis=0))
    # Smoothed by each token's share of all: an equal amount for each would outweigh a few unwanted urls among many.
    both = seen[:, met].sum(axis=0)
    tokens, odds = seen[:, met] + both / both.sum(), np.zeros(BUCKETS)
    odds[met] = np.log(tokens[1] / tokens[1].sum()) - np.log(tokens[0] / tokens[0].sum())
    prior = math.log((seen[1][BUCKETS] + 1) / (seen[0][BUCKETS] + 1))
    learnt = sc.broadcast(odds)

    @F.arrow_udf("double")
    def score(host: pa.Array, path: pa.Array) -> pa.Array:
        cut, w = segmenter_for(segmenter, listed), learnt.value
        return pa.array([prior + float(sum(w[bucket(t)] for t in cut.tokens(h, p)))
                         for h, p in zip(host.to_pylist(), path.to_pylist())], pa.float64())

    judged = split.select("page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), list(rules))
                          .alias("rule"), score("host", "path").alias("score"))
    given = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        given = F.when(F.col("rule") == rule, verdict).otherwise(given)
    return judged.withColumn("verdict", F.coalesce(given, F.when(F.col("score") > 0, "block").otherwise("allow")))


def segmenter_for(counts, listed: frozenset[str]) -> Segmenter:
    """One segmenter per task process and model, so that its memory of names lasts between batches."""
    key = (counts.id if hasattr(counts, "id") else id(counts), listed)
    if key not in SEGMENTERS:
        SEGMENTERS.clear()
        SEGMENTERS[key] = Segmenter(counts.value, listed)
    return SEGMENTERS[key]


SEGMENTERS: dict = {}
