"""Judging urls by long lists of rules with cascades of Bloom filters.

A rule names a host and the start of a path. The keys that a url could match
(its host's suffixes, each with the starts of its path) are all known before
any url is judged, so a list can be stored exactly in very little room: the
first Bloom filter holds the listed keys; the second holds those keys of the
corpus that the first takes for listed by mistake; the third holds the listed
keys that the second takes for such mistakes; and so on until no mistake is
left. Judging a url then only tests bits, without any join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.common import ascii_lower, saved, table

#: One filter's greatest size, 16 MB; a longer list is refused rather than sent to every task.
MAX_FILTER_BITS = 1 << 27


class Rule(NamedTuple):
    """``action`` is allow or block; ``path`` is empty or begins with a slash."""

    action: str
    host: str
    path: str = ""


class Level(NamedTuple):
    """One Bloom filter: its words of 64 bits as text, its size in bits, its hashes."""

    words: str
    bits: int
    hashes: int
    seed: int


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2)
    return F.coalesce(ascii_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def candidate_keys(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Every key that a rule fitting this host and path could have, longest first.

    Only as many labels and such path lengths as some rule has come into
    question, so even a very long url has few keys."""
    labels = max((r.host.count(".") + 1 for r in rules), default=0)
    lengths = sorted({len(r.path) for r in rules})
    parts = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(1, labels)))),
        lambda n: F.array_join(F.slice(parts, -n, n), "."),
    )

    def with_path(n: int) -> Column:
        """The keys that end in the first ``n`` characters of the path."""
        start = F.substring(path, 1, n)
        sized = lambda s: F.struct((F.length(s) + n).alias("size"), F.length(s).alias("host_size"), F.concat(s, start).alias("key"))
        return F.transform(suffixes, lambda s: F.when((s != "") & (F.length(path) >= n), sized(s)))

    keys = [with_path(n) for n in lengths]
    found = F.filter(F.flatten(F.array(*keys)), lambda k: k.isNotNull())
    return F.transform(F.sort_array(found, asc=False), lambda k: k["key"])


def _places(key: Column, level_bits: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed * 64 + i)), F.lit(level_bits)) for i in range(hashes)]


def _filter_of(keys: DataFrame, n: int, bits_per_key: float, seed: int) -> Level:
    bits = max(64, math.ceil(n * bits_per_key / 64) * 64)
    if bits > MAX_FILTER_BITS:
        raise ValueError(f"a list of {n} keys needs a filter of {bits} bits; split the list and filter in turn")
    hashes = max(1, round(bits_per_key * math.log(2)))
    words = (
        keys.select(F.explode(F.array(*_places(F.col("key"), bits, hashes, seed))).alias("place"))
        .groupBy((F.col("place") / 64).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("value"))
        .collect()  # at most bits / 64 rows
    )
    values = [0] * (bits // 64)
    for row in words:
        values[row.word] = row.value
    return Level(",".join(map(str, values)), bits, hashes, seed)


def _in_filter(key: Column, level: Level) -> Column:
    words = F.split(F.lit(level.words), ",").cast("array<bigint>")
    hit = F.lit(True)
    for place in _places(key, level.bits, level.hashes, level.seed):
        hit = hit & (F.getbit(F.element_at(words, (place / 64).cast("int") + 1), (place % 64).cast("int")) == 1)
    return hit


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell the listed keys from all others of the universe, exactly.

    Both tables have one column ``key`` of distinct texts. The first filter is
    sized so that about as many others pass it as keys are listed; so all
    filters follow the length of the list, whatever the size of the universe."""
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    n_in = inside.count()
    if not n_in:
        return []
    per_key = max(4.0, 1.44 * math.log2(max(2.0, universe.count() / n_in)))
    levels: list[Level] = []
    while n_in:
        levels.append(_filter_of(inside, n_in, per_key, len(levels)))
        mistaken = saved(outside.where(_in_filter(F.col("key"), levels[-1])), "filter-level")
        inside, outside, n_in, per_key = mistaken, inside, mistaken.count(), 6.0
    return levels


def is_listed(key: Column, levels: Sequence[Level]) -> Column:
    """Whether a key of the universe is listed: the first filter that lacks it decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for i, level in reversed(list(enumerate(levels))):
        answer = F.when(_in_filter(key, level), answer).otherwise(F.lit(i % 2 == 1))
    return answer


def filter_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """``pages`` with a struct column ``judged`` of host, path, rule and verdict.

    A rule fits its host and all subdomains if the path starts with the rule's;
    the longest fitting rule wins, at equal length that with the longer host. A
    url that no rule fits is on no list and so allowed, with a null rule; that
    holds for null and malformed urls too. Of two equal keys with different
    actions, block wins. Repeated rows and further columns pass through.
    """
    spark = pages.sparkSession
    host, path = split_url(pages[url])
    keys = candidate_keys(host, path, rules)
    universe = saved(pages.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    cascades = {}
    for action in ("block", "allow"):
        texts = sorted({r.host + r.path for r in rules if r.action == action and r.host})
        listed = spark.range(1).select(F.explode(F.array(*map(F.lit, texts)).cast("array<string>")).alias("key"))
        cascades[action] = build_cascade(listed, universe)
    blocked, allowed = (lambda k, a=a: is_listed(k, cascades[a]) for a in ("block", "allow"))
    fitting = F.filter(keys, lambda k: blocked(k) | allowed(k))
    rule = F.get(fitting, F.lit(0))
    judged = F.struct(host.alias("host"), path.alias("path"), rule.alias("rule"))
    verdict = F.when(blocked(F.col("judged.rule")), "block").otherwise("allow")
    return pages.select("*", judged.alias("judged")).withColumn("judged", F.col("judged").withField("verdict", verdict))


#: Rules of the ready-made job: pages under .com are wanted, but not one English section.
LISTED = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return filter_urls(pages, LISTED).select("page_id", "judged.*")
