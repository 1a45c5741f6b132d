"""URL verdicts from a list of hosts and folders, by exact membership in Bloom filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize

# Listed keys: a host and a folder of it, and what becomes of the URLs in it.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

HASHES = 3
BITS_PER_KEY = 6
WORD_BITS = 64
# Bits of a filter that lie in one row, at most; larger filters are cut by a hash of the key.
PART_BITS = 1 << 26


def url_host(url: str) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``rules`` as a table (key, verdict)."""
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(key).alias("key"), F.lit(verdict).alias("verdict")) for key, verdict in rules])))


def candidate_keys(labels: int, folders: int) -> list[Column]:
    """Every key that could list the URL of the columns host and path: the last 1 to ``labels``
    parts of its host with the first 1 to ``folders`` folders of its path, ``/`` being the
    first.  Null where the URL has fewer of them."""
    keys = []
    for n in range(1, labels + 1):
        host = F.substring_index("host", ".", -n)
        whole = (F.size(F.split("host", r"\.")) >= n) & (host != "")
        for depth in range(1, folders + 1):
            folder = F.concat(F.substring_index("path", "/", depth), F.lit("/"))
            fits = whole & F.col("path").startswith("/") & F.col("path").startswith(folder)
            keys.append(F.when(fits, F.concat(host, folder)))
    return keys


class FilterCascade:
    """Exact membership in a list, for every key of a known universe, from Bloom filters.

    The first filter holds the listed keys.  The second holds the other keys of the
    universe that the first lets through by mistake, the third those of the first's keys
    that the second lets through, and so on until no mistake is left.  A key is listed if
    the first filter that rejects it is an even one, or if an odd number let it through.
    """

    def __init__(self, universe: DataFrame):
        """``universe`` has distinct, non-null ``key`` and whether it is ``listed``."""
        self.levels: list[tuple[DataFrame, int, int]] = []
        inside = materialize(universe.where("listed").select("key"))
        outside = universe.where("not listed").select("key")
        while n := inside.count():
            parts = -(-BITS_PER_KEY * n // PART_BITS)
            bits = -(-max(WORD_BITS, BITS_PER_KEY * n // parts) // WORD_BITS) * WORD_BITS
            self.levels.append((self._filter(inside, len(self.levels), parts, bits), parts, bits))
            inside, outside = materialize(outside.where(self._holds(len(self.levels) - 1, F.col("key")))), inside

    @staticmethod
    def _places(key: Column, level: int, bits: int) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(level), F.lit(k), key), F.lit(bits)) for k in range(HASHES)]

    @staticmethod
    def _part(key: Column, level: int, parts: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(level), F.lit(HASHES), key), F.lit(parts))

    def _filter(self, keys: DataFrame, level: int, parts: int, bits: int) -> DataFrame:
        """A row for each part of the filter, with its bits, 64 to a word."""
        key = F.col("key")
        places = keys.select(self._part(key, level, parts).alias("part"),
                             F.explode(F.array(*self._places(key, level, bits))).alias("place"))
        words = places.groupBy(F.expr(f"part * {bits // WORD_BITS} + place div {WORD_BITS}").alias("id")).agg(
            F.expr(f"bit_or(shiftleft(1L, cast(place % {WORD_BITS} as int)))").alias("word"))
        every = keys.sparkSession.range(parts * bits // WORD_BITS).join(words, "id", "left")
        ordered = F.sort_array(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0).cast("bigint")).alias("word"))))
        return materialize(every.groupBy(F.expr(f"id div {bits // WORD_BITS}").alias("part")).agg(
            ordered["word"].alias("words")))

    def _holds(self, level: int, key: Column) -> Column:
        """Whether a filter has all bits of ``key``; each part of it is read by a subquery."""
        rows, parts, bits = self.levels[level]
        holds = F.lit(False)
        for part in range(parts):
            words, found = rows.where(F.col("part") == part).select("words").scalar(), F.lit(True)
            for place in self._places(key, level, bits):
                word = F.get(words, F.floor(place / WORD_BITS).cast("int"))
                found = found & (F.getbit(word, (place % WORD_BITS).cast("int")) == 1)
            holds = F.when(self._part(key, level, parts) == part, found).otherwise(holds) if parts > 1 else found
        return holds

    def listed(self, key: Column) -> Column:
        """Whether the list has ``key``; exact for every key of the universe."""
        verdict = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            verdict = F.when(self._holds(level, key), verdict).otherwise(F.lit(level % 2 == 1))
        return verdict


def url_verdicts(pages: DataFrame, listed: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """(``key``, host, path, rule, verdict) for every row.

    ``listed`` has keys like ``example.net/en/``, a host in lower case and a folder ending in a
    slash, and the verdict ``block`` or ``allow`` on each.  A key fits its host and all subdomains if the URL's
    path starts with its folder.  The longest that fits is the rule and decides; of two as long, the one with
    more of the host.  URLs that no key fits are allowed.  A key listed twice blocks if one of its rows does.

    One cascade tells which keys of the pages' URLs are listed, one which listed keys block;
    URLs are not joined with the list.  Only as many parts of hosts and folders are looked
    up as listed keys have.  A null URL or one without ``://`` has an empty host and path
    and is allowed, very long ones are read whole, and repeated rows are judged each.
    """
    parts = pages.select(F.col(key).alias("key"), url_host(url).alias("host"), url_path(url).alias("path"))
    rules = materialize(listed.where("key is not null").groupBy("key").agg(F.max(F.col("verdict") == "block").alias("listed")))
    host = F.substring_index("key", "/", 1)
    labels, folders = rules.agg(F.max(F.size(F.split(host, r"\."))), F.max(F.regexp_count("key", F.lit("/")))).first()
    keys = candidate_keys(labels or 0, folders or 0)
    if not keys:
        return parts.select(F.col("key").alias(key), "host", "path", F.lit(None).cast("string").alias("rule"),
                            F.lit("allow").alias("verdict"))
    universe = parts.select(F.explode(F.array(*keys)).alias("key")).where("key is not null").distinct()
    known = universe.join(rules.select(F.col("key").alias("of")), F.col("key") == F.col("of"), "left")
    cascade = FilterCascade(materialize(known.select("key", F.col("of").isNotNull().alias("listed"))))
    blocking = FilterCascade(rules)
    # Candidates come by rising share of the host, and the greatest struct is taken.
    fitting = [F.when(cascade.listed(k), F.struct(F.length(k).alias("size"), F.lit(i).alias("turn"), k.alias("rule")))
               for i, k in enumerate(keys)]
    rule = (F.greatest(*fitting) if len(fitting) > 1 else fitting[0])["rule"]
    judged = parts.withColumn("rule", rule)
    verdict = F.when(F.col("rule").isNotNull() & blocking.listed(F.col("rule")), "block").otherwise("allow")
    return judged.withColumn("verdict", verdict).withColumnRenamed("key", key)
