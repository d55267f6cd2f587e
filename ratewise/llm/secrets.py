"""Finding secrets in texts: passwords, access keys and random strings.

Three patterns find assignments to secret-like names, access key ids and long
hexadecimal strings. Other long strings are tested for randomness: how evenly
they use the alphabet of their encoding, how often they change between kinds of
characters, and whether neighbouring characters depend on each other as in
words. The tests give the probability that an ordinary word looks as random, and
the share of false discoveries is controlled among strings of similar length,
since short ones tell less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.session import stored
from ratewise.sources.tables import read_table

# The patterns in the order in which spans with one start are listed. The first
# also needs a value of 12 characters or more.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE = 12
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "random")

TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
# Encodings by alphabet, the narrowest first, with the number of their characters.
ENCODINGS = ((r"^([0-9a-f]+|[0-9A-F]+)$", 16), (r"^[A-Z2-7]+=*$", 32), (r"^([0-9a-z]+|[0-9A-Z]+)$", 36), (r"^[0-9A-Za-z]+$", 62), (r"", 64))

# In words, two letters are equal this often, characters change between lower
# case, upper case, digits and signs this often, and vowel follows vowel or
# consonant consonant this much less often than by chance.
WORD_COINCIDENCE = 0.07
WORD_CHANGES = 0.08
WORD_CORRELATION = -0.25

FALSE_DISCOVERIES = 0.01
LENGTH_BANDS = (24, 32, 48, 64)  # upper limits of all bands but the last
P_BINS_PER_DECADE = 10


def find_spans(text: Column, pattern: str) -> Column:
    """``start`` and ``end`` (code points, end exclusive) of all matches of ``pattern``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(parts: Column) -> Column:
        total = lambda x, n: F.aggregate(F.slice(x, F.lit(1), n), F.lit(0), lambda a, b: a + F.length(b))
        return F.transform(
            parts["found"],
            lambda match, i: F.struct(
                (total(parts["gaps"], i + 1) + total(parts["found"], i)).alias("start"),
                (total(parts["gaps"], i + 1) + total(parts["found"], i + 1)).alias("end"),
                match.alias("text"),
            ),
        )

    parts = F.transform(F.array(found), lambda x: F.struct(x.alias("found"), F.when(F.size(x) > 0, F.split(text, pattern, -1)).alias("gaps")))
    return F.flatten(F.transform(parts, place))


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of the normal distribution, by a logistic approximation."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def word_probability(token: Column) -> Column:
    """The probability that a word of the token's length looks as random."""
    size = F.coalesce(*(F.when(token.rlike(pattern), F.lit(n)) for pattern, n in ENCODINGS)).cast("double")
    chars = F.split(F.rtrim(token, F.lit("=")), "")
    kinds = F.split(F.translate(F.regexp_replace(F.regexp_replace(F.regexp_replace(token, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0"), "+/_-=", "-----"), "")
    vowels = F.split(F.regexp_replace(F.regexp_replace(F.lower(token), "[aeiouy]", "1"), "[^1]", "0"), "")
    n = F.size(chars).cast("double")

    # Chi-squared statistic of the alphabet's use, against its value for words.
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda a, c: a + F.pow(F.size(F.filter(chars, lambda x: x == c)).cast("double"), F.lit(2.0)))
    chi = squares * size / n - n
    expected = size * (1 + (n - 1) * WORD_COINCIDENCE) - n
    uniform = (expected - chi) / (size * F.sqrt(2 * WORD_COINCIDENCE * (1 - WORD_COINCIDENCE) * (n - 1) / n))

    same = lambda x: F.aggregate(F.zip_with(x, F.slice(x, 2, F.size(x)), lambda a, b: F.when(a == b, 1.0).otherwise(0.0)), F.lit(0.0), lambda a, b: a + b)
    runs = (n - 1 - same(kinds) - (n - 1) * WORD_CHANGES) / F.sqrt((n - 1) * WORD_CHANGES * (1 - WORD_CHANGES))

    share = F.aggregate(vowels, F.lit(0.0), lambda a, v: a + v.cast("double")) / n
    chance = share * share + (1 - share) * (1 - share)
    serial = (same(vowels) / (n - 1) - chance) / F.greatest(1 - chance, F.lit(0.1))
    return _upper_tail((uniform + runs + (serial - WORD_CORRELATION) * F.sqrt(n)) / 3**0.5)


def _bin(p: Column) -> Column:
    return F.floor(-F.log10(p) * P_BINS_PER_DECADE).cast("int")


def discovery_limits(tokens: DataFrame) -> dict[int, int]:
    """For each length band, the lowest bin of probabilities that count as random.

    The Benjamini-Hochberg rule on binned probabilities: the largest p for which
    p times the band's strings is at most the allowed share of those up to p.
    """
    counts = tokens.groupBy("band", "bin").agg(F.count("*").alias("n"))  # one row per band and bin
    upto = F.sum("n").over(Window.partitionBy("band").orderBy(F.desc("bin")))
    ranked = counts.select("band", "bin", upto.alias("upto"), F.sum("n").over(Window.partitionBy("band")).alias("all"))
    p = F.pow(F.lit(10.0), -F.col("bin") / P_BINS_PER_DECADE)
    passed = ranked.where(p * F.col("all") <= FALSE_DISCOVERIES * F.col("upto"))
    return {r.band: r.low for r in passed.groupBy("band").agg(F.min("bin").alias("low")).collect()}


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of the secrets in every whole text.

    A span has ``start`` and ``end`` in code points, end exclusive, and ``kind``:
    the number in ``KINDS``. Matches of the three patterns are always reported; a
    random string is when it overlaps none of them. Null and empty texts have no
    spans. Every row is returned, repeated ones and null ids too; other columns
    are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def kind(k: int, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("kind"), s["end"].alias("end")))

    assigned = F.filter(find_spans(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["text"], ASSIGN, 2)) >= MIN_VALUE)
    known = F.concat(kind(0, assigned), kind(1, find_spans(text, ACCESS)), kind(2, find_spans(text, HEX)))
    free = F.filter("tokens", lambda t: ~F.exists("known", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    scanned = docs.select("doc_id", known.alias("known"), find_spans(text, TOKEN).alias("tokens"))

    band = lambda t: sum((F.when(t["end"] - t["start"] >= limit, 1).otherwise(0) for limit in LENGTH_BANDS), F.lit(0))
    tested = F.transform(free, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), band(t).alias("band"), _bin(word_probability(t["text"])).alias("bin")))
    scanned = stored(scanned.select("doc_id", "known", tested.alias("tokens")), "secret-scan")

    limits = discovery_limits(scanned.select(F.explode("tokens").alias("t")).select("t.band", "t.bin"))
    low = F.array(*(F.lit(limits.get(b)).cast("int") for b in range(len(LENGTH_BANDS) + 1)))
    random = F.filter("tokens", lambda t: F.coalesce(t["bin"] >= F.get(low, t["band"]), F.lit(False)))
    return scanned.select("doc_id", F.array_sort(F.concat("known", kind(3, random))).alias("spans"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document: numbers by pattern, and all spans as text."""
    names = F.array(*map(F.lit, KINDS))
    base = F.filter("spans", lambda s: s["kind"] < 3)
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
