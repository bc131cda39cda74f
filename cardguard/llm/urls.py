"""URL filter: site rules by host and path, pattern rules fetched by their tokens.

A site rule (host, path prefix, verdict) fits its host and all subdomains; among
the fitting rules the longest decides.  Other addresses are judged by pattern
rules.  Each pattern names literal tokens that every match must hold and is indexed
by the one that the fewest given addresses hold, so that the tokens of an address
fetch a few candidate rules by a join, and only those run their regular expression.

An address that is null or lacks "://" has an empty host and path and fits no
rule, so it is allowed.  Repeated rows are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

SITE_RULES = (("com", "/", ALLOW), ("example.com", "/en/", BLOCK), ("www.example.com", "/en/", ALLOW),
              ("net", "/es/", BLOCK), ("net", "/fr/", BLOCK))

# Literal tokens, then the pattern to match in the lower-cased address.
PATTERN_RULES = (
    ("cheap pills", r"//(?:[^/]*[.-])?cheap-pills[.-]"), ("spam farm", r"//(?:[^/]*[.-])?spam-farm[.-]"),
    ("buy viagra", r"\bbuy\W+(?:\w+\W+)?viagra\b"), ("online pharmacy", r"\bonline\W+pharmacy\b"),
    ("casino", r"//[^/]*\bcasino\b|/casino/"), ("poker", r"//[^/]*\bpoker\b|/poker/"),
    ("slots", r"//[^/]*\bslots\b"), ("betting", r"//[^/]*\bbetting\b"), ("payday loans", r"\bpayday\W+loans\b"),
    ("porn", r"\bporn\b"), ("xxx", r"//[^/]*\bxxx\b"), ("escorts", r"//[^/]*\bescorts\b"),
    ("adserver", r"//[^/]*\badserver\b"), ("doubleclick", r"//[^/]*\bdoubleclick\.[a-z]+(?:/|$)"),
    ("ads", r"//ads\.|/ads/"), ("banner", r"/banner/"), ("popunder", r"\bpopunder\b"), ("tracking", r"//tracking\."),
    ("pixel", r"/pixel\.(?:gif|png)"), ("beacon", r"/beacon\.(?:gif|js)"), ("torrent", r"//[^/]*\btorrent\b|\.torrent$"),
    ("warez", r"\bwarez\b"), ("keygen", r"\bkeygen\b"), ("crack download", r"\bcrack\W(?:.*\W)?download\b"),
    ("phishing", r"//[^/]*\bphishing\b"), ("malware", r"//[^/]*\bmalware\b"), ("wp login php", r"/wp-login\.php"),
    ("wp admin", r"/wp-admin/"), ("cart checkout", r"/cart/checkout"), ("login", r"/login(?:\.\w+)?(?:[?#]|$)"),
    ("signup", r"/signup(?:[/?#]|$)"), ("link farm", r"//[^/]*\blink-farm\b"), ("free followers", r"\bfree-followers\b"),
    ("essay writing service", r"\bessay-writing-service\b"), ("replica watches", r"\breplica-watches\b"),
)


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without "://"."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _tokens(url: Column) -> Column:
    return F.array_distinct(F.split(F.lower(url), r"[^a-z0-9]+"))


def pattern_index(pages: DataFrame, url_col: str = "url",
                  rules: tuple[tuple[str, str], ...] = PATTERN_RULES) -> DataFrame:
    """One row (token, pattern) per rule, under the literal token that the fewest addresses hold.

    The count covers all addresses; what returns to the driver is one number for
    each literal token of the rules.
    """
    literals = sorted({t for tokens, _ in rules for t in tokens.split()})
    counted = dict(pages.select(F.explode(F.array_intersect(
        _tokens(F.col(url_col)), F.array(*map(F.lit, literals)))).alias("token")).groupBy("token").count().collect())
    rows = [(min(tokens.split(), key=lambda t: (counted.get(t, 0), t)), pattern) for tokens, pattern in rules]
    return pages.sparkSession.createDataFrame(rows, "token string, pattern string")


def filter_urls(pages: DataFrame, url_col: str = "url", keep: tuple[str, ...] = ("page_id",),
                sites: tuple[tuple[str, str, str], ...] = SITE_RULES,
                patterns: tuple[tuple[str, str], ...] = PATTERN_RULES) -> DataFrame:
    """Judge every address; one row per input row: ``keep`` columns, host, path, rule, verdict.

    ``rule`` is the deciding site rule, null where the patterns decided.
    """
    host, path = address_parts(F.col("url"))
    fits = F.array(*[F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(h).alias("host"),
                              F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in sites])
    rows = pages.select(F.struct(*keep).alias("row"), F.col(url_col).alias("url")).select(
        "row", "url", host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("at"))
    judged = rows.withColumn("site", F.array_max(F.filter(fits, lambda r: (
        (F.col("host") == r["host"]) | F.col("host").endswith(F.concat(F.lit("."), r["host"])))
        & F.col("path").startswith(r["path"]))))
    # A row's tokens meet again in the same task, so the grouping shuffles one row per address.
    tokens = judged.withColumn("token", F.explode_outer(F.when(
        F.col("site").isNull() & (F.col("host") != ""), _tokens(F.col("url")))))
    hit = F.coalesce(F.rlike(F.lower("url"), F.col("pattern")), F.lit(False))
    return tokens.join(F.broadcast(pattern_index(pages, url_col, patterns)), "token", "left").groupBy(
        "at", "row", "host", "path", "site").agg(F.max(hit).alias("blocked")).select(
        "row.*", "host", "path", F.col("site.rule").alias("rule"),
        F.coalesce("site.verdict", F.when(F.col("blocked"), BLOCK).otherwise(ALLOW)).alias("verdict"))
