"""URL filtering by a list of host and path rules, and by association rules mined from the URLs that it decides.

Listed rules decide the URLs they fit. Those URLs, with their verdicts, are the labels from which FP-growth mines
combinations of URL tokens that go with one verdict. Rules of enough support and confidence judge the rest, matched
through an index from token to rule; of several that match, the surest decides.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ticklake.llm.components import stored
from ticklake.llm.words import ASCII_UPPER

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9
VERDICT = "verdict="


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, ASCII_UPPER, ASCII_UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule, such as ``example.net/en/``, whose host is the URL's or a parent of it and whose path begins its path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def tokens_of(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: each parent domain of its host and each part of its path."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.concat(F.lit("host="), F.array_join(F.slice(labels, k, F.size(labels)), ".")))
    parts = F.transform(F.filter(F.split(path, "/"), lambda p: p != ""), lambda p: F.concat(F.lit("path="), p))
    return F.array_distinct(F.concat(domains, parts))


def frequent_tokens(labelled: DataFrame, min_support: float = MIN_SUPPORT) -> list[Row]:
    """Tokens of enough support, as rows (token, name, n, verdict), from rows (tokens, verdict).

    Tokens that always occur together share the smallest one's ``name``: no rule can tell them apart. ``verdict`` is
    null where a token occurs with both. There are at most as many rows as the mean count of tokens divided by the support.
    """
    urls = labelled.groupBy("tokens", "verdict").agg(F.count("*").alias("n"))
    held = urls.select(F.explode("tokens").alias("token"), "n", "verdict", F.xxhash64("tokens", "verdict").alias("url"))
    counts = held.groupBy("token").agg(
        F.sum("n").alias("n"), F.struct(F.count("*"), F.bit_xor("url")).alias("urls"),
        F.when(F.min("verdict") == F.max("verdict"), F.min("verdict")).alias("verdict"),
    )
    rows = counts.where(F.col("n") >= min_support * labelled.count()).sort("token").collect()
    names = {}
    return [Row(token=r["token"], name=names.setdefault(tuple(r["urls"]), r["token"]), n=r["n"], verdict=r["verdict"]) for r in rows]


def mine_rules(labelled: DataFrame, frequent: Sequence[Row], min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (tokens, verdict, confidence, support) whose tokens together go with a verdict, from rows (tokens, verdict).

    A token that occurs with one verdict only is a rule by itself, and combinations with it would say nothing new. So
    FP-growth mines the other tokens. Rules that one with a token less covers, at no less confidence, are left out.
    """
    spark, total = labelled.sparkSession, labelled.count()
    alone = {r["name"]: ([r["name"]], r["verdict"], 1.0, r["n"] / total) for r in frequent if r["verdict"]}
    alone = spark.createDataFrame(list(alone.values()), "tokens array<string>, verdict string, confidence double, support double")
    mixed = named(F.col("tokens"), [r for r in frequent if not r["verdict"]])
    baskets = labelled.select(F.concat(mixed, F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    said = F.substring(F.col("consequent")[0], len(VERDICT) + 1, 99).alias("verdict")
    mined = model.associationRules.where(F.col("consequent")[0].startswith(VERDICT))
    mined = stored(mined.select(F.array_sort("antecedent").alias("tokens"), said, "confidence", "support"), "url-rules")
    shorter = mined.select(F.col("tokens").alias("less"), "verdict", F.col("confidence").alias("sure"))
    less = F.explode(F.transform("tokens", lambda t: F.array_except("tokens", F.array(t)))).alias("less")
    covered = mined.select("*", less).join(shorter, ["less", "verdict"]).where("sure >= confidence")
    return mined.join(covered.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti").unionByName(alone)


def named(tokens: Column, frequent: Sequence[Row]) -> Column:
    """The distinct names of the frequent ones among the tokens."""
    names = _lookup({r["token"]: r["name"] for r in frequent}, "string")
    return F.array_distinct(F.filter(F.transform(tokens, lambda t: names[t]), lambda t: t.isNotNull()))


def _lookup(values: Mapping[str, object], kind: str) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair]).cast(f"map<string,{kind}>")


def surest_verdicts(urls: DataFrame, rules: DataFrame, frequent: Sequence[Row]) -> DataFrame:
    """Rows (host, path, _mined) with the verdict of the surest rule whose tokens a URL (host, path) all has.

    The index holds each rule under its rarest token, so a URL meets only the rules of its own rare tokens.
    """
    count = _lookup({r["name"]: r["n"] for r in frequent}, "long")
    rarest = F.array_min(F.transform("tokens", lambda t: F.struct(count[t].alias("n"), t.alias("token"))))["token"]
    index = rules.select(rarest.alias("token"), F.col("tokens").alias("all"), F.struct("confidence", "support", "verdict").alias("says"))
    urls = urls.withColumn("has", named(tokens_of(F.col("host"), F.col("path")), frequent))
    hits = urls.select("*", F.explode("has").alias("token")).join(index, "token").where(F.size(F.array_except("all", "has")) == 0)
    return hits.groupBy("host", "path").agg(F.max("says")["verdict"].alias("_mined"))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], url: str = "url") -> DataFrame:
    """Append host, path, rule and verdict (``block`` or ``allow``).

    ``rules`` maps a host and path to a verdict. Where none fits, mined rules decide; what none of them matches is
    allowed. Null and malformed URLs have neither host nor path and are allowed.
    """
    rows = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    listed = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]
    rows = rows.withColumn("_listed", listed)
    tokens = tokens_of(F.col("host"), F.col("path"))
    labelled = rows.where("_listed IS NOT NULL").select(tokens.alias("tokens"), F.col("_listed").alias("verdict"))
    frequent = frequent_tokens(labelled)
    open_urls = rows.where("_listed IS NULL").select("host", "path").distinct()
    surest = surest_verdicts(open_urls, mine_rules(labelled, frequent), frequent)
    judged = rows.join(surest, ["host", "path"], "left")
    verdict = F.coalesce("_listed", "_mined", F.lit("allow"))
    return judged.withColumn("verdict", verdict).select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")], "host", "path", "rule", "verdict")
