"""Judging urls by rules and, where no rule fits, by the words in their names.

Names such as `freebets` are written without spaces. Each run of letters in a
host or path is split into the words that make it likeliest under a unigram
model (Viterbi), whose counts come from the texts of all pages, from names
written apart with hyphens and from the given terms. A multinomial naive Bayes
model then scores the words of the whole url. It learns from all urls: those
with one of the given terms count as unwanted, the others as wanted, so words
that keep company with the terms gain weight too.

Defined cases: a null url or one without `://` has an empty host and path and
is allowed; repeated rows and urls get equal verdicts; ties in the score are
allowed; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.sources.workspace import materialize

# Terms of gambling, medicine, adult, advertising and bulk-mail sites.
UNWANTED_TERMS = (
    "ads adult advert banner bets betting bingo bitcoin blackjack casino cialis clickbait escort forex gambling "
    "hentai jackpot jackpots lottery nude pharmacy phishing pills poker porn roulette slots spam spammer "
    "tracker tramadol viagra warez webcam xanax xxx"
).split()

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LONGEST_WORD = 24


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without `://`."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"^(?s:.*?)://", "")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """Rule and verdict of the longest rule (verdict, `host/path`) that fits a url; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def _runs(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), F.lit(1))


def word_counts(texts: DataFrame, names: DataFrame, terms: Sequence[str]) -> DataFrame:
    """(word, count) over the column `html` of texts, the hyphenated names in `host`, and the terms."""
    visible = F.regexp_replace("html", r"<[^>]*>", " ")
    apart = F.regexp_extract_all("host", F.lit(r"(\p{L}+(?:-\p{L}+)+)"), F.lit(1))
    listed = texts.sparkSession.createDataFrame([(t,) for t in terms], "word string")
    words = (
        texts.select(F.explode(_runs(visible)).alias("word"))
        .unionAll(names.select(F.explode(_runs(F.array_join(apart, " "))).alias("word")))
        .unionAll(listed)
    )
    return words.where((F.length("word") > 1) & (F.length("word") <= LONGEST_WORD)).groupBy("word").count()


def best_split(run: str, known: dict[tuple[int, int], int], total: int) -> list[str]:
    """The likeliest words of a run of letters; known: counts by (start, length). Unknown words lose a factor 10 a letter."""
    best, back = [0.0] + [-math.inf] * len(run), [0] * (len(run) + 1)
    for end in range(1, len(run) + 1):
        for start in range(max(0, end - LONGEST_WORD), end):
            count = known.get((start, end - start))
            score = math.log10(count / total) if count else 1 - (end - start) - math.log10(total)
            if best[start] + score > best[end]:
                best[end], back[end] = best[start] + score, start
    words, end = [], len(run)
    while end:
        words.append(run[back[end] : end])
        end = back[end]
    return words[::-1]


def split_runs(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """(run, words) for distinct runs of letters; only words that occur in a run travel to it."""
    total = int(counts.agg(F.sum("count")).first()[0] or 1)

    @F.pandas_udf("array<string>")
    def split(run: pd.Series, found: pd.Series) -> pd.Series:
        known = ({(f["start"], f["length"]): f["count"] for f in fs} for fs in found)
        return pd.Series([best_split(r, k, total) for r, k in zip(run, known, strict=True)])

    starts = runs.select("run", F.explode(F.sequence(F.lit(0), F.length("run") - 1)).alias("start"))
    spans = starts.select(
        "run", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("run") - F.col("start")))).alias("length")
    )
    pieces = spans.withColumn("word", F.substring("run", F.col("start") + 1, F.col("length")))
    found = pieces.join(counts, "word").groupBy("run").agg(F.collect_list(F.struct("start", "length", "count")).alias("found"))
    all_runs = runs.join(found, "run", "left")
    return all_runs.select("run", split("run", F.coalesce("found", F.array().cast(found.schema["found"].dataType))).alias("words"))


def name_scores(pages: DataFrame, terms: Sequence[str] = UNWANTED_TERMS) -> DataFrame:
    """(host, path, words, score) of distinct urls; score: log odds that the url is unwanted."""
    host, path = host_and_path(F.col("url"))
    names = materialize(pages.groupBy(host.alias("host"), path.alias("path")).agg(F.count("*").alias("n")), "url-names")
    runs = names.select("host", "path", F.explode(_runs(F.concat_ws("/", "host", "path"))).alias("run"))
    counts = word_counts(pages, names, terms)
    split = split_runs(runs.select("run").distinct(), materialize(counts, "word-counts"))
    worded = runs.join(split, "run").groupBy("host", "path").agg(F.flatten(F.collect_list("words")).alias("words"))
    unwanted = F.arrays_overlap("words", F.array(*map(F.lit, terms)))
    urls = materialize(names.join(worded, ["host", "path"]).withColumn("unwanted", unwanted), "url-words")

    times = lambda unwanted: F.sum(F.when(F.col("unwanted") == unwanted, F.col("n")).otherwise(0))
    seen = urls.select("n", "unwanted", F.explode("words").alias("word")).groupBy("word")
    seen = materialize(seen.agg(times(True).alias("bad"), times(False).alias("good")), "url-word-counts")
    bad, good, distinct = (x or 0 for x in seen.agg(F.sum("bad"), F.sum("good"), F.count("*")).first())
    n_bad, n_good = (x or 0 for x in urls.agg(times(True), times(False)).first())
    prior = float(np.log((n_bad + 1) / (n_good + 1)))
    odds = F.log((F.col("bad") + 1) / (bad + distinct)) - F.log((F.col("good") + 1) / (good + distinct))
    said = urls.select("host", "path", F.explode("words").alias("word")).join(seen.select("word", odds.alias("odds")), "word")
    return said.groupBy("host", "path").agg((F.sum("odds") + prior).alias("score"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], terms: Sequence[str] = UNWANTED_TERMS) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and score of every page by its `url`; texts are in `html`."""
    pages = pages.select("page_id", "url", "html")
    host, path = host_and_path(F.col("url"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    scored = pages.select("page_id", host.alias("host"), path.alias("path")).join(name_scores(pages, terms), ["host", "path"], "left")
    learnt = F.when(F.col("score") > 0, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learnt).alias("verdict"), "score")
