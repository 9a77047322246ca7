"""URLs accepted or rejected by rules, and beyond them by two character models."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from clickweave.session import stored

ORDER = 5
START = "\x02"
BLOCK_URLS = 2048
STEPS = 1000  # of evidence, for the threshold
VERDICTS = ("allow", "block")
UNSEEN = exp(-12.0)
_COUNTS = [f"{kind}_{v}" for v in VERDICTS for kind in ("n", "total", "kinds")]


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, below the start of a path."""

    host: str
    path: str
    verdict: str


RULES = (
    UrlRule("org", "/", "allow"), UrlRule("example.org", "/es/", "block"), UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"), UrlRule("com", "/de/", "block"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null or without '://'."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))
    lower = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                        "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def apply_rules(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, url_col: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``rule_verdict``; of the rules that fit, the longest wins."""
    host, path = url_parts(F.col(url_col))
    rows = pages.withColumns({"host": host, "path": path})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.host)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path))
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return rows.withColumns({"rule": rule, "rule_verdict": verdict})


@dataclass(frozen=True)
class UrlModel:
    """Character sequences of the URLs of either verdict, as a stored table that grows with them.

    ``grams`` has for each sequence (``gram``) and verdict how often it occurs
    (``n``), how many characters follow it (``total``) and how many different
    ones (``kinds``); the last two are 0 where it is too rare for a context.
    """

    grams: DataFrame
    threshold: float


def _windows(urls: DataFrame, *keep: str) -> DataFrame:
    """Every character of every ``url`` with up to ORDER characters before it, as ``window``."""
    marked = urls.where("length(url) > 0").select(*keep, F.concat(F.lit(START), "url").alias("url"))
    return marked.select(*keep, F.explode(F.expr(
        f"transform(sequence(2, length(url)), i -> substring(url, greatest(1, i - {ORDER}), least(i, {ORDER + 1})))"
    )).alias("window"))


_ENDINGS = "transform(sequence(1, length(window)), k -> right(window, k))"


def _seen_windows(judged: DataFrame, *keep: str) -> DataFrame:
    """How often each window occurs in the URLs of either verdict; each URL counts ``copies`` times."""
    return _windows(judged, "verdict", "copies", *keep).groupBy("verdict", "window", *keep).agg(
        F.sum("copies").alias("count"))


def _count_grams(seen: DataFrame, least: int) -> DataFrame:
    """The table of :class:`UrlModel` from the windows of the URLs."""
    grams = stored(seen.select("verdict", "count", F.explode(F.expr(_ENDINGS)).alias("gram")).groupBy("gram").agg(
        *(F.sum(F.when(F.col("verdict") == v, F.col("count")).otherwise(0)).alias(f"n_{v}") for v in VERDICTS))
        .withColumn("context", F.expr("left(gram, length(gram) - 1)")), "url_grams")
    totals = grams.groupBy("context").agg(
        *(F.sum(f"n_{v}").alias(f"total_{v}") for v in VERDICTS),
        *(F.count_if(F.col(f"n_{v}") > 0).alias(f"kinds_{v}") for v in VERDICTS))
    used = {v: (F.col(f"total_{v}") >= least) | (F.col("context") == "") for v in VERDICTS}
    contexts = totals.where(used["allow"] | used["block"]).select("context", *(
        F.when(used[v], F.col(f"{kind}_{v}")).otherwise(0).alias(f"{kind}_{v}")
        for v in VERDICTS for kind in ("total", "kinds")))
    parts = (grams.join(contexts, "context", "left_semi").drop("context")
             .unionByName(contexts.withColumnRenamed("context", "gram"), allowMissingColumns=True))
    return stored(parts.groupBy("gram").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _COUNTS)), "url_model")


def _log_ratio(window: str, counts: dict[str, tuple[int, ...]]) -> float:
    """How much likelier the window's last character is in accepted URLs than in rejected ones.

    Witten-Bell smoothing: a context yields to the next shorter one in
    proportion to the number of different characters seen after it.
    """
    none, logs = (0,) * len(_COUNTS), []
    for at in (0, 3):
        n, (total, kinds) = counts.get(window[-1], none)[at], counts.get("", none)[at + 1: at + 3]
        share = (n + kinds * 1e-3) / (total + kinds) if n else UNSEEN
        for i in range(len(window) - 2, -1, -1):
            total, kinds = counts.get(window[i:-1], none)[at + 1: at + 3]
            if not total:
                break
            share = (counts.get(window[i:], none)[at] + kinds * share) / (total + kinds)
        logs.append(log(share))
    return logs[0] - logs[1]


def _weighed(urls: DataFrame, grams: DataFrame) -> DataFrame:
    """Adds ``evidence``: the log-likelihood of 'accepted' against 'rejected' per character of ``url``.

    URLs are dealt into blocks of about BLOCK_URLS. A block asks the table once for
    each different sequence in it, so no task needs the whole table and a
    sequence that all URLs share is looked up once per block. A URL
    without characters has no evidence: 0.
    """
    blocks = urls.count() // BLOCK_URLS + 1
    dealt = urls.withColumn("block", F.pmod(F.xxhash64(*urls.columns), F.lit(blocks)))
    asked = (_windows(dealt, "block").distinct()
             .select(F.col("block").alias("asker"), F.explode(F.expr(f"concat(array('', '{START}'), {_ENDINGS})")).alias("gram")).distinct())

    def weigh(rows: pa.Table, found: pa.Table) -> pa.Table:
        counts = dict(zip(found["gram"].to_pylist(), zip(*(found[c].to_pylist() for c in _COUNTS))))
        ratios: dict[str, float] = {}
        out = []
        for url in rows["url"].to_pylist():
            padded, total = START + (url or ""), 0.0
            for i in range(2, len(padded) + 1):
                window = padded[max(0, i - ORDER - 1): i]
                if window not in ratios:
                    ratios[window] = _log_ratio(window, counts)
                total += ratios[window]
            out.append(total / len(url) if url else 0.0)
        return rows.select(names).append_column("evidence", pa.array(out, pa.float64()))

    names = urls.columns
    return dealt.groupBy("block").cogroup(asked.join(grams, "gram").groupBy("asker")).applyInArrow(
        weigh, T.StructType([*urls.schema.fields, T.StructField("evidence", T.DoubleType())]))


def _unseen_evidence(judged: DataFrame, seen: DataFrame, least: int) -> DataFrame:
    """``evidence`` for every judged URL, by the counts of the half of the URLs that it is not in."""
    return reduce(DataFrame.union, (
        _weighed(judged.where(F.col("half") == half), _count_grams(seen.where(F.col("half") != half), least))
        for half in (0, 1)))


def _best_threshold(weighed: DataFrame) -> float:
    """Where accepted and rejected URLs part best: the highest sum of both shares on the right side.

    Every URL counts, in steps of 1 / STEPS of evidence, so what the driver gets does not grow with them.
    """
    steps = sorted(weighed.groupBy(F.round(F.col("evidence") * STEPS).alias("step")).agg(
        *(F.sum(F.when(F.col("verdict") == v, F.col("copies")).otherwise(0)) for v in VERDICTS)).collect())
    if not steps:
        return 0.0
    values, good, bad = np.array(steps, dtype=float).T
    rejected = np.concatenate(([0], np.cumsum(bad))) / max(1, bad.sum())
    accepted = 1 - np.concatenate(([0], np.cumsum(good))) / max(1, good.sum())
    edges = np.concatenate(([values[0] - 0.5], (values[1:] + values[:-1]) / 2, [values[-1] + 0.5]))
    return float(edges[np.argmax(rejected + accepted)]) / STEPS


def fit_urls(judged: DataFrame, url_col: str = "url", verdict_col: str = "rule_verdict", least: int = 2) -> UrlModel:
    """Learns both models from all URLs whose verdict is known ('allow' or 'block').

    Character sequences are counted over all those URLs. The threshold comes from all
    of them too: each half is weighed by the counts of the other, as a URL that was counted looks more
    certain than a new one. The order varies: a context is used if at least ``least``
    characters follow it, however many URLs there are. If a verdict never occurs, its
    model gives every character the same small probability.
    """
    rows = stored(
        judged.where(F.col(verdict_col).isin(*VERDICTS) & (F.length(url_col) > 0))
        .groupBy(F.col(url_col).alias("url"), F.col(verdict_col).alias("verdict")).agg(F.count("*").alias("copies"))
        .withColumn("half", F.pmod(F.xxhash64("url"), F.lit(2))), "judged_urls")
    seen = stored(_seen_windows(rows, "half"), "url_windows")
    return UrlModel(_count_grams(seen, least), _best_threshold(_unseen_evidence(rows, seen, least)))


def judge_urls(pages: DataFrame, model: UrlModel, rules: tuple[UrlRule, ...] = RULES, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """A verdict for every URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``evidence``.

    Where a rule fits, its verdict holds, and else that of the models: 'allow' if
    ``evidence`` is above 0. A null or empty URL has no evidence and is blocked.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    weighed = _weighed(rows, model.grams).withColumn(
        "evidence", F.when(F.length("url") > 0, F.col("evidence") - model.threshold).otherwise(0.0))
    return apply_rules(weighed, rules).select(
        "page_id", "host", "path", "rule",
        F.coalesce("rule_verdict", F.when(F.col("evidence") > 0, "allow").otherwise("block")).alias("verdict"),
        "evidence")
