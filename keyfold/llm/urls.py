"""Allowing or blocking URLs: by rules where one fits, else by a model of host and path.

The model is a logistic regression on hashed character n-grams, trained from a small table of
labelled URLs. Host and path have n-grams of their own, so that ``bet`` in a host and in a path
can mean different things.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.texts import shared, with_text_columns

BUCKETS = 1 << 16
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Hosts and paths that people have judged: names of gambling, drug, loan and link-farm sites are blocked.
BLOCKED_URLS = """
casino-royal.example/play best-casino.example/bonus online-casinos.example/en/1 free-slots.example/spin
bets-today.example/odds sports-bet.example/live free-bet-offers.example/en/20 bet-online.example/de/7
poker-bonus.example/join lotto-winner.example/claim cheap-meds.example/order pills-direct.example/buy
buy-pills.example/en/3 cheap-viagra.example/shop discount-pharmacy.example/rx pharma-pills.example/fr/5
fast-loans.example/apply payday-loan.example/now free-money.example/get get-rich.example/en/9
spam-links.example/en/12 link-farm.example/out seo-farm.example/de/4 spammy-site.example/a
content-farm.example/es/8 free-downloads.example/crack cracked-games.example/keygen warez-free.example/dl
win-at-casino.example/en/2 adult-site.example/x adult-only.example/es/5 ads-server.example/click
ad-tracking.example/pixel track-ads.example/en/6 hot-singles.example/chat xxx-videos.example/watch adult-cams.example/live cheap-watches.example/replica
replica-bags.example/sale cheap-followers.example/buy free-prizes.example/win miracle-diet.example/slim
""".split()
ALLOWED_URLS = """
www.library.example/catalogue/12 blog.gardening.example/en/roses news.example/politics/2021/05 docs.example/guide
en.wiki.example/wiki/Physics www.university.example/research forum.cooking.example/t/88 m.weather.example/de/berlin
www.museum.example/fr/visite city.example/council/minutes shop.books.example/item/55 help.example/faq
www.hospital.example/contact school.example/timetable history.example/en/416 blog.travel.example/es/madrid
www.theatre.example/programme maps.example/route science.example/articles/77 theatre.example/en/300
thesis.example/en/12 thinking.example/de/845 www.theory.example/fr/61 there.example/en/975 blog.notes.example/en/33
the-herald.example/en/2 www.radio.example/listen music.example/album/9 open-data.example/sets trains.example/en/6
www.parliament.example/bills recipes.example/bread birds.example/es/31 blog.photos.example/en/410 m.sport.example/de/2
www.languages.example/en/90 another.example/fr/207 m.other.example/en/550 www.nation.example/en/13 tea.example/en/4
""".split()


class Rule(NamedTuple):
    """Holds for a host, its subdomains and all paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    there = F.instr(url, "://") > 0
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), CAPITALS, CAPITALS.lower())
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.when(there, host).otherwise(""), F.when(there, path).otherwise("")


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text (host and path) and verdict of the longest rule that fits, else null."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r)):  # the last one tried first
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        text = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def grams(host: bytes, path: bytes, lengths: range = range(3, 6)) -> np.ndarray:
    """Hashed numbers of the distinct n-grams of a host and of a path."""
    found = {
        zlib.crc32(text[i : i + n], seed) % BUCKETS
        for seed, text in ((0, b"^" + host + b"$"), (1, b"^" + path + b"$"))
        for n in lengths
        for i in range(len(text) - n + 1)
    }
    return np.fromiter(found, np.int64, len(found))


class UrlModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def score(self, host: bytes, path: bytes) -> float:
        """Probability that the URL should be blocked."""
        own = grams(host, path)
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[own].sum() / max(1, len(own)) ** 0.5, -50, 50))))


def train(
    blocked: list[str] = BLOCKED_URLS, allowed: list[str] = ALLOWED_URLS, steps: int = 300, rate: float = 1.0, decay: float = 1e-3
) -> UrlModel:
    """Fit to URLs without their scheme. The table is meant to be small: a few thousand at most."""
    split = [u.encode().partition(b"/") for u in [*blocked, *allowed]]
    rows = [grams(host.lower(), slash + path) for host, slash, path in split]
    labels = np.repeat([1.0, 0.0], [len(blocked), len(allowed)])
    flat, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value = np.array([1 / len(r) ** 0.5 for r in rows])[owner]
    weights, bias = np.zeros(BUCKETS), 0.0
    for _ in range(steps):
        margin = bias + np.bincount(owner, weights[flat] * value, len(rows))
        error = 1 / (1 + np.exp(-margin)) - labels
        weights -= rate * (np.bincount(flat, error[owner] * value, BUCKETS) + decay * weights)
        bias -= rate * error.mean()
    return UrlModel(weights, float(bias))


def judge(
    spark: SparkSession, rows: DataFrame, rules: list[Rule], model: UrlModel, keep: list[str], url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """The ``keep`` columns with ``host, path, rule, verdict, block_score`` of every row.

    ``rule`` is the longest rule that fits, else null; without one the model's score decides. A null
    URL and one without ``://`` have an empty host and path, which no rule fits.
    """
    load = shared(spark, model)

    def start():
        own = load()

        def score(urls):
            return [[own.score(*(u or b"\n").split(b"\n", 1)) for u in urls]]

        return score

    host, path = parts(F.col(url))
    # Host and path go to the model in one text, apart by a line end that no host has.
    names = [c for c in keep if c.lower() not in ("host", "path", "rule", "verdict", "block_score", "host_and_path")]
    split = rows.select(*names, host.alias("host"), path.alias("path"))
    split = split.withColumn("host_and_path", F.concat(F.replace("host", F.lit("\n"), F.lit(" ")), F.lit("\n"), "path"))
    scored = with_text_columns(split, "host_and_path", start, "block_score double", [*names, "host", "path"])
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    chosen = F.coalesce(verdict, F.when(F.col("block_score") >= threshold, "block").otherwise("allow"))
    return scored.select(*names, "host", "path", rule.alias("rule"), chosen.alias("verdict"), "block_score")
