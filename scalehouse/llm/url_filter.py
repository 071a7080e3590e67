"""URL verdicts from host and path rules, and a classifier for everything the rules leave open.

The classifier is a logistic regression on hashed character n-grams of host and path, trained from a small
labelled table of URLs.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 16
GRAMS = (3, 4, 5)

#: Labelled URLs, made up on reserved domains: what a text corpus should leave out, and ordinary pages.
BLOCKED_URLS = """
http://free-casino-bonus.example/slots/play-now  http://best-casino.example/poker/bonus  http://online-slots.example/jackpot/win
http://cheap-pills.example/viagra/buy-online  http://pharma-deals.example/pills/no-prescription  http://www.buy-pills-now.example/order
http://xxx-videos.example/porn/free  http://adult-cams.example/live/xxx  http://hot-porn.example/videos/adult
http://spam-farm.example/links/page  http://www.link-farm.example/spam/seo-links  http://seo-spam.example/backlinks/buy
http://spam-pages.example/en/1  http://content-farm.example/spam/autogenerated  http://farm-of-spam.example/doorway
http://free-download-crack.example/warez/keygen  http://warez-torrent.example/crack/serial  http://keygen-crack.example/download
http://payday-loans-fast.example/apply-now  http://get-rich-quick.example/crypto/double-your-money  http://win-free-prize.example/claim
http://phishing-login.example/verify-account/password  http://secure-verify-account.example/login  http://click-here-to-win.example/prize
http://replica-watches.example/cheap/buy  http://cheap-replica-bags.example/outlet  http://spam.example/offers  http://www.spammy-ads.example/popup
https://m.casino-club.example/de/21  http://www.win-casino.example/en/88?ref=x  https://free-bets-today.example/en/7  http://sports-bets.example/fr/310
https://blog.adult-dating.example/en/52  http://adult-videos.example/de/9  https://ads-tracker.example/en/4  http://click-track.example/ads/pixel
https://www.cheap-meds.example/en/61  http://m.cheap-pills-shop.example/es/12  https://track-ads.example/fr/77  http://www.pills.example/en/2
""".split()
ALLOWED_URLS = """
http://www.city-library.example/catalogue/books  https://news.example/en/politics/2021  https://blog.gardening.example/roses/pruning
https://www.university.example/research/physics  https://docs.software.example/guide/install  http://recipes.example/bread/sourdough
https://museum.example/exhibitions/history  https://www.weather.example/forecast/today  https://forum.cycling.example/topic/1234
https://encyclopedia.example/en/article/river  https://m.newspaper.example/de/wirtschaft/4521  http://www.school.example/fr/cours/maths
https://health-service.example/advice/sleep  https://parliament.example/debates/2019  https://shop.bookstore.example/novels/567
https://travel.example/es/ciudades/madrid  https://www.farmers-market.example/vegetables  http://farm-life.example/animals/sheep
https://science.example/en/30012  https://blog.example/en/1482.html  http://m.magazine.example/en/9911  https://www.orchestra.example/concerts
https://archive.example/letters/1890  https://community.example/events/12  https://www.example.org/about  https://static.site.example/de/55
https://poetry.example/fr/poemes/18  https://tools.example/calculator  https://www.kitchen.example/en/41  http://m.teacher.example/de/8
http://blog.mountain.example/fr/512  https://m.theatre.example/es/90  https://www.history.example/en/3?page=2  http://blog.network.example/en/66  https://radio.example/programmes/77  https://open-data.example/sets/3
""".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def _features(address: str) -> np.ndarray:
    # which number a page has says nothing about it
    data = np.frombuffer(re.sub("[0-9]+", "0", f"^{address}$").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    found = []
    for n in GRAMS:
        h = np.full(max(0, len(data) - n + 1), n, np.uint32)
        for k in range(n):
            h = (h ^ data[k:k + len(h)]) * np.uint32(0x01000193)
        found.append((h * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return np.unique(np.concatenate(found))


def train(labelled: list[tuple[str, int]], rounds: int = 300, l2: float = 0.001) -> np.ndarray:
    """Weights (the last is the bias) from a small table of (host and path, 1 for blocked or 0)."""
    sets = [_features(a) for a, _ in labelled]
    label = np.array([y for _, y in labelled], float)
    row, flat = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    scale = 1 / np.sqrt([len(s) for s in sets])
    theta = np.zeros((1 << BITS) + 1)
    for _ in range(rounds):
        score = np.bincount(row, theta[flat], len(sets)) * scale + theta[-1]
        error = (1 / (1 + np.exp(-score)) - label) / len(sets)
        slope = np.append(np.bincount(flat, (error * scale)[row], 1 << BITS), error.sum())
        theta -= 5 * (slope + l2 / len(sets) * theta)
    return theta


def _strip(url: str) -> str:
    return url.split("://", 1)[-1]


def judge(pages: DataFrame, rules: dict[str, str], labelled: list[tuple[str, int]] | None = None) -> DataFrame:
    """Add host, path, rule, score and verdict (allow or block) to every row's ``url``.

    ``rules`` maps ``host/path-prefix`` to allow or block. A rule fits its host and all subdomains when the path starts
    with the rule's path; the longest fitting rule decides. Otherwise the classifier does: block from a score
    of 0.5. ``labelled`` holds (url, 1 for blocked or 0); the default is the table in this module. URLs
    without a host are judged on their empty address, which is allowed.
    """
    labelled = labelled or [(u, 1) for u in BLOCKED_URLS] + [(u, 0) for u in ALLOWED_URLS]
    weights = pages.sparkSession.sparkContext.broadcast(train([(_strip(u), y) for u, y in labelled]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        theta = weights.value
        for batch in batches:
            scores = []
            for address in (h + p for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())):
                found = _features(address)
                scores.append(1 / (1 + np.exp(-theta[found].sum() / np.sqrt(len(found)) - theta[-1])) if address else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "score"])

    host, path = host_and_path(F.col("url"))
    scored = pages.select("page_id", host.alias("host"), path.alias("path")).mapInArrow(run, "page_id long, host string, path string, score double")
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    for text in sorted(rules, key=len):
        rule_host, slash, rule_path = text.partition("/")
        fits = ((F.col("host") == rule_host) | F.col("host").endswith(f".{rule_host}")) & F.col("path").startswith(slash + rule_path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return scored.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "score")
