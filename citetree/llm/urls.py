"""Decide from a page's URL whether to crawl or keep it.

Written rules come first; the longest that fits decides. For all other URLs, a
logistic regression on hashed character n-grams of host and path decides. It is
trained from a small table of labelled URLs.
"""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citetree.llm.linear import fit_logistic, sigmoid

WIDTH = 1 << 16
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))

# Made-up addresses of the kinds that gambling, pharmacy, adult, loan, counterfeit, advertising and malware sites use ...
UNWANTED = """
grandcasino.test/slots/ casino-palace.test/bonus.html luckycasino.test/ play-roulette.test/table/3 blackjack-online.test/ videopoker.test/join
jackpotparty.test/spin sportsbetting.test/odds bet-now.test/live-betting betting-tips.test/today bingo-bonus.test/ slotmachines.test/free
lottery-winner.test/claim baccarat-live.test/ bestbetting.test/football/ onlinepharmacy.test/order discount-pharmacy.test/viagra
viagra-pills.test/buy cialis-generic.test/ dietpills.test/slim buy-steroids.test/shop cheapmeds.test/no-prescription weightloss-pills.test/trial
sleeping-pills.test/cheap adult-dating.test/join sexcams.test/live hotgirls.test/chat xxxmovies.test/free porn-tube.test/video/8 escorts-city.test/
singles-tonight.test/meet payday-loans.test/apply quick-loans.test/cash fast-cash.test/now earn-money-home.test/ forex-profits.test/signup
crypto-doubler.test/invest free-bitcoin.test/claim cheap-replica.test/watches fake-designer.test/bags cheapjerseys.test/sale cheap-software.test/oem
ads.popunder.test/click adserver.test/banner.js adclick.test/redirect ad-tracking.test/pixel.gif tracker.clicks.test/r/99 clicktracker.test/go
banners-exchange.test/ads popads.test/serve affiliate-links.test/out free-downloads.test/crack.exe keygen-crack.test/ warez-torrent.test/full
free-ringtones.test/ free-iphone.test/winner free-giftcards.test/survey win-prizes.test/claim backlinks-cheap.test/seo buyfollowers.test/likes""".split()
# ... and of ordinary sites.
WANTED = """
citylibrary.test/catalogue/ naturalhistory.test/exhibits/12 www.weatherstation.test/forecast.html gardening.test/articles/roses cooking.test/recipes/soup
history-society.test/archive/1912 www.university.test/departments/physics openscience.test/papers/88 mathematics.test/lessons/algebra.html
localnews.test/politics/ www.dailypaper.test/world/africa m.magazine.test/culture/film blog.photography.test/posts/41 travelguide.test/portugal/lisbon
www.museum.test/visit/ theatre.test/programme/spring orchestra.test/concerts hospital.test/patients/visiting www.cityhall.test/services/parking
school.test/parents/calendar.html kindergarten.test/contact football-club.test/fixtures www.chess.test/club/ hiking.test/trails/north
birds.test/species/heron astronomy.test/planets/saturn docs.language.test/tutorial/loops www.compiler.test/manual/install forum.linux.test/thread/5521
wiki.railways.test/stations/ maps.region.test/lakes architecture.test/bridges/stone www.bookshop.test/novels/ poetry.test/authors/ encyclopedia.test/wiki/volcano
en.dictionary.test/word/river www.parliament.test/debates/2019 court.test/decisions/77 statistics.test/population/table.html energy.test/solar/panels
engineering.test/projects/dam www.farming.test/wheat/prices veterinary.test/dogs/diet bakery.test/opening-hours www.carpenter.test/furniture/
bicycle.test/repair/brakes painting.test/watercolour/ philosophy.test/essays/4 geography.test/maps/asia biology.test/cells/ chemistry.test/elements/iron
music-school.test/piano/ community.test/events/ volunteer.test/projects/ www.fire-brigade.test/about/ harbour.test/ferries/timetable""".split()


# Paths that say nothing. Every labelled host is also learned with these, so that they don't decide.
PLAIN_PATHS = ("", "index.html", "en/1", "fr/page/23.html", "news/2020/4")


def parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty if it is null or has no ``://``."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule (``host/path``, verdict) that fits, or null. A rule fits its
    host and all subdomains, where the path starts with the rule's."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _ngrams(host: str, path: str) -> np.ndarray:
    """Hashed n-grams of three to five characters; host and path have their own."""
    grams = {f"{kind}{text[i : i + n]}" for kind, text in (("h", f"^{host}$"), ("p", f"^{path}$")) for n in (3, 4, 5) for i in range(len(text) - n + 1)}
    return np.fromiter((zlib.crc32(g.encode()) % WIDTH for g in grams), dtype=np.int64, count=len(grams))


def train(unwanted: list[str], wanted: list[str]) -> np.ndarray:
    """Weights from labelled ``host/path`` strings."""
    split = [u.partition("/") for u in [*unwanted, *wanted]]
    rows = [_ngrams(host, "/" + p) for host, _, path in split for p in (path, *PLAIN_PATHS)]
    labels = np.repeat([1.0] * len(unwanted) + [0.0] * len(wanted), 1 + len(PLAIN_PATHS))
    return fit_logistic(rows, np.zeros((len(rows), 0)), labels, WIDTH, l1=1e-4)


def judge_urls(pages: DataFrame, rules=RULES, unwanted=tuple(UNWANTED), wanted=tuple(WANTED)) -> DataFrame:
    """``pages`` (url, ...) with ``host``, ``path``, ``rule``, ``verdict`` and ``unwanted``.

    ``verdict`` is ``allow`` or ``block``: that of the longest rule that fits, or
    else the classifier's. ``unwanted`` is the classifier's probability. A null
    URL, or one without ``://``, has an empty host and path and goes to the
    classifier. Columns of these names are replaced.
    """
    weights = train(list(unwanted), list(wanted))

    def score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        margins = [weights[_ngrams(h, p)].sum() for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.array(sigmoid(np.array(margins, dtype=float) + weights[-1]))

    host, path = parts(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path})
    judged = judged.withColumns({"rule": longest_rule(F.col("host"), F.col("path"), rules), "unwanted": F.arrow_udf(score, "double")("host", "path")})
    learned = F.when(F.col("unwanted") >= 0.5, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("rule.verdict", learned)).withColumn("rule", F.col("rule.rule"))


def judged_pages(spark, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page of ``folder``."""
    judged = judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "unwanted")
