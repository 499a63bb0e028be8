"""Allow or block page addresses: written rules first, a learned judgement for the rest.

The judgement is a logistic regression on hashed character n-grams of host and
path, fitted on a small table of labelled addresses, so `cheap-pills-4u` is
caught by what it shares with addresses seen before.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"

# Invented addresses of the kinds that a crawl does not want (gambling, pills, pornography, link spam,
# advertising counters, malware) and of everyday sites. Paths are alike on both sides.
BLOCKED = """
lucky-casino.test/slots/1 grandcasino24.test/en/12 m.casino-bonus.test/de/804/ www.poker-room.test/fr/61.html
live-poker.test/games roulette-spins.test/en/318 www.jackpot-slots.test/es/77 betting-tips.test/en/6 betnow.test/fr/902
www.sportbets365.test/en/7 blog.online-bets.test/de/3 discount-pills.test/shop www.pills-without-prescription.test/en/55
cheapmeds.test/de/5 m.viagra-store.test/es/3 diet-pills-now.test/en/8 adult-videos.test/en/404 www.adultcams.test/fr/8
xxx-clips.test/de/41 m.free-porn.test/en/9 sexchat.test/es/15 blog.hot-xxx.test/en/71 link-farm.test/links
www.spam-mailer.test/en/820 m.buy-backlinks.test/es/20/ bulk-spam.test/de/7 seo-links-farm.test/en/31 ad-server.test/pixel
www.tracking-ads.test/en/66 m.popup-ads.test/fr/12/ click-tracker.test/en/4 banner-track.test/de/9 free-crack.test/keygen
www.warez-downloads.test/en/18 malware-drop.test/install phishing-login.test/verify win-free-prize.test/en/2
""".split()
ALLOWED = """
city-library.test/books/1 www.townhall.test/en/12 m.recipes.test/de/804/ museum-of-glass.test/fr/61.html
university.test/courses docs.opensoftware.test/en/318 www.weather-station.test/es/77 blog.travel-notes.test/en/6
encyclopedia.test/fr/902 www.football-club.test/en/7 blog.gardening.test/de/3 bookshop.test/shop www.health-office.test/en/55
opendata.test/de/5 m.orchestra.test/es/3 chess-club.test/en/8 science-review.test/en/404 www.river-watch.test/fr/8
history-archive.test/de/41 m.mountain-huts.test/en/9 translation-forum.test/es/15 blog.old-maps.test/en/71
nation-news.test/links www.education-board.test/en/820 m.bakery.test/es/20/ railway-times.test/de/7 the-reading-room.test/en/31
lighthouse.test/visit www.stationery.test/en/66 m.thoughtful-cooking.test/fr/12/ weaving.test/en/4 bird-song.test/de/9
harbour-master.test/contact www.lending-shelf.test/en/18 events-calendar.test/install mathematics.test/verify village-choir.test/en/2
""".split()


def address(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    host = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path`` -> verdict) that covers an address, or null.

    A rule covers its host and all subdomains where the path starts like its own.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        covers = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def character_ngrams(text: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """All runs of so many characters, with a mark at either end of the text."""
    chars = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")

    def run(length: int) -> Column:
        starts = F.slice(chars, 1, F.greatest(F.size(chars) - (length - 1), F.lit(0)))
        return F.transform(starts, lambda _, i: F.concat(*(F.get(chars, i + k) for k in range(length))))

    return F.flatten(F.array(*map(run, sizes)))


def labelled_addresses(spark: SparkSession) -> DataFrame:
    rows = [(a, 1.0) for a in BLOCKED] + [(a, 0.0) for a in ALLOWED]
    return spark.createDataFrame(rows, "address string, label double")


def learn_addresses(labelled: DataFrame, buckets: int = 1 << 14) -> PipelineModel:
    """Fit on a small table of ``address`` (host and path) and ``label`` (1: block)."""
    grams = labelled.select("label", character_ngrams(F.regexp_replace("address", r"\.test/", "/")).alias("grams"))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets, binary=True),
        LogisticRegression(regParam=0.01, standardization=False)]).fit(grams.coalesce(1))


def judge_pages(pages: DataFrame, rules: dict[str, str], model: PipelineModel) -> DataFrame:
    """Per page: ``host``, ``path``, the ``rule`` that decided (or null), ``verdict``, ``blocked_odds``.

    A null address and one without ``://`` have an empty host and path and are
    judged by the model like any other.
    """
    host, path = address(F.col("url"))
    known = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = known.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    labels = F.regexp_replace("host", r"\.[^.]*$", "")  # the top-level domain says nothing here
    judged = model.transform(known.withColumn("grams", character_ngrams(F.concat(labels, "path"))))
    odds = F.get(vector_to_array("probability"), 1)
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce(by_rule, F.when(odds >= 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"),
                         odds.alias("blocked_odds"))
