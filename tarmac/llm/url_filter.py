"""URL filters: allow and block rules, and a learned verdict for the URLs that no rule covers.

The learned part is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host and path beginnings with their verdicts; a rule covers the host's subdomains too, and the longest one wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: A starter table of URLs worth reading and of junk. Hosts are made up.
GOOD_URLS = """
https://www.city-library.example.org/en/catalogue/1204
https://news.harbour-times.example.org/de/politik/831
https://blog.stonebridge.example.net/en/667
http://www.river-museum.example.org/fr/expositions/92.html
https://docs.opentools.example.net/en/guide/install
https://physics.northuni.example.org/en/lectures/17
https://recipes.greenkitchen.example.net/de/suppen/33
https://www.weatherdesk.example.org/es/mapa/5
https://forum.oldcameras.example.net/en/thread/5120?page=2
https://m.dailyherald.example.org/fr/culture/711
http://history.townarchive.example.org/en/letters/48
https://www.gardenclub.example.net/en/plants/roses.html
https://wiki.railways.example.org/de/strecken/209
https://health.cityclinic.example.org/en/advice/sleep
https://www.mathcircle.example.net/en/problems/77/
https://travel.slowroutes.example.org/es/rutas/61#top
http://education.national-station.example.org/en/756/
https://translation.foundation.example.net/en/332?page=2&ref=x
https://weather.northern-theatre.example.org/fr/414
https://www.another-path.example.org/en/471
""".split()
JUNK_URLS = """
https://www.best-casino-bonus.example.org/en/728
http://m.free-bets-now.example.net/de/216.html
https://cheap-pills-online.example.org/en/680
https://spam-links-farm.example.net/en/12?utm_source=feed
http://win-free-money.example.org/claim/99
https://www.hot-slots-jackpot.example.net/en/play/7
https://fast-payday-loans.example.org/apply?id=3
https://cheap-replica-watches.example.net/shop/55
http://buy-cheap-meds.example.org/fr/176/
https://free-bets-casino.example.org/en/27#top
https://adult-cams-free.example.net/en/4
https://seo-link-farm.example.org/de/links/981
http://crypto-double-profit.example.net/en/join
https://lucky-lottery-winner.example.org/es/33
https://miracle-diet-pills.example.net/en/order/2
https://spam-farm-links.example.org/fr/5
https://free-gift-cards.example.net/en/get?ref=x
http://cheap-bets-tips.example.org/en/64
https://www.casino-free-spins.example.org/de/19
https://pills-without-prescription.example.org/en/8
""".split()


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the path, A-Z as a-z, and the path; both empty without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    rest = F.when(F.locate("://", url) > 0, url.substr(F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), capitals, capitals.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that covers the host and the beginning of the path, or null."""

    def covers(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)

    return F.coalesce(*(F.when(covers(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))))


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, 3 to 5 characters long, marked by where they come from."""

    def of(part: Column, mark: str) -> list[Column]:
        framed = F.concat(F.lit("<"), part, F.lit(">"))
        found = [F.regexp_extract_all(framed, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in (3, 4, 5)]
        return [F.transform(g, lambda x: F.concat(F.lit(mark), x)) for g in found]

    return F.concat(*of(host, "h"), *of(path, "p"))


class UrlModel:
    """Scores URLs by how likely they lead to junk."""

    def __init__(self, labelled: DataFrame, bits: int = 16):
        """``labelled``: url and junk (0 or 1), a small table."""
        self.hashing = HashingTF(inputCol="grams", outputCol="hashed", numFeatures=1 << bits, binary=True)
        data = self.hashing.transform(labelled.select(_grams(*host_and_path("url")).alias("grams"), "junk"))
        self.model = LogisticRegression(
            featuresCol="hashed", labelCol="junk", regParam=0.01, maxIter=50, predictionCol="", rawPredictionCol=""
        ).fit(data.coalesce(1))

    def score(self, df: DataFrame, host: str, path: str) -> DataFrame:
        """``df`` with a column junk_score from 0 to 1."""
        hashed = self.hashing.transform(df.withColumn("grams", _grams(F.col(host), F.col(path))))
        scored = self.model.transform(hashed).withColumn("junk_score", vector_to_array("probability")[1])
        return scored.drop("grams", "hashed", "probability")


def starter_urls(spark: SparkSession) -> DataFrame:
    """The starter table of labelled URLs."""
    return spark.createDataFrame([(u, 0) for u in GOOD_URLS] + [(u, 1) for u in JUNK_URLS], "url string, junk int")


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Allow or block each row's url: by the longest rule that covers it, else by the model.

    A null url, or one without ``://``, has an empty host and path; the model
    judges those too. Other columns are ignored. Returns page_id, host, path,
    rule (null if none), verdict and junk_score.
    """
    host, path = host_and_path("url")
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    scored = UrlModel(labelled).score(parts, "host", "path").withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ""))
    verdict = by_rule.otherwise(F.when(F.col("junk_score") >= 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "junk_score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), starter_urls(spark))
