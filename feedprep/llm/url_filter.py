"""URL filter: hand-kept rules, and a classifier for what they leave open.

A rule names a host and the beginning of a path, such as ``example.com/en/``;
it holds for the host and all its subdomains, and the longest rule that fits a
URL decides. URLs that no rule fits are judged by a logistic regression on
hashed character sequences of host and path, trained from a small table of
labelled URLs.

Everything runs in DataFrame functions and Spark's own machine-learning
library, without Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.session import work_path
from feedprep.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Length of the character sequences, and slots they are hashed to.
SEQUENCE, SLOTS = 3, 1 << 14

#: Labelled URLs that the classifier learns from. They are made up: the hosts
#: stand for the kinds of site that a text crawl wants or does not want.
LABELLED_URLS = """
allow https://www.riverside-library.example/en/opening-hours
allow https://news.harbour-times.example/en/2023/local/bridge-repairs
allow http://blog.anna-bakes.example/de/412.html
allow https://docs.opentools.example/en/reference/strings.html
allow https://www.university-north.example/en/physics/lecture-notes
allow http://museum.example/fr/collections/120
allow https://m.daily-courier.example/es/874
allow https://forum.gardeners.example/en/thread/5521?page=2
allow http://www.townhall.example/de/services/321.html
allow https://wiki.science-club.example/en/photosynthesis
allow http://history.archive.example/en/letters/1871
allow https://the-weather-station.example/en/685
allow https://blog.travel-notes.example/es/533/
allow http://recipes.kitchen.example/fr/814
allow https://health.clinic-info.example/en/vaccines
allow https://www.chess-school.example/de/612
allow http://music.teachers.example/en/scales/853/
allow https://m.train-tables.example/en/25
allow https://essays.magazine.example/en/971.html
allow http://therapy-research.example/en/676
allow https://www.inherited-stories.example/en/148.html
allow https://blog.thinkers.example/fr/65.html
allow https://art.gallery-west.example/es/797
allow http://stone-and-wood.example/en/414
allow http://poetry.example/de/9
allow http://stories.example/en/3
allow https://gardens.example/fr/17
allow https://m.bakery.example/en/450
allow http://printer-manuals.example/es/12
allow https://schools.example/en/77
allow http://blog.teacher.example/de/14
allow https://www.bicycles.example/fr/680
allow http://rivers.example/en/901
allow https://weather.example/de/318
allow http://theatre.example/fr/55
allow https://other-things.example/en/221
allow http://atlas.example/es/83
allow https://www.handmade.example/en/12
allow http://village-news.example/en/61
allow https://parliament.example/en/8
allow http://football.example/de/5
allow https://www.city-maps.example/en/2
allow http://birdsong.example/en/44
allow https://poets-corner.example/en/7
allow http://pottery.example/fr/6
allow https://cinema.example/es/4
allow http://council-minutes.example/en/301
allow https://chemistry.example/de/33
allow http://cats-and-dogs.example/en/9
allow https://m.cycling.example/fr/3
allow http://orchestra.example/en/31
allow https://mountains.example/de/1
allow http://local-government.example/en/18
allow https://spanish-grammar.example/es/9
allow http://castle-tours.example/en/5
allow https://community-centre.example/en/4
allow http://painting.example/fr/2
allow https://planets.example/en/88
block http://cheap-pills-online.example/en/450
block https://www.buy-cheap-viagra.example/order/176
block http://discount-pills.example/fr/680
block https://pharma-pills-cheap.example/en/12
block http://spam-links.example/en/728
block https://link-farm.example/en/77
block http://seo-link-farm.example/de/901
block https://content-farm-spam.example/es/318
block http://casino-bonus-win.example/en/free-spins
block https://www.online-casino-jackpot.example/fr/55
block http://best-poker-bets.example/en/bonus
block https://free-money-loans.example/apply/now
block http://payday-loans-fast.example/en/221
block https://replica-watches-cheap.example/shop/9
block http://xxx-live-cams.example/en/hot
block https://adult-xxx-videos.example/de/14
block http://blog.adult-chat.example/en/533
block http://pills.example/de/8
block http://cheap.example/en/2
block http://spam.example/fr/9
block http://casino.example/en/4
block http://xxx.example/es/6
block http://adult.example/en/7
block http://poker.example/de/1
block http://fast-loans.example/en/5
block http://www.warez.example/fr/3
block http://100-pills.example/de/44
block http://cheap-smokes.example/en/301
block http://cheap-handbags.example/en/31
block http://buy-cheap-followers.example/en/18
block http://hot-singles-xxx.example/chat
block https://win-free-iphone.example/claim?ref=x
block http://crack-keygen-download.example/full/version
block https://torrent-warez-free.example/en/83
block http://click-here-prize.example/winner
block https://miracle-weight-loss-pills.example/en/61
"""


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str


#: Rules of the crawl.
RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2): what follows the first ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_host(url: Column) -> Column:
    return F.translate(url_part(url, 1), UPPER, LOWER)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct of the rule that decides, or null. Of two rules of equal length
    the one with the longer host wins, then the one that blocks."""
    if not rules:
        return F.lit(None).cast("struct<size:int,host_size:int,verdict:string,rule:string>")
    fitting = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(
                F.lit(len(r.host + r.path)).alias("size"),
                F.lit(len(r.host)).alias("host_size"),
                F.lit(r.verdict).alias("verdict"),
                F.lit(r.host + r.path).alias("rule"),
            ),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fitting))


def sequences(text: Column, prefix: str) -> Column:
    """Character sequences of ``text``, its edges marked and all digits alike."""
    marked = F.concat(F.lit("^"), F.translate(text, "123456789", "0" * 9), F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - (SEQUENCE - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(prefix), F.substring(marked, i, F.lit(SEQUENCE))))


def add_sequences(urls: DataFrame, host: str, path: str) -> DataFrame:
    return urls.withColumn("grams", F.concat(sequences(F.col(host), "h"), sequences(F.col(path), "p")))


def train_url_classifier(labelled: DataFrame) -> PipelineModel:
    """Fit on ``labelled`` (url, verdict). Its probability column holds the
    chance that a URL is to be blocked.

    The fitted model is written and read back: a fresh one carries a summary of
    its training, and with it the session, which can't be sent to executors.
    """
    rows = labelled.select(url_host(F.col("url")).alias("host"), url_part(F.col("url"), 2).alias("path"), "verdict")
    rows = add_sequences(rows, "host", "path").withColumn("label", (F.col("verdict") == BLOCK).cast("double"))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=SLOTS, binary=True)
    path = work_path(labelled.sparkSession, "url-model")
    LogisticRegression(regParam=0.02, maxIter=60).fit(hashing.transform(rows)).save(path)
    return PipelineModel([hashing, LogisticRegressionModel.load(path)])


def labelled_urls(spark: SparkSession, table: str = LABELLED_URLS) -> DataFrame:
    """The labelled table as rows (url, verdict)."""
    line = F.split(F.col("line"), " ", 2)
    lines = spark.range(1).select(F.explode(F.split(F.lit(table.strip()), "\n")).alias("line"))
    return lines.select(line[1].alias("url"), line[0].alias("verdict"))


def judge_urls(pages: DataFrame, model: PipelineModel, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Columns page (all columns of a row of ``pages`` as they are), host,
    path, rule (null where none fits) and verdict.

    A URL that is null or has no ``://`` has an empty host and path; no rule
    fits it and the classifier judges the empty text. Repeated rows are judged
    alike. An empty table stays empty.
    """
    parts = pages.select(F.struct("*").alias("page"), url_host(F.col("url")).alias("host"), url_part(F.col("url"), 2).alias("path"))
    judged = model.transform(add_sequences(parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)), "host", "path"))
    learned = F.when(F.col("prediction") == 1.0, BLOCK).otherwise(ALLOW)
    return judged.select("page", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"))


def judge_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Rule and verdict of every page's URL."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, train_url_classifier(labelled_urls(spark))).select("page.page_id", "host", "path", "rule", "verdict")
