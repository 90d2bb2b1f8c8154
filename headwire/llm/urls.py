"""Allowing and blocking urls by rules, and by a model of host and path where no rule fits.

The model is a logistic regression over hashed character n-grams, trained
from a small table of labelled urls.  The table is an argument; the one given
here is a start.
"""

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
GRAMS = (3, 4, 5)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Made-up urls for training: unwanted kinds of site, then ordinary ones.
BLOCKED_EXAMPLES = """
http://casino-royal.example.com/en/play          https://www.online-casino.example.net/bonus      http://casino-spins.example.org/slots
https://poker-bets.example.com/en/1              http://free-bets.example.org/odds                https://www.sports-betting.example.net/es/tips
http://lucky-jackpot.example.com/win             https://win-cash.example.org/en/jackpot          http://slots-win.example.net/free-spins
https://adult-chat.example.com/cams              http://www.adult-video.example.net/xxx           https://xxx-cams.example.org/en/live
http://porn-tube.example.com/videos              https://sex-dates.example.net/adult              http://hot-x.example.org/adult-pics
https://cheap-pills.example.net/order            http://www.cheap-meds.example.com/viagra         https://pills-online.example.org/en/cheap
http://viagra-shop.example.net/buy               https://weight-loss-pills.example.com/offer      http://spam-links.example.org/seo
https://www.link-farm.example.net/backlinks      http://spam-blog.example.com/en/5                https://seo-farm.example.org/spam
http://free-money.example.net/claim              https://payday-loans.example.com/fast-cash       http://fake-watches.example.org/replica
https://warez-crack.example.net/keygen           http://torrent-free.example.com/cracked          https://click-bait.example.org/prize
""".split()
ALLOWED_EXAMPLES = """
http://www.city-news.example.com/en/politics     https://blog.gardening.example.net/2021/roses    http://physics.university.example.org/papers
https://www.library.example.com/catalogue/812    http://m.weather.example.net/en/today            https://docs.software.example.org/guide/install
http://recipes.example.com/bread                 https://www.museum.example.net/fr/exhibitions    http://history.example.org/articles/rome
https://blog.travel.example.com/es/lisboa        http://www.school.example.net/timetable          https://health.ministry.example.org/en/vaccines
http://forum.cycling.example.com/threads/99      https://www.theatre.example.net/programme        http://m.football.example.org/de/ergebnisse
https://encyclopedia.example.com/wiki/Tree       http://www.orchestra.example.net/concerts        https://news.science.example.org/en/4471.html
http://blog.painting.example.com/en/watercolour  https://www.courier.example.net/world/311        http://council.example.org/en/planning
https://maps.example.com/fr/paris                http://www.books.example.net/reviews/10          https://botany.example.org/species/1203
http://railway.example.com/de/fahrplan           https://www.hospital.example.net/es/contacto     http://blog.astronomy.example.org/en/comets
https://m.chess.example.com/fr/parties           http://archive.example.net/en/letters.html       https://www.farming.example.org/en/soil
""".split()


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def rule_for(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (``domain/path``) that the url falls under: that host or below it, path begun alike."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        under = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(under & path.startswith(slash + rest), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _features(host: str, path: str) -> np.ndarray:
    """Hashed n-grams of the host, and of the path, each once."""
    found = {crc32(f"{part}{text[i:i + n]}".encode("utf-8", "replace")) % FEATURES
             for part, text in (("h", f"^{host}$"), ("p", f"^{path}$")) for n in GRAMS for i in range(len(text) - n + 1)}
    return np.fromiter(found, np.int64, len(found))


def _split(url: str) -> tuple[str, str]:
    host, slash, path = url.partition("://")[2].partition("/")
    return host, slash + path


def train(urls: list[str], unwanted: list[bool], *, rounds: int = 300, rate: float = 0.5, shrink: float = 1e-3) -> np.ndarray:
    """Weights of the n-grams, and last the constant, by gradient descent."""
    x = np.zeros((len(urls), FEATURES + 1))
    for row, url in zip(x, urls):
        seen = _features(*_split(url))
        row[seen] = 1 / np.sqrt(len(seen) or 1)
        row[-1] = 1
    y = np.array(unwanted, float)
    weights = np.zeros(FEATURES + 1)
    for _ in range(rounds):
        weights -= rate * (x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / max(len(y), 1) * 10 + shrink * weights)
    return weights


def held_out_accuracy(labelled: list[tuple[str, bool]], *, folds: int = 10) -> dict[bool, float]:
    """The share of unwanted (True) and of ordinary urls (False) that a model of the other folds judges right."""
    right = {True: [], False: []}
    for fold in range(folds):
        weights = train(*zip(*[row for i, row in enumerate(labelled) if i % folds != fold]))
        for url, unwanted in labelled[fold::folds]:
            right[unwanted].append((_chance(weights, *_split(url)) >= 0.5) == unwanted)
    return {unwanted: float(np.mean(results)) for unwanted, results in right.items()}


def _chance(weights: np.ndarray, host: str, path: str) -> float:
    seen = _features(host, path)
    return float(1 / (1 + np.exp(-(weights[seen].sum() / np.sqrt(len(seen) or 1) + weights[-1]))))


#: Labelled urls to learn from when there is no better table: the url, and whether it is unwanted.
LABELLED_URLS = [(url, True) for url in BLOCKED_EXAMPLES] + [(url, False) for url in ALLOWED_EXAMPLES]


def url_verdicts(pages: DataFrame, rules: dict[str, str], labelled: list[tuple[str, bool]] = LABELLED_URLS) -> DataFrame:
    """``page_id, host, path, rule, chance, verdict`` for every row.

    ``rules`` maps ``domain/path`` to ``allow`` or ``block``; the longest that
    fits decides, and ``chance`` is NULL.  Other urls are blocked when the
    ``chance`` that they are unwanted, by a model of the ``labelled`` urls, is
    one half or more.  A NULL url, or one without ``://``, has an empty host
    and path and is judged by the model like any other.  An empty table gives
    an empty result; other columns aren't used.
    """
    weights = train(*zip(*labelled))

    def chances(batches):
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("host", "path", "rule"))
            values = [None if rule is not None else _chance(weights, host, path) for host, path, rule in zip(*columns)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.float64())], names=[*batch.schema.names, "chance"])

    judged = (pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
              .withColumn("rule", rule_for(F.col("host"), F.col("path"), list(rules)))
              .mapInArrow(chances, "page_id long, host string, path string, rule string, chance double"))
    by_rule = F.coalesce(*[F.when(F.col("rule") == k, v) for k, v in rules.items()], F.when(F.col("chance") >= 0.5, "block").otherwise("allow"))
    return judged.select("*", by_rule.alias("verdict"))
