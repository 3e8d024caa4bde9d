"""Quality classifier: text evidence combined with what a site's other texts suggest.

1. Evidence. A logistic regression over a few shape measures and a lexicon of
   telling words gives each text's log odds of being unwanted (low quality or
   toxic). It is fitted on a bounded sample of labelled documents: the lexicon on
   one half, the regression on the other. Words tell by low-quality or by toxic
   texts alone, so that neither kind is lost where the other is far more frequent.
2. Sites. Mean probabilities of all documents are grouped by host and by path
   within the host. Each host's rate is shrunk toward the global rate, and each
   path's toward its host's, the more the fewer documents it has. How strongly is
   estimated from the spread between sites (empirical Bayes, method of moments).
3. Verdict. A document's log odds move by the difference between its path's log
   odds and the global ones. It is unwanted above even odds.

Null and empty texts have neutral shape and no words and are judged alike. Null
hosts and paths are sites of their own. Without labels of both kinds nothing is
known, and every document is kept. Repeated labels count once, the worse one.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editstream.llm.common import fresh_name, plain_words, written

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Evidence:
    """What the sample taught: word weights, regression weights and its share of unwanted texts."""

    lexicon: dict[bytes, float]
    weights: tuple[float, ...] = ()
    intercept: float = -20.0

    def log_odds(self, text: bytes | None) -> float:
        if not self.weights:
            return self.intercept
        return self.intercept + sum(w * x for w, x in zip(self.weights, features(text, self.lexicon), strict=True))


def features(text: bytes | None, lexicon: dict[bytes, float]) -> list[float]:
    """Shares of shouted, repeated, exclaimed and marked words, short length, and lexicon hits."""
    text = text or b""
    words = text.split()
    n = max(len(words), 1)
    found = sorted((lexicon[w] for w in set(plain_words(text)) & lexicon.keys()), reverse=True)
    shares = (
        sum(map(bytes.isupper, words)) / n,
        sum(map(eq, words, words[1:])) / n,
        text.count(b"!") / n,
        sum(text.count(c) for c in SYMBOLS) / n,
    )
    # A root tells a few from none; shares over one say no more than one.
    return [math.sqrt(min(x, 1.0)) for x in shares] + [1 / n, sum(found[:3])]


def learn_lexicon(docs: DataFrame, least: int = 5, share: float = 0.007, size: int = 5000) -> dict[bytes, float]:
    """Words of ``docs(text, kind)`` in far more texts of an unwanted kind than wanted ones, with their log odds.

    Kinds are 0 for wanted, 1 for low-quality and 2 for toxic texts. A word must be in
    ``least`` texts of one unwanted kind and in a ``share`` of them, so that rare words
    which only happened to be there don't count.
    """
    names = ["n0", "n1", "n2"]

    def count(batches):
        for batch in batches:
            counts = [Counter() for _ in names]
            for text, kind in zip(batch["text"].cast(pa.binary()), batch["kind"], strict=True):
                counts[kind.as_py()].update(set(plain_words(text.as_py())))
            words = list(set().union(*counts))
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *[pa.array([c[w] for w in words], pa.int64()) for c in counts]], ["word", *names])

    texts = docs.agg(*[F.count(F.when(F.col("kind") == k, 1)) for k in range(len(names))]).first()
    words = docs.mapInArrow(count, "word binary, n0 bigint, n1 bigint, n2 bigint").groupBy("word").agg(*[F.sum(n).alias(n) for n in names])
    rates = [F.log((F.col(n) + 0.5) / (total + 1)) for n, total in zip(names, texts, strict=True)]
    odds = F.greatest(*[F.when(F.col(names[k]) >= max(least, share * texts[k]), rates[k] - rates[0]) for k in (1, 2)])
    telling = words.withColumn("odds", odds).where(F.col("odds") > math.log(10))
    return {bytes(r.word): r.odds for r in telling.orderBy(F.desc("odds"), "word").limit(size).collect()}


def fit_evidence(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: int = 20_000) -> Evidence:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has the document id, ``bad``, 1 for unwanted documents, and ``toxic``, 1 for the toxic ones among them.
    """
    known = labels.where(F.col(doc_id).isNotNull() & F.col("bad").isNotNull()).groupBy(F.col(doc_id).alias("id_")).agg(F.max(F.col("bad") + F.col("toxic")).cast("int").alias("kind"))
    known = known.orderBy(F.xxhash64("id_"), "id_").limit(sample)  # small enough to broadcast at any size of the corpus
    chosen = docs.select(F.col(doc_id).alias("id_"), F.col(text).alias("text")).join(F.broadcast(known), "id_")
    chosen = written(chosen.withColumn("bad", (F.col("kind") > 0).cast("int")).withColumn("half", F.pmod(F.xxhash64("id_", F.lit("half")), F.lit(2))), "quality-sample")
    if chosen.groupBy("half", "bad").count().count() < 4:
        return Evidence({})
    lexicon = learn_lexicon(chosen.where("half = 0").select("text", "kind"))
    measured = F.arrow_udf(lambda texts: pa.array([features(t.as_py(), lexicon) for t in texts.cast(pa.binary())], pa.list_(pa.float64())), "array<double>")
    rows = written(chosen.where("half = 1").select(measured("text").alias("x"), F.col("bad").cast("double").alias("label")), "quality-features")
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(rows.select(array_to_vector("x").alias("features"), "label"))
    return Evidence(lexicon, tuple(float(w) for w in model.coefficients), float(model.intercept))


def evidence(model: Evidence, text: Column) -> Column:
    """Log odds of each text being unwanted."""
    run = F.arrow_udf(lambda texts: pa.array(np.array([model.log_odds(t.as_py()) for t in texts.cast(pa.binary())], float)), "double")
    return run.asNondeterministic()(text)  # so that no filter makes it run twice


def _strength(spread: float, within: float, groups: int, rows: float, squares: float) -> float:
    """Documents that the prior counts for, by the spread of rates beyond chance."""
    between = max(0.0, (spread - max(groups - 1, 0) * within) / max(rows - squares / max(rows, 1.0), 1.0))
    return min(max(within / between - 1, 1.0), 1e6) if between else 1e6


def site_rates(scored: DataFrame) -> tuple[DataFrame, float]:
    """Shrunken rates per ``host, path`` of ``scored(host, path, p)``, and the global rate.

    With every rate come the sums and strengths that it is made of.
    """
    paths = written(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("bad")), "quality-sites")
    rows, bad = paths.agg(F.sum("n"), F.sum("bad")).first()
    rate = min(max((bad or 0) / max(rows or 0, 1), 1e-6), 1 - 1e-6)

    def spread(sites: DataFrame, n: str, rate_: Column, center: Column) -> float:
        found = sites.agg(F.sum(F.col(n) * (rate_ - center) ** 2), F.count("*"), F.sum(n), F.sum(F.col(n).cast("double") ** 2)).first()
        return _strength(found[0] or 0.0, rate * (1 - rate), found[1], found[2] or 0.0, found[3] or 0.0)

    hosts = paths.groupBy(F.col("host").alias("of")).agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
    strength = spread(hosts, "host_n", F.col("host_bad") / F.col("host_n"), F.lit(rate))
    hosts = hosts.withColumn("host_strength", F.lit(strength)).withColumn("host_rate", _shrunken("host_bad", "host_n", strength, F.lit(rate)))
    both = paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of")
    strength = spread(both, "n", F.col("bad") / F.col("n"), F.col("host_rate"))
    return written(both.withColumn("strength", F.lit(strength)).withColumn("rate", _shrunken("bad", "n", strength, F.col("host_rate"))), "quality-rates"), rate


def _shrunken(bad: str | Column, n: str | Column, strength: float | Column, prior: Column) -> Column:
    """A site's rate, moved toward that of the level above."""
    bad, n = (F.col(c) if isinstance(c, str) else c for c in (bad, n))
    return (F.greatest(bad, F.lit(0.0)) + strength * prior) / (n + strength)


def classify(docs: DataFrame, model: Evidence, host: str = "source", path: str = "lang", text: str = "text", out: str = "log_odds") -> DataFrame:
    """``docs`` with ``out``: log odds of being unwanted, given the text and the other documents of its site.

    A document's own share is left out of the rates of its path and host, so that its
    evidence counts once; one that is alone on its site is judged by its text. Texts are
    scored once, and the scored documents kept in the shared folder.
    """
    scored = written(docs.withColumn(out, evidence(model, F.col(text))), "quality-scores")
    p = 1 / (1 + F.exp(-F.col(out)))
    sites, rate = site_rates(scored.select(F.col(host).alias("host"), F.col(path).alias("path"), p.alias("p")))
    site = fresh_name(scored, "site_")
    sites = sites.select(F.struct("*").alias(site))
    joined = scored.join(sites, F.col(host).eqNullSafe(F.col(site)["host"]) & F.col(path).eqNullSafe(F.col(site)["path"]), "left")
    of = F.col(site)
    others = _shrunken(of["host_bad"] - p, of["host_n"] - 1, of["host_strength"], F.lit(rate))
    own = F.least(_shrunken(of["bad"] - p, of["n"] - 1, of["strength"], others), F.lit(1 - 1e-9))
    return joined.withColumn(out, F.col(out) + F.log(own / (1 - own)) - math.log(rate / (1 - rate))).drop(site)


def unwanted_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, bad, toxic`` from labels of quality and toxicity."""
    return labels.select("doc_id", F.greatest(1 - F.col("quality"), F.col("toxic")).alias("bad"), F.coalesce("toxic", F.lit(0)).alias("toxic"))


def keep_wanted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that are unwanted at more than even odds."""
    out = fresh_name(docs, "log_odds")
    return classify(docs, fit_evidence(docs, unwanted_labels(labels)), out=out).where(F.col(out) <= 0).drop(out)


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: log odds of being unwanted and whether it is kept."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source", "lang")
    model = fit_evidence(docs, unwanted_labels(spark.read.parquet(f"{tables}/labels.parquet")))
    return classify(docs, model).select("doc_id", "source", "lang", "log_odds", (F.col("log_odds") <= 0).alias("kept"))
