"""Mix documents so that the expected tokens of each domain match target weights.

Everything here is DataFrame functions: a classifier learned from labelled rows
gives each document a probability for every domain, and projected gradient
steps fit how often each document should be used.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import reduce
from math import log as ln

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.common import stored

log = logging.getLogger(__name__)

WORD = r"[^\x20\x09-\x0D]+"
#: Characters whose share of a text tells its domain.
SHARES = {
    "german": "[äöüßÄÖÜ]",
    "french": "[èêçàùÈÊÇ]",
    "spanish": "[ñíáúÑÍ]",
    "acute": "[éóÉÓ]",
    "symbols": r"[#*$%&|<>!]",
}
#: Upper edges of the classes of a share.
SHARE_EDGES = (0.0, 0.002, 0.01, 0.025, 0.05, 0.1)
SMOOTHING = 0.5
STEPS = 24
SAVE_EVERY = 4
TOLERANCE = 1e-3
#: A share of all tokens by which a domain may miss its target without notice.
REPORTED_MISS = 0.005
#: How far the total may exceed what the domains' own tokens require, as repeated documents are partly of other domains.
SPARE = 1.25


def _class_of(share: Column) -> Column:
    """1 for a share of zero, and one more for each edge that it exceeds."""
    return sum((F.when(share > e, 1).otherwise(0) for e in SHARE_EDGES), F.lit(1))


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _share_classes() -> dict[str, Column]:
    """The class of each kind of character in `text`."""
    size = F.greatest(F.length(_text()), F.lit(1))
    return {name: _class_of(F.regexp_count(_text(), F.lit(rx)) / size) for name, rx in SHARES.items()}


def _look(classes: Iterable[Column]) -> Column:
    """All classes of a text as one number, of which there are 7 to the power of 5 at most."""
    return reduce(lambda code, c: code * (len(SHARE_EDGES) + 1) + c - 1, classes, F.lit(0))


def text_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, a class for each kind of character) of every document; null texts are empty."""
    text = _text()
    shares = [c.alias(name) for name, c in _share_classes().items()]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_tokens"), *shares)


def domain_posteriors(classes: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Add the probability of each domain, as an array in the order of `domains`.

    `labelled` has doc_id and domain. The classifier is naive Bayes over the
    character classes; its table of counts has one number for each kind,
    class and domain, whatever the input. Rows with other domains or without
    one teach nothing; without any labelled row all domains are equally
    likely.
    """
    wanted = labelled.where(F.col("domain").isin(domains)).select("doc_id", "domain")
    taught = classes.join(wanted, "doc_id")
    kinds = list(SHARES)
    pairs = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).alias("class")) for k in kinds))).alias("p")
    rows = taught.select("domain", pairs).groupBy("domain", "p.kind", "p.class").count().collect()
    seen = {(r["domain"], r["kind"], r["class"]): r["count"] for r in rows}
    sizes = {d: sum(n for (e, k, _), n in seen.items() if (e, k) == (d, kinds[0])) for d in domains}
    n_classes = len(SHARE_EDGES) + 1
    scores = []
    for d in domains:
        score = F.lit(ln((sizes[d] + SMOOTHING) / (sum(sizes.values()) + SMOOTHING * len(domains))))
        for k in kinds:
            table = [ln((seen.get((d, k, c), 0) + SMOOTHING) / (sizes[d] + SMOOTHING * n_classes)) for c in range(1, n_classes + 1)]
            score = score + F.element_at(F.array(*map(F.lit, table)), F.col(k))
        scores.append(score)
    raw = classes.select("doc_id", "n_tokens", _look(map(F.col, kinds)).alias("look"), F.array(*scores).alias("scores"))
    odds = raw.select("doc_id", "n_tokens", "look", F.transform("scores", lambda s: F.exp(s - F.array_max("scores"))).alias("odds"))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    return odds.select("doc_id", "n_tokens", "look", F.transform("odds", lambda x: x / total).alias("posteriors"))


def _tokens_by_domain(rows: DataFrame, rate: str, n_domains: int) -> list[float]:
    used = F.col(rate) * F.col("n_tokens")
    found = rows.agg(*(F.sum(used * F.col("posteriors")[k]).alias(f"d{k}") for k in range(n_domains))).first()
    return [x or 0.0 for x in found]


def fit_rates(rows: DataFrame, weights: list[float], least: float = 0.0) -> DataFrame:
    """Add `rate`, how often each document is to be used, at least `least` times.

    Minimises the squared differences between the expected tokens of the
    domains and their targets, each over the domain's own tokens. So scaled, a
    gradient step of one never overshoots: it moves a rate by the posteriors'
    mean of the relative misses, and then lifts it to `least`. Each step
    starts a little ahead, in the direction of the last one, which needs far
    fewer steps; the fit ends when the misses no longer change, or after 24
    steps. Targets are `weights` of all tokens. If every document must be
    used, the total grows until domains with more than their share fit into
    it, but for a bound. Shares that the fit didn't reach are logged. A step
    reads the rates where they lie and brings one number for each domain to
    the driver; the rates are written out every few steps. Domains without
    tokens are left out.
    """
    at = stored(rows.withColumns({"rate": F.lit(1.0), "ahead": F.lit(1.0)}), "rates")
    own = _tokens_by_domain(at, "rate", len(weights))
    shares = [w / (sum(weights) or 1.0) for w in weights]
    heavy = [k for k, s in enumerate(shares) if least and 0 < s * sum(own) < own[k]]
    last = [float("inf")] * len(own)
    for step in range(STEPS):
        now = _tokens_by_domain(at, "ahead", len(weights)) if step else own
        needed = max([sum(own), *(now[k] / shares[k] for k in heavy)])
        total = min(needed, SPARE * max([sum(own), *(own[k] / shares[k] for k in heavy)]))
        targets = [s * total for s in shares]
        miss = [(n - t) / o if o else 0.0 for n, t, o in zip(now, targets, own, strict=True)]
        if max((abs(m - n) for m, n in zip(miss, last, strict=True)), default=0.0) < TOLERANCE:
            break
        last = miss
        change = sum((F.col("posteriors")[k] * F.lit(m) for k, m in enumerate(miss)), F.lit(0.0))
        at = at.withColumn("next", F.greatest(F.lit(float(least)), F.col("ahead") - change))
        ahead = F.col("next") + F.lit(step / (step + 3)) * (F.col("next") - F.col("rate"))
        at = at.select(*rows.columns, F.col("next").alias("rate"), ahead.alias("ahead"))
        if step % SAVE_EVERY == SAVE_EVERY - 1:
            at = stored(at, "rates")
    found = _tokens_by_domain(at, "rate", len(weights))
    reached = [n / (sum(found) or 1.0) for n in found]
    if sum(own) and max(abs(r - s) for r, s in zip(reached, shares, strict=True)) > REPORTED_MISS:
        log.warning("shares of tokens reached: %s; asked for: %s", [round(r, 4) for r in reached], [round(s, 4) for s in shares])
    return at.drop("ahead")


def document_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least: float = 0.0) -> DataFrame:
    """(doc_id, n_tokens, look, posteriors, rate) of every row of `docs`, for target weights by domain.

    Repeated rows get equal rates. Empty texts have no tokens and so no effect
    on the totals; they get a rate like others of their domain. `look` numbers
    the classes of a text, on which its posteriors and rate depend alone.
    """
    classes = stored(text_classes(docs), "text-classes")
    return fit_rates(domain_posteriors(classes, labelled, list(targets)), list(targets.values()), least)


def use_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each document by its rate, all columns unchanged.

    The whole part of a rate is certain; a hash of the id decides the rest, so
    that reruns agree. Documents of one look have one rate, so a table of at
    most 16,807 rates is sent to the documents and no text is moved.
    """
    table = rates.groupBy("look").agg(F.max("rate").alias("rate"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), _look(_share_classes().values()).alias("look"))
    rows = rows.join(F.broadcast(table), "look")
    chance = F.pmod(F.xxhash64("doc.doc_id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    times = F.floor("rate") + F.when(chance < F.col("rate") - F.floor("rate"), 1).otherwise(0)
    return rows.select("doc", F.explode(F.array_repeat(F.lit(0), times.cast("int"))).alias("copy")).select("doc.*")
