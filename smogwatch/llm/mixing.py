"""Mixing documents so that the domains' shares of all tokens match targets.

A naive Bayes classifier, learned from a labelled table, gives each document its share in each
domain. Projected gradient steps then find a nonnegative rate for each document such that the
expected tokens of every domain match: the documents' rates stay with the documents, and only one
total per domain goes to the driver in each step. Only built-in functions run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.language import sample_per_label
from smogwatch.llm.storage import cut

_ALWAYS = ""  # a term that every document has; it carries what the absence of all others says


_TELLING = 40.0  # chance gives hardly any of a million terms such a distance
_RATIO = 4.0  # a term is so many times as frequent in one domain as in another; weaker ones mostly tell a text's length


def _words(text: str) -> Column:
    return F.split(F.lower(_body(text)), r"[^\p{L}]+")


def _shapes(text: str) -> Column:
    """What stands between white space, with letters and digits as ``x``: the shapes of marked words, such as ``x!!``."""
    return F.split(F.regexp_replace(_body(text), r"[\p{L}\p{N}]+", "x"), r"\s+")


def _body(text: str) -> Column:
    return F.trim(F.coalesce(F.col(text), F.lit("")))


def _terms(words: Column, shapes: Column) -> Column:
    return F.concat(F.array(F.lit(_ALWAYS)), words, shapes)


def fit_domains(labelled: DataFrame, domains: list[str], text: str = "text", domain: str = "domain",
                max_texts: int = 4_000, max_terms: int = 200, min_share: float = 0.03) -> DataFrame:
    """``(term, w0, w1, ...)``: what each of the most telling terms adds to each domain's log likelihood.

    Learned from about ``max_texts`` different texts of each domain.
    A term has to occur in ``min_share`` of a domain's texts, so that the words of a few alike ones don't count.
    Domains without texts get no share of any document, unless all have none.
    """
    rows = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(domain).alias("domain"))
    sample = sample_per_label(rows.where(F.col("domain").isin(domains)), "domain", F.col("text"), max_texts).distinct()
    seen = cut(sample.select("domain", F.explode(F.array_distinct(_terms(_words("text"), _shapes("text")))).alias("term")).groupBy("term").pivot("domain", domains).count())
    counts = [F.coalesce(F.col(f"`{d}`"), F.lit(0)) for d in domains]
    texts = seen.where(F.col("term") == _ALWAYS).select(*counts).first() or [0] * len(domains)
    n, totals = reduce(add, counts), [F.lit(t) for t in texts]
    # How far the term's counts are from those expected if it told nothing (chi-squared).
    unlike = reduce(add, [F.coalesce(F.try_divide((c - n * t / max(sum(texts), 1)) ** 2, n * t / max(sum(texts), 1)), F.lit(0.0))
                          for c, t in zip(counts, totals)])
    common = F.greatest(*[F.try_divide(c, t) for c, t in zip(counts, totals)], F.lit(0.0))
    shares = [(c + 0.5) / (t + 1.0) for c, t in zip(counts, totals)]
    found = seen.select("term", unlike.alias("unlike"), common.alias("common"), *[s.alias(f"p{i}") for i, s in enumerate(shares)])
    p = [F.col(f"p{i}") for i in range(len(domains))]
    known = [q for q, t in zip(p, texts) if t]
    telling = ((F.col("term") != _ALWAYS) & (F.col("unlike") > _TELLING) & (F.col("common") >= min_share)
               & (F.greatest(*known, F.lit(0.0), F.lit(0.0)) > _RATIO * F.least(*known, F.lit(1.0), F.lit(1.0))))
    top = cut(found.where(telling).orderBy(F.desc("unlike"), "term").limit(max_terms))
    present = top.select("term", *[F.log(q / (1 - q)).alias(f"w{i}") for i, q in enumerate(p)])
    prior = lambda t: F.log(F.lit(t + 0.5)) if t or not any(texts) else F.lit(float("-inf"))
    # Without any telling term a text has the labelled texts' own shares.
    absent = top.agg(*[(F.coalesce(F.sum(F.log(1 - q)), F.lit(0.0)) + prior(t)).alias(f"w{i}")
                       for i, (q, t) in enumerate(zip(p, texts))])
    return present.unionByName(absent.withColumn("term", F.lit(_ALWAYS)))


def domain_shares(docs: DataFrame, weights: DataFrame, n_domains: int, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, p0, p1, ...)``: words of each document and its posterior share in each domain."""
    known = F.array(*[F.lit(row["term"]) for row in weights.select("term").collect()])  # at most max_terms
    # Only known terms are unfolded, and no list is empty: for explode() Spark would filter by size, splitting each text
    # twice. The shapes are as many as the words between white space.
    found = (docs.select(F.col(doc_id).alias("doc_id"), _words(text).alias("words"), _shapes(text).alias("shapes"))
             .select("doc_id", F.size("shapes").alias("n"), F.array_intersect(_terms(F.col("words"), F.col("shapes")), known).alias("terms"))
             .select("doc_id", "n", F.explode_outer("terms").alias("term"))
             .join(F.broadcast(weights), "term"))  # at most max_terms rows
    scores = found.groupBy("doc_id").agg(F.sum(F.when(F.col("term") == _ALWAYS, F.col("n"))).alias("n_tokens"),
                                         *[F.sum(f"w{i}").alias(f"s{i}") for i in range(n_domains)])
    odds = [reduce(add, [F.exp(F.least(F.lit(500.0), F.col(f"s{j}") - F.col(f"s{i}"))) for j in range(n_domains)])
            for i in range(n_domains)]
    return scores.select("doc_id", "n_tokens", *[F.when(F.col(f"s{i}") == float("-inf"), 0.0).otherwise(1 / o).alias(f"p{i}")
                                                 for i, o in enumerate(odds)])


def mixing_rates(shares: DataFrame, targets: list[float], repeat: bool = True, tolerance: float = 1e-4,
                 max_steps: int = 60) -> DataFrame:
    """``shares`` with ``rate``: how often each document should occur, 1 being once.

    Minimises the squared distance of the domains' expected tokens from their targets, each scaled by
    the tokens that the domain has. With ``repeat`` the mix is as large as the corpus; without it, as
    large as it can be while no domain needs more tokens than it has. Domains without tokens are left out.
    """
    shares = cut(shares)
    p = _domains(targets)
    have = _tokens(shares, F.lit(1.0), p)
    weight = sum(t for t, h in zip(targets, have) if h > 0) or 1.0
    share = [t / weight if h > 0 else 0.0 for t, h in zip(targets, have)]
    size = sum(have) if repeat else min((h / t for t, h in zip(share, have) if t > 0), default=0.0)
    rate = _fitted_rate(shares, p, have, lambda now: [x - t * size for x, t in zip(now, share)], tolerance * size, max_steps,
                        lambda rate: F.greatest(F.lit(0.0), rate))
    return shares.withColumn("rate", rate)


def thinning_rates(shares: DataFrame, targets: list[float], whole: int, tolerance: float = 1e-4, max_steps: int = 60) -> DataFrame:
    """``shares`` with ``rate``: 1 for documents that are likeliest of the domain numbered ``whole``, at most 1 for the others.

    The others' rates are fitted by the same steps as in ``mixing_rates``, so that the expected tokens of each domain are
    at most its target for each token of ``whole``. A domain that has less needs no thinning. In doubt a document stays.
    """
    shares = cut(shares)
    p = _domains(targets)
    have = _tokens(shares, F.lit(1.0), p)

    def beyond(now: list[float]) -> list[float]:
        size = now[whole] / targets[whole]
        return [0.0 if i == whole else x - min(h, t * size) for i, (x, h, t) in enumerate(zip(now, have, targets))]

    stays = p[whole] >= F.greatest(*p, F.lit(0.0))
    rate = _fitted_rate(shares, p, have, beyond, tolerance * have[whole], max_steps,
                        lambda rate: F.when(stays, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), rate))))
    return shares.withColumn("rate", rate)


def _domains(targets: list[float]) -> list[Column]:
    return [F.col(f"p{i}") for i in range(len(targets))]


def _tokens(shares: DataFrame, rate: Column, p: list[Column]) -> list[float]:
    """The expected tokens of each domain when documents occur at ``rate``."""
    return [x or 0.0 for x in shares.agg(*[F.sum(rate * F.col("n_tokens") * q) for q in p]).first()]


def _fitted_rate(shares: DataFrame, p: list[Column], have: list[float], beyond: Callable[[list[float]], list[float]],
                 tolerance: float, max_steps: int, allowed: Callable[[Column], Column]) -> Column:
    """The rate after gradient steps, each projected by ``allowed``, until no domain is ``beyond`` its goal or none moves."""
    steps: list[list[float]] = []
    rate, now, before = F.lit(1.0), have, None
    while (len(steps) < max_steps and any(abs(x) > tolerance for x in beyond(now))
           and (before is None or any(abs(x - y) > tolerance / 100 for x, y in zip(now, before)))):
        steps.append([x / h if h > 0 else 0.0 for x, h in zip(beyond(now), have)])
        taken = F.array(*[F.array(*map(F.lit, step)) for step in steps])
        rate = F.aggregate(taken, F.lit(1.0), lambda r, step: allowed(r - reduce(add, [q * step[i] for i, q in enumerate(p)])))
        before, now = now, _tokens(shares, rate, p)
    return rate


def copies(rate: str, doc_id: str) -> Column:
    """How often to take a document: its rate, rounded up or down by a hash of its id so that means hold."""
    chance = F.pmod(F.xxhash64(F.col(doc_id), F.lit("mix")), F.lit(1 << 30)) / F.lit(1 << 30)
    return F.floor(F.col(rate) + chance).cast("int")


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], doc_id: str = "doc_id", text: str = "text",
        repeat: bool = True, whole: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, one share for each domain, rate, copies)`` for each document id.

    ``labelled`` has ``text`` and ``domain``. Rows that repeat an id count as one document of their
    joint length, as do those without one. NULL and empty texts have one token and even shares.
    With ``whole``, that domain's documents all stay, once, and the others are thinned to at most their targets.
    """
    domains = list(targets)
    shares = domain_shares(docs, fit_domains(labelled, domains), len(domains), doc_id, text)
    rates = (mixing_rates(shares, list(targets.values()), repeat) if whole is None
             else thinning_rates(shares, list(targets.values()), domains.index(whole)))
    return rates.select(F.col("doc_id").alias(doc_id), "n_tokens", *[F.col(f"p{i}").alias(d) for i, d in enumerate(domains)],
                        "rate", copies("rate", "doc_id").alias("copies"))
