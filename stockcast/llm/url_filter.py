"""URL filter: host and path rules first, then the ratio of two character models.

URLs that a rule accepts or rejects are the training text of two smoothed Markov
models of variable order over all characters, but for the case of A-Z. A URL without a
rule is judged by the difference of its log-likelihoods, divided by its length, against a
threshold calibrated on labelled URLs that the models did not see. Counting and
scoring use built-in functions only. The model is a table with one row for each distinct
run of ``order + 1`` characters, so it grows with the URLs and is joined, never collected.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage
from .native import let, unused

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Log-likelihood ratios are summed as whole numbers of this unit, so that the sum does not
#: depend on the order of its terms.
UNIT = 2.0**-32


class Rule(NamedTuple):
    """``pattern`` is a host, which stands for its subdomains too, and the start of a path."""

    verdict: str
    pattern: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return self.pattern[len(self.host):]


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased;
    empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substr(url, start + 3)).otherwise("")


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The fitting rule with the longest pattern, as a struct, or null."""
    chosen = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.pattern)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.pattern).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _grams(url: Column, order: int) -> Column:
    """Each character of the URL, and a blank for its end, with the ``order`` characters
    before it; blanks stand before the first."""
    padded = F.concat(F.lit(" " * order), F.translate(url, UPPER, UPPER.lower()), F.lit(" "))
    places = lambda c: F.sequence(F.lit(1), F.size(c) - order)
    return let(F.split(padded, ""), lambda c: F.transform(places(c), lambda i: F.array_join(F.slice(c, i, order + 1), "")))


def _model(counts: DataFrame, order: int, min_context: int) -> DataFrame:
    """``gram`` and ``ratio``, the log-probability of its last character under the accepted
    model less that under the rejected one in ``UNIT``, for every gram of ``counts``, which
    also lists those to be scored only.

    Witten-Bell smoothing mixes each order with the next shorter one; a context seen
    fewer than ``min_context`` times is left out, which makes the order variable."""
    sides = ("accepted", "rejected")
    ends = F.transform(F.sequence(F.lit(1), F.lit(order + 1)), lambda n: F.struct(n.alias("n"), F.right("gram", n).alias("gram")))
    seen = counts.select(F.explode(ends).alias("end"), *sides).groupBy("end.n", "end.gram").agg(*(F.sum(s).alias(s) for s in sides))
    alike = Window.partitionBy("n", F.expr("left(gram, n - 1)"))
    seen = seen.select(
        "*",
        *(F.sum(s).over(alike).alias(f"n_{s}") for s in sides),
        *(F.count_if(F.col(s) > 0).over(alike).alias(f"kinds_{s}") for s in sides),
    )
    seen = stage(seen, "url-contexts")

    def mixed(s: str) -> Column:
        total = F.col(f"n_{s}") + F.col(f"kinds_{s}")
        return F.when(F.col(f"n_{s}") >= min_context, (F.col(s) + F.col(f"kinds_{s}") * F.col(f"p_{s}")) / total).otherwise(F.col(f"p_{s}"))

    table = seen.where("n = 1").select("*", *(F.lit(1.0 / 256).alias(f"p_{s}") for s in sides))
    for n in range(1, order + 2):
        if n > 1:
            table = seen.where(F.col("n") == n).withColumn("tail", F.right("gram", F.lit(n - 1))).join(table, "tail")
        table = table.select(F.col("gram").alias("tail"), *(mixed(s).alias(f"p_{s}") for s in sides))
    ratio = F.round((F.ln("p_accepted") - F.ln("p_rejected")) / UNIT).cast("long")
    return table.select(F.col("tail").alias("gram"), ratio.alias("ratio"))


def url_filter(
    pages: DataFrame, rules: list[Rule], url: str = "url", order: int = 7, min_context: int = 8, held_back: int = 5
) -> DataFrame:
    """Judge every row's URL; adds ``host``, ``path``, ``rule``, ``ratio`` and ``verdict``.

    ``rule`` is the longest fitting pattern and decides the ``verdict`` (``allow`` or
    ``block``) where there is one. Elsewhere the models decide, trained on the
    rule-judged URLs but for one in ``held_back`` (by hash), which set the threshold
    between the two classes' mean ratios, weighted by their spread. Null URLs, and URLs without
    ``://``, have an empty host and path and are scored as they stand (null as empty).
    Without training URLs of both kinds every ratio is 0 and the verdict is ``allow``.
    Repeated rows get equal verdicts; columns of the same names are replaced."""
    address = F.coalesce(F.col(url), F.lit(""))
    given = longest_rule(rules, host_of(F.col("address")), path_of(F.col("address")))["verdict"]
    addresses = pages.groupBy(address.alias("address")).agg(F.count("*").alias("rows")).withColumn("given", given)
    addresses = stage(addresses.withColumn("number", F.monotonically_increasing_id()), "url-addresses")
    apart = F.pmod(F.xxhash64("address"), F.lit(held_back)) == 0

    grams = addresses.select("number", "rows", "given", apart.alias("apart"), F.explode(_grams(F.col("address"), order)).alias("gram"))
    rows_of = lambda verdict: F.sum(F.when((F.col("given") == verdict) & ~F.col("apart"), F.col("rows")).otherwise(0))
    counts = stage(grams.groupBy("gram").agg(rows_of("allow").alias("accepted"), rows_of("block").alias("rejected")), "url-grams")
    kinds = counts.agg(F.max("accepted").alias("accepted"), F.max("rejected").alias("rejected")).first()
    model = stage(_model(counts, order, min_context), "url-model") if kinds["accepted"] and kinds["rejected"] else counts.select("gram", F.lit(0).alias("ratio"))
    mean = F.sum("ratio") * UNIT / F.count("*")
    ratios = grams.select("number", "gram").join(model, "gram").groupBy("number").agg(mean.alias("ratio"))
    scored = stage(addresses.join(ratios, "number"), "url-ratios")

    n, total = F.sum("rows"), F.sum(F.col("rows") * F.col("ratio"))
    labelled = scored.where(F.col("given").isNotNull() & apart)
    means = labelled.groupBy("given").agg(n.alias("n"), (total / n).alias("mean"))
    off = F.sum(F.col("rows") * (F.col("ratio") - F.col("mean")) ** 2)
    spread = labelled.join(means, "given").groupBy("given", "n", "mean").agg(F.sqrt(off / F.greatest(F.col("n") - 1, F.lit(1))).alias("sd"))
    found = {r["given"]: r for r in spread.collect()}
    threshold = 0.0
    if len(found) == 2:
        yes, no = found["allow"], found["block"]
        weight = yes["sd"] + no["sd"]
        threshold = (yes["mean"] * no["sd"] + no["mean"] * yes["sd"]) / weight if weight else (yes["mean"] + no["mean"]) / 2

    own, of = unused(pages, "_rule"), unused(pages, "_address")
    parts = pages.withColumns({"host": host_of(address), "path": path_of(address), of: address})
    judged = parts.withColumn(own, longest_rule(rules, F.col("host"), F.col("path"))).drop("ratio")
    return (
        judged.join(scored.select(F.col("address").alias(of), "ratio"), of)
        .withColumns(
            {
                "rule": F.col(own)["rule"],
                "verdict": F.coalesce(F.col(own)["verdict"], F.when(F.col("ratio") >= threshold, "allow").otherwise("block")),
            }
        )
        .drop(own, of)
    )
