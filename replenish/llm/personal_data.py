"""Finds personal data in texts: by format, and by the words around it.

Strict formats find most e-mail addresses, IP addresses, card and telephone
numbers. These seeds show between which words such data stand ("call ...", "phone no
...", "... is my number"). Such a pattern, the one or two words before or the word after,
and the looser candidates that it meets form a graph: a pattern is as reliable as the share
of its candidates that are known, and a candidate as credible as the most reliable of its
other patterns, so that no pattern vouches for itself. After a few rounds, reliable
patterns vouch for candidates that no strict format covers, such as a telephone number
without a country code.

Everything is an expression of Spark's own, with no Python in the tasks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.tables import corpus_table
from replenish.plans.workspace import Workspace

#: Formats in the order in which spans of equal start are listed. Possessive
#: quantifiers keep long runs linear; so does starting e-mail names only where a
#: run of name characters starts or the last match ended.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser shapes of what only its context can confirm.
SHAPES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+",
    "phone": r"(?<![0-9A-Za-z.+-])[(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}+(?![0-9A-Za-z])",
}
KINDS = list(FORMATS)


@dataclass(frozen=True)
class Bootstrap:
    """``rounds`` of scoring; ``least_seeds``: distinct known data that a pattern must
    have met; ``least_score``: reliability it must reach."""

    rounds: int = 3
    least_seeds: int = 5
    least_score: float = 0.8


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]++", "")


def _luhn(digits: Column) -> Column:
    """The check sum of card numbers: every second digit from the right counts double, less 9 above 9."""
    def worth(d: Column, i: Column) -> Column:
        d = d.cast("int")
        return F.when(i % 2 == 0, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d))

    each = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), worth)
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def _holds(kind: str, x: Column) -> Column:
    n = F.length(_digits(x))
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(x, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")) < 4) & F.forall(F.split(x, r"\."), lambda part: F.right(part, F.lit(3)).cast("int") <= 255),
        "card": n.between(14, 19) & F.when(n.between(14, 19), _luhn(_digits(x))).otherwise(False),
        "phone": n.between(10, 15),
    }[kind]


_SPAN = "array<struct<kind:int,start:long,end:long,value:string,patterns:array<string>>>"

#: The last word and the last two words before a candidate, and the first word after it.
LAST_WORD = r"(?s)\A(?:.*\P{L})?(\p{L}++)[^\p{L}\p{N}]*+\z"
LAST_TWO = r"(?s)\A(?:.*\P{L})?(\p{L}++[^\p{L}\p{N}]++\p{L}++)[^\p{L}\p{N}]*+\z"
NEXT_WORD = r"\A[^\p{L}\p{N}]*+(\p{L}++)"


def _patterns(before: Column, after: Column) -> Column:
    """The patterns that a candidate fits, "*" standing for itself."""
    words = lambda text, pattern: F.regexp_replace(F.lower(F.regexp_extract(text, pattern, 1)), r"\P{L}++", " ")
    found = F.array(F.concat(words(before, LAST_WORD), F.lit(" *")), F.concat(words(before, LAST_TWO), F.lit(" *")), F.concat(F.lit("* "), words(after, NEXT_WORD)))
    return F.filter(found, lambda pattern: F.length(pattern) > 2)


def _spans(text: str, found: str, pattern: str, kind: int) -> Column:
    """All matches with their code-point positions and patterns. The
    pieces between matches give the positions."""
    gaps = F.split(text, pattern)
    step = lambda acc, pair: F.struct(
        (acc["at"] + F.length(pair["gap"]) + F.length(pair["value"])).alias("at"),
        F.concat(
            acc["out"],
            F.array(
                F.struct(
                    F.lit(kind).alias("kind"), (acc["at"] + F.length(pair["gap"])).alias("start"), (acc["at"] + F.length(pair["gap"]) + F.length(pair["value"])).alias("end"), pair["value"].alias("value"),
                    _patterns(pair["gap"], pair["next"]).alias("patterns"),
                )
            ),
        ).cast(_SPAN).alias("out"),
    )
    around = F.zip_with(F.slice(gaps, 1, F.size(found)), F.slice(gaps, 2, F.size(found)), lambda g, n: F.struct(g.alias("gap"), n.alias("next")))
    pairs = F.zip_with(around, F.col(found), lambda g, v: F.struct(g["gap"].alias("gap"), g["next"].alias("next"), v.alias("value")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("out"))
    return F.when(F.size(found) == 0, F.array().cast(_SPAN)).otherwise(F.aggregate(pairs, start, step, lambda acc: acc["out"]))


def _all_matches(rows: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """One column of spans for each pattern, named like its kind."""
    rows = rows.withColumns({f"_{k}": F.regexp_extract_all("text", F.lit(p), 0) for k, p in patterns.items()})
    return rows.withColumns({k: _spans("text", f"_{k}", p, KINDS.index(k)) for k, p in patterns.items()}).drop(*(f"_{k}" for k in patterns))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` by start, then kind, joined by commas."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(order, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def vouched(seen: DataFrame, rule: Bootstrap, work: Workspace) -> DataFrame:
    """The candidates of ``seen(kind, pattern, value, seed, ...)`` that fit a reliable pattern.

    Patterns are scored over distinct data, so a line that repeats a thousand times
    counts once. Seeds are certain; other scores start at nought."""
    graph = work.save(seen.groupBy("kind", "pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed")), "graph")
    scores = lambda known: known.groupBy("kind", "pattern").agg((F.sum("score") / F.count("*")).alias("reliable"), F.sum("seed").alias("seeds"))
    patterns = work.save(scores(graph.withColumn("score", F.col("seed"))), "patterns-0")
    for i in range(1, rule.rounds):
        rated = graph.join(patterns.select("kind", "pattern", "reliable"), ["kind", "pattern"])
        # The best pattern of each candidate, and the best of the others for that one itself.
        best = rated.groupBy("kind", "value").agg(F.max(F.struct("reliable", "pattern")).alias("best"))
        rated = rated.join(best, ["kind", "value"])
        other = F.max(F.when(F.col("pattern") != F.col("best.pattern"), F.col("reliable")))
        second = rated.groupBy("kind", "value").agg(F.coalesce(other, F.lit(0.0)).alias("second"))
        vote = F.when(F.col("pattern") == F.col("best.pattern"), F.col("second")).otherwise(F.col("best.reliable"))
        patterns = work.save(scores(rated.join(second, ["kind", "value"]).withColumn("score", F.greatest("seed", vote))), f"patterns-{i}")
    reliable = patterns.where((F.col("seeds") >= rule.least_seeds) & (F.col("reliable") >= rule.least_score)).select("kind", "pattern")
    return seen.where("NOT seed").join(reliable, ["kind", "pattern"], "left_semi")


def personal_data(docs: DataFrame, rule: Bootstrap = Bootstrap()) -> DataFrame:
    """One row per document: ``doc_id``, the number of spans of each strict format,
    a hash of their list, and the list of all spans, those found by context included.

    Positions are code points, the end exclusive. A null or empty text has no
    spans. Rows are judged one by one; ones with the same id and text alike."""
    work = Workspace.new(docs.sparkSession, "personal-data")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    rows = _all_matches(rows, FORMATS)
    valid = lambda kind: F.filter(kind, lambda s: _holds(kind, s["value"]))
    strict = rows.select("doc_id", "version", "text", F.concat(*map(valid, KINDS)).alias("strict"))
    loose = _all_matches(strict, SHAPES).withColumn("loose", F.concat(*SHAPES))
    free = F.filter("loose", lambda s: ~F.exists("strict", lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))
    found = work.save(loose.select("doc_id", "version", "strict", free.alias("loose")), "found")

    each = lambda column, seed: found.select("doc_id", "version", F.explode(column).alias("span"), F.lit(seed).alias("seed"))
    seen = each("strict", True).union(each("loose", False)).select("doc_id", "version", "span", "span.kind", F.explode("span.patterns").alias("pattern"), "span.value", "seed")
    more = vouched(seen, rule, work).groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version")).agg(F.collect_set("span").alias("more"))
    rows = found.join(more, found["doc_id"].eqNullSafe(more["_doc"]) & (found["version"] == more["_version"]), "left")
    count = lambda k: F.size(F.filter("strict", lambda s: s["kind"] == KINDS.index(k))).cast("long").alias(f"n_{k}")
    everything = F.concat("strict", F.coalesce("more", F.array().cast(_SPAN)))
    return rows.select("doc_id", *map(count, KINDS), F.sha2(_listed(F.col("strict")), 256).alias("base_sha256"), _listed(everything).alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all ``documents``."""
    return personal_data(corpus_table(spark, root, "documents", "doc_id", "text"))
