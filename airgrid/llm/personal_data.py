"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the well-formed identifiers. These are the seeds of a bootstrap
that finds the rest by context: the words before and after an identifier form
lexical patterns, and every number-like token or disguised address beside the
same words is an instance of them. A pattern is trusted by the share of its
values that are seeds or were found at other places. Instances are reported only
where they stand beside a trusted pattern.

Everything runs as DataFrame expressions. Texts are scanned where they are
read; only the few tokens found, with their contexts, are shuffled, and the
graph is aggregated by (context, value) before it is joined.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.tables import documents, stage

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and look-behinds let each run of characters be tried once, so that
# time stays linear in the text; \G lets a match begin right where the last one ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A cheap test that spares most texts the pattern.
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}

BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# What may be an identifier in another notation: addresses as in `name(at)example.org` or `name at example dot org`,
# groups of digits joined by spaces or brackets, and tokens with four digits or more.
OPEN, CLOSE = r"\s?[(\[{<]\s?", r"\s?[)\]}>]\s?"
DISGUISED = (rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:{OPEN}(?i:at|@){CLOSE}[A-Za-z0-9-]++"
             rf"(?:(?:\.|{OPEN}(?i:dot|\.){CLOSE}|\s(?i:dot)\s)[A-Za-z0-9-]++)++"
             r"|\s(?i:at)\s[A-Za-z0-9-]++(?:\s(?i:dot)\s[A-Za-z0-9-]++)++)")
JOINED = r"(?<!\S)(?=[(0-9])(?:[ ()/.-]{0,3}+[0-9]){7,15}+(?![ ()/.-]{0,3}+[0-9]|[\p{L}_])"
CANDIDATE = rf"{DISGUISED}|{JOINED}|(?<!\S)(?:[^\s0-9]*+[0-9]){{4}}\S*+"
# Two words before, one word before, and up to two words after a value.
BEFORE, CUE, AFTER = r"(\S+\s+\S+)\s+$", r"(\S+)\s+$", r"^\S*\s+(\S+(?:\s+\S+)?)"
CONTEXT_CHARS = 80
# Shorter numbers, such as years, have many meanings.
CLEAR_DIGITS = 7

SPANS = "array<struct<start:bigint,end:bigint,value:string>>"


def _located(text: str, pattern: str, hint: str | None) -> Column:
    """All matches of `pattern` in the column `text` with their places in code points.

    The text between matches gives the places: a match starts after all earlier
    matches and gaps."""
    column = F.col(text)
    hits = F.regexp_extract_all(column, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(column, pattern, -1).alias("gap"), hits.alias("value"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.expr(f"cast(array() as {SPANS})").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # The last gap has no match behind it.
    matched = F.filter(pieces, lambda piece: piece["value"].isNotNull())
    found = F.aggregate(matched, start, step, lambda state: state["spans"])
    possible = column.rlike(pattern) if hint is None else F.contains(column, F.lit(hint)) & column.rlike(pattern)
    return F.when(possible, found).otherwise(F.expr(f"cast(array() as {SPANS})"))


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.split(F.regexp_replace(value, "[^0-9]", ""), ""))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n_digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return {"email": F.lit(True), "ip": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), "card": _luhn(value),
            "phone": n_digits.between(8, 15)}[kind]


def _valid_span(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["value"])


def _of_kind(kind: str | None) -> Callable[[Column], Column]:
    """Adds its kind to a located value."""
    return lambda span: F.struct(F.lit(kind).cast("string").alias("kind"), span["start"].alias("start"),
                                 span["end"].alias("end"), span["value"].alias("value"))


def _has_rank(rank: int) -> Callable[[Column], Column]:
    return lambda entry: entry["rank"] == rank


def well_formed(docs: DataFrame) -> DataFrame:
    """`docs` (`doc_id`, `text`) with an array of located values for each kind."""
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = found.select("*", *[_located("text", PATTERNS[k], HINTS[k]).alias(k) for k in KINDS])
    return found.select("doc_id", "text",
                        *[F.filter(k, _valid_span(k)).alias(k) for k in KINDS])


def _mentions(found: DataFrame) -> DataFrame:
    """Seeds and candidates of every text, each with the words around it."""
    seeds = F.flatten(F.array(*[F.transform(k, _of_kind(k)) for k in KINDS]))
    tokens = F.transform(_located("text", CANDIDATE, None), _of_kind(None))
    both = found.select("doc_id", "text", seeds.alias("seeds"), tokens.alias("tokens"))
    # A token that touches a seed is that seed, or part of it.
    free = F.filter("tokens", lambda t: ~F.exists("seeds", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    before = F.substring(F.col("text"), F.greatest(F.col("m.start") - CONTEXT_CHARS, F.lit(0)).cast("int") + 1,
                         F.least(F.col("m.start"), F.lit(CONTEXT_CHARS)).cast("int"))
    after = F.substring(F.col("text"), F.col("m.end").cast("int") + 1, F.lit(CONTEXT_CHARS))
    contexts = F.array(*[F.concat(F.lit(name), F.lower(F.regexp_extract(near, pattern, 1))) for name, near, pattern in
                         (("before ", before, BEFORE), ("cue ", before, CUE), ("after ", after, AFTER))])
    is_mail = F.when(F.col("m.kind").isNull(), F.col("m.value").rlike(rf"^{DISGUISED}$")).otherwise(F.col("m.kind") == "email")
    return (both.select("doc_id", "text", F.explode(F.concat("seeds", free)).alias("m"))
            .select("doc_id", "m.kind", "m.start", "m.end", "m.value", is_mail.alias("is_mail"),
                    F.filter(contexts, lambda c: ~c.endswith(" ")).alias("contexts")))


def _telling(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """`patterns` without single words that mostly stand before something else, such as `the`."""
    cues = stage(patterns.filter(F.col("context").startswith("cue ")), "pii-cues")
    word = F.explode(F.split(F.lower("text"), r"\s+"))
    seen = (texts.select(word.alias("word")).join(cues.select(F.expr("substring(context, 5)").alias("word")).distinct(), "word")
            .groupBy("word").agg(F.count("*").alias("n_seen")).select(F.concat(F.lit("cue "), "word").alias("context"), "n_seen"))
    telling = cues.join(seen, "context").filter(2 * F.col("n_mentions") >= F.col("n_seen")).drop("n_seen")
    return patterns.filter(~F.col("context").startswith("cue ")).unionByName(telling)


def discovered(mentions: DataFrame, texts: DataFrame, passes: int = 3, min_seeds: int = 5,
               min_score: float = 0.8) -> DataFrame:
    """Candidates that the bootstrap takes for personal data: doc_id, kind, start, end.

    A pattern's score for a kind is the share of its distinct values that are seeds
    of the kind, or that an earlier pass found at a place where this pattern does not
    stand. It counts once it has `min_seeds` distinct seeds. Addresses and numbers
    are scored apart. Values beside a pattern scored `min_score` or more are reported
    there; a short number only if that share of all its places is such."""
    place = ["doc_id", "start", "end", "value"]
    edges = mentions.select("*", F.explode("contexts").alias("context")).drop("contexts").withColumnRenamed("kind", "seed_kind")
    patterns = (edges.filter("seed_kind is not null").groupBy("context", "is_mail", F.col("seed_kind").alias("kind"))
                .agg(F.countDistinct("value").alias("n_seeds"), F.count("*").alias("n_mentions"))
                .filter(F.col("n_seeds") >= min_seeds))
    patterns = stage(_telling(stage(patterns, "pii-patterns"), texts), "pii-patterns")
    graph = stage(edges.join(patterns, ["context", "is_mail"]).select(*place, "context", "kind", "seed_kind"), "pii-graph")
    is_open = F.col("seed_kind").isNull()
    values = graph.groupBy("context", "kind", "value").agg(
        F.max(F.coalesce(F.col("seed_kind") == F.col("kind"), F.lit(False))).alias("is_seed"))
    candidates = graph.filter(is_open)
    n_digits = F.length(F.regexp_replace("value", "[^0-9]", ""))
    is_clear = (n_digits >= CLEAR_DIGITS) | F.col("value").rlike(rf"^{DISGUISED}$")
    short = candidates.filter(~is_clear).select("value").distinct()
    places = stage(mentions.filter("kind is null").join(short, "value").groupBy("value").agg(F.count("*").alias("n_places")),
                   "pii-places")
    confirmed = values.select("context", "kind", "value", F.lit(True).alias("is_confirmed")).limit(0)
    for i in range(passes):
        sure = F.col("is_seed") | F.coalesce("is_confirmed", F.lit(False))
        strong = (values.join(confirmed, ["context", "kind", "value"], "left").groupBy("context", "kind")
                  .agg(F.avg(sure.cast("double")).alias("score")).filter(F.col("score") >= min_score))
        hits = (candidates.join(strong, ["context", "kind"]).groupBy(*place)
                .agg(F.max(F.struct("score", "kind")).alias("best")).select(*place, "best.kind"))
        hits = stage(hits, "pii-hits")
        shares = hits.groupBy("value").agg(F.count("*").alias("n_hits")).join(places, "value", "left")
        kept = shares.filter(F.col("n_places").isNull() | (F.col("n_hits") >= min_score * F.col("n_places")))
        hits = hits.join(kept.select("value"), "value")
        if i + 1 < passes:
            total = hits.groupBy("value", "kind").agg(F.count("*").alias("n_all"))
            own = candidates.join(hits, [*place, "kind"]).groupBy("context", "kind", "value").agg(F.count("*").alias("n_own"))
            confirmed = stage(values.join(total, ["value", "kind"]).join(own, ["context", "kind", "value"], "left")
                              .filter(F.col("n_all") > F.coalesce("n_own", F.lit(0)))
                              .select("context", "kind", "value", F.lit(True).alias("is_confirmed")), "pii-confirmed")
    return hits.select("doc_id", "kind", "start", "end")


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (`doc_id`, `text`) with the personal data of its whole text.

    Columns: doc_id; n_email, n_ip, n_card, n_phone (well-formed identifiers);
    base_sha256 (digest of their places); spans (`kind:start:end` of those and of
    the identifiers found by context, comma-joined by kind, then start; places in
    code points, end exclusive). A null text counts as empty and has no spans.
    Rows with the same id share the spans found by context. Other columns are
    ignored; an empty table gives no rows.
    """
    found = well_formed(docs)
    mentions = stage(_mentions(found), "pii-mentions")
    listed = mentions.filter("kind is not null").withColumn("base", F.lit(True))
    spans = listed.select("doc_id", "kind", "start", "end", "base").distinct().unionByName(
        discovered(mentions, found.select("text")).distinct().withColumn("base", F.lit(False)))
    order = reduce(lambda rest, i: rest.when(F.col("kind") == KINDS[i], i), range(1, 4), F.when(F.col("kind") == KINDS[0], 0))
    entry = F.struct(order.alias("rank"), "start", "end", "base", F.concat_ws(":", "kind", "start", "end").alias("name"))
    by_doc = spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(entry)).alias("entries"))

    def joined(entries: Column) -> Column:
        return F.array_join(F.transform(entries, lambda e: e["name"]), ",")

    base = F.filter("entries", lambda e: e["base"])
    counts = [F.size(F.filter(base, _has_rank(i))).cast("bigint").alias(f"n_{k}")
              for i, k in enumerate(KINDS)]
    no_entries = F.expr("cast(array() as array<struct<rank:int,start:bigint,end:bigint,base:boolean,name:string>>)")
    return (docs.select("doc_id").join(by_doc, "doc_id", "left")
            .withColumn("entries", F.coalesce("entries", no_entries))
            .select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("entries")).alias("spans")))


def redact(docs: DataFrame) -> DataFrame:
    """`docs` with every span of personal data replaced by its kind, as in `<EMAIL>`.

    Overlapping spans are replaced together, under the kind that starts first. An
    `n_chars` column, if there is one, follows the new text. Clean texts, nulls
    and all other columns stay as they are."""
    spans = (personal_data(docs).filter("spans <> ''")
             .select(F.col("doc_id").alias("_doc"), F.transform(F.split("spans", ","), lambda s: F.struct(
                 F.split_part(s, F.lit(":"), F.lit(2)).cast("int").alias("start"),
                 F.split_part(s, F.lit(":"), F.lit(3)).cast("int").alias("end"),
                 F.upper(F.split_part(s, F.lit(":"), F.lit(1))).alias("kind"))).alias("_spans")).distinct())

    def step(state: Column, span: Column) -> Column:
        """Copy the clean text before the span, then its placeholder; skip what an earlier span covers."""
        apart = span["start"] >= state["at"]
        clean = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(apart, F.concat(
            state["parts"], F.array(clean, F.concat(F.lit("<"), span["kind"], F.lit(">")))))
            .otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    clean_text = F.aggregate(F.array_sort("_spans"), start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    out = docs.join(spans, F.col("doc_id") == F.col("_doc"), "left").withColumn(
        "text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean_text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(
            F.length("text").cast(docs.schema["n_chars"].dataType)))
    return out.select(*docs.columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of the folder."""
    return personal_data(documents(spark, folder))
