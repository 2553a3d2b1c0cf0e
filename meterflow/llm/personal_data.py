"""Finding personal data in texts by weak supervision.

E-mail and IP addresses, card and phone numbers have exact rules. Keys and
passwords don't: for every string that could be one, labelers of three kinds
vote - patterns of the string, words known to name credentials, and the signs
around it. Expectation-maximisation estimates how reliable each labeler is
from how their votes agree, and the resulting probabilities train a classifier
on the look of the string, which decides.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.storage import Workspace, corpus_table

#: Patterns by kind. Possessive repeats and the look back keep the time linear on long runs of the same characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+",
}
BASE = [kind for kind in PATTERNS if kind != "secret"]
#: Words that name credentials, and words that name harmless identifiers.
CREDENTIAL_WORDS = ["token", "secret", "password", "passwd", "pwd", "api key", "apikey", "api_key", "access key", "auth", "bearer", "credential"]
HARMLESS_WORDS = ["http", "www", "version", "isbn", "doi", "commit", "page", "figure", "section", "license"]
#: Characters before a string that labelers look at.
CONTEXT = 24
FEATURES = ["size", "digits", "alphabet"]


def matches(text: Column, kind: str) -> tuple[Column, Column]:
    """The stretches of text between the matches of a kind, and the matches, given the stretches as column `between`.

    A match has its number, the characters since the one before, and what stands around it.
    """
    between = F.split(text, PATTERNS[kind], -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)), lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("number"), F.length(F.get(F.col("between"), i)).alias("gap"), m.alias("match"),
        F.right(F.get(F.col("between"), i), F.lit(CONTEXT)).alias("before"), F.left(F.get(F.col("between"), i + 1), F.lit(1)).alias("after")))
    return between, found


def spans(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`row`, `id`, `kind`, `start`, `end`, `match`, `before` and `after` of every match; one row of nulls for a text without any."""
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    may_hold = {"email": F.contains("text", F.lit("@"))}
    digit = F.col("text").rlike("[0-9]")
    for kind in PATTERNS:
        between, found = matches(F.col("text"), kind)
        rows = (rows.withColumn("between", F.when(may_hold.get(kind, digit), between))
                .withColumn(kind, F.when(may_hold.get(kind, digit), found)).drop("between"))
    empty = F.array().cast("array<struct<kind:string,number:int,gap:int,match:string,before:string,after:string>>")
    exploded = (rows.select("row", "id", F.explode_outer(F.concat(*[F.coalesce(kind, empty) for kind in PATTERNS])).alias("m"))
                .select("row", "id", "m.*"))
    so_far = Window.partitionBy("row", "kind").orderBy("number")
    length = F.length("match")
    return (exploded.withColumn("end", F.sum(F.col("gap") + length).over(so_far)).withColumn("start", F.col("end") - length)
            .select("row", "id", "kind", "start", "end", "match", "before", "after"))


def valid(kind: Column, match: Column) -> Column:
    """Whether a match of a kind with exact rules is one."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    small = F.forall(parts, lambda p: (F.length(p) < 3) | (F.length(p) == 3) & (p <= "255"))
    return (F.when(kind == "email", True).when(kind == "ip", small)
            .when(kind == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(8, 15)).otherwise(False))


def labelled(candidates: DataFrame) -> DataFrame:
    """Votes of the labelers (1 secret, -1 harmless, 0 no opinion) and features of the string."""
    match, before = F.col("match"), F.lower("before")
    digits = F.length(F.regexp_replace(match, "[^0-9]", "")) / F.length(match)

    def mentions(words: list[str]) -> Column:
        return before.rlike("|".join(words))

    return candidates.select(
        "*",
        F.when(match.rlike("^(?:[0-9a-f]{24,}|[0-9A-F]{24,})$"), 1).when(match.rlike("^[0-9_/+-]+$|^[A-Za-z]+[0-9]{1,4}$"), -1).otherwise(0).alias("by_pattern"),
        F.when(mentions(CREDENTIAL_WORDS), 1).when(mentions(HARMLESS_WORDS), -1).otherwise(0).alias("by_word"),
        F.when(before.rlike("[=:]\\s*[\"']?$"), 1).when(before.rlike("[a-z,]\\s$"), -1).otherwise(0).alias("by_context"),
        F.least(F.floor(F.length(match) / 8), F.lit(8)).cast("int").alias("size"),
        F.floor(digits * 5).cast("int").alias("digits"),
        F.when(match.rlike("^[0-9a-fA-F]+$"), 0).when(match.rlike("^[0-9A-Za-z]+$"), 1).otherwise(2).alias("alphabet"))


LABELERS = ["by_pattern", "by_word", "by_context"]


def estimate(counts: list[dict], rounds: int = 50) -> tuple[float, dict]:
    """Log-odds of the classifier: a constant, and one for each value of each feature.

    `counts` has one entry per combination of votes and features, so its
    length is bounded by their number whatever the size of the corpus. The
    first guess trusts the majority.
    """
    belief = [1 / (1 + math.exp(-2 * sum(c[name] for name in LABELERS))) for c in counts]

    def log_odds(names: list[str]) -> tuple[float, dict]:
        total = [1.0, 1.0]
        seen: dict = defaultdict(lambda: [0.5, 0.5])
        for c, p in zip(counts, belief):
            for label, share in enumerate((1 - p, p)):
                total[label] += share * c["n"]
                for name in names:
                    seen[name, c[name]][label] += share * c["n"]
        prior = math.log(total[1] / total[0])
        return prior, {key: math.log(s[1] / total[1]) - math.log(s[0] / total[0]) for key, s in seen.items()}

    for _ in range(rounds):
        prior, weights = log_odds(LABELERS)
        belief = [1 / (1 + math.exp(-max(-500.0, min(500.0, prior + sum(weights[name, c[name]] for name in LABELERS))))) for c in counts]
    return log_odds(FEATURES)


def personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id` and `spans` of every row: kind, start and end (in characters, end exclusive), by kind and start.

    Kinds are email, ip, card, phone and secret. A null or empty text has no
    spans. Every row is handled by itself, so repeated rows and ids give
    repeated results. Other columns are ignored; an empty table gives no rows.
    """
    with Workspace(df.sparkSession, "personal-data") as work:
        found = work.table(spans(df, id_col, text_col), "spans")
        candidates = labelled(found.where("kind = 'secret'"))
        counts = [row.asDict() for row in candidates.groupBy(*LABELERS, *FEATURES).agg(F.count("*").alias("n")).collect()]
        constant, weights = estimate(counts)
        evidence = F.lit(constant)
        for name in FEATURES:
            values = [(value, weight) for (feature, value), weight in weights.items() if feature == name]
            for_value = F.lit(0.0)
            for value, weight in values:
                for_value = F.when(F.col(name) == value, weight).otherwise(for_value)
            evidence = evidence + for_value
        judged = (candidates.select("row", "id", "kind", "start", "end", (evidence > 0).alias("kept"))
                  .unionByName(found.where("kind IS NULL OR kind != 'secret'")
                               .select("row", "id", "kind", "start", "end", F.coalesce(valid(F.col("kind"), F.col("match")), F.lit(False)).alias("kept"))))
        order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind")).cast("int").alias("order")
        listed = judged.groupBy("row").agg(F.first("id").alias("id"),
                                           F.sort_array(F.collect_list(F.when(F.col("kept"), F.struct(order, "start", "end", "kind")))).alias("spans"))
        return work.keep(listed.select("id", F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans")))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of those with exact rules."""
    found = personal_data(corpus_table(spark, root, "documents"))

    def joined(column: Column) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *map(of_kind, BASE),
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "secret")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
