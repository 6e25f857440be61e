"""Credentials in texts, found by patterns and by the entropy of their letters.

Everything is Spark SQL expressions. Each kind of span is found by a regular
expression: splitting a text at the matches gives the gaps between them, and a
running sum over the lengths of gaps and matches gives each match's place.

A long unbroken string is also a secret when it looks random. A window slides
over it and its Shannon entropy is kept up to date from two counts per step:
how often the character that enters and the one that leaves occur in the rest
of the window. Each character class has its own limit, because random hex
digits carry fewer bits than random letters and digits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

# Order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20
# Long strings are taken in pieces that each start so many windows.
PIECE = 256

# Character classes in order of preference, and the entropy in bits that a
# window of 20 characters must reach. Strings of letters only are words.
CLASS_LIMITS = [
    (r"^(?:[0-9a-f-]+|[0-9A-F-]+)$", 3.0),
    (r"^(?=.*[0-9])(?=.*[A-Za-z]).+$", 3.6),
]

# Strings that look random but are no secrets: placeholders, alphabets,
# UUIDs, and one character many times over.
ALLOWED = (
    r"(?i)example|sample|placeholder|changeme|dummy|redacted|0123456789|abcdefgh|qwerty"
    r"|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$|(.)\1{5,}"
)


def _occurrences(text: Column, char: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, char, F.lit("")))


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters of
    ``text`` in a row; of all characters if there are fewer.

    Spark finds a character by counting from the start of its string, so a long
    string is cut into pieces first, each with the end of its last window. That
    keeps the time in proportion to the length.
    """
    overlapping = rf"(?s)(?=(.{{1,{PIECE + window - 1}}})).{{1,{PIECE}}}"
    pieces = F.regexp_extract_all(text, F.lit(overlapping), F.lit(1))
    whole = F.filter(pieces, lambda p, i: (i == 0) | (F.length(p) >= window))
    return F.array_max(F.transform(whole, lambda p: _highest_in_piece(p, window)))


def _highest_in_piece(text: Column, window: int) -> Column:
    # What one more occurrence of a character, after n others, adds to the sum
    # of n * log2(n) over a window's characters.
    terms = [n * math.log2(n) if n else 0.0 for n in range(window + 1)]
    adds = F.array(*[F.lit(b - a) for a, b in zip(terms, terms[1:])])

    def step(state: Column, at: Column) -> Column:
        # The characters that stay while the window moves up to position at.
        rest = F.substring(text, F.greatest(at - window + 1, F.lit(1)), F.least(at - 1, F.lit(window - 1)))
        enters = F.substring(text, at, F.lit(1))
        leaves = F.substring(text, at - window, F.lit(1))
        come = F.get(adds, _occurrences(rest, enters))
        gone = F.when(at > window, F.get(adds, _occurrences(rest, leaves))).otherwise(F.lit(0.0))
        lowest = F.when(at > window, F.least(state["lowest"], state["total"])).otherwise(state["lowest"])
        return F.struct((state["total"] - gone + come).alias("total"), lowest.alias("lowest"))

    size = F.least(F.length(text), F.lit(window))
    start = F.struct(F.lit(0.0).alias("total"), F.lit(float("inf")).alias("lowest"))
    return F.aggregate(
        F.sequence(F.lit(1), F.length(text)), start, step,
        lambda s: F.log2(size) - F.least(s["lowest"], s["total"]) / size,
    )


def looks_random(text: Column) -> Column:
    """Whether a candidate string reaches its character class's entropy and is
    not on the allow-list."""
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASS_LIMITS):
        limit = F.when(text.rlike(pattern), F.lit(bits)).otherwise(limit)
    plain = ~text.rlike(ALLOWED) & limit.isNotNull()
    return F.when(plain, highest_entropy(text) >= limit).otherwise(F.lit(False))


def _found(text: Column, kind: str, pattern: str, accept) -> Column:
    """Matches of ``pattern`` in order, as structs of the lengths of the gap
    before the match and of the match, and whether it counts."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    rows = F.transform(
        F.arrays_zip(matches.alias("match"), gaps.alias("gap"), accept(text, matches).alias("good")),
        lambda x, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            i.alias("n"),
            F.length(x["gap"]).alias("gap"),
            F.length(x["match"]).alias("size"),
            x["good"].alias("good"),
        ),
    )
    none = F.array().cast("array<struct<kind:int,n:int,gap:int,size:int,good:boolean>>")
    return F.when(text.rlike(pattern), F.filter(rows, lambda x: x["size"].isNotNull())).otherwise(none)


def secret_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256
    and spans, a comma-joined list of kind:start:end in code points, the end
    exclusive. ``base_sha256`` digests the same list without entropy spans.

    A null or empty text has no spans. Rows without a doc_id get no row; rows
    that repeat one each get their own. An empty table gives an empty result.
    Other columns of ``docs`` are not read.
    """
    content = F.coalesce(F.col("_text"), F.lit(""))
    always = lambda _, matches: F.transform(matches, lambda m: F.lit(True))
    found = F.concat(
        _found(
            content, "assign", ASSIGN,
            lambda t, _: F.transform(
                F.regexp_extract_all(t, F.lit(ASSIGN), F.lit(2)), lambda m: F.length(m) >= 6
            ),
        ),
        _found(content, "access", ACCESS, always),
        _found(content, "hex", HEX, always),
        _found(content, "entropy", CANDIDATE, lambda _, matches: F.transform(matches, looks_random)),
    )
    # Spans of one text are numbered per kind; the row id keeps rows that
    # repeat a doc_id apart.
    rows = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.col(text).alias("_text"), F.monotonically_increasing_id().alias("row"))
        .select("doc_id", "row", F.explode_outer(found).alias("x"))
        .select("doc_id", "row", "x.*")
        .repartition("row")
    )
    so_far = Window.partitionBy("row", "kind").orderBy("n")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    placed = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
    span = F.when(F.col("good"), F.struct("start", "kind", "end"))
    names = F.array(*[F.lit(k) for k in KINDS])
    entropy = KINDS.index("entropy")

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ","
        )

    def count(kind: str) -> Column:
        return F.count_if(F.col("good") & (F.col("kind") == KINDS.index(kind))).alias(f"n_{kind}")

    grouped = placed.groupBy("row", "doc_id").agg(
        count("assign"), count("access"), count("hex"), F.array_sort(F.collect_list(span)).alias("all")
    )
    base = F.filter("all", lambda s: s["kind"] != entropy)
    return grouped.select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("all")).alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
