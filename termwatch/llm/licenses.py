"""License detection by canonical digest, using only built-in Spark functions.

Texts are canonicalised to remove differences that cannot change a license's meaning: case, punctuation, whitespace,
list numbers, copyright lines and spelling variants. The digest of each full text is then hash-joined to the digests
of known licenses. Paragraph and line digests are joined too, to detect a header or notice inside a longer document.
Matching is exact, so a text with one word changed does not match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from termwatch.functions.columns import ColumnOrName, alias_columns
from termwatch.llm.known_licenses import CATEGORIES, known_digests, known_licenses
from termwatch.operators.joins import lookup_join, union_by_name
from termwatch.sources.scratch import materialize, scratch_scope

# Catalogues with up to this many digests are broadcast. Larger ones use a shuffle join on the digest.
MAX_BROADCAST_DIGESTS = 200_000

# Maps spelling variants that are equivalent in a license to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "agpl": "affero gpl",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Words that follow "copyright" in license body text, in canonical spelling. Any other word starts a holder's name.
WORDS_AFTER_COPYRIGHT = (
    *(
        "and",
        "are",
        "disclaimer",
        "doctrine",
        "holder",
        "holdership",
        "if",
        "in",
        "interest",
        "is",
        "law",
        "license",
    ),
    *(
        "notice",
        "of",
        "on",
        "or",
        "permission",
        "resulting",
        "statement",
        "the (?:library|software)",
        "the$",
        "treaty",
    ),
)

# After any comment markers, a line may start with a copyright statement or a list number. The statement extends to the
# end of the line or to a license notice. It includes "all rights reserved" on the next line if more text follows.
_LEADING_SYMBOLS = r"[^\p{L}\p{N}\n©(]*+"
_HOLDER = rf"(?<= )(?!(?:{'|'.join(WORDS_AFTER_COPYRIGHT)})s?\b)\p{{L}}"
_COPYRIGHT = (
    rf"(?:copyright:? *+(?:\(c\)|©|\d{{4}}|[<\[{{]|{_HOLDER})|©|\(c\) *+\d{{4}})"
)
_NOTICE = r"(?:licensed|released|distributed) under|all rights reserved\W*+\z"
_RIGHTS_RESERVED = rf"\n{_LEADING_SYMBOLS}all rights reserved(?=\W*+\w)"
_LINE_PREFIX = rf"(?md)^{_LEADING_SYMBOLS}(?:{_COPYRIGHT}.*?(?={_NOTICE}|$)(?:{_RIGHTS_RESERVED})?|\d{{1,2}}[.)] )"
_NON_CONTENT_CHARS = r"[^a-z\n\p{L}\p{N}]++"


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each row's `doc_id`, canonical `digest`, sorted `licenses`, strictest `category` and `is_license_text`.

    `is_license_text` is true if the full text is a known license. `catalogue` has the same schema as `known_licenses`
    and replaces the built-in licenses. Licenses with identical text are all reported. Unmatched documents have an empty
    `licenses` array and a null category. Null texts are treated as empty and match nothing, and long texts are not
    truncated. Every row is returned and matched on its own text, including duplicates and rows with a null id. Other
    columns are ignored, and empty input produces empty output.
    """
    with scratch_scope() as persist:
        units_df = persist(match_text_units(docs, catalogue))
    strictness = struct(
        array_position(lit(list(CATEGORIES)), col("category")), "category"
    )
    agg_exprs = alias_columns(
        licenses=sort_array(collect_set("license_id")),
        category=F.max(strictness)["category"],
    )
    licenses_by_key_df = (
        units_df.select("key", inline("entries")).groupBy("key").agg(*agg_exprs)
    )
    licenses_col = coalesce("licenses", array()).alias("licenses")
    joined_df = lookup_join(units_df.filter("entire"), licenses_by_key_df, "key")
    return joined_df.select(
        "doc_id",
        "key.digest",
        licenses_col,
        "category",
        isnotnull("entries").alias("is_license_text"),
    )


def match_text_units(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return one row per full text (flagged `entire`) and per matched paragraph or line, with its catalogue `entries`.

    `key` combines the full text's `digest` with a hash of its layout, so texts with the same key have the same matches.
    """
    lines = col("lines")
    key = struct(_digest(_strip_newlines(lines)), xxhash64(lines).alias("layout"))
    keyed_df = docs.select(
        "doc_id", canonicalise_lines("text").alias("lines")
    ).withColumn("key", key)
    paragraphs = when(lines.contains("\n\n"), split(lines, "\n\n")).otherwise(array())
    units = posexplode(concat(array(lines), paragraphs, split(lines, "\n"))).alias(
        "place", "unit"
    )
    is_full_text = col("place") == 0
    digest = when(is_full_text, col("key.digest")).otherwise(
        _digest(_strip_newlines("unit"))
    )
    digests_df = keyed_df.select("doc_id", "key", units).select(
        "doc_id", "key", *alias_columns(entire=is_full_text, digest=digest)
    )
    matches_df = lookup_join(
        digests_df, _entries_by_digest(docs.sparkSession, catalogue), "digest"
    )
    return matches_df.filter("entire OR entries IS NOT NULL").drop("digest")


def canonicalise_lines(text: ColumnOrName) -> Column:
    """Reduce the text to its letters and digits in canonical form, preserving line breaks."""
    lowercased = lower(coalesce(text, lit("")))
    normalised = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        lowercased,
    )
    # Most of the removed characters are spaces, and a literal replace strips them faster than the regex would.
    return regexp_replace(
        replace(regexp_replace(normalised, _LINE_PREFIX, ""), lit(" ")),
        _NON_CONTENT_CHARS,
        "",
    )


def _entries_by_digest(spark: SparkSession, catalogue: DataFrame | None) -> DataFrame:
    """Aggregate the catalogue to one row per digest, so the join cannot fan out document rows."""
    canonical_df = (known_licenses(spark) if catalogue is None else catalogue).select(
        "license_id",
        "category",
        _strip_newlines(canonicalise_lines("text")).alias("canonical"),
    )
    digests_df = canonical_df.filter(
        "canonical != '' AND license_id IS NOT NULL"
    ).withColumn("digest", _digest("canonical"))
    if catalogue is None:
        digests_df = union_by_name([digests_df, known_digests(spark)])
    entries = collect_set(struct("license_id", "category")).alias("entries")
    lookup_df = materialize(digests_df.groupBy("digest").agg(entries))
    return (
        broadcast(lookup_df)
        if lookup_df.select(explode("entries")).count() <= MAX_BROADCAST_DIGESTS
        else lookup_df
    )


def _strip_newlines(lines: ColumnOrName) -> Column:
    return replace(lines, lit("\n"))


def _digest(canonical_text: ColumnOrName) -> Column:
    return sha2(canonical_text, 256).alias("digest")
