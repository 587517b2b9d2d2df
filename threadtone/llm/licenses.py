"""Detect licences by looking up digests of normalised text.

Case, punctuation, line wrapping, list numbering, copyright lines and spelling variants do not
change a licence, so they are normalised away. The digest of each full text is then hash-joined
to the catalog digests. Whole paragraphs and lines are looked up in the same way to find headers
and notices within a document; a sentence that only mentions a licence never matches. Only
built-in Spark expressions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    broadcast,
    coalesce,
    col,
    collate,
    collect_set,
    concat,
    get,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from threadtone.llm.documents import (
    DOCUMENT_KEY,
    bind,
    with_document_key,
    restore_columns_with_results,
    make_working_copy,
)
from threadtone.llm.license_catalog import (
    CATEGORIES,
    LicenseDigest,
    LicenseText,
    build_default_catalog,
)
from threadtone.plans.literals import create_literal_table
from threadtone.plans.scratch import materialize

Catalog = Sequence[LicenseText | LicenseDigest]

# Limits the size of the broadcast digest lookup table.
MAX_CATALOG_ENTRIES = 500_000

# Matches a copyright statement and an optional "all rights reserved" on the next line. Requiring a
# symbol, year or placeholder avoids matching wrapped licence text that starts with "copyright".
COPYRIGHT_LINE = (
    r"(?:copyright\W{0,2}?(?:\(c\)|©|\d{4}|[\[<{]y)|(?:\(c\)|©) ?(?:copyright|\d{4}))[^\n]*+"
    r"(?:\n[^\p{L}\n]*+all rights reserved[^\p{L}\n]*+$)?"
)
LIST_MARKER = r"\(?(?:\d{1,2}|[a-z])[.)] "
IGNORED_AT_LINE_START = (
    rf"(?md)^[^\p{{L}}\p{{N}}\n(©]*+(?:{COPYRIGHT_LINE}|{LIST_MARKER})"
)
NEITHER_LETTER_NOR_DIGIT = r"[^\p{L}\p{N}\n]++"

# Maps spellings that are equivalent in a licence to the canonical form used for the digest.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https:": "http:",
    "licenc": "licens",
    "noderivs": "noderivatives",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "whilst": "while",
    "wilful": "willful",
}


def canonical_lines(text: Column) -> Column:
    """Normalise text to lower-case letters, digits and line feeds, removing copyright lines."""
    # The root collation makes lower-casing independent of the JVM's locale.
    lowered = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    normalized = regexp_replace(lowered, IGNORED_AT_LINE_START, "")
    for variant, replacement in EQUIVALENT_SPELLINGS.items():
        normalized = replace(normalized, lit(variant), lit(replacement))
    return regexp_replace(normalized, NEITHER_LETTER_NOR_DIGIT, "")


def canonical_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the full normalised text, used as its lookup key."""
    return _digest(canonical_lines(text))


def scan_licenses(docs: DataFrame, catalog: Catalog | None = None) -> DataFrame:
    """Add the columns ``licenses`` (sorted), ``license_category`` and ``is_license_text``.

    The category is that of the most restrictive licence found, or null if there is none.
    ``is_license_text`` is true if the full text matches a catalog entry, in which case paragraph
    and line matches are ignored. ``catalog`` defaults to
    :func:`~threadtone.llm.license_catalog.build_default_catalog`.

    Null and empty texts have no licence. Texts are not truncated. The result depends only on the
    text, so null ids, ties and duplicate rows do not affect it. Other columns pass through unless
    an output column has the same name. Empty input produces an empty result.
    """
    digest_lookup = _build_digest_lookup(
        docs.sparkSession, build_default_catalog() if catalog is None else catalog
    )
    work = with_document_key(make_working_copy(docs))
    digests = bind(canonical_lines(col("text")), _compute_digests)
    license_match = struct("strictness", "license_id")
    is_full_text = col("place") == 0
    matches = (
        work.select(*DOCUMENT_KEY, posexplode_outer(digests).alias("place", "digest"))
        .join(broadcast(digest_lookup), "digest")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_set(when(is_full_text, license_match)).alias("as_whole"),
            collect_set(license_match).alias("anywhere"),
        )
    )
    is_license_text = zeroifnull(array_size("as_whole")) > 0
    selected_matches = when(is_license_text, col("as_whole")).otherwise(col("anywhere"))
    license_ids = sort_array(array_distinct(selected_matches["license_id"]))
    results = {
        "licenses": coalesce(license_ids, array().cast("array<string>")),
        "license_category": get(
            lit(list(CATEGORIES)), array_max(selected_matches["strictness"])
        ),
        "is_license_text": is_license_text,
    }
    work = work.join(
        materialize(matches, "licenses"), DOCUMENT_KEY, "left"
    ).withColumns(results)
    return restore_columns_with_results(docs, work, list(results))


def _digest(canonical: Column) -> Column:
    return sha2(replace(canonical, lit("\n")), 256)


def _compute_digests(canonical: Column) -> Column:
    """Return the digest of the full text, followed by those of its paragraphs and lines."""
    segments = concat(
        array(canonical), split(canonical, "\n\n+"), split(canonical, "\n")
    )
    return transform(array_distinct(segments), _digest)


def _build_digest_lookup(spark: SparkSession, catalog: Catalog) -> DataFrame:
    if len(catalog) > MAX_CATALOG_ENTRIES:
        raise ValueError(f"a catalog holds at most {MAX_CATALOG_ENTRIES} texts")

    def to_row(entry: LicenseText | LicenseDigest) -> tuple:
        text_and_digest = (
            (entry.text, None)
            if isinstance(entry, LicenseText)
            else (None, entry.digest)
        )
        return entry.license_id, CATEGORIES.index(entry.category), *text_and_digest

    schema = "license_id string, strictness int, text string, digest string"
    return (
        create_literal_table(spark, map(to_row, catalog), schema)
        .withColumn("digest", coalesce("digest", canonical_digest(col("text"))))
        .drop("text")
        .where(col("digest") != _digest(lit("")))
    )
