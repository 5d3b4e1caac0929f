"""Detect each file's license from its own notice, falling back to the nearest license file.

Legal passages are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams
and bigrams. Files without their own license then inherit one through joins on ancestor directories.
All steps use built-in Spark expressions, and the extracted passages are the only text shuffled.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    log,
    max_by,
    md5,
    min_by,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from earshot.cluster.joins import skew_aware_join
from earshot.cluster.storage import materialize
from earshot.llm.columns import with_struct_fields, let, record
from earshot.llm.license_templates import LEGAL_STEMS, ALL_RIGHTS_RESERVED, TEMPLATES

# Assigned to a license file that matches no template. It still overrides ancestor licenses.
UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*)?(\.(\d+|txt|md|rst|lesser))*$"
)


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.55,
    stems: Sequence[str] = LEGAL_STEMS,
) -> DataFrame:
    """Detect the license of each file, given its `doc_id`, `/`-separated `path` and `text`.

    A file's header consists of all lines, at any position, that contain one of the legal `stems`.
    These lines are scored together and individually; a license file (LICENSE, COPYING, etc.) is
    also scored in full and by paragraph. The best match at or above `min_similarity` is selected,
    but any granted license outranks "all rights reserved". Ties are broken by lowest identifier.

    Returns `doc_id`, `path`, `license`, `similarity`, `stated_in` (the declaring file's path) and
    `origin` ("header", "license file" or "inherited"). The last four are null if no license
    applies. Multiple license files in a directory are ranked by best match, then by path.

    Null or empty text has no notice, and a null path has no directory. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE), lit(False))
    notice_fields = let(
        _extract_passages(coalesce(col("text"), lit("")), is_license_file, stems),
        lambda passages: record(
            passages=passages,
            notice=when(size(passages) > 0, unhex(md5(to_json(passages)))),
            is_license_file=is_license_file,
        ),
    )
    scanned = materialize(
        with_struct_fields(files.select("doc_id", "path", "text"), notice_fields).drop(
            "text"
        )
    )

    # Many files share an identical notice, so deduplicate before scoring.
    with_notice = scanned.where("notice IS NOT NULL")
    notices = with_notice.select(
        "notice", explode("passages").alias("passage")
    ).distinct()
    matches = materialize(_best_matches(notices, templates, min_similarity))
    with_matches = skew_aware_join(
        with_notice.drop("passages"), matches, "notice"
    ).unionByName(
        scanned.where("notice IS NULL").drop("passages"), allowMissingColumns=True
    )
    license_id = coalesce("license", when(col("is_license_file"), UNRECOGNIZED))
    own_license = record(
        license=license_id, similarity=col("similarity"), stated_in=col("path")
    )
    file_licenses = with_matches.select(
        "doc_id",
        "path",
        "is_license_file",
        when(license_id.isNotNull(), own_license).alias("own"),
    )
    return _inherit_directory_licenses(file_licenses, scanned.select("path"))


def _extract_passages(
    text: Column, is_license_file: Column, stems: Sequence[str]
) -> Column:
    def has_legal_stem(passage: Column) -> Column:
        return let(
            F.lower(passage),
            lambda lower: reduce(or_, (lower.contains(stem) for stem in stems)),
        )

    def build_passages(lines: Column) -> Column:
        header = array_append(lines, array_join(lines, "\n"))
        body = array_append(F.filter(split(text, r"\n\s*\n"), has_legal_stem), text)
        passages = when(is_license_file, concat(header, body)).otherwise(header)
        return array_remove(array_distinct(passages), "")

    return let(F.filter(split(text, "\n"), has_legal_stem), build_passages)


def _term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Return one row per unigram and bigram of each `passage`, with its log-scaled `frequency`."""

    def add_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(get(words, i - 1), lit(" "), word)
        )
        return concat(words, array_compact(bigrams))

    normalized = replace(F.lower("passage"), lit("licence"), lit("license"))
    words = regexp_extract_all(normalized, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)
    terms = passages.select(*keys, explode(let(words, add_bigrams)).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("frequency"))


def _idf(document_frequency: Column, num_templates: int) -> Column:
    return 1 + log((1 + num_templates) / (1 + document_frequency))


def _template_terms(
    spark: SparkSession, template_texts: list[tuple[str, str]]
) -> DataFrame:
    """Build the templates' inverted index: `term`, `idf` and `postings` (L2-normalized weights)."""
    rows = [
        record(license=lit(name), passage=lit(text)) for name, text in template_texts
    ]
    passages = spark.range(1, numPartitions=1).select(posexplode(array(*rows)))
    passages = passages.selectExpr("pos AS template", "col.*")
    weight = col("frequency") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return (
        _term_frequencies(passages, "template", "license")
        .withColumn(
            "idf",
            _idf(count("*").over(Window.partitionBy("term")), len(template_texts)),
        )
        .withColumn("unit", weight / norm)
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "license", "unit")).alias("postings"))
    )


def _best_matches(
    notices: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return the best `license` and its `similarity` for each `notice` with a matching passage."""
    template_texts = [
        (name, text) for name, texts in templates.items() for text in texts
    ]
    if not template_texts:
        raise ValueError("A licence scan needs at least one template.")
    template_index = materialize(_template_terms(notices.sparkSession, template_texts))
    keys = ["notice", "passage_id"]
    terms = _term_frequencies(
        notices.withColumn("passage_id", xxhash64("passage")), *keys
    )
    # Out-of-vocabulary terms, such as author names, get the minimum IDF.
    weighted = materialize(
        skew_aware_join(terms, template_index, "term").select(
            *keys,
            (col("frequency") * coalesce("idf", lit(1.0))).alias("weight"),
            "postings"
        )
    )
    norms = weighted.groupBy(*keys).agg(sqrt(F.sum(F.pow("weight", 2))).alias("length"))
    similarities = (
        weighted.select(*keys, "weight", inline("postings"))
        .groupBy(*keys, "template", "license")
        .agg(F.sum(col("weight") * col("unit")).alias("product"))
        .join(norms, keys)
        .withColumn("similarity", F.round(col("product") / col("length"), 6))
    )
    match = struct("license", "similarity")
    best_match = min_by(match, _match_sort_key(match))
    matches = similarities.where(col("similarity") >= min_similarity)
    return (
        matches.groupBy("notice")
        .agg(best_match.alias("best"))
        .select("notice", "best.*")
    )


def _match_sort_key(match: Column) -> Column:
    """Return a sort key that orders the preferred match first."""
    license_id = match["license"]
    similarity = match["similarity"]
    return struct(
        similarity.isNull(), license_id == ALL_RIGHTS_RESERVED, -similarity, license_id
    )


def _inherit_directory_licenses(files: DataFrame, paths: DataFrame) -> DataFrame:
    """Use each file's `own` license, or inherit from the nearest ancestor with a license file."""
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    directory = let(segments, lambda s: F.slice(s, 1, greatest(size(s) - 1, lit(0))))
    files, paths = (df.withColumn("directory", directory) for df in (files, paths))

    sort_key = struct(_match_sort_key(col("own")), "path")
    directory_licenses = materialize(
        files.where("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(min_by("own", sort_key).alias("granted"))
    )
    depths = sequence(lit(0), size("directory"))
    ancestor = explode(transform(depths, lambda depth: F.slice("directory", 1, depth)))
    ancestors = (
        paths.select("directory").dropna().distinct().withColumn("ancestor", ancestor)
    )
    nearest_licenses = materialize(
        skew_aware_join(ancestors, directory_licenses, "ancestor", "inner")
        .groupBy("directory")
        .agg(max_by("granted", size("ancestor")).alias("inherited"))
    )
    origin = (
        when(col("is_license_file"), "license file")
        .when(col("own").isNotNull(), "header")
        .when(col("inherited").isNotNull(), "inherited")
    )
    return (
        skew_aware_join(files, nearest_licenses, "directory", keys_like=paths)
        .withColumn("found", coalesce("own", "inherited"))
        .select("doc_id", "path", "found.*", origin.alias("origin"))
    )
