"""Detect each file's license from its own notice or the nearest license file up the tree.

Text is matched by cosine similarity of sparse TF-IDF vectors of unigrams and bigrams, computed as
a join on terms. Document frequencies are computed over the licenses, so the most discriminative
terms get the highest weights and a file's result does not depend on the other files scanned.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.documents import (
    ROW_COLUMN,
    unpack_columns,
    pack_columns,
    sanitize_text,
)
from meterflow.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    build_standard_templates,
)
from meterflow.operators.joins import join_lookup
from meterflow.session import materialize_to_parquet, get_task_count, working_tables

MIN_SIMILARITY = 0.75
UNRECOGNISED = "NOASSERTION"

# Matches LICENSE, COPYING, LICENSE-MIT, LICENSE.txt, COPYING.LESSER, MIT-LICENSE, etc.
LICENSE_FILE_NAME = (
    r"(?i)^(?:\w+-)?(?:(?:un)?licen[cs]e|copying)(?:[-_][\w-]+(?:\.\d+)?)?"
    r"(?:\.(?:txt|md|rst|lesser|lib|mit|bsd|apache))?$"
)
# Every license notice is expected to contain at least one of these keywords.
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|public domain|cc0|cc[ -]by"
)

_LEADING_COMMENTS = (
    r'(?s)\A(?:\s++|/\*.*?\*/|<!--.*?-->|""".*?"""|(?:#|//|--|;|%)[^\n]*+)*+'
)
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_COPYRIGHT_STATEMENT = r"copyright\s*+(?:\(c\)|©|\d{4})[^.\n]*+"
_WORD = r"\p{L}++\d*+|\d++(?:\.\d++)?"

Templates = Mapping[str, Sequence[str]]


def scan_licenses(
    files: DataFrame,
    templates: Templates | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add the detected ``license`` and its provenance to each row of ``path`` and ``text``.

    ``basis`` is ``license_file`` for a license file, ``notice`` if the file has its own notice,
    and otherwise ``inherited`` if an ancestor directory has a license file; the nearest applies.
    ``license_path`` is the file the license came from, and ``similarity`` its cosine similarity.
    A license file that matches no template is ``NOASSERTION``, which is also inherited, since it
    overrides licenses higher up the tree. Among competing notices or license files, the highest
    evidence score wins, with ties broken by the greatest name and path.

    All four columns are null for a file with no license. Null or empty text has no notice, and a
    null path inherits nothing. Empty and ``.`` path segments are ignored. All rows are returned,
    including duplicates, with their other columns but without ``text``, which is never shuffled.
    """
    with working_tables(files.sparkSession) as materialize:
        detected = materialize(
            _detect_file_licenses(
                files, templates or build_standard_templates(), min_similarity
            )
        )
        inherited = materialize(_resolve_inherited_licenses(detected))

    resolved = join_lookup(detected, inherited, ["directory"], "left")
    effective_license = F.coalesce("own", "inherited")
    basis = (
        F.when(F.col("is_license_file"), "license_file")
        .when(F.col("own").isNotNull(), "notice")
        .when(F.col("inherited").isNotNull(), "inherited")
    )
    results = {
        name: effective_license[name]
        for name in ("license", "similarity", "license_path")
    }
    return unpack_columns(resolved, {**results, "basis": basis})


def _detect_file_licenses(
    files: DataFrame, templates: Templates, min_similarity: float
) -> DataFrame:
    """Return each file with its ``directory`` and the license detected in its text as ``own``."""
    file_notices = materialize_to_parquet(_extract_notices(files))
    notices = file_notices.select("file", F.explode("notices").alias("wording"))
    notices = notices.withColumn("notice", F.unhex(F.sha2("wording", 256)))
    unique_notices = notices.select("notice", "wording").distinct()
    matches = materialize_to_parquet(
        match_license_templates(unique_notices, templates, min_similarity)
    )
    best_matches = (
        join_lookup(notices.drop("wording"), matches, ["notice"])
        .groupBy("file")
        .agg(F.max("match").alias("match"))
    )

    is_license_file = F.col("is_license_file")
    license_info = F.struct(
        F.col("match.evidence").alias("evidence"),
        F.coalesce("match.license", F.lit(UNRECOGNISED)).alias("license"),
        F.col("match.similarity").alias("similarity"),
        F.col(ROW_COLUMN)["path"].alias("license_path"),
    )
    return (
        join_lookup(
            file_notices.drop("notices"),
            materialize_to_parquet(best_matches),
            ["file"],
            "left",
        )
        .withColumn(
            "own", F.when(is_license_file | F.col("match").isNotNull(), license_info)
        )
        .drop("file", "match")
    )


def match_license_templates(
    notices: DataFrame, templates: Templates, min_similarity: float
) -> DataFrame:
    """Match each ``notice`` by its ``wording`` to the best template meeting ``min_similarity``.

    Returns a ``match`` struct of ``license``, ``similarity`` and ``evidence``: the margin over
    ``min_similarity`` times the template's vector norm. A disclaimer shared by many licenses thus
    scores lower than an exact title. The broadcast size depends only on the templates.
    """
    weights = materialize_to_parquet(
        _compute_template_weights(notices.sparkSession, templates)
    )
    vocabulary = weights.select("term", "idf").distinct()
    postings = weights.drop("tf", "idf")

    # Out-of-vocabulary terms get the highest IDF, so unrelated text lowers the similarity.
    weight = F.col("tf") * F.coalesce("idf", _idf(F.lit(0), len(templates)))
    repartitioned = notices.repartition(get_task_count(notices.sparkSession), "notice")

    def sum_squares(values: Column) -> Column:
        return F.sum(values**2).over(Window.partitionBy("notice"))

    # Cosine similarity is bounded by the in-vocabulary fraction of the vector's norm. Use this to
    # prune ordinary prose before the join fans its terms out across the templates.
    upper_bound = F.sqrt(
        sum_squares(F.when(F.isnotnull("idf"), weight)) / sum_squares(weight)
    )
    terms = (
        _compute_term_frequencies(repartitioned, ["notice"])
        .join(F.broadcast(vocabulary), "term", "left")
        .withColumns(
            {"own": weight / F.sqrt(sum_squares(weight)), "at_most": upper_bound}
        )
        .filter(F.round("at_most", 6) >= min_similarity)
    )
    similarity = F.col("similarity")
    # "All rights reserved" often precedes a license, so rank it below any other match.
    margin = F.when(F.col("license") == ALL_RIGHTS_RESERVED, -1.0).otherwise(
        similarity - min_similarity
    )
    match = F.struct(
        (margin * F.col("norm")).alias("evidence"), "license", "similarity"
    )
    return (
        terms.join(F.broadcast(postings), "term")
        .groupBy("notice", "license", "template", "norm")
        .agg(
            F.round(F.sum(F.col("own") * F.col("weight")) / F.col("norm"), 6).alias(
                "similarity"
            )
        )
        .filter(similarity >= min_similarity)
        .groupBy("notice")
        .agg(F.max_by(match, F.struct(similarity, match)).alias("match"))
    )


def _extract_notices(files: DataFrame) -> DataFrame:
    """Assign each file an id and extract candidate license notices from its text.

    Candidates are the header comment (or the full text of a license file) and every paragraph and
    line anywhere in the text, provided they contain a license keyword.
    """
    text, segments = F.col("text"), F.col("steps")
    path_segments = F.filter(
        F.split("path", "/"), lambda segment: ~segment.isin("", ".")
    )
    is_license_file = F.coalesce(
        F.try_element_at(segments, F.lit(-1)).rlike(LICENSE_FILE_NAME), F.lit(False)
    )
    passages = F.concat(
        F.array(
            F.when(is_license_file, text).otherwise(
                F.regexp_extract(text, _LEADING_COMMENTS, 0)
            )
        ),
        F.split(text, _PARAGRAPH_BREAK),
        F.split(text, "\n"),
    )
    candidates = F.array_distinct(
        F.filter(passages, lambda passage: passage.rlike(LICENSE_KEYWORD_PATTERN))
    )
    parent_segments = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
    return pack_columns(files, text=sanitize_text(), steps=path_segments).select(
        F.col(ROW_COLUMN).dropFields("text").alias(ROW_COLUMN),
        F.monotonically_increasing_id().alias("file"),
        F.array_join(parent_segments, "/").alias("directory"),
        is_license_file.alias("is_license_file"),
        F.when(text.rlike(LICENSE_KEYWORD_PATTERN), candidates).alias("notices"),
    )


def _resolve_inherited_licenses(detected: DataFrame) -> DataFrame:
    """Resolve each directory's ``inherited`` license by joining its ancestors to license files."""
    directory_licenses = materialize_to_parquet(
        detected.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.max("own").alias("inherited"))
    )
    segments = F.split("directory", "/")
    ancestors = (
        detected.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(segments))))
        .withColumn("ancestor", F.expr("substring_index(directory, '/', depth)"))
    )
    by_directory = join_lookup(ancestors, directory_licenses, ["ancestor"]).groupBy(
        "directory"
    )
    return by_directory.agg(F.max_by("inherited", "depth").alias("inherited"))


def _compute_template_weights(spark: SparkSession, templates: Templates) -> DataFrame:
    rows = [
        {"license": name, "template": index, "wording": text}
        for name, variants in templates.items()
        for index, text in enumerate(variants)
    ]
    keys = ["license", "template"]
    doc_frequency = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(*keys)))
    return (
        _compute_term_frequencies(
            spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1), keys
        )
        .withColumn("idf", _idf(doc_frequency, len(templates)))
        .withColumn("weight", F.col("tf") * F.col("idf"))
        .withColumn("norm", F.round(norm, 9))
    )


def _compute_term_frequencies(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per ``term`` in each text, with sublinear ``tf = 1 + log(count)``.

    Copyright statements are stripped, since their names and years vary between files.
    """
    cleaned = F.regexp_replace(F.lower("wording"), _COPYRIGHT_STATEMENT, " ")
    words = F.col("words")
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.zip_with(
        words, next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    tokenized = texts.select(
        *keys, F.regexp_extract_all(cleaned, F.lit(_WORD), 0).alias("words")
    )
    return (
        tokenized.select(
            *keys, F.explode(F.concat(words, F.array_compact(bigrams))).alias("term")
        )
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _idf(doc_frequency: Column, num_licenses: int) -> Column:
    return F.log((num_licenses + 2) / (doc_frequency + 1))
