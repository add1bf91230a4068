"""Detect file licences by TF-IDF cosine similarity to templates, falling back to ancestor folders.

Only built-in expressions are used. File contents are processed map-side; only term counts, the
terms of distinct notices, and paths are shuffled.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    base64,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    first,
    from_json,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
)

from snapledger.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from snapledger.operators.joins import skew_aware_join
from snapledger.workspace import materialize

# Assigned to a licence file that matches no template.
UNRECOGNISED = "NOASSERTION"
MAX_TEMPLATE_CHARS = 10_000_000

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[\w.]+)?(\.(txt|md|rst|lesser))?\z"
)
# Every licence notice contains at least one of these keywords.
_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|permission|redistribut"
    r"|rights\W++reserved|public\W++domain|released\W++under"
)
# A line containing only whitespace or comment markers.
_BLANK_LINE_PATTERN = r"\n[ \t\r#*/;-]*+(?=\n)"
_TERM_PATTERN = r"[0-9]++(?:\.[0-9]++)*+|[\p{L}\p{N}]++"
_FILE_KEY_COLUMNS = ["repo", "path"]


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_cosine: float = 0.7,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return (id, repo, path, license, cosine, origin, license_path) for each row of `files`.

    `files` must have an id, `repo`, `path` and `text`. A file's own notice takes precedence
    (`origin` is `header` or `license_file`). Otherwise it inherits from the licence file in its own
    or nearest ancestor folder (`inherited`), or gets a null licence (`none`). A licence file that
    matches no template is `NOASSERTION` and still overrides those in ancestor folders. If a folder
    has several licence files, the best match is used, with ties broken by name.

    Texts are scanned without truncation; null and empty texts have no notice. Files with a null
    repo or path neither inherit nor propagate a licence. Ids and paths may be null or duplicated:
    each row is matched on its own text. Other columns are ignored, and empty input produces empty
    output.
    """
    flagged_files = files.select(
        col(id_col).alias("id"),
        *_FILE_KEY_COLUMNS,
        "text",
        col("path")
        .rlike(_LICENSE_FILE_PATTERN)
        .eqNullSafe(True)
        .alias("is_license_file"),
    )
    passages = _extract_candidate_passages(col("text"), col("is_license_file"))
    file_passages = materialize(
        flagged_files.withColumn("passages", passages)
        .withColumn("row", monotonically_increasing_id())
        .drop("text")
    )
    direct_matches = _match_file_licenses(
        file_passages, flagged_files, templates or standard_templates(), min_cosine
    )
    unrecognised = _match_sort_key(lit(UNRECOGNISED), lit(0.0))
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    file_matches = materialize(
        file_passages.join(direct_matches, "row", "left").select(
            "id",
            *_FILE_KEY_COLUMNS,
            "is_license_file",
            coalesce("match", when(col("is_license_file"), unrecognised)).alias("own"),
            F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias(
                "folder"
            ),
        )
    )
    nearest_licenses = _find_nearest_license_files(file_matches)
    joined = skew_aware_join(
        file_matches, nearest_licenses, ["repo", "folder"], "files", "left", ["path"]
    )
    has_direct_match = col("own").isNotNull()
    match = coalesce("own", "nearest.match")
    origin = (
        when(col("is_license_file"), "license_file")
        .when(has_direct_match, "header")
        .when(col("nearest").isNotNull(), "inherited")
        .otherwise("none")
    )
    return joined.select(
        col("id").alias(id_col),
        *_FILE_KEY_COLUMNS,
        match["license"].alias("license"),
        F.abs(match["minus_cosine"]).alias("cosine"),
        origin.alias("origin"),
        when(has_direct_match, col("path"))
        .otherwise(col("nearest.path"))
        .alias("license_path"),
    )


def compute_template_similarity(
    passages: DataFrame, corpus: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return (key, license, cosine) for each distinct (key, text) and template that share a term.

    The TF-IDF weight is (1 + ln tf) * (1 + ln((1 + N) / (1 + df))), where the document count N and
    document frequency df come from the `text` of every row of `corpus`. The templates are
    broadcast, so their total size is checked.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates hold more than {MAX_TEMPLATE_CHARS} characters"
        )
    spark = passages.sparkSession
    template_array = from_json(lit(json.dumps(templates)), "array<array<string>>")
    templates_df = (
        spark.range(1)
        .select(posexplode(template_array))
        .selectExpr("cast(pos AS string) AS key", "col[0] AS license", "col[1] AS text")
    )
    term_counts = materialize(
        templates_df.unionByName(passages, allowMissingColumns=True)
        .select("key", "license", explode(_extract_terms("text")).alias("term"))
        .groupBy("key", "license", "term")
        .count()
    )
    corpus_terms = corpus.select(
        explode(array_distinct(_extract_terms("text"))).alias("term")
    )
    doc_frequencies = (
        corpus_terms.withColumn("in_corpus", lit(True))
        .union(term_counts.select("term", lit(False)))
        .groupBy("term")
        .agg(
            count_if("in_corpus").alias("texts"),
            count_if(~col("in_corpus")).alias("uses"),
        )
        .filter("uses > 0")
    )
    weight = (1 + log("count")) * (1 + log((1 + corpus.count()) / (1 + col("texts"))))
    vectors = materialize(
        skew_aware_join(
            term_counts, doc_frequencies, ["term"], "uses", spread_by=["key"]
        )
        .groupBy("key", "license")
        .agg(
            collect_list(struct("term", weight.alias("weight"))).alias("terms"),
            sqrt(F.sum(weight * weight)).alias("norm"),
        )
    )
    term_weights = vectors.select("key", "license", "norm", inline("terms"))
    template_weights = term_weights.filter("license IS NOT NULL").selectExpr(
        "key AS template", "license", "term", "weight / norm AS other"
    )
    passage_weights = term_weights.filter("license IS NULL").drop("license")
    shared_terms = passage_weights.join(broadcast(template_weights), "term")
    # Round so that ties do not depend on floating-point summation order.
    cosine = F.round(F.sum(col("weight") / col("norm") * col("other")), 9)
    similarities = shared_terms.groupBy("key", "template", "license").agg(
        cosine.alias("cosine")
    )
    return similarities.drop("template")


def _extract_terms(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(_TERM_PATTERN), 0)


def _extract_candidate_passages(text: Column, is_license_file: Column) -> Column:
    """Return each line and paragraph with a licence keyword, plus those paragraphs concatenated.

    For a licence file, the full text replaces the concatenation, even if it has no keyword.
    """

    def split_and_filter(separator: str) -> Column:
        return F.filter(
            split(text, separator), lambda part: part.rlike(_LICENSE_KEYWORD_PATTERN)
        )

    paragraphs = split_and_filter(_BLANK_LINE_PATTERN)
    combined_text = when(is_license_file, text).otherwise(array_join(paragraphs, "\n"))
    candidates = array_distinct(
        concat(split_and_filter("\n"), paragraphs, array(combined_text))
    )
    return when(is_license_file | text.rlike(_LICENSE_KEYWORD_PATTERN), candidates)


def _match_sort_key(license: Column, cosine: Column) -> Column:
    """Build a sort key that orders better matches first.

    "All rights reserved" ranks last because many notices that grant a licence also contain it.
    """
    return struct(
        license.isin(ALL_RIGHTS_RESERVED, UNRECOGNISED).alias("no_grant"),
        (-cosine).alias("minus_cosine"),
        license.alias("license"),
    )


def _match_file_licenses(
    file_passages: DataFrame,
    corpus: DataFrame,
    templates: Sequence[tuple[str, str]],
    min_cosine: float,
) -> DataFrame:
    """Return each file's best match as (row, match). Duplicate passages are scored only once."""
    passages = file_passages.select("row", explode("passages").alias("text"))
    keyed = passages.withColumn("key", base64(unhex(md5("text"))))
    distinct_passages = materialize(
        keyed.groupBy("key").agg(first("text").alias("text"), count("*").alias("files"))
    )
    best_matches = (
        compute_template_similarity(distinct_passages.drop("files"), corpus, templates)
        .filter(col("cosine") >= min_cosine)
        .groupBy("key")
        .agg(F.min(_match_sort_key(col("license"), col("cosine"))).alias("match"))
        .join(distinct_passages.drop("text"), "key")
    )
    matched = skew_aware_join(
        keyed.drop("text"), best_matches, ["key"], "files", spread_by=["row"]
    )
    return matched.groupBy("row").agg(F.min("match").alias("match"))


def _find_nearest_license_files(file_matches: DataFrame) -> DataFrame:
    """Return (repo, folder, files, nearest): the closest licence file in a folder or its ancestors."""
    declared_license = when(
        col("is_license_file"), struct(col("own").alias("match"), "path")
    )
    folders = materialize(
        file_matches.dropna(subset=["repo", "folder"])
        .groupBy("repo", "folder")
        .agg(count("*").alias("files"), F.min(declared_license).alias("declared"))
    )
    depths = sequence(lit(0), size("folder"))
    ancestors = transform(depths, lambda depth: F.slice("folder", 1, depth))
    folder_ancestors = folders.select(
        "repo", "folder", "files", explode(ancestors).alias("ancestor")
    )
    ancestor_licenses = folders.selectExpr("repo", "folder AS ancestor", "declared")
    # The root of a large repository is an ancestor of all its folders, which makes it a hot key.
    ancestor_stats = (
        folder_ancestors.groupBy("repo", "ancestor")
        .agg(count("*").alias("below"))
        .join(ancestor_licenses, ["repo", "ancestor"], "left")
    )
    depth = when(col("declared").isNotNull(), size("ancestor"))
    return (
        skew_aware_join(
            folder_ancestors,
            ancestor_stats,
            ["repo", "ancestor"],
            "below",
            spread_by=["folder"],
        )
        .groupBy("repo", "folder", "files")
        .agg(max_by("declared", depth).alias("nearest"))
    )
