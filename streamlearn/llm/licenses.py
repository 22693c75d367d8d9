"""Licence detection by TF-IDF cosine similarity to templates, with directory inheritance.

Only built-in DataFrame functions are used, so no Python runs on the executors.

Texts are scanned once to extract *notices*: the full text of a licence file, and every paragraph
or comment in any file that contains a licence keyword, which any template match requires. Each
distinct notice is scored once. Each directory is also resolved once, which limits skew: even a
repository with a third of all files is a single row until the final join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from streamlearn.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from streamlearn.llm.scratch import Scratch
from streamlearn.operators.lookup import LookupTable
from streamlearn.storage.locations import checkpoint_to_shared_folder

# SPDX value for a licence that is present but not recognised.
UNKNOWN = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w-]+(\.\d)?)?(\.(txt|md|rst|lesser))?$"
)
# A passage must share one of these keywords with its template, since a name alone is ambiguous.
_LICENSE_KEYWORD_PATTERN = "licens|rights|released|permi|distribut|domain|commons"
# A version number counts as a word.
_WORD_PATTERN = r"\p{L}[\p{L}\d]*|\d+(?:\.\d+)?"
_SENTENCE_END_PATTERN = r"\.\s"
# Lines with no words, such as a bare comment marker, separate paragraphs.
_PARAGRAPH_END_PATTERN = r"\n[^\p{L}\d]*\n"
_CODE_LINE_PATTERN = r"(?m)^(?![ \t]*(?://|--|[#*;%!])).*\R?"
_BLOCK_COMMENT_PATTERN = (
    r"(?s)/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|(\"{3}|'{3}).*?(?:\1|\z)"
)
# Number of leading words expected to contain a licence file's title.
_TITLE_WORDS = 45


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.7,
    doc_id: str = "doc_id",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Detect each file's licence, given `templates` as (licence ID, template text) pairs.

    Returns one row per row of `files`, with only these columns:

    - `doc_id`, `path`: copied from the input. Paths use `/` as the separator;
    - `license`, `similarity`: the licence and the cosine similarity to its template, or null;
    - `origin`: `own` if the file declares the licence, `inherited` if it comes from the nearest
      licence file in the file's directory or an ancestor, and otherwise `none`;
    - `license_path`: the file that declares the licence.

    A text matches a template only if they share a licence keyword, such as "licensed".
    A licence file that matches no template gives `UNKNOWN` and blocks inheritance from ancestor
    directories. If a text or directory has several licences, the longest close match takes
    precedence, with ties broken by descending licence ID. Null text is treated as empty, and a
    file with a null path inherits nothing.
    """
    is_license_file = F.coalesce(F.col(path).rlike(_LICENSE_FILE_PATTERN), F.lit(False))
    notice = F.when(
        _has_license_keyword(F.col(text)),
        _extract_candidate_blocks(F.col(text), is_license_file),
    )
    notices = files.select(
        F.col(doc_id).alias("doc_id"),
        F.col(path).alias("path"),
        _parent_directory(F.col(path)).alias("directory"),
        is_license_file.alias("is_license_file"),
        notice.alias("notice"),
    ).withColumn("notice_key", F.unhex(F.md5(F.to_json("notice"))))

    with Scratch(files.sparkSession, "licenses") as scratch:
        notices = scratch.table(notices)
        distinct_notices = notices.select("notice_key", "notice").dropna().distinct()
        weights = _compute_template_weights(files.sparkSession, templates)
        matches = scratch.table(
            _find_best_matches(distinct_notices, scratch.table(weights), min_similarity)
        )
        declared_licenses = LookupTable(matches, "notice_key").attach(
            notices.drop("notice")
        )
        fallback_license = F.when(F.col("is_license_file"), UNKNOWN)
        declared_licenses = declared_licenses.withColumn(
            "license", F.coalesce("license", fallback_license)
        )
        license_files = LookupTable(
            scratch.table(_select_license_files(declared_licenses)), "ancestor"
        )
        nearest = scratch.table(
            _find_nearest_license_files(
                scratch.table(_explode_ancestors(notices)), license_files
            )
        )
        return checkpoint_to_shared_folder(
            _resolve_licenses(
                LookupTable(nearest, "directory").attach(declared_licenses)
            )
        )


def _parent_directory(path: Column) -> Column:
    """Return the parent directory without empty or `.` segments. The root is the empty string."""
    parts = F.split(path, "/")
    dir_parts = F.filter(
        F.slice(parts, 1, F.size(parts) - 1), lambda part: ~part.isin("", ".")
    )
    return F.array_join(dir_parts, "/")


def _extract_candidate_blocks(text: Column, is_license_file: Column) -> Column:
    """Extract the text blocks that could match a template, without truncating paragraphs.

    A notice may span paragraphs, so the candidates are each paragraph, each adjacent pair, each
    whole comment, and all keyword paragraphs concatenated (or the full text of a licence file).
    """
    paragraphs = F.split(text, _PARAGRAPH_END_PATTERN)
    keyword_text = F.array_join(F.filter(paragraphs, _has_license_keyword), "\n")
    blocks = F.concat(
        F.array(F.when(is_license_file, text).otherwise(keyword_text)),
        paragraphs,
        _concat_adjacent(paragraphs, "\n"),
        F.split(text, _CODE_LINE_PATTERN),
        F.regexp_extract_all(text, F.lit(_BLOCK_COMMENT_PATTERN), 0),
    )
    return F.array_distinct(F.filter(blocks, _has_license_keyword))


def _extract_passages(block: Column) -> Column:
    """Tokenize a block, its title and its keyword sentences, both across and within lines."""
    sentences = F.concat(
        F.split(block, _SENTENCE_END_PATTERN),
        F.split(block, rf"\n|{_SENTENCE_END_PATTERN}"),
    )
    sentences = F.filter(F.array_distinct(sentences), _has_license_keyword)
    tokens = _tokenize(block)
    return F.concat(
        F.array(tokens, F.slice(tokens, 1, _TITLE_WORDS)),
        F.transform(sentences, _tokenize),
    )


def _has_license_keyword(text: Column) -> Column:
    return _normalize_spelling(text).rlike(_LICENSE_KEYWORD_PATTERN)


def _normalize_spelling(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(_normalize_spelling(text), F.lit(_WORD_PATTERN), 0)


def _concat_adjacent(parts: Column, sep: str) -> Column:
    """Concatenate each pair of adjacent array elements with `sep`."""
    next_parts = F.slice(parts, 2, F.size(parts))
    pairs = F.zip_with(
        parts, next_parts, lambda left, right: F.concat(left, F.lit(sep), right)
    )
    return F.array_compact(pairs)


def _explode_terms(df: DataFrame) -> DataFrame:
    """Explode the `words` array into one `term` row per unigram and bigram."""
    terms = F.concat("words", _concat_adjacent(F.col("words"), " "))
    return df.withColumn("term", F.explode(terms)).drop("words")


def _compute_term_frequencies(terms: DataFrame) -> DataFrame:
    """Return each distinct row with its sublinear term frequency, `tf = 1 + log(count)`."""
    return terms.groupBy(terms.columns).agg((1 + F.log(F.count("*"))).alias("tf"))


def _compute_template_weights(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build L2-normalized TF-IDF vectors for the templates, with IDF computed over licences."""
    template_array = F.array(
        *(
            F.struct(
                F.lit(license_id).alias("license"),
                F.lit(template_text).alias("wording"),
            )
            for license_id, template_text in templates
        )
    )
    df = spark.range(1, numPartitions=1).select(
        F.posexplode(template_array).alias("template", "pair")
    )
    df = df.select(
        "template", "pair.license", _tokenize(F.col("pair.wording")).alias("words")
    )
    num_licenses = len({license_id for license_id, _ in templates})
    license_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    tfidf = F.col("tf") * F.col("idf")
    return (
        _compute_term_frequencies(_explode_terms(df))
        .withColumn("idf", F.log(1 + num_licenses / license_freq))
        .withColumn(
            "length", F.sqrt(F.sum(tfidf**2).over(Window.partitionBy("template")))
        )
        .withColumn("unit", tfidf / F.col("length"))
        .withColumn("grants", F.col("term").rlike(_LICENSE_KEYWORD_PATTERN))
        .drop("tf")
    )


def _find_best_matches(
    notices: DataFrame, weights: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each notice's best match: `license`, `similarity` and the ranking score `evidence`.

    Every passage in the notice's blocks is compared with every template that shares a term with it.
    Out-of-vocabulary terms, such as author names, are ignored. Terms include bigrams, so a licence
    name carries little weight outside its usual wording.
    """
    passages = F.array_distinct(F.flatten(F.transform("notice", _extract_passages)))
    # All aggregations below reuse this shuffle. Its partitions are small but compute-heavy, so
    # set the partition count explicitly to stop Spark from coalescing them.
    num_partitions = int(notices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = notices.repartition(num_partitions, "notice_key")
    df = df.select("notice_key", F.posexplode(passages).alias("passage", "words"))
    passage_key = ["notice_key", "passage"]
    tfidf = F.col("tf") * F.col("idf")
    # Safe to broadcast: the weights come from the in-memory templates, not from the input data.
    known_terms = _explode_terms(df).join(
        F.broadcast(weights.select("term", "idf").distinct()), "term"
    )
    norm = F.sqrt(F.sum(tfidf**2).over(Window.partitionBy(passage_key)))
    vectors = _compute_term_frequencies(known_terms).withColumn("share", tfidf / norm)
    # Rights are reserved by default, so rank that phrase below any licence grant alongside it.
    template_norm = F.when(F.col("license") == RIGHTS_RESERVED, 0).otherwise(
        F.col("length")
    )
    similarities = (
        vectors.join(F.broadcast(weights.drop("idf")), "term")
        .groupBy(*passage_key, "template", "license", "length")
        .agg(
            F.round(F.sum(F.col("share") * F.col("unit")), 9).alias("similarity"),
            F.bool_or("grants").alias("grants"),
        )
        .filter(F.col("grants") & (F.col("similarity") >= min_similarity))
        .withColumn("evidence", F.round(template_norm * F.col("similarity") ** 4, 6))
    )
    best_per_passage = _select_max_per_key(
        similarities, passage_key, "similarity", "evidence", "license"
    )
    return _select_max_per_key(
        best_per_passage, ["notice_key"], "evidence", "license", "similarity"
    )


def _select_max_per_key(
    df: DataFrame, key_cols: list[str], *order_cols: str
) -> DataFrame:
    max_per_key = df.groupBy(key_cols).agg(F.max(F.struct(*order_cols)).alias("best"))
    return max_per_key.select(*key_cols, "best.*")


def _select_license_files(declared_licenses: DataFrame) -> DataFrame:
    """Select the highest-ranked licence file in each directory that has any."""
    return _select_max_per_key(
        declared_licenses.filter("is_license_file"),
        ["directory"],
        "evidence",
        "license",
        "similarity",
        "path",
    ).selectExpr(
        "directory AS ancestor",
        "license AS inherited_license",
        "similarity AS inherited_similarity",
        "path AS inherited_path",
    )


def _explode_ancestors(files: DataFrame) -> DataFrame:
    """Explode each distinct directory into one row per ancestor, including itself."""
    depths = F.sequence(F.lit(0), F.size(F.split("directory", "/")))
    return (
        files.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", F.explode(depths))
        .withColumn("ancestor", F.expr("substring_index(directory, '/', depth)"))
    )


def _find_nearest_license_files(
    ancestors: DataFrame, license_files: LookupTable
) -> DataFrame:
    """Find each directory's licence file, falling back to the nearest ancestor that has one."""
    candidates = license_files.attach(ancestors).filter("inherited_license IS NOT NULL")
    inherited_cols = [
        name for name in candidates.columns if name.startswith("inherited_")
    ]
    return _select_max_per_key(
        candidates, ["directory"], "depth", *inherited_cols
    ).drop("depth")


def _resolve_licenses(df: DataFrame) -> DataFrame:
    has_own_license = F.col("license").isNotNull()

    def resolve(col_name: str) -> Column:
        return F.when(has_own_license, F.col(col_name)).otherwise(
            F.col(f"inherited_{col_name}")
        )

    origin = (
        F.when(has_own_license, "own")
        .when(resolve("license").isNull(), "none")
        .otherwise("inherited")
    )
    return df.select(
        "doc_id",
        "path",
        resolve("license").alias("license"),
        resolve("similarity").alias("similarity"),
        origin.alias("origin"),
        resolve("path").alias("license_path"),
    )
