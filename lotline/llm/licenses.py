"""License notice detection using only built-in Spark functions.

Texts are split into overlapping windows of word shingles. MinHash LSH retrieves candidate notices for
each window, and each candidate is verified with an exact count of shared shingles.

Shingles that occur in no notice are dropped from each window. This leaves containment unchanged, increases
the similarity to the matching notice, and lets most windows skip MinHash entirely.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.llm.frames import text_hash, text_or_empty
from lotline.llm.license_notices import (
    IDENTIFIER,
    LINK,
    NOTICES,
    OPERAND,
    PROPRIETARY,
    Notice,
    spdx_expression_parts,
)
from lotline.operators.partitioning import repartition_for_compute
from lotline.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MAX_MISS_PROBABILITY = 1e-6
# A notice is still detected if inserted words have lengthened it by up to this factor.
MAX_STRETCH_FACTOR = 1.25
# Use multiple rows per band only if the miss probability bound can be met with at most this many hashes.
HASH_BUDGET = 128
# The notices and their bands are broadcast, so their total length is limited.
MAX_NOTICE_CHARS = 4_000_000

_TEXT_KEY = ("doc_id", "text_hash")


@dataclass(frozen=True)
class Scale:
    """Window and LSH parameters for notices of similar length.

    A window contains the shingles that start within `2 * stride` words, and a new window starts every `stride` words.
    """

    width: int
    stride: int
    min_shared: int
    n_bands: int
    band_rows: int


def choose_lsh_params(
    similarity: float, max_miss_prob: float = MAX_MISS_PROBABILITY
) -> tuple[int, int]:
    """Return (bands, rows per band) with a false negative rate of at most `max_miss_prob` at this Jaccard similarity."""

    def get_band_count(rows: int) -> int:
        return math.ceil(
            math.log(max_miss_prob)
            / math.log1p(-min(similarity**rows, 1 - max_miss_prob))
        )

    rows = max(
        (rows for rows in range(1, 9) if rows * get_band_count(rows) <= HASH_BUDGET),
        default=1,
    )
    return get_band_count(rows), rows


def find_licenses(
    documents: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    max_miss_prob: float = MAX_MISS_PROBABILITY,
) -> DataFrame:
    """Return one row per document and matched notice: `doc_id`, `license`, `form`, `containment` and the word span.

    Words are lowercased runs of letters and digits. A notice shorter than `shingle_words` words is a single
    shingle. A notice matches if one window contains at least `min_containment` of its distinct shingles, and
    such a window is missed with probability at most `max_miss_prob`. Related licenses share most of their
    words, so only the best of overlapping matches is kept. `PROPRIETARY` is reported only for texts with no
    other notice. If a license and form match several times, the match with the highest containment is reported,
    with ties broken by earliest position. `start_word` and `end_word` are the 0-based span of its shared shingles.
    Each license in an SPDX expression is reported as an identifier, up to the first unknown license or exception.

    Empty and NULL texts have no matches. Rows with the same `doc_id`, including NULL, are searched separately
    and reported together. Other columns are dropped. Texts are never shuffled; each must fit in one task's memory.
    """
    if not 0 < sum(len(notice.text) for notice in notices) <= MAX_NOTICE_CHARS:
        raise ValueError(
            f"the notices must have between 1 and {MAX_NOTICE_CHARS} characters in all"
        )
    templates = _build_templates(
        documents.sparkSession,
        [*notices, *spdx_expression_parts(notices)],
        shingle_words,
    )
    scales = _build_scales(templates, min_containment, max_miss_prob)
    scale_table = documents.sparkSession.createDataFrame(
        pa.Table.from_pylist([asdict(scale) for scale in scales])
    )
    templates = templates.join(F.broadcast(scale_table), ["width", "stride"])

    windows = _build_candidate_windows(
        documents, templates, sorted({scale.width for scale in scales})
    )
    windows = windows.join(F.broadcast(scale_table), ["width", "stride"]).filter(
        "size(shingles) >= min_shared"
    )
    # Most hits appear in two identical windows, so deduplicate. Repartition because the result is small but CPU-intensive.
    windows = repartition_for_compute(windows.drop("window"), *_TEXT_KEY).distinct()
    band_index = templates.select(
        "template", F.explode(_minhash_band_keys()).alias("band")
    )
    band_matches = windows.withColumn("band", F.explode(_minhash_band_keys())).join(
        F.broadcast(band_index), "band"
    )
    candidates = band_matches.select(*_TEXT_KEY, "width", "hits", "template").distinct()

    matches = _select_best_matches(
        _resolve_spdx_expressions(
            _verify_candidates(candidates, templates, min_containment)
        )
    )
    group_keys = ["doc_id", "license", "form"]
    best_match = F.min_by(
        "match",
        F.struct(-F.col("match.containment"), "match.start_word", "match.end_word"),
    ).alias("match")
    is_grant = F.col("license") != PROPRIETARY
    text_matches = matches.groupBy(*group_keys, "text_hash").agg(best_match)
    text_matches = text_matches.withColumn(
        "has_grant", F.bool_or(is_grant).over(Window.partitionBy(*_TEXT_KEY))
    )
    return (
        text_matches.filter(is_grant | ~F.col("has_grant"))
        .groupBy(*group_keys)
        .agg(best_match)
        .select(*group_keys, "match.*")
    )


def _verify_candidates(
    candidates: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    """Return the candidates that meet `min_containment`, with their `match` and `fit` (shared minus missing shingles).

    Each shared shingle implies a start offset for the notice. The match spans only shingles whose offset is
    close to the most common one, which excludes shingles that belong to a similar notice nearby.
    """
    template_shingles = templates.select(
        "template", "license", "form", "shingles", "in_order"
    )
    n_shared = F.size(F.array_intersect("hits.shingle", "shingles"))
    scored = candidates.join(F.broadcast(template_shingles), "template").withColumn(
        "n_shared", n_shared
    )
    verified = scored.filter(F.col("n_shared") / F.size("shingles") >= min_containment)
    aligned_hits_sql = """transform(filter(hits, hit -> array_contains(shingles, hit.shingle)),
        hit -> struct(hit.position, hit.position - array_position(in_order, hit.shingle) AS start))"""
    votes_sql = "transform(array_distinct(starts), start -> struct(size(array_remove(starts, start)) AS n_others, start))"
    inliers_sql = f"filter(placed, hit -> abs(hit.start - start) <= {MAX_STRETCH_FACTOR - 1} * size(shingles)).position"
    # Wrapping these arrays in explode() stops the optimizer from inlining them and recomputing them for each element.
    for name, expr in {
        "placed": aligned_hits_sql,
        "starts": "placed.start",
        "start": f"array_min({votes_sql}).start",
    }.items():
        verified = verified.selectExpr("*", f"explode(array({expr})) AS {name}")
    return verified.selectExpr("*", f"{inliers_sql} AS positions").selectExpr(
        *_TEXT_KEY,
        "license",
        "form",
        "struct(2 * n_shared - size(shingles) + width AS score, -template AS precedence) AS fit",
        """struct(n_shared / size(shingles) AS containment,
                  array_min(positions) AS start_word, array_max(positions) + width AS end_word) AS match""",
    )


def _resolve_spdx_expressions(matches: DataFrame) -> DataFrame:
    """Promote operands contiguously chained to an SPDX identifier to identifiers. Drop other operands and all links."""
    position_window = Window.partitionBy(*_TEXT_KEY).orderBy("match.start_word")
    is_identifier = F.col("form") == IDENTIFIER
    is_continuation = F.col("form").isin(OPERAND, LINK)
    preceding_window = position_window.rangeBetween(Window.unboundedPreceding, -1)
    max_prev_end = F.max(
        F.when(is_identifier | is_continuation, F.col("match.end_word"))
    ).over(preceding_window)
    is_orphan = is_continuation & (
        F.col("match.start_word") > F.coalesce(max_prev_end, F.lit(-1))
    )
    flagged = matches.withColumn(
        "is_chained", F.when(is_identifier, True).when(is_orphan, False)
    )
    flagged = flagged.withColumn(
        "is_chained", F.last("is_chained", ignorenulls=True).over(position_window)
    )
    valid_matches = flagged.filter(
        ~is_continuation | (F.col("is_chained") & (F.col("form") == OPERAND))
    )
    return valid_matches.drop("is_chained").replace(OPERAND, IDENTIFIER, "form")


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Assign each word to the best-fitting match that spans it, and keep matches assigned more than half of their words."""
    words = matches.selectExpr(
        "*", "explode(sequence(match.start_word, match.end_word - 1)) AS word"
    )
    best_per_word = words.groupBy(*_TEXT_KEY, "word").agg(
        F.expr("max(struct(fit, match, license, form)) AS owner")
    )
    word_counts = (
        best_per_word.groupBy(*_TEXT_KEY, "owner")
        .count()
        .select(*_TEXT_KEY, "owner.*", "count")
    )
    return word_counts.filter("2 * count > match.end_word - match.start_word")


def _tokenize() -> Column:
    return F.array_remove(F.split(F.lower(text_or_empty()), r"[^\p{L}\p{N}]+"), "")


def _word_ngrams(width: int) -> Column:
    """Return a struct of the next `width` words for each position in the `words` column, padded with NULLs at the end."""
    return F.arrays_zip(
        *(
            F.slice("words", i + 1, F.size("words")).alias(f"word_{i}")
            for i in range(width)
        )
    )


def _build_templates(
    spark: SparkSession, notices: Sequence[Notice], shingle_words: int
) -> DataFrame:
    """Build one row per notice that has words, with its distinct `shingles`, their `in_order` sequence, `width` and `stride`."""
    rows = pa.Table.from_pylist(
        [{"template": i, **asdict(notice)} for i, notice in enumerate(notices)]
    )
    tokenized = (
        spark.createDataFrame(rows)
        .withColumn("words", _tokenize())
        .filter("size(words) > 0")
    )
    tokenized = tokenized.withColumn(
        "width", F.least(F.size("words"), F.lit(shingle_words))
    )
    n_positions = F.size("words") - F.col("width") + 1
    shingles = F.transform(
        F.sequence(F.lit(1), n_positions),
        lambda i: F.xxhash64(F.slice("words", i, F.col("width"))),
    )
    stride = F.pow(F.lit(2), F.ceil(F.log2(n_positions * MAX_STRETCH_FACTOR))).cast(
        "int"
    )
    hashed = tokenized.withColumns(
        {"in_order": shingles, "shingles": F.array_distinct(shingles), "stride": stride}
    )
    return materialize(hashed.drop("text", "words").coalesce(1))


def _build_scales(
    templates: DataFrame, min_containment: float, max_miss_prob: float
) -> list[Scale]:
    """Choose LSH parameters for each scale's worst case: the smallest notice, at minimum containment, in a full window."""
    min_sizes = templates.groupBy("width", "stride").agg(F.min(F.size("shingles")))
    scales = []
    for width, stride, n_shingles in min_sizes.collect():
        min_shared = max(1, math.ceil(min_containment * n_shingles - 1e-9))
        similarity = (
            min_containment
            * n_shingles
            / (2 * stride + (1 - min_containment) * n_shingles)
        )
        scales.append(
            Scale(
                width, stride, min_shared, *choose_lsh_params(similarity, max_miss_prob)
            )
        )
    return sorted(scales, key=astuple)


def _build_candidate_windows(
    documents: DataFrame, templates: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return the windows that share a shingle with a notice of the same scale, with their `hits` and distinct `shingles`."""
    tokenized = documents.select(
        "doc_id", text_hash().alias("text_hash"), _tokenize().alias("words")
    )
    ngrams = tokenized.select(
        "doc_id",
        "text_hash",
        F.posexplode(_word_ngrams(max(widths))).alias("position", "run"),
    )
    # Hashing words as separate arguments gives the same value as hashing them as an array.
    hashes = F.array(
        *(F.xxhash64(*(f"run.word_{i}" for i in range(width))) for width in widths)
    )
    shingles = ngrams.select(
        "doc_id", "text_hash", "position", F.explode(hashes).alias("shingle")
    )

    template_shingles = templates.select(
        "width", "stride", F.explode("shingles").alias("shingle")
    ).distinct()
    hits = shingles.join(F.broadcast(template_shingles), "shingle")
    window_index = F.expr("position DIV stride")
    windowed_hits = hits.withColumn(
        "window", F.explode(F.array(window_index - 1, window_index))
    )
    grouped_hits = windowed_hits.groupBy(
        "doc_id", "text_hash", "width", "stride", "window"
    )
    windows = grouped_hits.agg(
        F.sort_array(F.collect_set(F.struct("position", "shingle"))).alias("hits")
    )
    return windows.withColumn("shingles", F.array_distinct("hits.shingle"))


def _minhash_band_keys() -> Column:
    """Compute the MinHash band keys of the `shingles` column using the row's scale parameters."""

    def hash_band(band: Column) -> Column:
        min_hashes = F.transform(
            F.sequence(F.lit(1), "band_rows"),
            lambda row: F.array_min(
                F.transform("shingles", lambda shingle: F.xxhash64(band, row, shingle))
            ),
        )
        return F.xxhash64("width", "stride", band, min_hashes)

    return F.transform(F.sequence(F.lit(1), "n_bands"), hash_band)
