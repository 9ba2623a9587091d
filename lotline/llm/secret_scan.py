"""Incremental secret scanning across every version of every file.

A *blob* is a text, content-addressed by its SHA-256. A persistent ledger records which rule versions
have scanned each blob and the offsets of their matches. It never stores the secrets themselves.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.frames import join_as_struct, apply_batch_udf, text_bytes
from lotline.llm.secret_rules import DEFAULT_RULES, Rule
from lotline.operators.partitioning import skew_join
from lotline.sources.published import PublishedTable
from lotline.sources.scratch import materialize

_FINDINGS_SCHEMA = "array<struct<rule: string, start: long, end: long>>"


class BlobLedger(PublishedTable):
    """Scan history with one row per scanned blob per run: the `blob`, the `rules` applied and the matches `found`."""

    def unseen(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the rows of `blobs` that still need scanning, with their pending rule versions in `rules`."""
        required = _versions(rules)
        if not self.exists:
            return blobs.withColumn("rules", required)
        scanned = (
            self.read()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("rules"))
        )
        missing = F.coalesce(F.array_except(required, "rules"), required)
        return (
            blobs.join(scanned, "blob", "left")
            .withColumn("rules", missing)
            .filter("size(rules) > 0")
        )

    def findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return these rule versions' `findings` for each blob that has any, sorted by start and then rule order."""
        kinds = F.array(*(F.lit(rule.kind) for rule in rules))
        matches = self.read().select("blob", F.inline("found"))
        current = matches.withColumn(
            "rule", F.array_position(_versions(rules), F.col("rule")) - 1
        ).filter("rule >= 0")
        sorted_matches = F.sort_array(F.collect_set(F.struct("start", "rule", "end")))
        labelled_matches = F.transform(
            sorted_matches,
            lambda match: F.struct(
                kinds[match.rule].alias("kind"),
                match.start.alias("start"),
                match.end.alias("end"),
            ),
        )
        return current.groupBy("blob").agg(labelled_matches.alias("findings"))


def scan_secrets(
    versions: DataFrame,
    ledger: BlobLedger,
    rules: Sequence[Rule] = DEFAULT_RULES,
    path_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update the ledger and return the findings for every row of `versions`.

    `path_cols` names the columns that locate a `text`, such as repository, file and commit. The result
    has those columns, `blob` and `findings`: the `kind`, `start` and `end` of each secret in code points,
    sorted by start and then rule order. `findings` is empty for a clean, empty or NULL text.
    Paths may be NULL or duplicated; every input row produces one output row. Other columns are dropped.
    Each text is loaded in full by a single task, regardless of its size.

    Only one copy of each unscanned blob is scanned, so a rerun on the same history scans nothing and
    changing a rule triggers a rescan with only that rule. A failed run leaves the ledger unchanged.
    """
    contents = versions.select(
        F.struct(*path_cols).alias("path"), text_bytes().alias("text")
    )
    contents = contents.withColumn("blob", F.unhex(F.sha2("text", 256)))
    blob_refs = materialize(contents.drop("text"))

    # Join on the blob and one of its path hashes to avoid skew from heavily duplicated blobs.
    path_hash = F.xxhash64("path")
    unscanned = materialize(
        ledger.unseen(
            blob_refs.groupBy("blob").agg(F.min(path_hash).alias("place")), rules
        )
    )
    if not (ledger.exists and unscanned.isEmpty()):
        pending = join_as_struct(
            contents,
            unscanned,
            {"blob": F.col("blob"), "place": path_hash},
            "due",
            "inner",
        )
        matches = apply_batch_udf(
            partial(_scan, rules), _FINDINGS_SCHEMA, F.col("text"), F.col("due.rules")
        )
        ledger.append(
            pending.select("blob", "due.rules", matches.alias("found")).dropDuplicates(
                ["blob"]
            )
        )

    joined = skew_join(blob_refs, ledger.findings(rules), "blob", "left")
    path_fields = (
        F.col("path")[name].alias(name)
        for name in path_cols
        if name not in ("blob", "findings")
    )
    return joined.select(
        *path_fields, "blob", F.coalesce("findings", F.array()).alias("findings")
    )


def _versions(rules: Sequence[Rule]) -> Column:
    return F.array(*(F.lit(rule.version) for rule in rules))


def _scan(
    rules: Sequence[Rule], texts: list[bytes], due: list[list[str]]
) -> Iterator[list[tuple]]:
    """Yield each text's matches, prefiltering with one combined RE2 pass that is much faster than finding spans."""
    by_version = {rule.version: rule for rule in rules}
    decoded = [text.decode(errors="replace") for text in texts]
    combined_pattern = "|".join(f"(?:{rule.pattern})" for rule in rules)
    candidate_mask = pc.match_substring_regex(
        pa.array(decoded, pa.large_string()), combined_pattern
    ).to_pylist()
    for text, versions, is_candidate in zip(decoded, due, candidate_mask):
        yield [
            (version, *span)
            for version in versions
            if is_candidate
            for span in by_version[version].spans(text)
        ]
