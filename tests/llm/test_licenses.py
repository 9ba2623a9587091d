import random
import re
import textwrap
from functools import cache
from itertools import cycle

import pytest

from lotline.llm.license_notices import NOTICES, PROPRIETARY, Notice
from lotline.llm.licenses import choose_lsh_params, find_licenses
from lotline.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    make_random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.llm.license_examples import (
    LICENSE_HEADERS,
    TEXTS_WITHOUT_NOTICES,
    PARAPHRASED_NOTICES,
)
from tests.support import collect_by_key, collect_sorted_tuples


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def make_shingles(words: list[str], width: int) -> set[tuple]:
    return set(zip(*(words[i:] for i in range(width))))


@cache
def notice_shingles() -> dict[Notice, set[tuple]]:
    return {
        notice: make_shingles(
            tokenize_words(notice.text), min(5, len(tokenize_words(notice.text)))
        )
        for notice in NOTICES
    }


def brute_force_licenses(text: str) -> set[str]:
    """Detect licenses by brute-force shingle containment. Assumes that no two notices overlap in the text."""
    text_shingles = {
        shingle
        for width in (3, 4, 5)
        for shingle in make_shingles(tokenize_words(text), width)
    }
    matched = {
        notice.license
        for notice, shingles in notice_shingles().items()
        if len(shingles & text_shingles) >= 0.8 * len(shingles)
    }
    return matched - {PROPRIETARY} or matched


def detect_licenses_per_text(spark, texts: list[str]) -> list[set[str]]:
    matches = collect_sorted_tuples(
        find_licenses(make_documents_df(spark, enumerate(texts))), "doc_id", "license"
    )
    return [
        {name for doc_id, name in matches if doc_id == i} for i in range(len(texts))
    ]


@pytest.mark.parametrize("similarity", [0.1, 0.3, 0.6, 0.95, 1.0])
def test_lsh_params_satisfy_false_negative_bound(similarity):
    n_bands, rows_per_band = choose_lsh_params(similarity, 1e-6)
    assert (1 - similarity**rows_per_band) ** n_bands <= 1e-6


def test_detects_every_notice_regardless_of_offset(spark):
    offsets = cycle((0, 1, 2, 3, 63, 127, 200))
    cases = [
        (notice, next(offsets))
        for notice in NOTICES
        for _ in range(1 if notice.form == "statement" else 7)
    ]
    texts = {
        i: f"{make_random_text(i, offset)}\n// {notice.text.upper()} {make_random_text(i, i % 3)}"
        for i, (notice, offset) in enumerate(cases)
    }
    matches_df = find_licenses(make_documents_df(spark, texts))
    assert collect_sorted_tuples(matches_df) == [
        (
            i,
            notice.license,
            notice.form,
            1.0,
            offset,
            offset + len(tokenize_words(notice.text)),
        )
        for i, (notice, offset) in enumerate(cases)
    ]
    assert "Python" not in get_physical_plan(matches_df)


def test_distinguishes_related_licenses_and_prefers_grant_over_proprietary(spark):
    adjacent_headers = f"{LICENSE_HEADERS['GPL-2.0']}\n{LICENSE_HEADERS['LGPL-2.1']}"
    actual = detect_licenses_per_text(
        spark, [*LICENSE_HEADERS.values(), adjacent_headers]
    )
    assert actual == [*({name} for name in LICENSE_HEADERS), {"GPL-2.0", "LGPL-2.1"}]


def test_extracts_all_licenses_from_spdx_expression_and_ignores_surrounding_text(spark):
    expressions = {
        "MIT OR Apache-2.0": {"MIT", "Apache-2.0"},
        "(Apache-2.0 OR MIT) AND CC-BY-4.0 AND Zlib": {
            "Apache-2.0",
            "MIT",
            "CC-BY-4.0",
            "Zlib",
        },
        "GPL-2.0-only OR BSD-2-Clause": {"GPL-2.0", "BSD-2-Clause"},
        "((GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause)": {
            "GPL-2.0",
            "BSD-3-Clause",
        },
        "EPL-2.0 OR GPL-2.0-or-later WITH Classpath-exception-2.0 OR ISC": {
            "EPL-2.0",
            "GPL-2.0",
            "ISC",
        },
        "Apache-2.0\nCopyright Harvard and MIT and ISC": {"Apache-2.0"},
    }
    cases = {
        f"Study or MIT\n// SPDX-License-Identifier: {text}": names
        for text, names in expressions.items()
    }
    cases |= {"sooner or later or MIT": set(), "free and CC BY 4.0": {"CC-BY-4.0"}}
    actual = collect_sorted_tuples(
        find_licenses(make_documents_df(spark, enumerate(cases))),
        "doc_id",
        "license",
        "form",
    )
    forms = ["identifier" if "SPDX" in text else "statement" for text in cases]
    assert actual == sorted(
        (i, name, forms[i]) for i, names in enumerate(cases.values()) for name in names
    )


def test_recall_and_precision_on_reworded_notices_in_comments(spark):
    def insert_noise_word(text: str) -> str:
        words = text.split()
        words.insert(rng.randrange(len(words)), "hereby")
        return " ".join(words)

    rng = random.Random(1)
    perturbed = [
        (name, insert_noise_word(text))
        for name, text in LICENSE_HEADERS.items()
        for _ in range(5)
        if len(text) > 200
    ]
    cases = [
        *perturbed,
        *PARAPHRASED_NOTICES,
        *((None, text) for text in TEXTS_WITHOUT_NOTICES),
    ]
    texts = [
        f"{make_random_text(i, 40)}\n{textwrap.indent(textwrap.fill(text, 50), rng.choice([' * ', '# ', '-- ']))}\n{make_random_text(i, 9)}"
        for i, (_, text) in enumerate(cases)
    ]
    detected = detect_licenses_per_text(spark, texts)
    true_positives = sum(name in names for (name, _), names in zip(cases, detected))
    assert true_positives >= 0.9 * len(
        perturbed + PARAPHRASED_NOTICES
    ) and true_positives >= 0.95 * sum(map(len, detected))


def test_containment_is_exact_at_threshold_and_edge_case_texts_do_not_match(spark):
    terms = [f"term{i}" for i in range(54)]
    notices = [
        Notice("Made-up", "grant", " ".join(terms)),
        Notice("Wordless", "grant", "..."),
    ]
    rows = [
        (1, " ".join(terms[:44])),
        (1, " ".join(terms[:44])),
        (2, " ".join(terms[:43])),
        (3, " ".join([*terms[:20], "two", "more", *terms[20:]])),
        (4, " ".join([*terms[:27], make_random_text(1, 1000), *terms[27:]])),
        (5, " ".join([make_random_text(2, 200_000), *terms, *terms])),
        (None, " ".join(terms)),
        *enumerate(EDGE_CASE_TEXTS, 6),
    ]
    matches_df = find_licenses(
        with_conflicting_columns(make_documents_df(spark, rows)), notices
    )
    expected = [(None, 1, 0), (1, 0.8, 0), (3, 0.92, 0), (5, 1, 200_000)]
    assert (
        collect_sorted_tuples(matches_df, "doc_id", "containment", "start_word")
        == expected
    )


def test_report_keeps_licenses_for_null_doc_id(spark, tmp_path):
    notice = NOTICES[0]
    make_documents_df(spark, [(None, notice.text), (1, None), (1, "")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_sorted_tuples(
        document_licenses(spark, str(tmp_path)), "doc_id", "licenses"
    )
    assert actual == [(None, notice.license), (1, ""), (1, "")]


def test_report_matches_brute_force(spark, sample_dir):
    rows = read_parquet_rows(sample_dir, "documents")
    expected = {
        row["doc_id"]: ",".join(sorted(brute_force_licenses(row["text"])))
        for row in rows
    }
    assert len(set(expected.values())) > 3
    assert (
        collect_by_key(document_licenses(spark, sample_dir), "doc_id", "licenses")
        == expected
    )
