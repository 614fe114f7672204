"""Tests for license rules on realistic notices, and for phrase matching against the reference SQL."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gantryflow.llm import queries
from gantryflow.llm.__main__ import main
from gantryflow.llm.licenses.rules import RULES
from gantryflow.llm.licenses.scan import Match, Scanner, resolve_overlaps, scan_licenses
from tests.compare import assert_same_table
from tests.llm.corpora import (
    documents,
    generate_text,
    run_corpus_reference_sql,
    write_corpus,
)

SCANNER = Scanner(RULES)

# These notices are synthetic test data; none applies to this file.
NOTICES = {
    "Licensed under the Apache License, Version 2.0 (the License).": ["apache-2.0"],
    "Released under the\n * MIT License.": ["mit"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "under the GNU Lesser General Public License version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version.": ["gpl-2.0-or-later"],
    "Dual: GPLv3 or the 3-clause BSD license. All Rights Reserved.": [
        "gpl-3.0",
        "bsd-3-clause",
        "all-rights-reserved",
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "<https://creativecommons.org/licenses/by-nc-sa/4.0/>": ["cc-by-nc-sa"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "The logo is not licensed under the MIT license.": [],
    "Send it to Kim, cc by e-mail to the rest.": [],
    "Ein Fahrer mit Lizenz; submit license plates to the general public.": [],
}


@pytest.mark.parametrize("notice", NOTICES)
def test_assigns_most_specific_label(notice):
    assert [
        label for label, *_ in SCANNER.scan(notice.encode())["detections"]
    ] == NOTICES[notice]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.tuples(
        *(
            st.from_regex(re.compile(rule.pattern, re.ASCII), fullmatch=True)
            for rule in RULES
        )
    )
)
def test_every_match_contains_rule_keyword(matches):
    assert [
        rule
        for rule, match in zip(RULES, matches)
        if f" {rule.keyword}" not in f" {match} "
    ] == []


def test_resolves_overlaps_by_containment_then_priority_then_length_and_rule_order():
    inner = Match(2, 5, 5, 0)
    outer = Match(0, 9, 1, 1)
    long_low_priority = Match(10, 30, 2, 2)
    short_high_priority = Match(28, 33, 3, 3)
    overlaps_discarded = Match(9, 12, 1, 4)
    earlier_rule = Match(42, 46, 2, 5)
    later_rule = Match(40, 44, 2, 6)
    matches = [
        inner,
        outer,
        long_low_priority,
        short_high_priority,
        overlaps_discarded,
        earlier_rule,
        later_rule,
    ]
    assert resolve_overlaps(matches) == [
        outer,
        overlaps_discarded,
        short_high_priority,
        earlier_rule,
    ]


def test_detections_report_word_spans(spark):
    df = documents(spark, [(1, "One, twö: the ISC license; end")], "score", "phrases")
    assert scan_licenses(df).collect() == [(1, 6, 0.8, [], [("isc", 3, 2, 0.8)])]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_edge_cases_match_reference_sql(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "MIT_LICENSE mit-license\nmit\0license"),
        (4, "mit licenses, émit license, mit license, apache license²"),
        *[(5, "the Lesser General Public License")] * 2,
        (None, "not licensed under the Apache License"),
        (6, f"{generate_text(1, 100_000)} apache license"),
    ]
    findings_df = queries.license_findings(spark, write_corpus(tmp_path, rows))
    assert_same_table(
        findings_df.drop("labels", "score"),
        run_corpus_reference_sql(str(tmp_path), "license_phrases"),
    )
    findings_by_id = {
        row.doc_id: (row.labels, row.score) for row in findings_df.collect()
    }
    assert [findings_by_id[doc_id] for doc_id in (1, 5, None)] == [
        ("", 0),
        ("gpl,lgpl", 0.8),
        ("apache", 0.5),
    ]


def test_cli_output_matches_reference_sql_on_sample_data(spark, sample_dir, tmp_path):
    main(["license_findings", sample_dir, str(tmp_path / "found")])
    findings_df = spark.read.parquet(str(tmp_path / "found"))
    assert_same_table(
        findings_df.drop("labels", "score"),
        run_corpus_reference_sql(sample_dir, "license_phrases"),
    )
