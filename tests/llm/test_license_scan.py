import random
import re

import pytest

from pitchledger.llm.license_scan import find_licenses
from pitchledger.llm.templates import compile_template
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_sorted_rows,
    documents,
    random_text,
)

MIT = """# Copyright (c) 2020 A. Made-Up Holder
# Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
# associated documentation files (the "Software"), to deal in the Software without restriction,
# including without limitation the rights to use, copy, modify, merge, publish, distribute,
# sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
# furnished to do so, subject to the following conditions: The above copyright notice and this
# permission notice shall be included in all copies or substantial portions of the Software."""

BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"""

NON_ENDORSEMENT_CLAUSE = """3. Neither the name of Made Up nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""


def test_built_in_templates(spark):
    expected = {
        MIT: ["mit"],
        MIT.replace("shall be", "(including the next paragraph) shall be"): ["mit"],
        MIT.replace("free of charge", "for a fee"): [],
        BSD_LICENSE_TEXT.format(""): ["bsd-2-clause"],
        BSD_LICENSE_TEXT.format(NON_ENDORSEMENT_CLAUSE): ["bsd-3-clause"],
        "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
        "licensed under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
        "Released under the GNU Lesser General Public License v2.1": [
            "gpl",
            "lgpl-2.1",
        ],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
        "// SPDX-License-Identifier: MPL-2.0": ["mpl-2.0"],
        "submit license plates to the general public": [],
    }
    actual = (
        find_licenses(documents(spark, list(enumerate(expected))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in actual] == list(expected.values())
    assert 1 >= actual[0].score > actual[5].score > 0.5 and actual[2].score == 0


def test_automaton_matches_equivalent_regex(spark):
    template = """<<beginOptional>>d<<endOptional>> a b <<beginOptional>>c <<beginOptional>>a a
        <<endOptional>><<endOptional>> <<var;name="x";match="b|c d">>
        <<var;name="y";match=".{1,3}">> d"""
    pattern = re.compile("(?=(d?ab(c(aa)?)?(b|cd).{1,3}d))")
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcd", k=rng.randint(0, 40))) for _ in range(2000)]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    result_df = find_licenses(documents(spark, rows), [("x", template)], {})
    actual = to_sorted_rows(result_df, "doc_id", "matches.start")
    expected = [
        (i, [m.start() for m in pattern.finditer(t)]) for i, t in enumerate(texts)
    ]
    assert (
        actual == to_sorted_rows(expected)
        and sum(len(starts) for _, starts in actual) > 100
    )


def test_template_variable_matches_text_of_any_length(spark):
    # The copyright holders and file names are synthetic.
    texts = []
    for num_words in (21, 5000):
        texts.append(
            BSD_LICENSE_TEXT.format(
                NON_ENDORSEMENT_CLAUSE.replace("Made Up", random_text(1, num_words))
            )
        )
        texts.append(MIT.replace("associated documentation", random_text(2, num_words)))
    actual = (
        find_licenses(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in actual] == [["bsd-3-clause"], ["mit"]] * 2


@pytest.mark.parametrize(
    "pattern", ["ab.+cdd", "ab.*cd.+aab", "abc.+", "abc.*", "aa.+.+dcb"]
)
def test_unbounded_wildcard_is_non_greedy_and_respects_document_boundaries(
    spark, pattern
):
    parts = re.findall(r"\.[+*]|\w", pattern)
    template = " ".join(
        part if part.isalpha() else f'<<var;match="{part}">>' for part in parts
    )
    lazy_pattern = "".join(part if part.isalpha() else f"{part}?" for part in parts)
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcd", k=rng.randint(0, 120))) for _ in range(500)]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    result_df = find_licenses(documents(spark, rows), [("x", template)], {}).orderBy(
        "doc_id"
    )
    actual = [
        [(match.start, match.end) for match in row.matches]
        for row in result_df.collect()
    ]
    assert actual == [
        [m.span(1) for m in re.finditer(f"(?=({lazy_pattern}))", text)]
        for text in texts
    ]


def test_mentions_use_word_offsets_and_respect_document_boundaries(spark):
    rows = [
        (20, "the MIT"),
        (21, "license é x Mit-License; MIT\nLICENSE"),
        (22, "mit licenseé"),
    ]
    rows += [(23, f"{LONG_TEXT} apache license"), *EDGE_CASE_ROWS]
    result_df = find_licenses(
        documents(spark, rows, partitions=1).sortWithinPartitions("doc_id")
    )
    assert result_df.count() == len(rows)
    assert to_sorted_rows(
        result_df.filter("score > 0"), "doc_id", "n_words", "matches.start", "score"
    ) == [
        (21, 6, [2, 4], 0.5),
        (23, 100_002, [100_000], 0.5),
    ]


@pytest.mark.parametrize(
    "template",
    [
        "",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        '<<var;match=".+">> a',
        "a <<b>>",
    ],
)
def test_rejects_invalid_template_markup(template):
    with pytest.raises(ValueError):
        compile_template(template)


def test_empty_input(spark):
    assert find_licenses(documents(spark, [])).count() == 0
