import random
import re
from collections import Counter

import pytest

from ampatlas.llm.licence_scan import scan_licences
from ampatlas.llm.licence_templates import NAMES, NOTICES, Template
from tests.llm.samples import (
    bare_words,
    corpus,
    apply_random_edits,
    make_document_rows,
    random_text,
)

TEMPLATES = (*NAMES, *NOTICES)


def brute_force_licence_scan(text):
    """Find licence matches by trying every alignment of every template."""
    words = dict(enumerate(bare_words(text)))
    best_scores = {}
    for template_id, template in enumerate(TEMPLATES):
        parts = [bare_words(part) for part in re.split("[{}]", template.text)]
        template_words, shifts = sum(parts, []), range(
            -template.drift, template.drift + 1
        )
        key_phrases = [
            (len(sum(parts[:i], [])), parts[i]) for i in range(1, len(parts), 2)
        ]
        for start in (
            range(-len(template_words) - 5, len(words) + 5)
            if parts[1][0] in words.values()
            else ()
        ):
            phrase_positions = [
                [
                    pos
                    for pos in (start + offset + shift for shift in shifts)
                    if all(words.get(pos + i) == word for i, word in enumerate(phrase))
                ]
                for offset, phrase in key_phrases
            ]
            if all(phrase_positions):
                expected_words = enumerate(template_words, start)
                n_matched = sum(
                    any(words.get(pos + shift) == word for shift in shifts)
                    for pos, word in expected_words
                )
                if 100 * n_matched >= template.min_percent * len(template_words):
                    key = phrase_positions[0][0], template_id
                    best_scores[key] = max(
                        best_scores.get(key, 0),
                        n_matched / max(len(template_words), 10),
                    )
    return tuple(
        (template_id, TEMPLATES[template_id].label, pos, score)
        for (pos, template_id), score in sorted(best_scores.items())
    )


def test_scan_matches_brute_force(spark):
    rng = random.Random(9)
    template_texts = [re.sub("[{}]", "", template.text) for template in TEMPLATES]
    texts = [
        f"{random_text(rng, rng.randrange(6))} {apply_random_edits(rng, f'x {template_text} x x x x', n_edits)}"
        for template_text in template_texts
        for n_edits in (0, 2, 5)
    ]
    texts += [
        "cc cc by by CC-BY mit MIT_license",
        "accc by apache licensed",
        f"{'pad ' * 3000} apache\nLICENSE",
    ]
    rows = [(5000, "the MIT"), (5001, "license"), *make_document_rows(rng, texts)]
    actual = scan_licences(corpus(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.n_words, tuple(map(tuple, row.matches))) for row in actual
    ) == Counter(
        (doc_id, len(bare_words(text)), brute_force_licence_scan(text))
        for doc_id, text in rows
    )
    assert {match.template for row in actual for match in row.matches} == set(
        range(len(TEMPLATES))
    )


def test_key_phrases_distinguish_similar_notices(spark):
    notice = (
        "# Tinytool is free software: you may redistribute it and/or modify it under\n"
        "# the terms of the GNU {} Public Licence as published by the Free Software Foundation."
    )
    rows = [
        (1, notice.format("General")),
        (2, notice.format("Lesser General")),
        (3, notice.format("Imaginary")),
    ]
    labels_df = scan_licences(corpus(spark, rows)).selectExpr("doc_id", "matches.label")
    assert dict(labels_df.collect()) == {1: ["gpl"], 2: ["lgpl"], 3: []}


def test_accepts_empty_corpus_and_rejects_template_without_key_phrase(spark):
    assert scan_licences(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(corpus(spark, []), [Template("loose", "no braces here")])
