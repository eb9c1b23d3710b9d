"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from feedpulse.llm.line_dedup import (
    LineDedupConfig,
    deduplicated_lines,
    drop_repeated_lines,
    find_repeated_lines,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    meets_jaccard_threshold,
    documents,
    prose,
    make_shingles,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build documents from small-vocabulary lines and near-duplicates at bitmap width boundaries."""
    rng = random.Random(5)
    lines = [
        " ".join(rng.sample("abcdefghijklmnOPop", rng.randint(1, 12)))
        for _ in range(350)
    ]
    for length in (10, 30, 64, 70, 128, 300):
        words = prose(rng, length, 10**7).split()
        for _ in range(40):
            truncated = " ".join(words[rng.randint(0, length // 7) :])
            lines.append(mutate_text(rng, truncated, rng.randint(0, length // 8)))
    long_line = prose(rng, 9000, 10**7)
    lines += [
        long_line,
        mutate_text(rng, long_line, 900),
        mutate_text(rng, long_line, 1100),
    ]
    lines += ["the same banner"] * 200 + ["", " \t"] * 5
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)),
    ]
    return list(zip(rng.sample(range(-100, 100), len(texts)), texts, strict=True))


def token_sets(rows: list[tuple]) -> dict[tuple, frozenset]:
    return {
        (doc_id, line_number): make_shingles(line, 1)
        for doc_id, text in sorted(rows)
        for line_number, line in enumerate((text or "").split("\n"))
    }


def find_duplicate_lines(
    tokens_by_line: dict[tuple, frozenset], threshold_percent: int
) -> set[tuple]:
    duplicates, seen = set(), set()
    for line_key, tokens in tokens_by_line.items():
        candidates = (
            other for other in seen if len(tokens) <= 2 * len(other) <= 4 * len(tokens)
        )
        if any(
            meets_jaccard_threshold(tokens, other, threshold_percent)
            for other in candidates
        ):
            duplicates.add(line_key)
        seen.add(tokens)
    return duplicates


def test_removes_exactly_the_lines_matching_an_earlier_line(spark, rows):
    duplicates = find_duplicate_lines(token_sets(rows), 80)
    expected = []
    for doc_id, text in sorted(rows):
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line_number, line in enumerate(lines)
            if (doc_id, line_number) not in duplicates
        ]
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    assert (
        collect_sorted_rows(
            deduplicated_lines(spark, {"documents": documents(spark, rows)})
        )
        == expected
    )


def test_similarity_join_is_exact_when_tokens_are_sharded(
    spark, rows, nothing_fits_a_broadcast
):
    config = LineDedupConfig(
        threshold=0.7, rarity_bits=14, entries_per_shard=1000, block_size=16
    )
    tokens_by_line = token_sets(rows)
    matches = collect_sorted_rows(find_repeated_lines(documents(spark, rows), config))
    assert [row[:2] for row in matches] == sorted(
        find_duplicate_lines(tokens_by_line, 70)
    )
    assert all(
        row[2:] < row[:2]
        and meets_jaccard_threshold(
            tokens_by_line[row[:2]], tokens_by_line[row[2:]], 70
        )
        for row in matches
    )


def test_preserves_schema_and_drops_emptied_documents(spark):
    first_text = "a b c d e\n\nown line"
    input_rows = [
        (1, first_text),
        (1, first_text),
        (2, "new\nA b c d"),
        (3, "own line\n"),
        (4, None),
        (5, ""),
    ]
    input_rows += [(6, "twin one"), (6, "twin two\nnew"), (None, "no id\nno id")]
    expected = [(1, first_text), (1, first_text), (2, "new"), (4, None), (5, "")]
    expected += [(6, "twin one"), (6, "twin two"), (None, "no id")]
    deduplicated_df = drop_repeated_lines(
        with_conflicting_columns(documents(spark, input_rows))
    )
    expected_df = with_conflicting_columns(documents(spark, expected))
    assert deduplicated_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        deduplicated_df
    ) == collect_sorted_rows(expected_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            deduplicated_lines(spark, {"documents": documents(spark, [])})
        )
        == []
    )
