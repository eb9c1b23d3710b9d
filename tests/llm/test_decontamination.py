"""Compare containment search with a brute-force check of every benchmark item and document."""

import random
import string

from feedpulse.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from feedpulse.llm.tables import CORPUS_TABLES, read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    documents,
    prose,
    make_shingles,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_rows

PUNCTUATION_TO_SPACE = str.maketrans(string.punctuation, " " * len(string.punctuation))


def brute_force_leaks(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def normalize_and_shingle(text: str | None, width: int) -> frozenset:
        return make_shingles(
            (text or "").lower().translate(PUNCTUATION_TO_SPACE), width
        )

    item_shingles = [
        (item_id, shingles)
        for item_id, text in items
        if (shingles := normalize_and_shingle(text, 5))
    ]
    widths = {len(min(shingles)) for _, shingles in item_shingles}
    leaks = []
    for doc_id, text in rows:
        doc_shingles = frozenset().union(
            *(normalize_and_shingle(text, width) for width in widths)
        )
        scores = (
            (item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, shingles in item_shingles
        )
        leaks += [
            (doc_id, item_id, containment)
            for item_id, containment in scores
            if containment >= 0.8
        ]
    return sorted(set(leaks))


def test_leaks_match_brute_force_for_all_item_sizes(spark, nothing_fits_a_broadcast):
    rng = random.Random(6)
    passages = [prose(rng, length) for length in (2, 4, 5, 9, 14, 20, 36, 37, 68, 300)]
    items = [*enumerate([*passages, passages[5], None, "", "?!"]), (5, passages[5])]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(rng, 30_000)} {passages[3]}",
        *[passages[4].upper()] * 60,
    ]
    for passage in passages:
        words = passage.split()
        prefixes = (
            " ".join(words[: round(fraction * len(words))])
            for fraction in (0.7, 0.8, 0.85, 0.9, 1)
        )
        midpoint = len(words) // 2
        split_passage = " ".join(
            [*words[: midpoint + 4], prose(rng, 500), *words[midpoint:]]
        )
        for variant in (*prefixes, split_passage, mutate_text(rng, passage, 1)):
            texts.append(f"{prose(rng, 50)}\n({variant}) {prose(rng, 50)}")
    rows = list(enumerate(texts))
    expected = brute_force_leaks(rows, items)
    leaks_df = find_leaks(
        documents(spark, rows), make_dataframe(spark, CORPUS_TABLES["benchmark"], items)
    )
    assert collect_sorted_rows(leaks_df) == expected and 0.8 in {
        containment for *_, containment in expected
    }


def test_report_flags_exactly_the_contaminated_sample_documents(spark, sample):
    rows = collect_sorted_rows(read_corpus(spark, sample).select("doc_id", "text"))
    leaks = brute_force_leaks(
        rows, collect_sorted_rows(read_corpus(spark, sample, "benchmark"))
    )
    contaminated_ids = {doc_id for doc_id, *_ in leaks}
    report = collect_sorted_rows(
        contamination_report(spark, sample).select("doc_id", "contaminated")
    )
    assert contaminated_ids and report == [
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in rows
    ]


def test_drops_only_contaminated_rows(spark):
    item = prose(random.Random(7), 20)
    clean_rows = [
        (1, "a clean text"),
        (1, "a clean text"),
        (None, "another"),
        (2, None),
    ]
    contaminated_rows = [(1, f"Before. {item}"), (None, item), (3, item), (3, item)]
    benchmark_df = with_conflicting_columns(
        make_dataframe(spark, CORPUS_TABLES["benchmark"], [(None, item)])
    )
    clean_df = drop_contaminated(
        with_conflicting_columns(documents(spark, clean_rows + contaminated_rows)),
        benchmark_df,
    )
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, clean_rows))
    )


def test_report_scores_each_row_separately_and_breaks_ties_by_lowest_item_id(spark):
    item = prose(random.Random(7), 20)
    tables = {
        "documents": documents(
            spark, [(None, item), (1, item), (1, item), (1, "a clean text")]
        ),
        "benchmark": make_dataframe(
            spark, CORPUS_TABLES["benchmark"], [(9, item), (4, item), (4, item)]
        ),
    }
    leak = (True, 2, 4, 1.0)
    report = collect_sorted_rows(contamination_report(spark, tables))
    assert report == [(None, *leak), (1, False, 0, None, None), (1, *leak), (1, *leak)]


def test_empty_benchmark_keeps_all_documents(spark):
    benchmark_df = make_dataframe(spark, CORPUS_TABLES["benchmark"], [])
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(docs_df)
