"""Test the pipeline end to end, plus the queries' empty-input handling and physical plans."""

import random
import re

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feedpulse.llm.decontamination import contamination_report
from feedpulse.llm.host_reputation import url_verdicts
from feedpulse.llm.language_id import language_predictions
from feedpulse.llm.line_dedup import deduplicated_lines
from feedpulse.llm.near_duplicates import near_duplicate_groups
from feedpulse.llm.packing import packed_pieces
from feedpulse.llm.pseudonyms import trial_pseudonyms
from feedpulse.llm.quality_classifier import quality_scores
from feedpulse.llm.quality_rules import quality_verdicts
from feedpulse.llm.tables import CORPUS_TABLES
from feedpulse.llm.token_counts import tokens_after_pseudonyms
from tests.llm.corpus import mutate_text, documents, prose, with_conflicting_columns
from tests.llm.test_packing import assert_pieces_tile_documents_and_sequences
from tests.support import arrow_table, make_dataframe, collect_sorted_rows


def write_corpus(output_dir, **rows_by_table: list[tuple]) -> str:
    for name in ("documents", "benchmark", "pages"):
        table = arrow_table(CORPUS_TABLES[name], rows_by_table.get(name, []))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(18)
    banner, item, *clean_texts = (prose(rng, 120) for _ in range(6))
    # A rewrapped copy shares all shingles with the original but none of its lines.
    rewrapped = clean_texts[0].replace(". ", ".\n")
    texts = [
        clean_texts[0],
        f"{banner}\n{clean_texts[1]}",
        f"{banner}\n{clean_texts[2]}",
        clean_texts[3],
    ]
    # Line deduplication removes the item's inner lines from the second contaminated document.
    item = item.replace(". ", ".\n")
    texts += [f"{prose(rng, 50)} {item} {prose(rng, 50)}" for _ in range(2)]
    texts += [rewrapped, clean_texts[3], "too short", None]
    rows = [
        (n, text, "en", f"source {n % 2}", len(text or ""))
        for n, text in enumerate(texts)
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, item)])

    original_stored = corpus_pipeline.stored
    stage_outputs = []

    def store_and_capture(stage_df):
        stage_outputs.append(original_stored(stage_df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", store_and_capture)
    pieces = collect_sorted_rows(corpus_pipeline.run(spark, corpus_dir))
    for output_df, expected_count in zip(stage_outputs[:-1], (8, 7, 6, 4), strict=True):
        assert dict(output_df.dtypes) == CORPUS_TABLES["documents"]
        assert [row[0] for row in collect_sorted_rows(output_df)] == list(
            range(expected_count)
        )
    expected_texts = dict(enumerate([*texts[:2], clean_texts[2], clean_texts[3]]))
    assert_pieces_tile_documents_and_sequences(pieces, expected_texts, 4096)


def test_excludes_duplicate_and_contaminated_fragments_and_handles_null_and_repeated_ids(
    spark,
):
    def make_lines(count: int) -> list[str]:
        return [prose(rng, 20) for _ in range(count)]

    rng = random.Random(20)
    original, item, long_text, repeated_lines, null_id_lines = (
        make_lines(30),
        prose(rng, 40),
        *map(make_lines, (900, 1, 1)),
    )
    clean_texts = dict(enumerate(map("\n".join, [original, long_text, repeated_lines])))
    # Line deduplication keeps the copy's mutated line and fully removes the second leaked item.
    near_duplicate = [*original[:-1], mutate_text(rng, original[-1], 5)]
    rejected_docs = [
        near_duplicate,
        [*original[:3], "Only four words left."],
        [item, *make_lines(1)],
        [item, *make_lines(2)],
    ]
    rows = [*clean_texts.items(), (2, clean_texts[2]), (None, null_id_lines[0])]
    rows += enumerate(map("\n".join, rejected_docs), start=3)
    benchmark_df = make_dataframe(spark, CORPUS_TABLES["benchmark"], [(1, item)])
    tables = {
        "documents": with_conflicting_columns(documents(spark, rows)),
        "benchmark": benchmark_df,
    }
    pieces = collect_sorted_rows(corpus_pipeline.run(spark, tables))
    assert_pieces_tile_documents_and_sequences(
        pieces, {**clean_texts, None: null_id_lines[0]}, 4096
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        contamination_report,
        deduplicated_lines,
        language_predictions,
        near_duplicate_groups,
        packed_pieces,
        quality_verdicts,
        trial_pseudonyms,
        quality_scores,
        tokens_after_pseudonyms,
        url_verdicts,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "absent"),
    [
        (quality_verdicts, "Python|Arrow|Pandas|Exchange"),
        (url_verdicts, "Python|Arrow|Pandas|Cartesian|NestedLoop"),
        (trial_pseudonyms, "Exchange"),
    ],
)
def test_physical_plans_have_no_unnecessary_operators(
    spark, sample, capsys, query, absent
):
    query(spark, sample).explain()
    assert not re.search(absent, capsys.readouterr().out)
