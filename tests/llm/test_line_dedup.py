"""Tests that line and passage deduplication preserves first occurrences and all other text."""

from __future__ import annotations

import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col, least, lit, when

from dockcast.llm.line_dedup import PARAGRAPH, DedupConfig, remove_duplicate_spans
from dockcast.session import BATCH_BYTES_SETTING, clone_session
from dockcast.sources.store import save_table
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_prose,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def get_deduplicated_texts(spark, *texts, **options):
    rows_by_id = collect_by_doc_id(
        remove_duplicate_spans(documents(spark, enumerate(texts)), **options)
    )
    return [rows_by_id[i].text for i in range(len(texts))]


def test_line_dedup_and_removed_offsets_match_sequential_reference(spark):
    rng = random.Random(7)
    line_pool = (
        [generate_prose(seed, 8) for seed in range(150)]
        + [generate_prose(0, 8)] * 75
        + ["Short."]
    )
    formatters = [str, str.upper, lambda line: "  " + line.replace(" ", "\t ") + "\r"]
    lines = [rng.choice(formatters)(rng.choice(line_pool)) for _ in range(400)]
    ids = rng.sample(range(1000), 120)
    texts = {doc_id: "\n".join(rng.sample(lines, rng.randint(1, 6))) for doc_id in ids}
    actual = collect_by_doc_id(remove_duplicate_spans(documents(spark, texts.items())))
    seen = set()
    for doc_id, text in sorted(texts.items()):
        expected, flagged_lines = "", []
        for line in text.splitlines(keepends=True):
            key = " ".join(line.lower().split())
            flagged_lines.append((key in seen, line))
            seen.add(key)
        for is_duplicate, group in groupby(flagged_lines, lambda pair: pair[0]):
            run = "".join(line for _, line in group)
            expected += (
                run if not is_duplicate or len(" ".join(run.split())) < 20 else ""
            )
        words = tuple(text.lower().split())
        expected = "" if words in seen else expected
        seen.add(words)
        row = actual[doc_id]
        removed_positions = {
            pos for start, end, _ in row.removed for pos in range(start, end)
        }
        assert (
            row.text
            == expected
            == "".join(c for i, c in enumerate(text) if i not in removed_positions)
        )
        assert (row.n_removed, row.removed_chars) == (
            len(row.removed),
            len(removed_positions),
        )


def test_removes_inline_duplicate_passage_but_keeps_common_phrase(spark):
    passage = generate_prose(1, 60)
    unique_texts = [generate_prose(seed, 20) for seed in range(2, 8)]
    first = f"{unique_texts[0]} {passage} {unique_texts[1]} Thank you."
    third = f"{unique_texts[4]} Thank you. {unique_texts[5]}"
    actual = get_deduplicated_texts(
        spark, first, f"😀 {unique_texts[2]} {passage} {unique_texts[3]}", third
    )
    assert actual == [first, f"😀 {unique_texts[2]} {unique_texts[3]}", third]


def test_fully_removes_long_duplicate_that_starts_and_ends_mid_sentence(spark):
    texts, expected = [], []
    for seed, sentence_ends in enumerate([(), (30, 37), (30, 32)]):
        words = generate_prose(seed, 80).lower().replace(".", "").split()
        words = [word + "." * (pos in sentence_ends) for pos, word in enumerate(words)]
        source = " ".join(words)
        passage = "\u00a0 ".join(words[10:61]).upper()
        texts += [source, f"😀 a¨b before{seed} {passage} after{seed}"]
        expected += [source, f"😀 a¨b before{seed} after{seed}"]
    assert get_deduplicated_texts(spark, *texts) == expected


def test_preserves_line_break_when_line_suffix_is_removed(spark):
    passage = generate_prose(1, 60)
    line_endings = ("\n", "\r\n")
    texts = [
        f"Own start {len(eol)}. {passage}{eol}Line{len(eol)}" for eol in line_endings
    ]
    expected = [f"Own start {len(eol)}. {eol}Line{len(eol)}" for eol in line_endings]
    assert get_deduplicated_texts(spark, passage, *texts) == [passage, *expected]


@pytest.mark.parametrize("broadcast_bytes", [2**26, -1], ids=["broadcast", "shuffled"])
def test_window_dedup_matches_sequential_reference(spark, broadcast_bytes):
    spark = clone_session(spark, {BROADCAST_THRESHOLD_KEY: broadcast_bytes})
    rng = random.Random(3)
    word_pool = (
        generate_prose(1, 1500).lower().replace(".", "").split()
        + ["la"] * 70
        + ["tra", "li"] * 40
    )
    texts, expected, seen = [], [], set()
    for doc_id in range(60):
        words = [f"first{doc_id}", *[f"loop{doc_id}"] * rng.choice([0, 50, 51])]
        for start in rng.sample(range(len(word_pool)), 3):
            words += word_pool[start : start + rng.randint(40, 70)]
        words.append(f"last{doc_id}")
        removed_positions = set()
        for start in range(len(words) - 49):
            window = tuple(words[start : start + 50])
            removed_positions.update(range(start, start + 50) if window in seen else ())
            seen.add(window)
        texts.append(" ".join(words))
        expected.append(
            " ".join(
                word for pos, word in enumerate(words) if pos not in removed_positions
            )
        )
    assert get_deduplicated_texts(spark, *texts) == expected != texts


def test_removes_consecutive_short_duplicates_but_keeps_isolated_ones(spark):
    menu = "Home\nAbout us\n\nShop\n \nContact\n"
    texts = f"First\n{menu}One", f"Second\n{menu}\nTwo", "Third\nShop\nThree"
    assert get_deduplicated_texts(spark, *texts) == [
        texts[0],
        "Second\n\nTwo",
        texts[2],
    ]


def test_removes_short_duplicate_between_duplicate_lines(spark):
    verse = f"{generate_prose(1, 8)}\nOh!\n{generate_prose(2, 8)}\n"
    assert get_deduplicated_texts(spark, f"{verse}One", f"{verse}Two") == [
        f"{verse}One",
        "Two",
    ]


def test_empties_duplicate_document_regardless_of_length(spark):
    texts = "Hi.\nThere", "Hi.", "Hi.", "\nA\n\nB\n\n", "\nA\n\nB\n\n"
    assert get_deduplicated_texts(spark, *texts) == [texts[0], "Hi.", "", texts[3], ""]


def test_paragraph_dedup_ignores_line_wrapping(spark):
    paragraph = generate_prose(1, 9)
    texts = f"{paragraph}\n\nFirst.", "Second.\n\n" + paragraph.replace(" ", "\n")
    assert get_deduplicated_texts(spark, *texts, units=DedupConfig(PARAGRAPH)) == [
        texts[0],
        "Second.\n\n",
    ]


def test_rank_determines_which_duplicate_is_kept(spark):
    line = generate_prose(1, 9)
    rank = when(col("doc_id") > 0, -least("doc_id", lit(2)))
    assert get_deduplicated_texts(spark, *[line] * 4, rank=rank) == ["", "", line, ""]


def test_reports_span_units_and_counts_retained_short_duplicates(spark):
    lines = f"{generate_prose(1, 40)}\n{generate_prose(2, 40)}\n"
    passage = generate_prose(3, 60)
    words = generate_prose(4, 80).lower().replace(".", "").split()
    first = f"{lines}Menu\nOne. {passage} Two.\n{' '.join(words)}"
    partial_duplicates = (
        f"Menu\nThree. {passage} Four.",
        f"five {' '.join(words[10:70])} six",
    )
    texts = first, first, f"{lines}Own", *partial_duplicates
    actual = collect_by_doc_id(
        remove_duplicate_spans(documents(spark, enumerate(texts)))
    )
    units = [[span.unit for span in actual[doc_id].removed] for doc_id in range(5)]
    assert units == [[], ["document"], ["block"], ["sentence"], ["window"]]
    assert [actual[doc_id].n_kept_repeats for doc_id in range(5)] == [0, 0, 0, 1, 0]


def test_blocks_only_matches_sequential_reference_and_keeps_inline_duplicates(spark):
    rng = random.Random(1)
    line_pool = [f"Start {n}. {generate_prose(n % 3, 60)}" for n in range(40)] + [
        "Hi",
        "HI ",
        "",
        " ",
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 5))) for _ in range(60)]
    expected, seen = [], set()
    for text in texts:
        expected.append("")
        for line in text.splitlines(keepends=True):
            key = tuple(line.lower().split())
            expected[-1] += "" if key and key in seen else line
            seen.add(key)
    assert (
        get_deduplicated_texts(
            spark, *texts, units=DedupConfig(min_block=0, blocks_only=True)
        )
        == expected
    )


@pytest.mark.parametrize("copies", [1, 2], ids=["unique ids", "repeated rows"])
def test_reuses_text_shuffle_across_both_passes(spark, tmp_path, copies):
    spark = clone_session(spark, {BROADCAST_THRESHOLD_KEY: -1})
    rows = [
        (doc_id, f"Own{doc_id} {generate_prose(1, 80)} end{doc_id}")
        for doc_id in range(20)
    ]
    deduplicated_df = remove_duplicate_spans(
        save_table(documents(spark, rows * copies), str(tmp_path))
    )
    assert sum(row.n_removed for row in deduplicated_df.collect()) == 19
    final_plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert len(re.findall(r"ReusedExchange \[doc_id#\w+, text#\w+\]", final_plan)) == 1
    assert "Broadcast" not in final_plan


def test_leaves_session_config_unchanged(spark):
    spark = clone_session(spark, {})
    spark.conf.unset(BATCH_BYTES_SETTING)
    original_conf = spark.conf.getAll
    assert get_deduplicated_texts(spark, "Hi.", "Hi.") == ["Hi.", ""]
    assert spark.conf.getAll == original_conf


def test_handles_edge_case_rows(spark):
    actual = collect_by_doc_id(remove_duplicate_spans(make_edge_case_documents(spark)))
    assert {
        doc_id: row.text for doc_id, row in actual.items()
    } == EDGE_CASE_DOCUMENTS | {7: ""}
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()
