import re
from itertools import combinations

import pyarrow.parquet as pq

from strongroom.llm import queries
from strongroom.llm.decontamination import (
    SeedConfig,
    detect_contamination,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.support import (
    make_edge_case_rows,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_rows, table

BENCHMARK_TEXT = generate_text(1, 40)
SHORT_BENCHMARK_TEXT = "Où est la bibliothèque, s'il vous plaît?"


def make_benchmark(*rows):
    return with_conflicting_columns(table("item_id long, text string", rows))


def replace_words(text, positions):
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


def test_seed_masks_cover_all_allowed_substitution_patterns():
    config = SeedConfig()
    seed_positions = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in config.masks
        for start in range(config.window - len(mask) + 1)
    ]
    for replaced in combinations(range(config.window), config.substitutions):
        assert any(positions.isdisjoint(replaced) for positions in seed_positions)


def test_detection_tolerates_three_substitutions_but_not_four():
    item_text = generate_text(2, 13)
    patterns = [*combinations(range(13), 3), *combinations(range(13), 4)]
    rows = [
        (key, f"so {replace_words(item_text, positions)} too")
        for key, positions in enumerate(patterns)
    ]
    result_df = detect_contamination(
        make_documents(rows), make_benchmark((1, item_text))
    ).select("doc_id", "matched_words")
    assert_rows_equal(
        result_df,
        [(key, 10 * (len(positions) == 3)) for key, positions in enumerate(patterns)],
    )


def test_find_overlaps_returns_match_positions(no_broadcasts):
    rows = [
        (1, f"{generate_text(3, 30_000)}\n{BENCHMARK_TEXT.upper()}."),
        (2, replace_words(BENCHMARK_TEXT, range(4, 40, 5))),
        (3, "«OÙ est la\u00a0bibliothèque — s’il vous plaît»"),
        (4, " ".join(BENCHMARK_TEXT.split()[:9])),
        (5, " ".join(reversed(BENCHMARK_TEXT.split()))),
    ]
    overlaps_df = find_overlaps(
        make_documents(rows),
        make_benchmark((7, BENCHMARK_TEXT), (8, SHORT_BENCHMARK_TEXT)),
    ).drop("text_hash")
    expected = [
        (1, 7, 30_000, 30_039, 40, 40),
        (2, 7, 0, 38, 32, 40),
        (3, 8, 0, 7, 8, 8),
    ]
    assert_rows_equal(overlaps_df, expected)


def test_find_overlaps_salts_skewed_passage_and_returns_all_matches(no_broadcasts):
    rows = [
        (key, f"{generate_text(key, 5)} {'' if key % 3 else SHORT_BENCHMARK_TEXT}")
        for key in range(900)
    ]
    overlaps_df = find_overlaps(
        make_documents(rows), make_benchmark((8, SHORT_BENCHMARK_TEXT))
    )
    assert "_salt" in get_executed_plan(overlaps_df)
    assert_rows_equal(
        overlaps_df.drop("text_hash"),
        [(key, 8, 5, 12, 8, 8) for key in range(0, 900, 3)],
    )


def test_edge_case_rows_are_checked_independently():
    benchmark_df = make_benchmark(
        (1, BENCHMARK_TEXT),
        (1, BENCHMARK_TEXT),
        (None, BENCHMARK_TEXT),
        (2, None),
        (3, ""),
        (4, "same id"),
    )
    clean_rows = make_edge_case_rows(generate_text(4, 100))
    contaminated_rows = [
        (-2, BENCHMARK_TEXT),
        (-2, BENCHMARK_TEXT),
        (None, BENCHMARK_TEXT),
    ]
    docs_df = make_documents(clean_rows + contaminated_rows)
    expected = [(key, False, 0, 0) for key, _ in clean_rows] + [
        (key, True, 2, 40) for key, _ in contaminated_rows
    ]
    assert_rows_equal(detect_contamination(docs_df, benchmark_df), expected)
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df),
        collect_rows(make_documents(clean_rows)),
    )
    assert_rows_equal(
        drop_contaminated(docs_df, make_benchmark()), collect_rows(docs_df)
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, corpus, texts):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    benchmark_texts = list(
        map(normalize, pq.read_table(corpus / "benchmark.parquet")["text"].to_pylist())
    )
    expected = [
        (key, any(map(normalize(text).__contains__, benchmark_texts)))
        for key, text in texts.items()
    ]
    result_df = queries.benchmark_contamination(spark, str(corpus))
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(result_df.select("doc_id", "contaminated"), expected)
