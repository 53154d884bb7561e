import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from strongroom.llm.fingerprints import (
    WINDOW,
    fingerprint,
    fingerprint_similarity,
    window_entropies,
)
from tests.llm.support import make_edge_case_rows, make_documents, generate_text
from tests.support import assert_rows_equal, collect_rows, table


def test_sliding_entropy_matches_per_window_calculation():
    data = (generate_text(1, 30) + "a" * 40 + "森é" * 9).encode()
    window_counts = [
        Counter(data[start : start + WINDOW]) for start in range(len(data) - WINDOW + 1)
    ]
    expected = [
        sum(n / WINDOW * math.log2(WINDOW / n) for n in counts.values())
        for counts in window_counts
    ]
    actual = window_entropies(np.frombuffer(data, np.uint8)) / 2**16
    assert actual == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize("words", [300, 40_000])
def test_similarity_approximates_fraction_of_shared_content(words):
    first, second, third = (generate_text(seed, words) for seed in range(3))
    expected_scores = {
        (first, first): 1.0,
        (first, f"A new opening. {first}"): 1.0,
        (first + second, second + first): 1.0,
        (first + second, first + third): 0.5,
        (first + second + third, third): 0.5,
        (first, second): 0.0,
        (first, "short"): 0.0,
        ("", None): 1.0,
        ("short", "shorn"): 0.0,
    }
    left, right = (fingerprint(col(column)) for column in ("a", "b"))
    scores_df = table("a string, b string", expected_scores).select(
        fingerprint_similarity(left, right), fingerprint_similarity(right, left)
    )
    forward, backward = zip(*collect_rows(scores_df), strict=True)
    assert forward == pytest.approx(list(expected_scores.values()), abs=0.1)
    assert forward == pytest.approx(backward) and forward[0] == 1


def test_fingerprint_uses_full_text_and_is_independent_of_partitioning():
    long_text = generate_text(3, 60_000)
    rows = [
        *make_edge_case_rows(long_text),
        (50, f"{long_text} {generate_text(4, 50)}"),
    ]
    digest_col = fingerprint(col("text"))
    single_partition_rows = collect_rows(
        make_documents(rows).coalesce(1).select("text", digest_col)
    )
    assert_rows_equal(
        make_documents(reversed(rows)).repartition(5).select("text", digest_col),
        single_partition_rows,
    )
    digests = dict(single_partition_rows)
    assert digests[None] == digests[""] and digests[long_text] != digests[rows[-1][1]]
    assert len(digests[long_text]) < 0.1 * len(long_text)
    assert_rows_equal(make_documents([]).select(digest_col), [])


def test_similarity_is_null_for_null_or_empty_fingerprints():
    digests_df = table("a binary, b binary", [(None, bytes(256)), (b"", b"")])
    assert_rows_equal(
        digests_df.select(fingerprint_similarity(col("a"), col("b"))),
        [(None,), (None,)],
    )
