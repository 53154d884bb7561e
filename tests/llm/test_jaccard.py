import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm import queries
from strongroom.llm.divide_skip import SetIndex
from strongroom.llm.jaccard import JaccardJoin
from strongroom.llm.ragged import RaggedArray
from strongroom.llm.shingles import count_exclusive_shingles, shingle_sets
from tests.llm.support import make_edge_case_rows, make_documents, generate_text
from tests.support import assert_rows_equal, table


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_similar_pairs(sets, threshold):
    numerator, denominator = threshold.as_integer_ratio()
    for (left, a), (right, b) in combinations(sorted(sets.items()), 2):
        if a and min(len(a), len(b)) * denominator >= max(len(a), len(b)) * numerator:
            if (overlap := len(a & b)) * denominator >= (
                len(a) + len(b) - overlap
            ) * numerator:
                yield left, right, overlap


def find_component_roots(sets, edges):
    roots = {key: key for key in sets}
    for left, right, _ in edges:
        low, high = sorted([roots[left], roots[right]])
        roots.update({key: low for key, root in roots.items() if root == high})
    return roots


def expected_components(texts, width, threshold):
    sets = {key: make_shingles(text, width) for key, text in texts.items()}
    roots = find_component_roots(sets, brute_force_similar_pairs(sets, threshold))
    return [(key, len(sets[key]), roots[key]) for key in sets]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
    return " ".join(words)


@given(st.lists(st.text("aAé \n\u00a0"), min_size=1), st.integers(1, 5))
@settings(deadline=None, database=None)
def test_hashed_shingle_sets_preserve_sizes_and_overlaps(texts, width):
    hashed_sets = shingle_sets(pa.array(texts), width)
    expected_sets = [make_shingles(text, width) for text in texts]
    for i, expected in enumerate(expected_sets):
        assert len(hashed_sets[i]) == len(expected)
        assert len(np.intersect1d(hashed_sets[i], hashed_sets[0])) == len(
            expected & expected_sets[0]
        )


@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.sampled_from([Fraction(1, 10), Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
@settings(max_examples=300, deadline=None, database=None)
def test_divide_skip_matches_brute_force(sets, threshold):
    values = np.fromiter(chain.from_iterable(sets), np.int64)
    index = SetIndex(
        RaggedArray.of_lengths(values, np.array(list(map(len, sets)))), threshold
    )
    sets_by_key = dict(enumerate(sets))
    expected_pairs = list(brute_force_similar_pairs(sets_by_key, threshold))
    actual_pairs = [
        (left, key, overlap)
        for key in sets_by_key
        for left, overlap in index.search(key, np.arange(key))
    ]
    assert sorted(actual_pairs) == expected_pairs
    roots = index.components(np.arange(len(sets)))
    assert dict(enumerate(roots.tolist())) == find_component_roots(
        sets_by_key, expected_pairs
    )


def test_exclusive_shingles_are_counted_across_partitions():
    rng = random.Random(3)
    base_text = generate_text(1, 80)
    texts = [
        f"{apply_random_edits(base_text, rng, key % 3)} {generate_text(key // 2, key % 9)}"
        for key in range(60)
    ]
    rows = list(enumerate([*texts, None, "", "one"]))
    doc_frequencies = Counter(
        chain.from_iterable(make_shingles(text, 3) for _, text in rows)
    )
    expected_counts = [
        (key, sum(doc_frequencies[shingle] == 1 for shingle in make_shingles(text, 3)))
        for key, text in rows
    ]
    counts_df = count_exclusive_shingles(
        table("id long, text string", rows).repartition(5), 3, buckets=7
    )
    assert_rows_equal(
        counts_df, [(key, count) for key, count in expected_counts if count]
    )


def test_corpus_components_match_brute_force(spark, corpus, texts):
    expected = expected_components(texts, 3, Fraction(9, 10))
    assert any(key != root and texts[key] != texts[root] for key, _, root in expected)
    assert_rows_equal(queries.jaccard_components(spark, str(corpus)), expected)


def test_join_handles_skew_chains_and_edge_cases_with_small_shards(no_broadcasts):
    rng, base_text, chained_text = (
        random.Random(5),
        generate_text(1, 60),
        generate_text(2, 60),
    )
    texts = [apply_random_edits(base_text, rng, rng.randrange(5)) for _ in range(150)]
    texts += [
        chained_text := apply_random_edits(chained_text, rng, 1) for _ in range(40)
    ]
    # Boundary cases: a Jaccard similarity of 8/10 equals the threshold, and 8/11 is just below it.
    texts += [
        generate_text(3, 10),
        generate_text(3, 12),
        generate_text(4, 10),
        generate_text(4, 13),
        "Two words",
        "two\tWORDS",
    ]
    long_text = generate_text(5, 30_000)
    rows = [
        *make_edge_case_rows(long_text),
        *enumerate([*texts, f"{long_text} more"], start=100),
    ]
    join = JaccardJoin(
        make_documents(rows), width=3, threshold=0.8, shard_shingles=3_000
    )

    max_text_by_key = dict(
        sorted((key, text or "") for key, text in rows if key is not None)
    )
    assert_rows_equal(
        join.components(), expected_components(max_text_by_key, 3, Fraction(4, 5))
    )
    sets = {
        key: frozenset(make_shingles(text, 3)) for key, text in max_text_by_key.items()
    }
    min_key_by_set = {shingles: key for key, shingles in reversed(sets.items())}
    assert_rows_equal(
        join.members(),
        [(key, len(s), min_key_by_set[s] if s else key) for key, s in sets.items()],
    )
    expected_pairs = brute_force_similar_pairs(
        {key: shingles for shingles, key in min_key_by_set.items()}, Fraction(4, 5)
    )
    assert_rows_equal(join.links().drop("jaccard"), expected_pairs)
