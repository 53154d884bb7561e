"""Detect credentials in a corpus and distinguish copied examples from likely live secrets.

A key from a tutorial appears under many owners, whereas a leaked key belongs to one owner, however
often that owner repeats it. Candidates are therefore hashed and counted by owner across the corpus.
Only offsets and hashes are ever shuffled or stored, never the secrets themselves.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from strongroom.llm.batches import null_to_empty, apply_text_udf
from strongroom.llm.tables import broadcast_if_small, skew_safe_join
from strongroom.runtime import materialize


@dataclass(frozen=True)
class SecretDetector:
    """A regex rule that finds candidate secrets using leftmost, non-overlapping matches.

    The secret is the last capture group, or the whole match if there is none. Matches of a
    ``certain`` detector are always reported; others only if the value is classified as live.
    """

    kind: str
    pattern: str
    least_chars: int = 0
    least_entropy: float = 0.0
    certain: bool = True


DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        least_chars=8,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{12,}"),
    SecretDetector("hex", r"[0-9a-f]{32,}"),
    SecretDetector(
        "url", r"://[A-Za-z0-9._%-]+:([A-Za-z0-9._%!$&*+=~-]+)@", 6, certain=False
    ),
    SecretDetector(
        "bearer", r"Bearer ([A-Za-z0-9._~+/=-]+)", 16, least_entropy=3.0, certain=False
    ),
    SecretDetector("random", r"[A-Za-z0-9+/_-]{24,}", least_entropy=4.2, certain=False),
)

LIVE_MASK = "[SECRET]"
EXAMPLE_MASK = "[EXAMPLE]"

_WORD_OR_NUMBER = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_MEAN_RANDOM_RUN = 4
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "order": pa.int32(),
            "kind": pa.string(),
            "value_start": pa.int32(),
            "end": pa.int32(),
            "certain": pa.bool_(),
            "digest": pa.binary(),
        }
    )
)


def scan_secrets(
    docs: DataFrame,
    *,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 5,
    example_repositories: int = 10,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``text_hash`` and ``findings`` (sorted by start, then detector).

    A finding contains its ``kind``, the ``start`` and ``end`` of the match and the ``value_start``
    of the secret within it (code points, end exclusive), the number of ``owners`` and
    ``repositories`` that contain the value, and ``live``. ``live`` is false for examples: values
    that reach both the ``example_owners`` and ``example_repositories`` thresholds.

    Null and empty texts have no findings, and texts are never truncated. All null owners count as
    one owner, and an owner's null repositories as one repository. Rows with a null or duplicate key
    get their own result; duplicate rows do not increase the owner or repository counts. Other
    columns are ignored, and empty input produces an empty result.
    """
    scanned = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            col(key).alias("key"),
            xxhash64(null_to_empty(text)).alias("text_hash"),
            col(owner).alias("owner"),
            col(repository).alias("repository"),
            apply_text_udf(
                _find_candidates, col(text), from_arrow_type(_CANDIDATES_TYPE)
            ).alias("candidates"),
        )
    )
    candidates = scanned.select("*", inline("candidates")).drop("candidates")
    counts_by_owner = candidates.groupBy("digest", "owner").agg(
        count_distinct(struct("repository")).alias("repositories")
    )
    digest_counts = counts_by_owner.groupBy("digest").agg(
        count("*").alias("owners"), F.sum("repositories").alias("repositories")
    )
    is_live = (col("owners") < example_owners) | (
        col("repositories") < example_repositories
    )
    classified = skew_safe_join(
        candidates, materialize(digest_counts), ["digest"]
    ).withColumn("live", is_live)

    fields = [
        "start",
        "order",
        "kind",
        "value_start",
        "end",
        "owners",
        "repositories",
        "live",
    ]
    finding = when(col("certain") | col("live"), struct(*fields))
    findings = classified.groupBy("row", "key", "text_hash").agg(
        sort_array(collect_list(finding))
    )
    clean_docs = scanned.where(size("candidates") == 0).select(
        "key", "text_hash", array()
    )
    return findings.drop("row").union(clean_docs).toDF(key, "text_hash", "findings")


def mask_secrets(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    length: str | None = None,
    **scan_options,
) -> DataFrame:
    """Mask each value reported by ``scan_secrets``, preserving all rows and columns.

    Live values become ``[SECRET]`` and examples ``[EXAMPLE]``; overlapping values share the mask
    of the first. If ``length`` names a column, it is updated to the masked text's character count.
    Rows without findings, including those with null text, are unchanged.
    """
    findings = scan_secrets(docs, key=key, text=text, **scan_options).where(
        size("findings") > 0
    )
    spans = transform(
        "findings", lambda f: struct(f["value_start"], f["end"], f["live"])
    )
    findings = materialize(
        findings.select(key, "text_hash", spans.alias("spans")).distinct()
    )
    findings = broadcast_if_small(
        findings, findings.agg(F.sum(size("spans"))).first()[0] or 0
    )

    original, spans = docs[text], findings["spans"]
    same_text = xxhash64(null_to_empty(original)) == findings["text_hash"]
    joined = docs.join(
        findings, docs[key].eqNullSafe(findings[key]) & same_text, "left"
    )
    masked = arrow_udf(_masked, "string")(when(spans.isNotNull(), original), spans)
    columns = {name: docs[f"`{name}`"] for name in docs.columns}
    columns[text] = coalesce(masked, original).alias(text)
    if length in columns:
        columns[length] = coalesce(F.length(masked), columns[length]).alias(length)
    return joined.select(*columns.values())


def _find_candidates(texts: pa.Array) -> pa.Array:
    """Find candidate secrets, prefiltering in Arrow so Python only searches the few matching texts."""
    candidates: list[list[tuple]] = [[] for _ in range(len(texts))]
    for detector_index, detector in enumerate(DETECTORS):
        for row in np.flatnonzero(pc.match_substring_regex(texts, detector.pattern)):
            candidates[row] += _iter_matches(
                detector, detector_index, texts[row].as_py()
            )
    return pa.array(candidates, _CANDIDATES_TYPE)


def _iter_matches(
    detector: SecretDetector, detector_index: int, text: str
) -> Iterator[tuple]:
    for match in re.finditer(detector.pattern, text, re.ASCII):
        group = match.lastindex or 0
        value = match[group]
        if (
            len(value) >= detector.least_chars
            and _entropy(value) >= detector.least_entropy
        ):
            digest = hashlib.sha256(value.encode()).digest()[:16]
            yield match.start(), detector_index, detector.kind, *match.span(
                group
            ), detector.certain, digest


def _entropy(value: str) -> float:
    """Return Shannon entropy in bits per character, or 0 for words and numbers, such as a path."""
    if len(value) > _MEAN_RANDOM_RUN * len(_WORD_OR_NUMBER.findall(value)):
        return 0.0
    return sum(n * math.log2(len(value) / n) for n in Counter(value).values()) / len(
        value
    )


def _masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def mask_text(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for start, end, is_live in sorted(tuple(span.values()) for span in text_spans):
            if start >= cursor:
                parts += [text[cursor:start], LIVE_MASK if is_live else EXAMPLE_MASK]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [
            mask_text(text, text_spans) if text_spans else None
            for text, text_spans in rows
        ],
        pa.string(),
    )
