"""Secrets in texts, judged by how many repositories and owners share them.

Patterns find candidates. A value that many owners hold is an example copied
from some manual; a value that one or two owners hold looks like a live
credential. Spans of the plain patterns are always reported with that verdict;
opaque strings without a telling name are reported only if they look live.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from hashlib import blake2b

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import arrow_column, text_blocks
from vitrine.sources.storage import materialize

MOST_OWNERS = 2
"""A value held by more owners than this is a copied example."""

KINDS = ("assign", "access", "hex", "provider", "opaque")
"""Kinds of findings; the first three are always reported."""

# Each kind's pattern, the group that holds the secret, its least length, and what
# every text with such a secret matches: without looking around, so that it is found in linear time.
_PATTERNS = (
    (
        re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
        1,
        6,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}""",
    ),
    (re.compile(r"(?=A)AKIA[A-Z0-9]+"), 0, 20, r"AKIA[A-Z0-9]{16}"),
    (re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24, r"[0-9a-f]{24}"),
    # Prefixes that code hosts, chat services and payment services give their tokens, and signed web tokens.
    (
        re.compile(r"\b(?:gh[pousr]_|xox[abprs]-|sk_live_|rk_live_|AIza|eyJ)[A-Za-z0-9_.-]{16,}"),
        0,
        20,
        r"(?:gh[pousr]_|xox[abprs]-|sk_live_|rk_live_|AIza|eyJ)[A-Za-z0-9_.-]{16}",
    ),
    (re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{24,}={0,2}"), 0, 24, r"[A-Za-z0-9+/_-]{24}"),
)
_FOUND = "array<struct<start: int, kind: int, end: int, value: binary>>"


def find_candidates(text: str, kinds: Sequence[int] = range(len(_PATTERNS))) -> list[dict]:
    """Spans by start, then kind, in characters, with a hash of the secret; ``kinds`` that can't occur may be left out."""
    found = []
    for kind in kinds:
        pattern, group, least, _ = _PATTERNS[kind]
        for match in pattern.finditer(text):
            value = match[group]
            if len(value) < least or kind == 4 and (value.isdigit() or any(f["start"] < match.end() and match.start() < f["end"] for f in found)):
                continue
            found.append({"start": match.start(), "kind": kind, "end": match.end(), "value": blake2b(value.encode(), digest_size=12).digest()})
    return sorted(found, key=lambda span: (span["start"], span["kind"]))


def _scan(texts: pa.Array) -> pa.Array:
    """Candidates of each text. Few texts hold any, so each pattern only reads those in which it can match."""
    texts = texts.cast(pa.binary())
    hits = zip(*(pc.match_substring_regex(texts, needed).to_pylist() for *_, needed in _PATTERNS))
    found = []
    for _, block in text_blocks(texts):
        for text, hit in zip(block, hits):
            kinds = [kind for kind, possible in enumerate(hit) if possible]
            found.append(find_candidates(text.decode("utf-8", "replace"), kinds) if kinds else [])
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.binary())]))
    return pa.array(found, kind)


def find_secrets(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source"
) -> DataFrame:
    """One row per document: its id and ``findings``, ordered by start.

    A finding has ``kind``, ``start`` and ``end`` in characters, the numbers of
    ``repositories`` and ``owners`` that hold the same value anywhere, and
    ``live``, true if at most ``MOST_OWNERS`` do. A null or empty text has no
    findings; a null owner counts as one owner of its own. Each row is scanned
    for itself, also where ids repeat.
    """
    scanned = docs.select(
        F.col(id_col).alias("id"),
        F.col(repository_col).cast("string").alias("repository"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        arrow_column(_scan, _FOUND, text_col).alias("found"),
    )
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()), spark, "secrets")
    spans = scanned.select("row", "repository", "owner", F.explode("found").alias("span")).select("*", "span.*").drop("span")
    holders = spans.groupBy("value", "owner", "repository").count().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    holders = holders.groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    kinds = F.array(*map(F.lit, KINDS))
    judged = spans.join(holders, "value").withColumn("live", F.col("owners") <= MOST_OWNERS).where(f"kind < {KINDS.index('opaque')} or live")
    finding = F.struct("start", "kind", "end", "repositories", "owners", "live")
    judged = judged.groupBy("row").agg(F.array_sort(F.collect_list(finding)).alias("judged"))
    name = lambda f: F.struct(kinds[f["kind"]].alias("kind"), *(f[c].alias(c) for c in ("start", "end", "repositories", "owners", "live")))
    findings = F.transform(F.coalesce("judged", F.expr("filter(array(named_struct('start', 0, 'kind', 0, 'end', 0, 'repositories', 0L, 'owners', 0L, 'live', false)), x -> false)")), name)
    return scanned.select("id", "row").join(judged, "row", "left").select(F.col("id").alias(id_col), findings.alias("findings"))
