"""Secret scan with linking of credential parts.

Strong patterns are reported wherever they stand: assignments to secret
names, access identifiers, long hexadecimal strings.  Weak ones mean nothing
alone: a bare key, a service address, a user or client name.  They are joined
by position with the other parts of the same document, and reported only when
complementary parts lie within one scope: a key needs an identifier, a name
needs a secret, an address needs both.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
BARE_KEY = re.compile(r"(?<![A-Za-z0-9+/])(?=[a-z+/]*[A-Z0-9])(?=[A-Z+/]*[a-z0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])")
ENDPOINT = re.compile(r"\b[a-z][a-z0-9+]{1,20}://[^\s\"'<>]+")
USER = re.compile(r"""\b(?:client_?id|user_?(?:name|id)?|account(?:_?id)?|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""",
                  re.IGNORECASE | re.ASCII)
KINDS = ("assign", "access", "hex", "key", "endpoint", "user")
ASSIGNED, IDENTIFIER, HEXADECIMAL, KEY, ADDRESS, NAME = range(len(KINDS))
BASE_KINDS = KINDS[:3]
SCOPE = 400


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Candidate parts of a text as (start, index of kind, end), sorted."""
    spans = [(m.start(), ASSIGNED, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), IDENTIFIER, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), HEXADECIMAL, m.end()) for m in HEX.finditer(text)]
    spans += [(m.start(), NAME, m.end()) for m in USER.finditer(text)]
    if spans:  # keys and addresses are only ever reported beside other parts
        spans += [(m.start(), KEY, m.end()) for m in BARE_KEY.finditer(text)]
        spans += [(m.start(), ADDRESS, m.end()) for m in ENDPOINT.finditer(text)]
    return sorted(spans)


def near(spans: list[tuple[int, int, int]], kinds: tuple[int, ...], scope: int) -> list[bool]:
    """For each of the sorted spans, whether another one of ``kinds`` lies at
    most ``scope`` characters away or overlaps it.  One sweep each way keeps the
    furthest end so far and the nearest start to come."""
    found, furthest, nearest = [False] * len(spans), float("-inf"), float("inf")
    for i, (start, kind, end) in enumerate(spans):
        found[i] = start - furthest <= scope
        if kind in kinds:
            furthest = max(furthest, end)
    for i, (start, kind, end) in reversed(list(enumerate(spans))):
        found[i] = found[i] or nearest - end <= scope
        if kind in kinds:
            nearest = start
    return found


def link_parts(spans: list[tuple[int, int, int]], scope: int = SCOPE) -> list[tuple[int, int, int]]:
    """The strong ones of the sorted spans, and weak ones with complementary
    parts in scope."""
    if all(kind < len(BASE_KINDS) for _, kind, _ in spans):
        return spans
    identifier = near(spans, (IDENTIFIER, NAME), scope)
    secret = near(spans, (ASSIGNED, HEXADECIMAL, KEY), scope)
    return [span for span, by_identifier, by_secret in zip(spans, identifier, secret)
            if span[1] < len(BASE_KINDS) or (by_identifier or span[1] == NAME) and (by_secret or span[1] == KEY)]


def _written(spans, wanted):
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(F.filter(spans, wanted), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))


def scan_credentials(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                     scope: int = SCOPE) -> DataFrame:
    """One row per row of ``documents``: its id, which may be missing or
    repeated, and ``spans``, an array of (start, kind, end) in order of start,
    kinds numbered as in ``KINDS``.  Offsets count code points, ends are
    exclusive.  A NULL text has no span."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "spans": [
                [{"start": start, "kind": kind, "end": end} for start, kind, end in link_parts(find_spans(text or ""), scope)]
                for text in batch["text"]]})

    id_type = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInPandas(
        scan, f"id {id_type}, spans array<struct<start: long, kind: int, end: long>>").withColumnRenamed("id", id_column)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the positions of the secrets in every document."""
    found = scan_credentials(table(spark, folder, "documents"))
    spans = F.col("spans")

    def count(kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS),
                        F.sha2(_written(spans, lambda s: s["kind"] < len(BASE_KINDS)), 256).alias("base_sha256"),
                        _written(spans, lambda s: F.lit(True)).alias("spans"))
