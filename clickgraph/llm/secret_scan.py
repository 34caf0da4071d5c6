"""Secrets in every version of every text, each distinct text scanned once.

Texts are addressed by the SHA-256 of their content. A ledger, a Parquet table
in a folder of its own, keeps which rule versions each text was scanned with
and the spans they found. A scan reads only texts that lack a current rule
version, and only with the rules they lack, so unchanged files, copies and old
versions cost nothing when the corpus grows or one rule changes. Findings are
joined back to every path and version that holds the text.

A text that many rows share moves to one task as one row, and its findings
return through a join with the table of addresses, which adaptive execution
splits where one text fills much of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists
from .words import slices

LEDGER = "blob binary, rules array<string>, spans array<struct<rule: string, start: int, end: int>>"


class Rule(NamedTuple):
    """Matches of ``pattern`` from left to right whose ``group`` has ``least`` characters or more.

    Raise ``version`` whenever the other fields change: texts are then scanned
    with the rule again.
    """

    name: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


RULES = (
    Rule(
        "assign",
        1,
        r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        group=2,
        least=6,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def find_spans(text: str, rule: Rule) -> list[tuple[int, int]]:
    """Start and end, in characters, of each match of ``rule``."""
    return [m.span() for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least]


def text_address(text: Column) -> Column:
    """The address of a text; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


class SecretLedger:
    """The ledger in the folder ``path``, which the first scan makes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def table(self) -> DataFrame:
        """One row per text and scan: its address, the rule versions applied and what they found."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], LEDGER)
        return self.spark.read.schema(LEDGER).parquet(self.path)

    def unseen(self, addresses: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
        """Texts not yet scanned with all ``rules``: ``blob``, the rules ``missing``, and the ``holder`` of one copy.

        ``addresses`` has ``blob`` and ``holder``, a number that tells rows with one text apart.
        """
        current = F.array(*[F.lit(r.key) for r in rules])
        applied = self.table().select("blob", F.explode("rules").alias("rule")).where(F.col("rule").isin([r.key for r in rules]))
        seen = applied.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        texts = addresses.groupBy("blob").agg(F.min("holder").alias("holder"))
        missing = F.array_except(current, F.coalesce("seen", F.array().cast("array<string>")))
        return texts.join(seen, "blob", "left").select("blob", "holder", missing.alias("missing")).where(F.size("missing") > 0)

    def scan(self, versions: DataFrame, addresses: DataFrame, rules: tuple[Rule, ...] = RULES) -> None:
        """Add the findings of all unseen texts of ``versions`` (``blob``, ``holder``, ``text``) to the ledger.

        Spark publishes the new rows when all tasks are done, so a scan that
        stops midway leaves the ledger as it was.
        """
        by_key = {r.key: r for r in rules}

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for begin, end in slices(batch.column(1)):
                    rows = batch.slice(begin, end - begin).to_pydict()
                    found = [
                        [{"rule": k, "start": a, "end": b} for k in missing for a, b in find_spans(text or "", by_key[k])]
                        for text, missing in zip(rows["text"], rows["missing"])
                    ]
                    spans = pa.array(found, pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows["blob"], pa.binary()), pa.array(rows["missing"], pa.list_(pa.string())), spans], ["blob", "rules", "spans"]
                    )

        work = versions.join(self.unseen(addresses, rules), ["blob", "holder"]).select("blob", "text", "missing")
        # Rows that repeat both path and text are scanned each, and recorded once.
        work.mapInArrow(run, LEDGER).dropDuplicates(["blob"]).write.mode("append").parquet(self.path)

    def findings(self, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """``blob`` and its ``spans`` (``start``, ``rank`` of the rule, ``rule``, ``end``) in order, for texts with any."""
        rank = F.array_position(F.array(*[F.lit(r.key) for r in rules]), F.col("span.rule")).cast("int")
        spans = self.table().select("blob", F.explode("spans").alias("span")).where(F.col("span.rule").isin([r.key for r in rules]))
        found = F.struct(
            F.col("span.start").alias("start"), rank.alias("rank"), F.substring_index("span.rule", "@", 1).alias("rule"), F.col("span.end").alias("end")
        )
        return spans.groupBy("blob").agg(F.array_sort(F.collect_set(found)).alias("spans"))


def find_secrets(versions: DataFrame, ledger: SecretLedger, path: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``path`` and the ``spans`` of secrets in its text, one row per row of ``versions``.

    Texts new to the ``ledger`` are scanned first. A null text counts as empty.
    Rows that share a path, or have none, each give their own row. Other
    columns are not read. Ends are exclusive and count characters.
    """
    named = versions.select(F.col(path).alias("path"), text_address(F.col(text)).alias("blob"), F.xxhash64(path).alias("holder"), F.col(text).alias("text"))
    addresses = named.select("path", "blob", "holder")
    ledger.scan(named.select("blob", "holder", "text"), addresses, rules)
    joined = addresses.join(ledger.findings(rules), "blob", "left")
    empty = F.array().cast("array<struct<start: int, rank: int, rule: string, end: int>>")
    return joined.select(F.col("path").alias(path), F.coalesce("spans", empty).alias("spans"))


def written_spans(spans: Column, *names: str) -> Column:
    """Spans as ``rule:start:end``, joined by commas; those of the rules ``names`` only, if given."""
    kept = F.filter(spans, lambda s: s["rule"].isin(list(names))) if names else spans
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["rule"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_spans(spans: Column, name: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["rule"] == name)).cast("long")
