"""Secret scanning with a ledger of content-addressed text versions.

A text version is named by its SHA-256, so equal texts at any path are one
blob.  Only blobs that the ledger has not seen under the present rules are
scanned; what was found joins back to every row that carries the blob.
``scan_versions`` keeps the ledger as a table in shared storage, so a later run
scans new texts only.  All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.session import path_exists, written

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, the group whose length decides, the
    least length, and a pattern that every text with such a secret matches."""

    kind: str
    pattern: str
    group: int
    least: int
    possible: str


RULES = (
    Rule("assign", ASSIGNED + "([A-Za-z0-9+/_.=-]+)", 2, 12, ASSIGNED + "[A-Za-z0-9+/_.=-]{12}"),
    Rule("access", "AKIA[A-Z0-9]{14,}", 0, 18, "AKIA[A-Z0-9]{14}"),
    Rule("hex", "[0-9a-f]{16,}", 0, 16, "[0-9a-f]{16}"),
)
#: Changes whenever a rule changes; blobs are then scanned again.
RULES_VERSION = 1
SPANS = "array<struct<start:long,rule:int,end:long>>"
LEDGER = f"blob string, rules_version int, secrets {SPANS}"
#: Matches whose results are gathered in one list.  A list is copied with each match that it
#: gains, so short ones keep the time for a text full of matches in proportion to its length.
BLOCK = 128


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time."""
    return F.transform(F.array(value), use)[0]


def _walk(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go through ``items`` (one at least) with a position in the text.

    ``step`` takes the position and an item, and returns the next position and
    a list of ``kind``.  The result has a struct per block of items: ``at``, the
    position after it, and ``made``, its lists joined.  An empty block leads.
    """
    state = lambda at, made: F.struct(at.alias("at"), made.alias("made"))
    none = F.array().cast(f"array<{kind}>")

    def one(so_far: Column, item: Column) -> Column:
        at, made = step(so_far["at"], item)
        return state(at, F.concat(so_far["made"], made))

    def blocks(whole: Column) -> Column:
        def block(done: Column, number: Column) -> Column:
            part = F.slice(whole, number * BLOCK + 1, F.lit(BLOCK))
            return F.concat(done, F.array(F.aggregate(part, state(F.element_at(done, -1)["at"], none), one)))

        numbers = F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / BLOCK).cast("int"))
        return F.aggregate(numbers, F.array(state(F.lit(0).cast("long"), none)), block)

    return _once(items, blocks)


def _rule_spans(text: Column, number: int) -> Column:
    """Spans of one rule, from the lengths of its matches and of the gaps between them."""
    rule = RULES[number]
    lengths = lambda group: F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)), F.char_length)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        lengths(0).alias("size"),
        lengths(rule.group).alias("judged"),
    )
    none = F.array().cast(SPANS)

    def step(at: Column, part: Column) -> tuple[Column, Column]:
        begin = at + part["gap"]
        end = begin + F.coalesce(part["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(number).alias("rule"), end.alias("end"))
        return end, F.when(part["judged"] >= rule.least, F.array(span)).otherwise(none)

    found = F.flatten(F.transform(_walk(parts, "struct<start:long,rule:int,end:long>", step), lambda b: b["made"]))
    return F.when(text.rlike(rule.possible), found).otherwise(none)


def secret_spans(text: Column) -> Column:
    """All spans of a text by start, then rule: code points, end exclusive."""
    return F.array_sort(F.concat(*(_rule_spans(text, i) for i in range(len(RULES)))))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, and every run of overlapping spans, replaced by a mark."""
    piece = lambda whole, start, size: whole.substr((start + 1).cast("int"), size.cast("int"))

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        gap = F.struct(at.alias("start"), (span["start"] - at).alias("size"))
        clear = F.when(span["start"] >= at, F.array(gap)).otherwise(F.array().cast("array<struct<start:long,size:long>>"))
        return F.greatest(at, span["end"]), clear

    def marked(block: Column) -> Column:
        # Gaps are cut out of their block's part of the text: each cut counts characters from the start.
        first = block["made"][0]["start"]
        part = piece(text, first, block["at"] - first)
        gaps = lambda p: F.transform(block["made"], lambda g: F.concat(piece(p, g["start"] - first, g["size"]), F.lit(mark)))
        return F.when(F.size(block["made"]) > 0, _once(part, lambda p: F.array_join(gaps(p), ""))).otherwise("")

    def joined(blocks: Column) -> Column:
        rest = text.substr((F.element_at(blocks, -1)["at"] + 1).cast("int"), F.lit(2**31 - 1))
        return F.concat(F.array_join(F.transform(blocks, marked), ""), rest)

    return F.when(F.size(spans) == 0, text).otherwise(_once(_walk(spans, "struct<start:long,size:long>", step), joined))


def with_secrets(docs: DataFrame, text: str = "text", ledger: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``blob`` (SHA-256 of the text) and ``secrets`` (its spans).

    ``ledger`` has what earlier runs found: ``blob``, ``rules_version`` and
    ``secrets``, as ``ledger_rows`` returns.  Its pairs are not scanned again.
    Null text has a null blob and no secrets.  Repeated rows stay repeated;
    columns of ``docs`` named like the two new ones are replaced.
    """
    blob = F.sha2(F.col(text), 256)
    others = [c for c in docs.columns if c.lower() not in ("blob", "secrets", text.lower())]
    paths = docs.select(*others, blob.alias("_blob"))
    blobs = (
        docs.select(blob.alias("_blob"), F.col(text).alias("_text"))
        .filter("_text is not null")
        .groupBy("_blob")
        .agg(F.first("_text").alias("_text"))
    )
    spans = secret_spans(F.col("_text"))
    if ledger is not None:
        known = ledger.filter(F.col("rules_version") == RULES_VERSION).select(
            F.col("blob").alias("_blob"), F.col("secrets").alias("_known")
        )
        blobs = blobs.join(known.dropDuplicates(["_blob"]), "_blob", "left")
        spans = F.when(F.col("_known").isNull(), spans).otherwise(F.col("_known"))
    scanned = blobs.select("_blob", "_text", spans.alias("_spans"))
    found = paths.join(scanned, "_blob", "left")
    order = [F.col("_text").alias(c) if c == text else F.col(c) for c in docs.columns if c in (*others, text)]
    return found.select(
        *order,
        F.col("_blob").alias("blob"),
        F.coalesce("_spans", F.array().cast(SPANS)).alias("secrets"),
    )


def ledger_rows(found: DataFrame) -> DataFrame:
    """What a run of ``with_secrets`` adds to the ledger: one row per blob."""
    return (
        found.filter("blob is not null")
        .select("blob", F.lit(RULES_VERSION).alias("rules_version"), "secrets")
        .dropDuplicates(["blob"])
    )


def scan_versions(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``with_secrets`` by way of the ledger stored at ``path``.

    Texts that the ledger has not seen under the present rules are scanned and
    added to it, and every row then gets its secrets from there.  A missing
    ledger is begun.  A run that stops before its rows are stored leaves the
    ledger as it was; entries that two runs add at a time count once.
    """
    spark = docs.sparkSession
    blob = F.sha2(F.col(text), 256).alias("blob")
    texts = docs.where(F.col(text).isNotNull()).select(blob, F.col(text).alias("_text"))
    texts = texts.groupBy("blob").agg(F.first("_text").alias("_text"))
    ledger = lambda: spark.read.schema(LEDGER).parquet(path).where(F.col("rules_version") == RULES_VERSION)
    if path_exists(spark, path):
        # Digests alone tell which texts are new, so that a run with few new ones moves few texts.
        met = docs.where(F.col(text).isNotNull()).select(blob).distinct()
        texts = texts.join(written(met.join(ledger(), "blob", "left_anti"), "new-versions"), "blob", "left_semi")
    found = texts.select("blob", F.lit(RULES_VERSION).alias("rules_version"), secret_spans(F.col("_text")).alias("secrets"))
    found.write.mode("append").parquet(path)
    known = ledger().where(F.size("secrets") > 0).dropDuplicates(["blob"]).select(F.col("blob").alias("_known"), "secrets")
    others = [c for c in docs.columns if c.lower() not in ("blob", "secrets")]
    rows = docs.select(*others, blob)
    return rows.join(known, F.col("blob") == F.col("_known"), "left").select(
        *others, "blob", F.coalesce("secrets", F.array().cast(SPANS)).alias("secrets")
    )


def span_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*(F.lit(r.kind) for r in RULES))
    one = lambda s: F.concat_ws(":", kinds[s["rule"]], s["start"], s["end"])
    return F.array_join(F.transform(spans, one), ",")


def count_of(spans: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    number = [r.kind for r in RULES].index(kind)
    return F.size(F.filter(spans, lambda s: s["rule"] == number)).cast("long")
