"""Personal data by shape, and by the wording that surrounds identifiers.

E-mail addresses, IP addresses, card and phone numbers are found by their shape. Together
with long mixed keys they seed a graph of wordings (the two words before an identifier) and
identifiers: a wording that mostly precedes known ones is trusted, and what it precedes
becomes known in turn. Identifiers of no known shape are reported where a trusted wording
precedes them.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roost.llm.shared import stored

#: In the order in which spans are listed; secrets are found by wording only.
KINDS = ("email", "ip", "card", "phone", "secret")

_MAILBOX = frozenset(string.ascii_letters + string.digits + "._%+-")
_AT_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"\S+")
_KEY = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9+/_=-]{32,}")
_EDGES = "\"'`.,;:!?()[]{}<>|*&%$#"

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])
_CLUE = pa.struct(
    [("wording", pa.string()), ("identifier", pa.string()), ("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]
)
_FOUND = (
    "row long, doc_id long, base array<struct<kind:string,start:int,stop:int>>, "
    "clues array<struct<wording:string,identifier:string,kind:string,start:int,stop:int>>"
)


@dataclass(frozen=True)
class Trust:
    """When a wording counts: known identifiers after it, and their share among all after it."""

    least_known: int = 5
    least_share: float = 0.7
    rounds: int = 3


def _passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def email_spans(text: str) -> list[tuple[int, int]]:
    """(start, stop) of all e-mail addresses, each found from its @ outwards, so long words cost no more than others."""
    found, free = [], 0
    for m in _AT_HOST.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _MAILBOX:
            start -= 1
        if start < m.start():
            found.append((start, m.end()))
            free = m.end()
    return found


def shaped_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, stop) of all identifiers known by shape, in code points.

    Matches of a kind are taken from the left without overlap; one that fails the kind's
    check is dropped without another try inside it.
    """
    found = []
    if "@" in text:
        found += [("email", *span) for span in email_spans(text)]
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return found


def clues(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, str, str | None, int, int]]:
    """Everything that looks like an identifier, with the two words before it and its kind if known."""
    spans = sorted((start, stop, kind) for kind, start, stop in base)
    found = []
    if spans or _DIGIT.search(text):
        before, at = ("", ""), 0
        for m in _WORD.finditer(text):
            while at < len(spans) and spans[at][0] < m.end():
                start, stop, kind = spans[at]
                found.append((" ".join(before).strip(), text[start:stop], kind, start, stop))
                at += 1
            core = m[0].strip(_EDGES)
            start = m.start() + m[0].find(core)
            covered = at and max(stop for _, stop, _ in spans[max(0, at - 4) : at]) > m.start()
            if not covered and len(core) >= 6 and _DIGIT.search(core):
                kind = "secret" if _KEY.fullmatch(core) else None
                found.append((" ".join(before).strip(), core, kind, start, start + len(core)))
            before = (before[1], m[0].lower())
    return [clue for clue in found if clue[0]]


def trusted_wordings(seen: DataFrame, trust: Trust = Trust()) -> DataFrame:
    """Wordings and the kind of identifier they announce, from (wording, identifier, kind) rows."""
    edges = stored(seen.groupBy("wording", "identifier").agg(F.max("kind").alias("kind")), "wording_graph")
    seeds = edges.where("kind IS NOT NULL").groupBy("identifier").agg(F.max("kind").alias("known"), F.lit(1.0).alias("sure"))
    known = seeds
    totals = edges.groupBy("wording").agg(F.count(F.lit(1)).alias("total"))
    wordings = None
    for _ in range(trust.rounds):
        support = (
            edges.join(known, "identifier")
            .groupBy("wording", "known")
            .agg(F.sum("sure").alias("support"))
            .groupBy("wording")
            .agg(F.max(F.struct("support", "known")).alias("best"))
        )
        wordings = stored(
            support.where(F.col("best.support") >= trust.least_known)
            .join(totals, "wording")
            .select("wording", F.col("best.known").alias("known"), (F.col("best.support") / (F.col("total") + 1)).alias("share"))
            .where(F.col("share") >= trust.least_share),
            "trusted_wordings",
        )
        reached = (
            edges.where("kind IS NULL")
            .join(wordings, "wording")
            .groupBy("identifier", "known")
            .agg((1 - F.exp(F.sum(F.log(1 - F.col("share"))))).alias("sure"))
            .groupBy("identifier")
            .agg(F.max(F.struct("sure", "known")).alias("best"))
            .select("identifier", F.col("best.known").alias("known"), F.col("best.sure").alias("sure"))
        )
        known = seeds.unionByName(reached.join(seeds, "identifier", "left_anti"))
    return wordings


def find_personal_data(docs: DataFrame, trust: Trust = Trust()) -> DataFrame:
    """doc_id, base and spans of every row: arrays of (kind, start, stop), by kind, then start.

    base holds what is known by shape, spans also what wordings announce. Offsets count code
    points of the whole text, stop exclusive. A null text has no spans, repeated rows are
    reported each for itself and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, around = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                spans = shaped_spans(text)
                base.append([dict(zip(("kind", "start", "stop"), s, strict=True)) for s in spans])
                around.append(
                    [dict(zip(("wording", "identifier", "kind", "start", "stop"), c, strict=True)) for c in clues(text, spans)]
                )
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array(base, pa.list_(_SPAN)), pa.array(around, pa.list_(_CLUE))],
                ["row", "doc_id", "base", "clues"],
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    found = stored(rows.mapInArrow(run, _FOUND), "identifiers")
    seen = found.select("row", F.inline("clues"))
    wordings = trusted_wordings(seen, trust).select("wording", "known")
    new = seen.where("kind IS NULL OR kind = 'secret'").join(wordings, "wording")
    added = new.groupBy("row").agg(
        F.collect_list(F.struct(F.col("known").alias("kind"), "start", "stop")).alias("added")
    )
    everything = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added"))
    return found.select("row", "doc_id", "base").join(added, "row", "left").select(
        "doc_id", in_order(F.col("base")).alias("base"), in_order(everything).alias("spans")
    )


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def in_order(spans: Column) -> Column:
    """Spans by kind as listed in KINDS, then by start."""
    return F.flatten(F.array(*[F.array_sort(of_kind(spans, kind)) for kind in KINDS]))


def span_list(spans: Column) -> Column:
    """kind:start:stop of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
