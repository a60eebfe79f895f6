"""Finding personal data in texts.

Patterns propose spans, checks confirm them (number ranges, digit counts, the
Luhn sum of card numbers, the mod-97 rest of bank accounts), and words nearby
raise the score. E-mail and IP addresses, card and phone numbers that pass
their check are always reported; bank accounts and national ids are reported
from a score of 0.5.

Patterns only start where a run of their characters starts, or where the match
before ended. This finds the same matches and keeps long runs linear in time.

Odd input: a null text is empty. Every row of the input has one in the result.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import lower_ascii

NEARBY = 40  # characters before a span in which words count
BLOCK = 256  # hits whose spans are listed together


class Kind(NamedTuple):
    name: str
    needs: str  # only texts that match this are searched
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float  # of a confirmed span
    words: str  # add 0.3 if one of them stands before the span


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _ip_parts(x: Column) -> Column:
    return x.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$")


def _mod_97(x: Column) -> Column:
    """The account number, its first four characters moved to the end, read as digits (A is 10)."""
    plain = F.regexp_replace(x, " ", "")
    turned = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    value = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    step = lambda rest, c: (rest * F.when(c >= "A", 100).otherwise(10) + value(c)) % 97
    return F.aggregate(F.split(turned, "(?!^)(?!$)"), F.lit(0), step) == 1


#: The first four are the base kinds, in the order in which they are reported.
KINDS = [
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda x: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", "[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip_parts, 0.6, "ip|address|host|server"),
    Kind("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++",
         lambda x: F.length(_digits(x)).between(14, 19) & F.call_function("luhn_check", _digits(x)), 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]", lambda x: F.length(_digits(x)).between(10, 15), 0.6, "phone|tel|call|mobile|fax"),
    Kind("account", "[0-9]", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         _mod_97, 0.7, "iban|account|bank"),
    Kind("national_id", "[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda x: ~x.rlike("^(000|666|9)|-00-|0000$"), 0.3, "ssn|social|security"),
]
BASE = [k.name for k in KINDS[:4]]


def _spans(hits: Column, gaps: Column, rank: int, kind: Kind) -> Column:
    """Confirmed ``hits`` with their places; ``gaps`` is the text around them."""
    found = lambda start, hit, gap: F.struct(
        start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(hit)).alias("end"), F.lit(kind.name).alias("kind"),
        (F.lit(kind.score) + F.when(lower_ascii(F.right(gap, F.lit(NEARBY))).rlike(rf"\b(?:{kind.words})"), 0.3).otherwise(0.0)).alias("score"),
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")

    def step(state: Column, i: Column) -> Column:
        hit, gap = F.get(hits, i), F.get(gaps, i)
        start = state["at"] + F.length(gap)
        spans = F.when(kind.confirmed(hit), F.array_append(state["spans"], found(start, hit, gap))).otherwise(state["spans"])
        return F.struct((start + F.length(hit)).alias("at"), spans.alias("spans"))

    def block(done: Column, first: Column) -> Column:
        """Append the spans of one block; adding to a short list copies little."""
        start = F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("spans"))
        return F.array_append(done, F.aggregate(F.sequence(first, F.least(first + BLOCK, F.size(hits)) - 1), start, step))

    blocks = F.sequence(F.lit(0), F.size(hits) - 1, F.lit(BLOCK))
    spans = F.aggregate(blocks, F.array(F.struct(F.lit(0).alias("at"), none.alias("spans"))), block, lambda done: F.flatten(done["spans"]))
    return F.when(F.size(hits) > 0, spans).otherwise(none)


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id, spans`` for every row of ``docs``.

    A span has ``start`` and ``end`` (exclusive, in characters from 0), ``kind``
    and ``score``; spans are sorted by start, then in the order of ``KINDS``.
    """
    names = [k.name for k in KINDS]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hits = {k.name: F.when(F.col("text").rlike(k.needs), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))).otherwise(F.array().cast("array<string>")) for k in KINDS}
    rows = rows.withColumns(hits)
    gaps = {f"{k.name}_gaps": F.when(F.size(k.name) > 0, F.split("text", k.pattern)) for k in KINDS}
    rows = rows.select("doc_id", *names, *[g.alias(n) for n, g in gaps.items()])
    every = [_spans(F.col(k.name), F.col(f"{k.name}_gaps"), i, k) for i, k in enumerate(KINDS)]
    sure = F.filter(F.array_sort(F.concat(*every)), lambda s: (s["rank"] < len(BASE)) | (s["score"] >= min_score))
    return rows.select("doc_id", sure.alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
