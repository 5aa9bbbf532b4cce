"""Personal data: entities of known form seed contexts, and reliable contexts find identifiers that no form describes."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.words import slices
from ledgerlake.session import cut_lineage, fresh_dir
from ledgerlake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NAME_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGIT_RUN = re.compile(r"[0-9]\S*")
#: Groups of digits that are written apart, as in (555) 123-4567 or 020 7946 0958.
DIGIT_GROUPS = re.compile(r"""(?<![^\s(\["':])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,5}){1,5}(?=[^\w\s]*(?:\s|\Z))""")
WORD = re.compile(r"[^\W\d_]+")
#: Characters around an identifier in which its neighbouring words are looked for, and how many on each side are used.
REACH, NEIGHBOURS = 40, 3
#: Rounds of scoring; different entities of one kind that a context needs; least share of them among all it surrounds; least score of an identifier.
ROUNDS, SUPPORT, PRECISION, CERTAINTY = 4, 3, 0.7, 0.8


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, looked for only around each @."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in NAME_SIGNS:
            start -= 1
        if start < at and (match := EMAIL.match(text, start)):
            free = match.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def known_entities(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of entities with a known form, by start and then in the order of `KINDS`."""
    found = [(start, 0, end) for start, end in emails(text)]
    for match in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append((match.start(), 3, match.end()))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def form(value: str) -> str:
    """The outline of an identifier: runs of digits and of letters by their lengths, other signs as they are."""
    return re.sub(r"[A-Za-z]+|[0-9]+", lambda m: ("9" if m[0][0].isdigit() else "a") + str(min(len(m[0]), 20)), value)


def neighbours(text: str, start: int, end: int) -> list[str]:
    """The nearest words on each side of a span, marked with their side."""
    low, high = max(0, start - REACH), min(len(text), end + REACH)
    # A word that the window cuts isn't used.
    before = [m[0] for m in WORD.finditer(text, low, start) if m.start() > low or not low or not text[low - 1].isalpha()]
    after = [m[0] for m in WORD.finditer(text, end, high) if m.end() < high or high == len(text) or not text[high].isalpha()]
    return sorted({"< " + w.lower() for w in before[-NEIGHBOURS:]} | {"> " + w.lower() for w in after[:NEIGHBOURS]})


def identifiers(text: str, known: list[tuple[int, str, int]]) -> list[dict]:
    """Known entities and other words or groups of digits with four digits or more, each with its outline and its neighbouring words."""
    spans = [(start, end, kind) for start, kind, end in known]
    candidates = [m.span() for m in DIGIT_GROUPS.finditer(text) if sum(c.isdigit() for c in m[0]) >= 7]
    grouped = len(candidates)
    for match in DIGIT_RUN.finditer(text):
        start, end = match.span()
        while start and not text[start - 1].isspace():
            start -= 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        while start < end and not text[start].isalnum():
            start += 1
        if end - start <= 80 and sum(c.isdigit() for c in text[start:end]) >= 4:
            candidates.append((start, end))
    taken = sorted((start, end) for start, end, _ in spans)
    for some in (candidates[:grouped], candidates[grouped:]):
        free = [(start, end) for start, end in some if not overlaps(taken, start, end)]
        spans += [(start, end, None) for start, end in free]
        taken = sorted(taken + free)
    return [
        {"start": start, "end": end, "kind": kind, "value": text[start:end], "form": form(text[start:end]) if kind != "email" else "@", "near": neighbours(text, start, end)}
        for start, end, kind in spans
    ]


def overlaps(taken: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether a span shares a character with one of `taken`, which are sorted."""
    at = bisect_left(taken, (end,))
    return any(b > start for _, b in taken[max(0, at - len(KINDS)) : at])


def read_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])
    other = pa.struct([("start", pa.int64()), ("end", pa.int64()), *((n, pa.string()) for n in ("kind", "value", "form")), ("near", pa.list_(pa.string()))])
    for batch in batches:
        for part in slices(batch, "text"):
            texts = [t or "" for t in part["text"].to_pylist()]
            known = [known_entities(t) for t in texts]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array([[{"start": a, "kind": k, "end": b} for a, k, b in spans] for spans in known], pa.list_(span)),
                pa.array([identifiers(t, spans) for t, spans in zip(texts, known)], pa.list_(other)),
            ], ["doc_id", "known", "identifiers"])


def find_personal_data(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """`doc_id`, the spans of `known` form, and the spans `found` through their contexts, in code points.

    Known forms are e-mail and IP addresses, card numbers (Luhn) and phone numbers with
    a country code. They seed a graph of contexts (a word near by, before or after) and
    identifiers of any form. In each round a context's worth is the share of known or
    accepted identifiers of one kind among all different ones that it surrounds. The
    outline of an identifier is evidence of its own: the share of the others with that
    outline that are accepted or stand in such contexts, and even chances for an outline
    without others. An identifier is accepted when both together leave little doubt;
    accepted ones count in the next round. A found span has the kind of its best context.

    Null and empty texts have no spans. A document that occurs twice is reported twice.
    Other columns are ignored. Only identifiers and their contexts are shuffled, never
    texts; each is counted once, however often it is repeated.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "personal-data")
    kinds = "doc_id long, known array<struct<start:long,kind:string,end:long>>, identifiers array<struct<start:long,end:long,kind:string,value:string,form:string,near:array<string>>>"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read_entities, kinds).write.parquet(f"{path}/read")
    read = spark.read.parquet(f"{path}/read")

    each = read.select(F.explode("identifiers").alias("i")).select("i.*")
    edges = cut_lineage(each.select("value", "form", "kind", F.explode("near").alias("context")).groupBy("value", "form", "context").agg(F.max("kind").alias("kind")))
    outlines = cut_lineage(each.select("value", "form").distinct().groupBy("form").agg(F.count("*").alias("alike")))
    accepted = each.filter("kind is not null").groupBy("value", "form").agg(F.min("kind").alias("as"))
    size = -1
    for _ in range(rounds):
        seen = edges.join(accepted.select("value", "as"), "value", "left").groupBy("context", "as").agg(F.count("*").alias("n"))
        worth = seen.groupBy("context").agg(F.max(F.when(F.col("as").isNotNull(), F.struct("n", "as"))).alias("top"), F.sum("n").alias("all"))
        worth = worth.filter((F.col("top.n") >= SUPPORT) & (F.col("top.n") >= PRECISION * F.col("all")))
        worth = worth.select("context", F.col("top.as").alias("is"), (F.col("top.n") / (F.col("all") + 1)).alias("worth"))
        # Words on one side of an identifier tend to come together, so only the best of each side counts.
        before, after = (F.coalesce(F.max(F.when(F.col("context").startswith(side), F.col("worth"))), F.lit(0.0)) for side in "<>")
        doubt = (1 - before) * (1 - after)
        new = edges.filter("kind is null").join(worth, "context").groupBy("value", "form").agg(F.max_by("is", F.struct("worth", "is")).alias("as"), doubt.alias("doubt"))
        good = accepted.select("value", "form").union(new.select("value", "form")).distinct().groupBy("form").agg(F.count("*").alias("good"))
        # The identifier itself is left out of both counts, which start at one good and one other.
        share = outlines.join(good, "form").select("form", (F.col("good") / (F.col("alike") + 1)).alias("share"))
        sure, unsure = (1 - F.col("doubt")) * F.col("share"), F.col("doubt") * (1 - F.col("share"))
        new = new.join(share, "form").filter(sure >= CERTAINTY * (sure + unsure)).select("value", "form", "as")
        accepted = cut_lineage(accepted.union(new.join(accepted, "value", "left_anti")))
        previous, size = size, accepted.count()
        if size == previous:
            break
    spans = read.select("doc_id", F.explode("identifiers").alias("i")).filter("i.kind is null").select("doc_id", "i.value", "i.start", "i.end")
    found = spans.join(accepted.select("value", "as"), "value").groupBy("doc_id").agg(F.collect_set(F.struct("start", F.col("as").alias("kind"), "end")).alias("found"))
    return read.select("doc_id", "known").join(found, "doc_id", "left").withColumn("found", F.coalesce("found", F.slice("known", 1, 0)))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def written(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"size(filter(known, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS]
    ranked = F.transform(F.concat("known", "found"), lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", *counts, F.sha2(written("known"), 256).alias("base_sha256"), written(F.array_sort(ranked)).alias("spans"))
