"""Parsing and validating delivered extract files with Spark string functions.

A delivered file is one row holding its bytes. Decoding, line splitting, separator
detection and quoted-field splitting are all column expressions (`is_valid_utf8`,
`decode`, `split`, `regexp_extract_all`, `transform`), so files are parsed in
parallel inside the scan stage and no Python runs per row. Lines are exploded with
their position (a line goes on while a quoted field is open); a file's verdict is one
aggregate over its lines.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import strip_ws
from . import files as O

# Candidate separators, in the order they are tried on the header line.
SEPARATORS = ["=", ",", ";", "\t", "|"]

# Sales extract header variants -> column.
SALES_HEADERS = {
    "Entity": "entity",
    "DocEntry": "doc_entry",
    "DocNum": "doc_num",
    "DocDate": "doc_date",
    "DocType": "doc_type",
    "LineNum": "line_num",
    "Line_ID": "line_num",
    "CardCode": "card_code",
    "Card Code": "card_code",
    "ItemCode": "item_code",
    "Item Code": "item_code",
    "Dscription": "description",
    "Description": "description",
    "Quantity": "quantity",
    "Net Revenue": "net_revenue",
    "SlpCode": "slp_code",
    "UpdateDate": "update_date",
}
SALES_COLUMNS = ["entity", "doc_entry", "doc_num", "doc_date", "doc_type", "line_num", "card_code", "item_code",
                 "description", "quantity", "net_revenue", "slp_code", "update_date"]
SALES_NOT_NULL = ["entity", "doc_entry", "doc_date", "line_num", "net_revenue"]
SALES_FEEDS = {"sales_full": "full", "sales_daily": "daily"}
# A line occurs once in each snapshot of a feed.
SNAPSHOT_KEY = ["feed", "snapshot_date", "entity", "doc_type", "doc_entry", "line_num"]

# Dimension files: a word in the file name (any case) -> required columns.
DIMENSION_REQUIRED = {
    "customer": ["Entity", "CardCode"],
    "product": ["Entity", "ItemCode"],
    "salesperson": ["SlpCode", "SlpName"],
}

VERDICT_COLUMNS = "file_path string, status string, errors array<string>, warnings array<string>, rows bigint"


def widest_header(headers: DataFrame) -> int:
    """The most fields that any header line (the only column) can have with any separator."""
    line = F.col(headers.columns[0])
    found = F.greatest(*[F.length(line) - F.length(F.replace(line, F.lit(sep), F.lit(""))) for sep in SEPARATORS])
    return 1 + (headers.agg(F.max(found)).first()[0] or 0)


def split_fields(line: Column, sep: str, width: int) -> Column:
    """The first `width` fields of a CSV line, trimmed, without empty ones at its end; an empty field is null.

    Spark's own CSV reader splits the line, with one all-text schema for every file.
    """
    names = [f"f{k}" for k in range(width)]
    parsed = F.from_csv(line, ", ".join(f"{n} string" for n in names), {"sep": sep, "escape": '"', "maxCharsPerColumn": "-1", "multiLine": "true"})
    # Each lambda names a result, so that the plan holds one parse and not one for each use of it.
    fields = F.transform(F.array(parsed), lambda row: F.transform(F.array(*[row[n] for n in names]), _text_or_null))
    return F.when(line.isNotNull(), F.transform(fields, _without_empty_end)[0])


def _text_or_null(field: Column) -> Column:
    return F.nullif(strip_ws(field), F.lit(""))


def _without_empty_end(fields: Column) -> Column:
    last = F.array_max(F.transform(fields, lambda f, k: F.when(f.isNotNull(), k + 1).otherwise(0)))
    return F.slice(fields, F.lit(1), last)


def split_by(line: Column, sep: Column, width: int) -> Column:
    """`split_fields` with the separator chosen per row (one literal pattern per candidate)."""
    out = F.lit(None).cast("array<string>")
    for cand in reversed(SEPARATORS):
        out = F.when(sep == cand, split_fields(line, cand, width)).otherwise(out)
    return out


def data_lines(text: Column, sep: Column) -> Column:
    """The lines of a delimited text, without line ends; a line break inside a quoted field is part of the field.

    A quote opens a field only at its start, and two quotes inside stand for one. A quote
    that is never closed is ordinary text. Empty lines may appear between others.
    """
    out = F.array().cast("array<string>")
    for cand in reversed(SEPARATORS):
        other = rf"[^\r\n\x{ord(cand):02x}]*+"
        plain = rf"{other}(?:\r(?!\n){other})*+"
        field = rf'(?:"[^"]*+(?:""[^"]*+)*+"{plain}|{plain})'
        out = F.when(sep == cand, F.regexp_extract_all(text, F.lit(rf"{field}(?:\x{ord(cand):02x}{field})*+"), F.lit(0))).otherwise(out)
    return out


def decoded_text(content: Column) -> Column:
    """UTF-8 (a leading BOM dropped) when the bytes are valid UTF-8, else Latin-1."""
    utf8 = F.regexp_replace(F.decode(content, "UTF-8"), "^\uFEFF", "")
    return F.when(F.is_valid_utf8(content), utf8).otherwise(F.decode(content, "ISO-8859-1"))


def detect_separator(header: Column, width: int) -> Column:
    """The first candidate separator that splits the header into more than one field, else null."""
    out = F.lit(None).cast("string")
    for cand in reversed(SEPARATORS):
        out = F.when(F.size(split_fields(header, cand, width)) > 1, F.lit(cand)).otherwise(out)
    return out


def distinct_files(deliveries: DataFrame) -> DataFrame:
    """First delivery of each message, then one row per distinct file path (earliest delivery wins)."""
    first = deliveries.groupBy("message_id").agg(F.min(F.struct("received_ts", "file_path", "content")).alias("_f"))
    per_path = first.groupBy(F.col("_f.file_path").alias("file_path")).agg(
        F.min(F.struct(F.col("_f.received_ts").alias("received_ts"), F.col("_f.content").alias("content"))).alias("_p"))
    return per_path.select("file_path", "_p.received_ts", "_p.content")


def file_lines(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Files with their header parse, and one row per non-empty data line with its position.

    Adds: feed, folder_date, name, text, sep, header (array of names), parsed
    (header has two or more fields), and per line: pos and fields. The header lines are
    read once beforehand, since the widest one sets how many fields a line is split into.
    """
    text = decoded_text(F.col("content"))
    width = widest_header(files.select(F.split(text, "\r?\n", 2)[0]))
    df = files.withColumns({
        "feed": O.feed_of(F.col("file_path")),
        "folder_date": O.folder_date_of(F.col("file_path")),
        "name": O.base_name_of(F.col("file_path")),
        "_parts": F.split(text, "\r?\n", 2),
    })
    df = df.withColumn("sep", detect_separator(F.element_at("_parts", 1), width))
    df = df.withColumns({"header": split_by(F.element_at("_parts", 1), F.col("sep"), width),
                         "parsed": F.col("sep").isNotNull()})
    lines = df.select("*", F.posexplode(data_lines(F.get("_parts", F.lit(1)), F.col("sep"))).alias("pos", "line"))
    lines = lines.filter(F.col("parsed") & (F.col("line") != ""))
    return df.drop("_parts"), lines.drop("_parts", "content").withColumn("fields", split_by(F.col("line"), F.col("sep"), width))


def canonical_header(header: Column, aliases: dict[str, str]) -> Column:
    """Header names mapped through `aliases` (unknown names kept as they are)."""
    m = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.transform(header, lambda h: F.coalesce(F.try_element_at(m, h), h))


def field(name: str, header_col: str = "header") -> Column:
    """The value of column `name` in a line's fields, null when blank or absent."""
    idx = F.array_position(F.col(header_col), F.lit(name)).cast("int")
    v = F.when(idx > 0, F.try_element_at(F.col("fields"), F.greatest(idx, F.lit(1))))
    return F.when(v != "", v)


def parse_sales_values(lines: DataFrame) -> DataFrame:
    """Typed sales columns per line: feed-specific number and date formats, unparseable -> null."""
    full = F.col("feed") == "sales_full"

    def number(c: Column) -> Column:
        eu = F.replace(F.replace(c, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
        return F.when(full, eu).otherwise(c).try_cast("decimal(19,6)")

    def date(c: Column) -> Column:
        return F.when(full, F.to_date(F.try_to_timestamp(c, F.lit("dd.MM.yyyy HH:mm:ss")))).otherwise(
            F.try_to_date(c, "yyyy-MM-dd"))

    v = {c: field(c, "canon") for c in SALES_COLUMNS}
    return lines.withColumns({
        "entity": v["entity"],
        "doc_entry": v["doc_entry"].try_cast("bigint"),
        "doc_num": v["doc_num"].try_cast("bigint"),
        "doc_date": date(v["doc_date"]),
        "doc_type": v["doc_type"],
        "line_num": v["line_num"].try_cast("int"),
        "card_code": v["card_code"],
        "item_code": v["item_code"],
        "description": v["description"],
        "quantity": number(v["quantity"]),
        "net_revenue": number(v["net_revenue"]),
        "slp_code": v["slp_code"].try_cast("int"),
        "update_date": date(v["update_date"]),
    })


def _null_errors(counts: dict[str, Column]) -> Column:
    parts = [F.when(n > 0, F.concat(F.lit(f"null_in_required_column:{c}:"), n.cast("string"))) for c, n in counts.items()]
    return F.array_compact(F.array(*parts)) if parts else F.array().cast("array<string>")


def required_for(name: Column) -> Column:
    """Required columns of a dimension file by its name (first matching word), else none."""
    low = F.lower(name)
    out = F.array().cast("array<string>")
    for word, cols in reversed(list(DIMENSION_REQUIRED.items())):
        out = F.when(low.contains(word), F.array(*[F.lit(c) for c in cols])).otherwise(out)
    return out


def validate_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Verdicts for sales and dimension files, and the typed sales lines of every file."""
    return judge_files(*file_lines(files))


def judge_files(heads: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`validate_files` for files that `file_lines` has parsed.

    One aggregate per file over its lines gives rows and null counts; files without a
    data line still get a verdict (left join from the file list).
    """
    heads = heads.withColumn("canon", canonical_header(F.col("header"), SALES_HEADERS))
    lines = lines.withColumn("canon", canonical_header(F.col("header"), SALES_HEADERS))
    is_sales = F.col("feed").isin(*SALES_FEEDS)
    sales = parse_sales_values(lines.filter(is_sales))
    sales_counts = sales.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.col(c).isNull().cast("int")).alias(f"_null_{c}") for c in SALES_NOT_NULL])
    dim_lines = lines.filter(~is_sales)
    dim_counts = dim_lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.coalesce(field(c).isNull(), F.lit(False)).cast("int")).alias(f"_dnull_{c}")
          for c in sorted({c for cols in DIMENSION_REQUIRED.values() for c in cols})])
    v = (heads.join(sales_counts, "file_path", "left")
         .join(dim_counts.withColumnRenamed("rows", "_drows"), "file_path", "left"))
    sales_file = F.col("feed").isin(*SALES_FEEDS)
    missing_sales = F.exists(F.array(*[F.lit(c) for c in SALES_COLUMNS]),
                             lambda c: ~F.array_contains(F.col("canon"), c))
    dim_required = required_for(F.col("name"))
    missing_dim = F.exists(dim_required, lambda c: ~F.array_contains(F.col("header"), c))
    sales_nulls = _null_errors({c: F.coalesce(F.col(f"_null_{c}"), F.lit(0)) for c in SALES_NOT_NULL})
    dim_null_parts = [F.when(F.array_contains(dim_required, F.lit(c)) & (F.coalesce(F.col(f"_dnull_{c}"), F.lit(0)) > 0),
                             F.concat(F.lit(f"null_in_required_column:{c}:"), F.col(f"_dnull_{c}").cast("string")))
                      for cols in [sorted({c for cols in DIMENSION_REQUIRED.values() for c in cols})] for c in cols]
    dim_nulls = F.array_compact(F.array(*dim_null_parts))
    missing = F.when(sales_file, missing_sales).otherwise(missing_dim)
    errors = F.when(~F.col("parsed"), F.array(F.lit("parse_error"))).otherwise(F.array_sort(F.concat(
        F.when(missing, F.array(F.lit("missing_required_columns"))).otherwise(F.array().cast("array<string>")),
        F.when(missing, F.array().cast("array<string>")).otherwise(F.when(sales_file, sales_nulls).otherwise(dim_nulls)),
    )))
    rows = F.when(~F.col("parsed"), F.lit(0)).otherwise(
        F.coalesce(F.when(sales_file, F.col("rows")).otherwise(F.col("_drows")), F.lit(0))).cast("bigint")
    v = v.withColumns({"errors": errors, "rows_": rows})
    v = v.withColumns({
        "status": F.when(F.size("errors") > 0, F.lit("rejected")).otherwise(F.lit("accepted")),
        "warnings": F.when(F.col("parsed") & (F.col("rows_") == 0), F.array(F.lit("empty_dataframe")))
        .otherwise(F.array().cast("array<string>")),
    })
    verdicts = v.select("file_path", "feed", "folder_date", "name", "received_ts", "content", "status", "errors",
                        "warnings", F.col("rows_").alias("rows"), "header", "parsed")
    return verdicts, sales


def quarantine_rows(verdicts: DataFrame) -> DataFrame:
    """Dead-letter rows for rejected files: pipeline, path, reason, details, run date and the exact bytes."""
    rejected = verdicts.filter(F.col("status") == "rejected")
    return rejected.select(
        F.col("feed").alias("pipeline"),
        F.col("file_path").alias("source_path"),
        F.when(F.array_contains("errors", "parse_error"), F.lit("parse_error"))
        .otherwise(F.lit("schema_validation_failed")).alias("reason"),
        F.array_join("errors", "; ").alias("details"),
        F.col("folder_date").alias("run_date"),
        "content",
    )


def failed_sales_dates(verdicts: DataFrame) -> DataFrame:
    """Sales pipelines and date folders where no file was accepted."""
    sales = verdicts.filter(F.col("feed").isin(*SALES_FEEDS))
    return (sales.groupBy(F.col("feed").alias("pipeline"), F.col("folder_date").alias("run_date"))
            .agg(F.max((F.col("status") == "accepted").cast("int")).alias("_ok"))
            .filter(F.col("_ok") == 0).select("pipeline", "run_date", F.lit("failed").alias("status")))


def accepted_rows(verdicts: DataFrame, sales: DataFrame) -> DataFrame:
    """All rows of accepted sales files with their feed, snapshot date and source file."""
    ok = verdicts.filter((F.col("status") == "accepted") & F.col("feed").isin(*SALES_FEEDS)).select("file_path")
    return sales.join(ok, "file_path", "left_semi").withColumns({
        "snapshot_date": F.col("folder_date"),
        "source_file": F.col("name"),
        "feed": F.element_at(F.create_map(*[F.lit(x) for kv in SALES_FEEDS.items() for x in kv]), F.col("feed")),
    })


def accepted_sales(verdicts: DataFrame, sales: DataFrame) -> DataFrame:
    """Rows of accepted sales files, one per key: the later-received file, then the later line, wins."""
    w = Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.col("received_ts").desc(), F.col("pos").desc())
    return accepted_rows(verdicts, sales).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def keep_newest(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row per key: the later-received file, then the later line (rows carry received_ts and pos)."""
    w = Window.partitionBy(*key).orderBy(F.col("received_ts").desc(), F.col("pos").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", "received_ts", "pos")
