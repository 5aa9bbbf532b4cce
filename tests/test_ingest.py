"""File verdicts and parsed sales values agree with a plain Python reading of the same bytes."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from decimal import Decimal, InvalidOperation

from pyspark.sql import functions as F

from ledgerlake.operators import ingest as I

SALES_HEADER_FULL = "Entity=DocEntry=DocNum=DocDate=DocType=LineNum=CardCode=ItemCode=Dscription=Quantity=Net Revenue=SlpCode=UpdateDate="
SALES_HEADER_DAILY = ("Entity,DocEntry,DocNum,DocDate,DocType,Line_ID,Card Code,Item Code,Description,Quantity,"
                      "Net Revenue,SlpCode,UpdateDate")


def _files():
    """Made-up delivered files for the test: every dialect and every kind of defect."""
    t = dt.datetime(2026, 2, 1, 6)
    full_row = "NORDA=7=2007=03.01.2026 00:00:00=Invoice=1=100000001=01000001=Crème 50 ml=1.234,50=2.469,00=3=04.01.2026 10:00:00="
    return [
        ("m1", t, "sales_full/2026-02-01/NORDA_2026_sales_extract_1.csv",
         ("﻿" + SALES_HEADER_FULL + "\r\n" + full_row + "\r\n").encode("utf-8")),
        ("m2", t, "sales_full/2026-02-01/BRITA_2026_sales_extract_2.csv",
         (SALES_HEADER_FULL + "\n" + full_row.replace("NORDA", "BRITA") + "\n").encode("latin-1")),
        ("m3", t, "sales_daily/2026-02-01/daily_3.csv",
         (SALES_HEADER_DAILY + "\n"
          '"AMERA","9","2009","2026-01-05","Invoice","2","200000001","01000002","Gel ""Pro"", 30 ml","2.000000","17.500000","4","2026-01-06"\n'
          '"AMERA","10","2010","not a date","Invoice","1","200000001","01000002","x","1","1","4","2026-01-06"\n').encode()),
        ("m4", t, "sales_daily/2026-02-01/daily_4.csv", b""),
        ("m5", t, "sales_daily/2026-02-01/daily_5.csv", (SALES_HEADER_DAILY + "\r\n").encode()),
        ("m6", t, "sales_daily/2026-02-01/daily_6.csv", b"Entity,DocEntry\n\"NORDA\",\"1\"\n"),
        ("m7", t, "dim_tables/2026-02-01/customer_master_7.csv", b'"Entity","CardName"\n"NORDA","A"\n'),
        ("m8", t, "dim_tables/2026-02-01/SALESPERSON_8.csv", b'"Entity","SlpCode","SlpName"\n"NORDA","","Ann"\n"NORDA","2","Bo"\n'),
        ("m9", t, "dim_tables/2026-02-01/misc_9.csv", b"single column only\n"),
        ("m9", t + dt.timedelta(hours=1), "dim_tables/2026-02-01/misc_9.csv", b"single column only\n"),
    ]


def _py_decode(b: bytes) -> str:
    try:
        s = b.decode("utf-8")
        return s[1:] if s.startswith("﻿") else s
    except UnicodeDecodeError:
        return b.decode("latin-1")


def _py_fields(line: str, sep: str) -> list[str]:
    s = re.escape(sep)
    raw = re.findall(f'(?:^|{s})("(?:[^"]|"")*"|[^{s}"]*)', line)
    if raw and raw[-1] == "":
        raw = raw[:-1]
    return [(f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == f[-1] == '"' else f).strip() for f in raw]


def _py_verdict(path: str, content: bytes):
    lines = re.split(r"\r?\n", _py_decode(content))
    sep = next((c for c in I.SEPARATORS if len(_py_fields(lines[0], c)) > 1), None)
    if sep is None:
        return "rejected", ["parse_error"], [], 0
    header = _py_fields(lines[0], sep)
    data = [_py_fields(x, sep) for x in lines[1:] if x != ""]
    errors = []
    if path.startswith("sales_"):
        canon = [I.SALES_HEADERS.get(h, h) for h in header]
        required, check = I.SALES_COLUMNS, I.SALES_NOT_NULL
        full = path.startswith("sales_full")
    else:
        canon = header
        name = path.rsplit("/", 1)[1].lower()
        required = next((cols for w, cols in I.DIMENSION_REQUIRED.items() if w in name), [])
        check, full = required, None
    if any(c not in canon for c in required):
        errors.append("missing_required_columns")
    else:
        for c in check:
            i = canon.index(c)
            n = sum(1 for r in data if _py_value(c, r[i] if i < len(r) else "", full) is None)
            if n:
                errors.append(f"null_in_required_column:{c}:{n}")
    return ("rejected" if errors else "accepted"), sorted(errors), ([] if data else ["empty_dataframe"]), len(data)


def _py_value(col: str, v: str, full):
    if v == "":
        return None
    if full is None or col in ("entity",):
        return v
    if col in ("doc_entry", "line_num"):
        return int(v) if re.fullmatch(r"[+-]?\d+", v) else None
    if col == "doc_date":
        try:
            return (dt.datetime.strptime(v, "%d.%m.%Y %H:%M:%S").date() if full
                    else dt.date.fromisoformat(v) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", v) else None)
        except ValueError:
            return None
    if col == "net_revenue":
        try:
            return Decimal(v.replace(".", "").replace(",", ".") if full else v)
        except InvalidOperation:
            return None
    return v


def test_verdicts_match_plain_python(spark):
    rows = _files()
    df = spark.createDataFrame(rows, "message_id string, received_ts timestamp_ntz, file_path string, content binary")
    verdicts, _ = I.validate_files(I.distinct_files(df))
    got = {r.file_path: (r.status, list(r.errors), list(r.warnings), r.rows) for r in verdicts.collect()}
    want = {p: _py_verdict(p, c) for _, _, p, c in rows}
    assert got == want


def test_sales_values_parse_both_dialects(spark):
    df = spark.createDataFrame(_files()[:3], "message_id string, received_ts timestamp_ntz, file_path string, content binary")
    verdicts, sales = I.validate_files(I.distinct_files(df))
    got = {(r.entity, r.doc_entry): (r.doc_date, r.quantity, r.net_revenue, r.description, r.update_date)
           for r in sales.collect()}
    assert got[("NORDA", 7)] == (dt.date(2026, 1, 3), Decimal("1234.5"), Decimal("2469"), "Crème 50 ml", dt.date(2026, 1, 4))
    assert got[("BRITA", 7)][3] == "Crème 50 ml"
    assert got[("AMERA", 9)][3] == 'Gel "Pro", 30 ml'
    assert got[("AMERA", 10)][0] is None
    accepted = I.accepted_sales(verdicts, sales)
    assert {r.entity for r in accepted.select("entity").distinct().collect()} == {"NORDA", "BRITA"}
    assert accepted.filter(F.col("feed") == "full").count() == 2


def test_columns_far_to_the_right_are_read(spark):
    # A made-up file with 100 further columns before the required ones.
    more = ",".join(f"x{k}" for k in range(100))
    content = f"{more},Entity,CardCode\n{more},NORDA,7\n{more},NORDA,\n".encode()
    row = ("m1", dt.datetime(2026, 2, 1, 6), "dim_tables/2026-02-01/customer_1.csv", content)
    files = I.distinct_files(spark.createDataFrame([row], "message_id string, received_ts timestamp_ntz, file_path string, content binary"))
    assert I.validate_files(files)[0].first().errors == ["null_in_required_column:CardCode:1"]
    assert {r.code for r in I.file_lines(files)[1].select(I.field("CardCode").alias("code")).collect()} == {"7", None}


def test_fields_equal_the_csv_module(spark):
    import csv

    # Made-up lines: empty first and last fields, a short line, a long quoted field.
    lines = [",a,b", "a,b,", "a", '"x, ""y""",2', '"' + "long " * 20_000 + '",z', "a,,c"]
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(I.split_fields(F.col("line"), ",", 64).alias("f")).collect()
    for line, row in zip(lines, got):
        want = [v.strip() or None for v in next(csv.reader([line]))]
        while want and want[-1] is None:
            want.pop()
        assert row.f == want


def test_second_run_keeps_rows_of_the_first(spark, tmp_path):
    from ledgerlake.plans.ingest import ingest_sales_extracts

    path, schema = str(tmp_path / "data"), "message_id string, received_ts timestamp_ntz, file_path string, content binary"
    first, other = _files()[0], list(_files()[0])
    other[0], other[1], other[2] = "another", other[1] + dt.timedelta(hours=1), other[2].replace(".", "_b.", 1)
    other[3] = other[3].replace(b"=7=", b"=8=")  # the same extract with another document
    assert other[3] != first[3]
    root, counts = str(tmp_path / "root"), []
    for files in ([first], [first, tuple(other)], [first, tuple(other)]):
        spark.createDataFrame(files, schema).write.mode("overwrite").parquet(f"{path}/delivered_files.parquet")
        counts.append(ingest_sales_extracts(spark, path, root).count())
    assert 0 < counts[0] < counts[1] == counts[2]


def test_line_breaks_in_quoted_fields_read_as_the_csv_module_reads_them(spark):
    """Made-up files with line breaks, separators and doubled quotes inside fields, and quotes inside plain ones."""
    bodies = {
        ",": '"a","b\nc, ""d""\r\n\r\ne","1"\r\n"f","g","2"\r\n\r\nh,5" tube,3\r\n,"\n",4\n"last","no end",5',
        ";": 'x;"one;\ntwo";6\r\ny;z;7\r\n',
        "=": '"=a"=u\n=r s=8\n"long ' + "line\n" * 20_000 + '"=t=9\n',
    }
    files = [(f"m{k}", dt.datetime(2026, 2, 1), f"dim_tables/2026-02-01/f{k}.csv", f"A{sep}B{sep}C\n{body}".encode()) for k, (sep, body) in enumerate(bodies.items())]
    df = spark.createDataFrame(files, "message_id string, received_ts timestamp_ntz, file_path string, content binary")
    _, lines = I.file_lines(df)
    got: dict[str, list] = {}
    for row in sorted(lines.select("name", "pos", "fields").collect()):
        got.setdefault(row["name"], []).append([f or "" for f in row["fields"]])
    expected = {f"f{k}.csv": [[f.strip() for f in row] for row in csv.reader(io.StringIO(body, newline=""), delimiter=sep) if row]
                for k, (sep, body) in enumerate(bodies.items())}
    assert got == expected
