"""Reading CSV export files from their physical lines."""

from __future__ import annotations

import csv
import random
from pathlib import Path

from funnelcast.sources import csv_lines
from funnelcast.sources.csv_lines import read_event_csv_lines, read_events_csv
from funnelcast.sources.tables import read_table

COLUMNS = ["event_id", "user_id", "event_type", "created_at", "device", "city", "source"]


def lines_frame(spark, files: dict[str, list[str]]):
    rows = []
    line_id = 0
    for name, lines in files.items():
        for no, text in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, name, no, text))
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def brute_force(pdf) -> list[tuple]:
    """Parse each file with Python's csv module, joining physical lines as the files hold them."""
    out = []
    for name, g in pdf.sort_values(["file_name", "line_no"]).groupby("file_name"):
        recs, cur = [], None
        for r in g.itertuples():
            t = r.line[:-1] if r.line.endswith("\r") else r.line
            if r.line_no == 1 and t.startswith("﻿"):
                t = t[1:]
            if cur is None:
                if t == "":
                    continue
                cur = [r.line_no, t]
            else:
                cur[1] += "\n" + t
            if cur[1].count('"') % 2 == 0:
                recs.append(cur)
                cur = None
        if cur is not None:
            recs.append(cur)
        header = next(csv.reader([recs[0][1]]))
        for no, text in recs[1:]:
            fields = next(csv.reader([text]))
            named = {}
            for i, h in enumerate(header):
                named.setdefault(h, fields[i] if i < len(fields) else "")
            out.append((name, no, *[named.get(c, "") for c in COLUMNS]))
    return sorted(out)


def test_matches_python_csv_on_landed_files(spark, sf001):
    lines = read_table(spark, sf001, "event_csv_lines")
    got = sorted(tuple(r) for r in read_event_csv_lines(lines).collect())
    assert got == brute_force(lines.toPandas())


def test_odd_files(spark, odd):
    lines = read_table(spark, odd, "event_csv_lines")
    got = sorted(tuple(r) for r in read_event_csv_lines(lines).collect())
    assert got == brute_force(lines.toPandas())


def test_header_binding_and_dirty_records(spark):
    # Made-up export files exercising the parsing rules.
    files = {
        "a.csv": [
            "﻿source,event_id,app_version,user_id,event_type,created_at,device,city\r",
            'organic,e1,3.1,U1,signup,2024-01-01 00:00:00,mobile,"Springs, North"\r',
            'email,e2,3.1,U2,job_view,2024-01-02 00:00:00,desktop,"He said ""hi""\r',
            'and left"\r',
            "referral,e3,3.1,U3,job_apply\r",
            "\r",
        ],
        "b.csv": [
            "event_id,user_id,event_type,created_at,device,city,source",
            "e4,U4,signup,2024-01-03 00:00:00,tablet,, Paid_Ad ,extra",
            "",
            "e5,U5,,2024-01-04,,Town,organic",
        ],
    }
    got = sorted(tuple(r) for r in read_event_csv_lines(lines_frame(spark, files)).collect())
    assert got == [
        ("a.csv", 2, "e1", "U1", "signup", "2024-01-01 00:00:00", "mobile", "Springs, North", "organic"),
        ("a.csv", 3, "e2", "U2", "job_view", "2024-01-02 00:00:00", "desktop", 'He said "hi"\nand left', "email"),
        ("a.csv", 5, "e3", "U3", "job_apply", "", "", "", "referral"),
        ("b.csv", 2, "e4", "U4", "signup", "2024-01-03 00:00:00", "tablet", "", " Paid_Ad "),
        ("b.csv", 4, "e5", "U5", "", "2024-01-04", "", "Town", "organic"),
    ]


def test_very_long_field(spark):
    long_city = "Ã" * 20000
    files = {"c.csv": ["event_id,city", f'e1,"{long_city}"', f"e2,{long_city}"]}
    got = {r["event_id"]: r["city"] for r in read_event_csv_lines(lines_frame(spark, files)).collect()}
    assert got == {"e1": long_city, "e2": long_city}


def test_reading_real_files_equals_reading_their_lines(spark, sf001, scratch):
    lines = read_table(spark, sf001, "event_csv_lines").toPandas().sort_values(["file_name", "line_no"])
    for name, g in lines.groupby("file_name"):
        target = Path(scratch) / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes("\n".join(g["line"]).encode("utf-8"))
    from_files = read_events_csv(spark, f"{scratch}/landing/*/*.csv")
    got = sorted((r["file_name"].split(f"{scratch}/", 1)[1], *tuple(r)[1:]) for r in from_files.collect())
    want = sorted(tuple(r) for r in read_event_csv_lines(read_table(spark, sf001, "event_csv_lines")).collect())
    assert got == want


def test_files_split_into_many_blocks_keep_line_numbers(spark, sf001, scratch):
    lines = read_table(spark, sf001, "event_csv_lines").toPandas().sort_values(["file_name", "line_no"])
    for name, g in lines.groupby("file_name"):
        target = Path(scratch) / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes("\n".join(g["line"]).encode("utf-8"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        from_files = read_events_csv(spark, f"{scratch}/landing/*/*.csv")
        got = sorted((r["file_name"].split(f"{scratch}/", 1)[1], *tuple(r)[1:]) for r in from_files.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted(tuple(r) for r in read_event_csv_lines(read_table(spark, sf001, "event_csv_lines")).collect())
    assert got == want


def _parsed(spark, *texts):
    """Records of one made-up file with two columns."""
    rows = [("f", i + 1, t) for i, t in enumerate(["event_id,city", *texts])]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    out = read_event_csv_lines(lines).orderBy("line_no").collect()
    return [(r.line_no, r.event_id, r.city) for r in out]


def test_a_quote_inside_a_field_is_text(spark):
    assert _parsed(spark, 'e1,5" road', "e2,x", 'e3,"a') == [(2, "e1", '5" road'), (3, "e2", "x"), (4, "e3", '"a')]


def test_a_quoted_line_break_joins_lines(spark):
    assert _parsed(spark, 'e1,"a', '5"" b', 'c"', 'e2,"q""r"', "e3,z") == [(2, "e1", 'a\n5" b\nc'), (5, "e2", 'q"r'), (6, "e3", "z")]


def test_text_after_a_closing_quote_stays_in_the_field(spark):
    assert _parsed(spark, '"u,1"x,t', '"a""b,c"",d"e"f,"g,h" ') == [(2, "u,1x", "t"), (3, 'a"b,c",de"f', "g,h ")]


def test_records_do_not_depend_on_chunks(spark, monkeypatch):
    rng = random.Random(8)
    made_up = ['a,b', '"x', 'y"', 'y",z', '"p,q",r', '"s""', '', '5" k,l', '"m"n', ',"', '""', '"","t']
    files = {f"{i}.csv": ["event_id,city", *(rng.choice(made_up) for _ in range(40))] for i in range(12)}
    lines = lines_frame(spark, files)
    monkeypatch.setattr(csv_lines, "CHUNK_LINES", 10**6)
    want = sorted(tuple(r) for r in read_event_csv_lines(lines).collect())
    # Chunks of every size, down to single lines, give the same records.
    for size in (1, 3, 7):
        monkeypatch.setattr(csv_lines, "CHUNK_LINES", size)
        assert sorted(tuple(r) for r in read_event_csv_lines(lines).collect()) == want
    expected = []
    for name, texts in files.items():
        record, start = None, 0
        for no, text in enumerate(texts, 1):
            if record is None:
                if text == "":
                    continue
                record, start = text, no
            else:
                record += "\n" + text
            if closed(record):
                expected.append((name, start))
                record = None
        if record is not None:
            expected.append((name, start))
    assert [(r[0], r[1]) for r in want] == sorted(x for x in expected if x[1] > 1)


def closed(record):
    """Whether no quoted field is open at the end of a record, read character by character."""
    inside, at_start, i = False, True, 0
    while i < len(record):
        c = record[i]
        if inside:
            if c == '"' and record[i + 1 : i + 2] == '"':
                i += 1
            elif c == '"':
                inside = False
        elif c == '"' and at_start:
            inside = True
        at_start = not inside and c == ","
        i += 1
    return not inside
