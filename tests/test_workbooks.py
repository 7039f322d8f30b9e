"""Workbook decoding on the executors: shared strings, inline strings,
numbers, booleans, cached formula values, dates in both date systems,
missing sheets, missing required columns and damaged files."""

from __future__ import annotations

import datetime as dt
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from feedprep.errors import EmptyInputError
from feedprep.sources.workbooks import (
    BLOCK_ROWS,
    DATE,
    NUMBER,
    TEXT,
    normalized_header,
    rejected_cells,
    scan_typed_sheets,
    skipped_sheets,
    workbook_files,
    workbook_folder,
)

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _book(path: str, sheets: dict[str, str], shared: list[str], date1904: bool = False) -> None:
    """Write a workbook from raw sheetData XML (made-up content for the test)."""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>'
            + "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
            + "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i}" Target="worksheets/s{i}.xml" Type="x"/>' for i in range(1, len(sheets) + 1))
            + "</Relationships>",
        )
        z.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>",
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        )
        for i, body in enumerate(sheets.values(), 1):
            z.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')


HEADER = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>'
SHARED = ["No", "Date", "Projects/Events", "Done?", "Fibre Day", "Open House"]


def test_cell_kinds_and_date_systems(spark):
    root = tempfile.mkdtemp(prefix="feedprep-test-books-")
    body = (
        HEADER
        + '<row r="2"><c r="A2"><v>1</v></c><c r="B2" s="1"><v>45292</v></c><c r="C2" t="s"><v>4</v></c><c r="D2" t="b"><v>1</v></c></row>'
        + '<row r="3"><c r="A3"><v>2.5</v></c><c r="B3" t="inlineStr"><is><t>5 - 7 Jan</t></is></c>'
        + '<c r="C3" t="str"><f>CONCAT("a","b")</f><v>ab</v></c></row>'
        + '<row r="5"><c r="B5" s="2"><v>45292.5</v></c><c r="C5" t="s"><v>5</v></c></row>'
    )
    _book(f"{root}/a.xlsx", {"2024": body}, SHARED)
    _book(f"{root}/b.xlsx", {"2024": HEADER + '<row r="2"><c r="B2" s="1"><v>43830</v></c></row>'}, SHARED, date1904=True)
    _book(f"{root}/c.xlsx", {"2024": '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'}, SHARED)
    # Made up for the test: bytes that are not a workbook.
    with open(f"{root}/d.xlsx", "wb") as f:
        f.write(b"not a zip")
    kinds = dict.fromkeys(["no", "date", "projects_events", "done"], TEXT)
    decoded = scan_typed_sheets(workbook_folder(spark, root), kinds, ["2024", "2025"], required=["date"])
    found = decoded.where("_error IS NULL").collect()
    rows = sorted((r.file_id.rsplit("/", 1)[1], r.sheet_row, r.no, r.date, r.projects_events, r.done) for r in found)
    assert rows == [
        ("a.xlsx", 2, "1", "2024-01-01 00:00:00", "Fibre Day", "TRUE"),
        ("a.xlsx", 3, "2.5", "5 - 7 Jan", "ab", None),
        ("a.xlsx", 5, None, "2024-01-01 12:00:00", "Open House", None),
        ("b.xlsx", 2, None, (dt.datetime(1904, 1, 1) + dt.timedelta(days=43830)).strftime("%Y-%m-%d %H:%M:%S"), None, None),
    ]
    rejects = sorted((r.file_id.rsplit("/", 1)[1], r._sheet, r.reason.split(":")[0]) for r in skipped_sheets(decoded).collect())
    assert rejects == [
        ("a.xlsx", "2025", "sheet not found"),
        ("b.xlsx", "2025", "sheet not found"),
        ("c.xlsx", "2024", "missing required columns"),
        ("c.xlsx", "2025", "sheet not found"),
        ("d.xlsx", None, "unreadable workbook"),
    ]


def test_normalized_header(spark):
    names = {
        "Projects/Events": "projects_events",
        " Spends (RM) ": "spends_rm",
        "Geo by City/ Area/ Town": "geo_by_city_area_town",
        "Probability 90% Date": "probability_90_date",
    }
    found = spark.createDataFrame([(n,) for n in names], "name string").select("name", normalized_header(F.col("name")))
    assert dict(found.collect()) == names


def test_long_sheets_odd_cells_and_session_zones(spark):
    """Rows of a sheet that leaves its workbook in several blocks."""
    root = tempfile.mkdtemp(prefix="feedprep-test-books-")
    last = 2 * BLOCK_ROWS + 2
    # Made up for the test: a blank first row, a repeated header, cells beyond the headers.
    body = '<row r="1"><c r="B1"/></row>' + HEADER.replace('r="1"', 'r="2"').replace("<v>3</v>", "<v>0</v>")
    body += "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c><c r="D{i}"><v>0</v></c><c r="XFD{i}"><v>9</v></c></row>' for i in range(3, last))
    # This wall-clock time does not exist in New York.
    body += f'<row r="{last}"><c r="A{last}" t="s"><v>4</v></c><c r="B{last}" s="1"><v>45361.104166666664</v></c></row>'
    _book(f"{root}/long.xlsx", {"Rows": body, "Empty": ""}, SHARED)
    files = workbook_folder(spark, root)
    decoded = scan_typed_sheets(files, {"no": NUMBER, "date": DATE, "done": TEXT}, ["Rows", "Empty"])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [tuple(r)[1:] for r in decoded.orderBy("sheet_row").collect()]
        text = scan_typed_sheets(files, {"date": TEXT}, ["Rows"]).where("date IS NOT NULL").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows[:-1] == [("Rows", i, float(i), None, None, [], None) for i in range(3, last)]
    assert rows[-1] == ("Rows", last, None, dt.datetime(2024, 3, 10, 2, 30), None, [("no", "Fibre Day")], None)
    assert [r.date for r in text] == ["2024-03-10 02:30:00"]
    lacking = scan_typed_sheets(files, {"no": NUMBER}, ["Rows", "Empty"], required=["no", "done"])
    assert sorted(tuple(r)[1:] for r in skipped_sheets(lacking).collect()) == [
        ("Empty", "missing required columns: no, done"),
        ("Rows", "missing required columns: done"),
    ]
    assert lacking.count() == 2


def test_ingest_stacks_every_kind(spark, sf001):
    from feedprep.plans import intake

    rows = intake.workbook_ingest_job(spark, sf001)
    types = dict(rows.dtypes)
    assert (types["date"], types["no"], types["funnel_create_date"]) == ("string", "double", "timestamp_ntz")
    read = rows.where("_error IS NULL")
    assert {r.kind for r in read.select("kind").distinct().collect()} == set(intake.INTAKE)
    assert read.groupBy("kind", "file_id", "_sheet", "sheet_row").count().where("count > 1").isEmpty()
    # Each file is read or reported.
    files = spark.read.parquet(f"{sf001}/workbook_files.parquet")
    assert rows.select("file_id").distinct().count() == files.count()


def test_feeds_from_workbooks(spark):
    from feedprep.plans import earned_media, events

    root = tempfile.mkdtemp(prefix="feedprep-test-books-")
    shared = ["Row ID", "Date", "Business Unit", "Title", "AD Value", "_id", "Funnel SO No", "5 - 7 Jan", "Retail", "Nov"]

    def cell(ref, i):
        return f'<c r="{ref}" t="s"><v>{i}</v></c>'

    cal = '<row r="1">' + cell("A1", 0) + cell("B1", 1) + cell("C1", 2) + "</row>"
    cal += '<row r="2"><c r="A2"><v>7</v></c>' + cell("B2", 7) + cell("C2", 8) + "</row>"
    cal += '<row r="3"><c r="A3"><v>8</v></c>' + cell("B3", 9) + "</row>"
    _book(f"{root}/calendar.xlsx", {"2022": cal, "Notes": "<row/>"}, shared)
    kinds = events.CALENDAR_KINDS | {"row_id": NUMBER}
    rows = scan_typed_sheets(workbook_folder(spark, f"{root}/calendar.xlsx"), kinds, ("2022", "2023"))
    feed = events.event_feed(events.event_calendar_dates(rows))
    got = sorted((r.row_id, r.start_date, r.end_date, r.category) for r in feed.collect())
    assert got == [
        (7, dt.date(2022, 1, 5), dt.date(2022, 1, 7), "Fibre to the Home"),
        (8, dt.date(2022, 11, 22), dt.date(2022, 11, 22), "Enterprise, Wholesale, or Public Sector"),
    ]

    cov = '<row r="1">' + cell("A1", 0) + cell("B1", 1) + cell("C1", 3) + cell("D1", 4) + "</row>"
    cov += '<row r="2"><c r="A2"><v>1</v></c><c r="B2" t="inlineStr"><is><t>2024-01-24</t></is></c>' + cell("C2", 7) + '<c r="D2"><v>12.5</v></c></row>'
    _book(f"{root}/coverage.xlsx", {"January": cov}, shared)
    kinds = earned_media.COVERAGE_KINDS | {"row_id": NUMBER}
    clips = scan_typed_sheets(workbook_folder(spark, f"{root}/coverage.xlsx"), kinds, ["January"])
    wide = earned_media.earned_media_wide(clips.drop("file_id", "sheet_row", "_rejects", "_error"))
    long = {r.metric_name: r.metric_value for r in earned_media.earned_media_long(wide).collect()}
    assert long == {"ad_value": 12.5, "pr_value": None, "audience": None}


def test_sales_export_from_workbooks(spark):
    from feedprep.plans import orders
    from feedprep.sources import collection

    root = tempfile.mkdtemp(prefix="feedprep-test-books-")
    shared = ["Funnel SO No", " Channel", "Funnel Create Date", "Funn Monthcontractperiod", "S1", " Online ", "TBC", "24 months", "Total"]

    def cell(ref, i):
        return f'<c r="{ref}" t="s"><v>{i}</v></c>'

    export = '<row r="1">' + cell("A1", 2) + cell("B1", 0) + cell("C1", 1) + cell("D1", 3) + "</row>"
    export += '<row r="2"><c r="A2" s="1"><v>44562.5</v></c>' + cell("B2", 4) + cell("C2", 5) + '<c r="D2"><v>24</v></c></row>'
    # Made up for the test: text where a date and a number belong.
    export += '<row r="3">' + cell("A3", 6) + cell("B3", 4) + cell("D3", 7) + "</row>"
    _book(f"{root}/a.xlsx", {"Export": export, "Pivot": '<row r="1">' + cell("A1", 8) + "</row>"}, shared)
    with open(f"{root}/a.xlsx", "rb") as f:
        files = [(1, f.read()), (2, b"PK made up for the test"), (3, None)]
    files = spark.createDataFrame(files, "file_id long, content binary")
    target = tempfile.mkdtemp() + "/coll"
    assert orders.refresh_from_workbooks(files, target)["rows"] == 2
    found = collection.read_collection(spark, target).orderBy("sheet_row")
    columns = ["file_id", "sheet_row", "funnel_so_no", "channel", "funnel_create_date", "funn_monthcontractperiod", "blk_state"]
    assert [tuple(r) for r in found.select(columns).collect()] == [
        (1, 2, "S1", " Online ", 1640995200000 + 43_200_000, 24.0, None),
        (1, 3, "S1", None, None, None, None),
    ]
    decoded = scan_typed_sheets(files, orders.EXPORT_KINDS)
    assert sorted(tuple(r) for r in rejected_cells(decoded).collect()) == [
        (1, "Export", 3, "funn_monthcontractperiod", "24 months"),
        (1, "Export", 3, "funnel_create_date", "TBC"),
    ]
    assert sorted(r.file_id for r in skipped_sheets(decoded).collect()) == [2, 3]
    with pytest.raises(EmptyInputError):
        orders.refresh_from_workbooks(files.where("file_id > 1"), target)
    assert collection.read_collection(spark, target).count() == 2


@pytest.mark.parametrize("module, job", [("paid_media", "paid_media"), ("earned_media", "earned_media"), ("events", "event_feed")])
def test_feeds_from_the_intake_folder(spark, sf001, module, job):
    """Every sheet row of the readable workbooks is in the feed."""
    from importlib import import_module

    plan = import_module(f"feedprep.plans.{module}")
    feed = getattr(plan, f"{job}_from_workbooks_job")(spark, sf001)
    if module == "paid_media":
        decoded = scan_typed_sheets(workbook_files(spark, sf001, "media plan"), plan.PLAN_KINDS)
        assert feed.columns == plan.FEED_SCHEMA.fieldNames()
        assert feed.count() == decoded.where("date IS NOT NULL").count() > 0
    elif module == "events":
        decoded = scan_typed_sheets(workbook_files(spark, sf001, "calendar"), plan.CALENDAR_KINDS, plan.SHEETS)
        # Cells with a date format are single days; the file's date system is already applied.
        days = decoded.where("date LIKE '____-__-__ 00:00:00'").selectExpr("file_id", "_sheet", "sheet_row", "to_date(substr(date, 1, 10)) AS day")
        found = feed.join(days, ["file_id", "_sheet", "sheet_row"])
        assert found.where("start_date = day AND end_date = day").count() == days.count() > 0
    else:
        decoded = scan_typed_sheets(workbook_files(spark, sf001, "coverage"), plan.COVERAGE_KINDS, plan.WIDE_SHEETS)
        assert feed.count() == 3 * decoded.where("_error IS NULL").count() > 0
        assert feed.select("file_id", "_sheet", "sheet_row", "metric_name").distinct().count() == feed.count()


def test_plan_rows_from_workbooks_feed(spark):
    from feedprep.plans import paid_media

    root = tempfile.mkdtemp(prefix="feedprep-test-books-")
    # Made-up agency plan sheet for the test.
    shared = ["Year", "Month", "Date", "Geo by State", "Geo by City/ Area/ Town", "Campaign", "Product", "Reach",
              "Impressions", "Spends (RM)", "Channel", "KLCC", "Raya_Sale*", "-", "12.75", "Radio"]
    header = '<row r="1">' + "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for c, i in zip("ABCDEFGHIJK", range(11))) + "</row>"
    row = (
        '<row r="2"><c r="A2"><v>2024</v></c><c r="B2" t="inlineStr"><is><t>Jan</t></is></c>'
        '<c r="C2" s="1"><v>45299</v></c><c r="D2" t="s"><v>11</v></c><c r="F2" t="s"><v>12</v></c>'
        '<c r="H2" t="s"><v>13</v></c><c r="I2" t="s"><v>14</v></c><c r="J2"><v>100.5</v></c><c r="K2" t="s"><v>15</v></c></row>'
    )
    _book(f"{root}/plan.xlsx", {"Plan": header + row}, shared)
    rows = scan_typed_sheets(workbook_folder(spark, root), paid_media.PLAN_KINDS)
    feed = paid_media.paid_media_feed(rows).collect()
    assert len(feed) == 1
    r = feed[0]
    assert (r.date, r.geography_breakdown, r.campaign, r.reach, r.impressions, r.spend, r.media_channel, r.product) == (
        dt.date(2024, 1, 7), "Kuala LumpurCC", "Raya Sale", 0, 12, 100.5, "Radio", "All Products"
    )
    assert rows.first().sheet_row == 2
