"""Plan workbooks read from .xlsx files into plan rows, then conformed."""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import functions as F

from adrecon.plans import conform
from adrecon.session import write_table
from adrecon.sources.workbooks import read_plan_workbooks

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _sheet(rows):
    body = []
    for r, cells in rows:
        cs = "".join(cells)
        body.append(f'<row r="{r}">{cs}</row>')
    return f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>'


def _write_workbook(path):
    """A made-up two-sheet plan workbook, written by hand for the test."""
    shared = ["Date", "Code PM", "2030", "TBC"]
    sst = f'<sst xmlns="{_MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    styles = (f'<styleSheet xmlns="{_MAIN}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'
              "</styleSheet>")
    sheet1 = _sheet([
        (1, ['<c r="A1" t="s"><v>0</v></c>', '<c r="B1" t="s"><v>1</v></c>']),
        (2, ['<c r="A2" s="1"><v>46086</v></c>', '<c r="B2" t="s"><v>2</v></c>']),
        (3, ['<c r="A3" t="inlineStr"><is><t>05/03/2026</t></is></c>', '<c r="B3"><v>730</v></c>']),
        (4, ['<c r="A4" t="s"><v>3</v></c>', '<c r="B4"><v>2100</v></c>']),
    ])
    sheet2 = _sheet([(2, ['<c r="A2" t="inlineStr"><is><t>2026-03-06</t></is></c>',
                          '<c r="B2" t="inlineStr"><is><t>20h30</t></is></c>'])])
    book = (f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>'
            '<sheet name="PM Acme 2M" sheetId="1" r:id="rId1"/>'
            '<sheet name="Acme Al Aoula TV" sheetId="2" r:id="rId2"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{_REL}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{_REL}/worksheet" Target="worksheets/sheet2.xml"/></Relationships>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)


def test_workbook_rows_and_conform(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "plans")
    os.makedirs(folder)
    _write_workbook(os.path.join(folder, "plan_acme_2026.xlsx"))
    cells = read_plan_workbooks(spark, folder)
    rows = {(r.sheet_name, r.row_no): r for r in cells.collect()}
    assert len(rows) == 5
    assert rows[("PM Acme 2M", 2)].date_raw == "2026-03-05 00:00:00"
    assert rows[("PM Acme 2M", 3)].plan_code == "730"
    assert rows[("Acme Al Aoula TV", 2)].plan_code == "20h30"
    assert len({r.slot_id for r in rows.values()}) == 5
    again = {(r.sheet_name, r.row_no): r.slot_id for r in read_plan_workbooks(spark, folder).collect()}
    assert again == {k: r.slot_id for k, r in rows.items()}
    vocab = spark.createDataFrame([("2M",), ("MBC5",), ("ALAOULA",)], "channel_key string")
    plan = conform.conform_plan(cells, vocab, persist=False)
    got = sorted((r.brand_key, r.channel_key, str(r.date), r.plan_minute) for r in plan.collect())
    assert got == [("ACME", "2M", "2026-03-05", 450), ("ACME", "2M", "2026-03-05", 1230),
                   ("ACME", "ALAOULA", "2026-03-06", 1230)]
    rejects = conform.plan_rejects(cells).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in rejects} == {"header": 1, "bad_date": 1}


def test_spend_csv_reads_as_text_and_conforms(spark, scratch_dir):
    from adrecon.plans.review import SpendReview, conform_spend
    from adrecon.sources.tables import read_spend_csv

    path = os.path.join(scratch_dir, "spend.csv")
    with open(path, "w", encoding="utf-8") as f:
        # made-up spend extract for the test, amounts as exported text
        f.write("Secteur,SousSecteur,Anp,moisp,media,supportp,Marque,Tarif HT\n")
        f.write("BOISSONS,EAUX,2025,3,TV,2M,A, 1200.50 \n")
        f.write("BOISSONS,EAUX,2025,4,TV,2M,A,\"1,5\"\n")
        f.write("BOISSONS,EAUX,x,4,TV,2M,B,10\n")
    raw = read_spend_csv(spark, path)
    rows = conform_spend(raw).collect()
    assert [float(r.spend) for r in rows] == [1200.5, 0.0, 10.0]
    assert rows[2].year is None
    totals = SpendReview(conform_spend(raw)).total_by_year.collect()
    assert [(r.sector, r.year, float(r.total)) for r in totals] == [("BOISSONS", 2025, 1200.5)]


def test_report_written_by_partition_in_seq_order(spark, tiny):
    import glob

    import pyarrow.parquet as pq

    from adrecon.jobs import reconciliation as R
    from adrecon.plans.reconcile import REPORT_COLUMNS
    from adrecon.session import work_dir

    r = R.reconciliation(spark, tiny, "A")
    path = work_dir(spark, "report-test")
    back = R.write_report(spark, r.report, path, REPORT_COLUMNS)
    assert back.columns == REPORT_COLUMNS
    assert back.count() == r.report.count()
    parts = [d for d in glob.glob(os.path.join(path, "client_folder=*", "channel_key_folder=*")) if os.path.isdir(d)]
    assert parts
    for d in parts:
        seqs = []
        for f in sorted(glob.glob(os.path.join(d, "*.parquet"))):
            seqs.extend(pq.ParquetFile(f).read(columns=["seq"]).column("seq").to_pylist())
        assert seqs == sorted(seqs)
    # a rerun for one client replaces that client's partitions only
    one = back.select("client").where(F.col("client").isNotNull()).first()["client"]
    R.write_report(spark, r.report.where(F.col("client") == one), path, REPORT_COLUMNS)
    assert spark.read.parquet(path).count() == r.report.count()


def test_blank_and_null_names_are_written_apart(spark, scratch_dir):
    from adrecon.session import write_by_folder

    # Made-up names: null, empty, blank, and ones that look like folder names.
    rows = [(c, k, i) for i, (c, k) in enumerate([(None, "2M"), ("", "2M"), (" ", ""), ("none", None), ("_none", None), (None, None)])]
    path = os.path.join(scratch_dir, "report")
    write_by_folder(spark.createDataFrame(rows, "client string, channel_key string, seq int"), path, ["client", "channel_key"])
    back = spark.read.parquet(path).select("client", "channel_key", "seq")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_a_new_table_is_written_at_once_and_an_old_one_by_partition(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    write_table(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), path, ["k"])
    # Spark leaves its mark of success in the table's own folder only if it didn't replace partitions one by one.
    assert os.path.exists(os.path.join(path, "_SUCCESS"))
    write_table(spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int"), path, ["k"])
    assert sorted(map(tuple, spark.read.parquet(path).select("k", "v").collect())) == [("a", 1), ("b", 3), ("c", 4)]


def test_new_table_has_one_file_a_folder_and_usual_folder_names(spark, scratch_dir):
    """Nothing but its rows is written for a folder, and Spark finds the same folders to replace later."""
    from adrecon.session import read_by_folder, write_by_folder, write_table

    clients = ["Café 50%", "a/b:c", "l'Eau = \"x\"?", "tab\there", "[z]{y}^\\*#", " ", "", None]
    rows = spark.createDataFrame([(c, k, i) for c in clients for k in ("2M", None) for i in range(3)], "client string, channel_key string, seq int")
    new, usual = os.path.join(scratch_dir, "new"), os.path.join(scratch_dir, "usual")
    write_by_folder(rows.repartition(1), new, ["client", "channel_key"], ("seq",))
    name = lambda k: F.coalesce(F.concat(F.lit("_"), F.col(k)), F.lit("none")).alias(f"{k}_folder")
    write_table(rows.select("*", name("client"), name("channel_key")), usual, ["client_folder", "channel_key_folder"])

    def folders(path):
        return {os.path.relpath(d, path): files for d, _, files in os.walk(path) if "channel_key_folder=" in d}

    assert folders(new).keys() == folders(usual).keys()
    assert {len(files) for files in folders(new).values()} == {1}
    assert sorted(map(str, read_by_folder(spark, new, rows.schema).select(*rows.columns).collect())) == sorted(map(str, rows.collect()))

    write_by_folder(rows.where("client = 'a/b:c' and seq = 1"), new, ["client", "channel_key"], ("seq",))
    left = read_by_folder(spark, new, rows.schema)
    assert left.count() == rows.count() - 4 and left.where("client = 'a/b:c'").count() == 2


def test_new_table_without_rows(spark, scratch_dir):
    from adrecon.session import read_by_folder, write_by_folder

    rows = spark.createDataFrame([], "client string, seq int")
    write_by_folder(rows, os.path.join(scratch_dir, "none", "yet"), ["client"])
    assert read_by_folder(spark, os.path.join(scratch_dir, "none", "yet"), rows.schema).count() == 0


def test_log_exports_are_parsed_once(spark, scratch_dir):
    """What reads the loaded log reads typed rows, not the text again.  The export is made up for the test."""
    from adrecon.sources.exports import load_log_exports

    with open(os.path.join(scratch_dir, "log.csv"), "w") as out:
        out.write("row_id,datep,supportp,heurep,marque\n1,05/03/2026,2M,20:30,Abc\n2,NC,2M,21:30,Abc\n")
    log = load_log_exports(spark, scratch_dir, os.path.join(scratch_dir, "..", os.path.basename(scratch_dir) + "-unreadable"))
    assert [(r["row_id"], str(r["datep"])) for r in log.orderBy("row_id").collect()] == [(1, "2026-03-05"), (2, "None")]
    assert all(f.endswith(".parquet") for f in log.inputFiles())
