"""The gzip CSV reader: columns bound by header name, quoting and line breaks kept."""

from __future__ import annotations

import gzip
import tempfile

import pytest
from pyspark.sql import functions as F

from trialworks.sources.tables import convert_csv_to_parquet, read_csv_columns

# A made-up loan extract: extra columns, another column order, doubled quotes,
# a quoted line break, padded and junk numbers, and a summary line at the end.
CSV_TEXT = (
    'desc,addr_state,id,loan_amnt,loan_status,int_rate,dti,fico_range_low,annual_inc,delinq_2yrs,recoveries,issue_d,grade\n'
    '"said ""hi"", then left",CA,101, 7 ,Late (16-30 days), 13.5%,10.5,700,65000.0,0.0,0.00,Dec-2018,A\n'
    '"two\nlines",NY,102,n/a,Late (31-120 days),9%,,,,1.0,,Jan-2017,B\n'
    ',,Total amount funded in policy code 1: 100,,,,,,,,,,\n'
)


def write_csv(folder: str) -> str:
    path = f"{folder}/tape.csv.gz"
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write(CSV_TEXT)
    return path


def test_columns_are_bound_by_name_and_text_is_kept(spark):
    rows = read_csv_columns(spark, write_csv(tempfile.mkdtemp(prefix="csv-"))).collect()
    assert len(rows) == 3
    first, second, footer = rows
    assert first.id == "101" and first.loan_amnt == " 7 " and first.int_rate == " 13.5%" and first.addr_state == "CA"
    assert second.loan_amnt == "n/a" and second.dti is None and second.issue_d == "Jan-2017"
    assert footer.id.startswith("Total") and footer.loan_status is None


def test_conversion_stores_parquet_once(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    out = convert_csv_to_parquet(spark, write_csv(folder), f"{folder}/parquet")
    assert out.count() == 3
    assert out.columns[:3] == ["id", "loan_amnt", "loan_status"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_gzip_file_is_parsed_by_several_tasks(spark, line_end):
    """Made-up records with quoted line breaks, lone quotes and empty lines, in two files, read a few lines at a time."""
    notes = ["plain", 'a "b", c', "one\n\ntwo", ',"\n",', '"', "", "x" * 50, "\n" * 20 + "end"]
    quoted = [f'"{n.replace(chr(34), chr(34) * 2)}"' if set(n) & set(',"\n') else n for n in notes] + ['5" pipe', '"a" b']
    folder, rows = tempfile.mkdtemp(prefix="csv-"), [(str(i), i % len(quoted)) for i in range(400)]
    for name, part in (("a", rows[:150]), ("b", rows[150:])):
        with gzip.open(f"{folder}/{name}.csv.gz", "wb") as f:
            f.write(line_end.join(["id,note,end", "", *(f"{i},{quoted[n]},z" for i, n in part), ""]).encode())
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = read_csv_columns(spark, f"{folder}/*.csv.gz", ["end", "note", "id"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    values = [n or None for n in notes] + ['5" pipe', '"a" b']
    assert sorted((int(r.id), r.note, r.end) for r in found) == [(int(i), values[n], "z") for i, n in rows]
    assert len({r.task for r in found}) > 1


def test_files_with_other_headers_are_refused(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    for name, header in (("a", "id,note"), ("b", "note,id")):
        with gzip.open(f"{folder}/{name}.csv.gz", "wt") as f:
            f.write(f"{header}\n1,2\n")
    with pytest.raises(Exception, match="header"):
        read_csv_columns(spark, f"{folder}/*.csv.gz", ["id"]).collect()
