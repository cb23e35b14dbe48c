import datetime as dt

from voltlens.sources import untyped

# Made-up fields, one column for each thing that a file may hold.
FIELDS = """whole,decimal,day,moment,code,comma,padded,mixed,big,empty,text
-5,1.5e3,2019-02-28,2019-02-28 13:05:00,00501,"1,234", 7,2019-02-28,9223372036854775807,,"say ""hi"", twice
and on a new line "
0,-2,2020-02-29,2019-02-28 13:05:00.25,1,5,8,2019-02-28 00:00:00,9223372036854775808,"",x
,NaN,,,2,,9,,1,,
"""


def test_types_are_found_from_all_fields_and_nothing_is_lost(spark, scratch_dir):
    with open(f"{scratch_dir}/any.csv", "w") as file:
        file.write(FIELDS)
    report = untyped.load_typed(spark, f"{scratch_dir}/any.csv", f"{scratch_dir}/typed").collect()
    assert [r.position for r in report] == list(range(1, 12))
    assert {r.column_name: (r.data_type, r.missing) for r in report} == {
        "whole": ("bigint", 1),
        "decimal": ("double", 0),
        "day": ("date", 1),
        "moment": ("timestamp", 1),
        "code": ("string", 0),
        "comma": ("string", 1),
        "padded": ("string", 0),
        "mixed": ("string", 1),
        "big": ("double", 0),
        "empty": ("string", 3),
        "text": ("string", 1),
    }
    rows = {r.code: r for r in spark.read.parquet(f"{scratch_dir}/typed").collect()}
    first = rows["00501"]
    assert (first.whole, first.decimal, first.day) == (-5, 1500.0, dt.date(2019, 2, 28))
    assert (first.comma, first.padded, first.text) == ("1,234", " 7", 'say "hi", twice\nand on a new line ')
    assert rows["1"].moment == dt.datetime(2019, 2, 28, 13, 5, 0, 250000)
    assert rows["2"].whole is None and rows["2"].text is None


def test_impossible_dates_and_headers_alone_are_text(spark, scratch_dir):
    for name, text in {"dates": "d,t\n2019-02-30,2019-02-28 25:00:00\n", "header": "a,b c\n"}.items():
        with open(f"{scratch_dir}/{name}.csv", "w") as file:
            file.write(text)
    files = {name: f"{scratch_dir}/{name}.csv" for name in ("dates", "header")}
    report = untyped.load_files(spark, files, f"{scratch_dir}/typed")
    assert {tuple(r)[:2] + tuple(r)[3:] for r in report.collect()} == {
        ("dates", "d", "string", 0),
        ("dates", "t", "string", 0),
        ("header", "a", "string", 0),
        ("header", "b c", "string", 0),
    }


def test_a_field_is_matched_once(spark):
    """Type and number of empty fields of a column come from one match of each field."""
    texts = spark.createDataFrame([("1", None), ("", "x"), ("2.5", "")], "a string, b string")
    found = untyped.describe_fields(texts)
    assert {tuple(r) for r in found.collect()} == {("a", 1, "double", 1), ("b", 2, "string", 2)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    (aggregate,) = [line for line in plan.splitlines() if "Aggregate" in line]
    assert "RLIKE" in plan and "RLIKE" not in aggregate
