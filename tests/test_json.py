import os

from contrail.sources import json_lines
from contrail.sources.csv import read_csv


def test_json_inferred_and_declared(spark, tmp_dir):
    # made-up people, one with a mistyped age and one with no fields at all
    path = os.path.join(tmp_dir, "people.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"name": "Zoë ", "age": 30}\n{"age": "abc", "name": "Ann"}\n{}\n{"name": "美咲"}\n')
    inferred = json_lines.read_people(spark, path)
    # a string in the age field makes inference choose text
    assert inferred.columns == ["age", "name"]
    declared = json_lines.read_people(spark, path, declared=True)
    assert declared.schema.simpleString() == "struct<age:int,name:string>"
    rows = [tuple(r) for r in declared.collect()]
    assert rows == [(30, "Zoë "), (None, "Ann"), (None, None), (None, "美咲")]


def test_json_whole_numbers_infer_as_bigint(spark, tmp_dir):
    path = os.path.join(tmp_dir, "n.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"name": "a", "age": 1}\n{"age": 40}\n')
    assert json_lines.read_people(spark, path).schema.simpleString() == "struct<age:bigint,name:string>"


def test_csv_infers_types_and_reads_empty_fields_as_null(spark, tmp_dir):
    # made-up sales rows; one amount starts with a space, one name is missing
    path = os.path.join(tmp_dir, "sales.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Company,Person,Sales\nGOOG,Sam,200\nGOOG,, 120\nMSFT,Tina,600\n")
    df = read_csv(spark, path)
    assert df.schema.simpleString() == "struct<Company:string,Person:string,Sales:double>"
    assert [tuple(r) for r in df.collect()] == [("GOOG", "Sam", 200.0), ("GOOG", None, 120.0), ("MSFT", "Tina", 600.0)]
