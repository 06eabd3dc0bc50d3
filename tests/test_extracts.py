"""Extracts delivered as comma-separated files."""

import pytest

from panelforge.sources.extracts import PANEL_NAMES, RAW_FIELDS, delivered_extracts


def _file(path, header, records):
    quoted = [",".join('"' + r.get(h, "").replace('"', '""') + '"' for h in header) for r in records]
    path.write_text("\n".join([",".join(h.upper() for h in header), *quoted]) + "\n")
    return str(path)


def test_fields_are_found_by_header(spark, tmp_path):
    # Made-up records: a comma, quotes, a line break, padding, leading zeros and a repeated line.
    odd = {"id": "0x1", "customer_id": "CL1", "name": 'A "B", C\nD', "age": " 007 ", "month": "NA"}
    test = _file(tmp_path / "test.csv", RAW_FIELDS[:-1], [odd, odd])
    train = _file(tmp_path / "train.csv", RAW_FIELDS[::-1], [odd | {"credit_score": "Good"}])
    got = delivered_extracts(spark, test, train)
    assert got.columns == ["src", "row_no", *PANEL_NAMES]
    rows = sorted(got.collect())
    assert [(r.src, r.row_no, r.Pontuacao_de_Credito) for r in rows] == [(0, 1, None), (0, 2, None), (1, 1, "Good")]
    assert {(r.ID, r.Id_do_Cliente, r.Nome, r.Idade, r.Mes) for r in rows} == {("0x1", "CL1", 'A "B", C\nD', " 007 ", None)}


def test_a_missing_column_is_named(spark, tmp_path):
    path = _file(tmp_path / "test.csv", RAW_FIELDS[1:-1], [])
    with pytest.raises(ValueError, match="no column id"):
        delivered_extracts(spark, path, path)


def test_record_numbers_of_split_files(spark, tmp_path):
    # Several files, each cut into many blocks that different tasks read.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    try:
        for name in ("credit_test", "credit_train"):
            (tmp_path / name).mkdir()
            for part in range(3):
                records = [{"id": f"r{part * 200 + i}", "name": "x" * (i % 40)} for i in range(200)]
                _file(tmp_path / name / f"part-{part}.csv", RAW_FIELDS[:-1] if name == "credit_test" else RAW_FIELDS[::-1], records)
        paths = [str(tmp_path / name) for name in ("credit_test", "credit_train")]
        assert spark.read.text(paths[0]).rdd.getNumPartitions() > 10
        for line_breaks in (False, True):
            got = delivered_extracts(spark, *paths, line_breaks=line_breaks).orderBy("src", "row_no").collect()
            assert [(r.src, r.row_no, r.ID) for r in got] == [(src, i + 1, f"r{i}") for src in (0, 1) for i in range(600)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
