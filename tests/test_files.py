"""File readers and writers round-trip small made-up tables."""

from __future__ import annotations

import pandas as pd

from lakeworks.sources import files


def test_delimited_inferred_and_declared(spark, tmp_path):
    p = tmp_path / "people.csv"
    # Made-up people, colon-separated with a header.
    p.write_text("firstName:lastName:salary\nAna:Ito:100\nbo:Lee:\n")
    inferred = files.read_delimited(spark, str(p), sep=":")
    assert dict(inferred.dtypes)["salary"] == "int"
    declared = files.read_delimited(spark, str(p), sep=":", schema="firstName string, lastName string, salary long")
    assert [tuple(r) for r in declared.orderBy("lastName").collect()] == [("Ana", "Ito", 100), ("bo", "Lee", None)]


def test_json_schema_reuse_and_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, ("x", 2.5), ["a"]), (2, None, [])], "id long, s struct<k:string,v:double>, t array<string>")
    out = files.write_json(df, str(tmp_path / "j"))
    ddl = files.infer_json_schema(spark, out)
    back = files.read_json(spark, out, ddl)
    assert sorted(r.id for r in back.select("id").collect()) == [1, 2]
    missing = files.read_json(spark, out, "id long, absent string")
    assert missing.filter("absent IS NULL").count() == 2


def test_inline_dimension(spark):
    dim = files.inline_dimension(spark, pd.DataFrame({"code": ["a", "b"], "label": ["A", "B"]}))
    facts = spark.createDataFrame([("a",), ("b",), ("c",)], "code string")
    got = sorted(tuple(r) for r in facts.join(dim, "code", "left").collect())
    assert got == [("a", "A"), ("b", "B"), ("c", None)]


def test_read_lines_relative_names(spark, tmp_path):
    from lakeworks.sources.landed import read_lines

    root = tmp_path / "landing"
    (root / "orders" / "2023").mkdir(parents=True)
    # Made-up landed lines.
    (root / "orders" / "2023" / "a.tsv").write_text("h1\th2\nx\ty\n")
    (root / "orders" / "b.txt").write_text("only line\n")
    got = sorted(tuple(r) for r in read_lines(spark, str(root)).collect())
    assert got == [("orders/2023/a.tsv", "h1\th2"), ("orders/2023/a.tsv", "x\ty"), ("orders/b.txt", "only line")]


def test_unify_order_files_read_from_a_folder(spark, tmp_path):
    from lakeworks.plans.orders import ORDER_FIELDS, unify_all
    from lakeworks.sources.landed import read_lines

    root = tmp_path / "landing"
    for d in ("orders/2023", "orders/2024"):
        (root / d).mkdir(parents=True)
    # Made-up orders: one tab file and one comma file, each with a header and two data lines.
    tab = ["\t".join(ORDER_FIELDS), "\t".join(["1679506031", "o1"] + [""] * 17), "\t".join(["1679506032", "o2"] + ["null"] * 17)]
    (root / "orders/2023/orders-s000.tsv").write_text("\n".join(tab) + "\n")
    camel = "submittedAt,orderId," + ",".join(f"f{i}" for i in range(17))
    comma = [camel, "1730502655,o3," + ",".join(['"a, b"'] + ["x"] * 16), "1730502656,o4"]
    (root / "orders/2024/orders-s000.csv").write_text("\n".join(comma) + "\n")
    got = sorted((r.order_id, r.customer_id, r.ingest_file_name) for r in unify_all(read_lines(spark, str(root))).collect())
    assert got == [("o1", None, "orders/2023/orders-s000.tsv"), ("o2", None, "orders/2023/orders-s000.tsv"),
                   ("o3", "a, b", "orders/2024/orders-s000.csv"), ("o4", None, "orders/2024/orders-s000.csv")]
