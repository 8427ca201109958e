"""Repeated rows are told apart exactly, though only their digests are grouped."""

from __future__ import annotations

from paddock.plans import reports


def test_rows_are_grouped_by_digest_and_compared_in_every_value(spark):
    rows = spark.sql("""SELECT * FROM VALUES
        (1L, CAST(NULL AS STRING), 0.0D, array(1L, 2L), array(3L), TIMESTAMP '2024-01-01 00:00:00.000001'),
        (1L, NULL, -0.0D, array(1L, 2L), array(3L), TIMESTAMP '2024-01-01 00:00:00.000001'),
        (1L, NULL, 0.0D, array(1L, 2L), array(3L), TIMESTAMP '2024-01-01 00:00:00.000002'),
        (1L, NULL, 0.0D, array(1L), array(2L, 3L), TIMESTAMP '2024-01-01 00:00:00.000001'),
        (1L, '', 0.0D, array(1L, 2L), array(3L), TIMESTAMP '2024-01-01 00:00:00.000001'),
        (NULL, '1', 0.0D, NULL, array(3L), NULL), (NULL, '1', 0.0D, array(), array(3L), NULL) AS t(a, b, c, d, e, f)""")
    report = reports.duplicate_report({"t": rows, "none": rows.limit(0)})
    assert sorted(tuple(r) for r in report.collect()) == [("none", 0, 0, 0, 0), ("t", 7, 6, 1, 1)]
    plan = reports.duplicate_report({"t": rows})._jdf.queryExecution().executedPlan().toString()
    keys = plan.split("hashpartitioning(")[1].split(")")[0]
    assert keys.count("#") == 1
