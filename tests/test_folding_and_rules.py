"""Folding per-key partial results, and listing every matching rule."""

from pyspark.sql import functions as F

from commispark.operators.rows import fold_by_key
from commispark.operators.rules import matching_rules, rules_array


def test_fold_keeps_every_key_once_with_its_parts(spark):
    counts = spark.createDataFrame([(202401, "A", 3), (202401, None, 1), (202402, "B", 2)],
                                   "periodo_ int, vendedor string, lines long")
    totals = spark.createDataFrame([(202401, "A", 9.5), (202403, "C", -1.25), (202401, None, 0.0)],
                                   "periodo_ int, vendedor string, amount double")
    folded = fold_by_key([counts, totals], ["periodo_", "vendedor"])
    assert folded.columns == ["periodo_", "vendedor", "lines", "amount"]
    got = sorted(folded.collect(), key=lambda r: (r[0], r[1] or ""))
    assert [tuple(r) for r in got] == [
        (202401, None, 1, 0.0), (202401, "A", 3, 9.5), (202402, "B", 2, None), (202403, "C", None, -1.25)]


def test_matching_rules_lists_all_matches_in_rule_order(spark):
    rules = spark.createDataFrame(
        [(3, "X", None), (1, None, None), (2, "X", "p"), (4, "Y", None)],
        "rule_id int, canal string, plan string")
    facts = spark.createDataFrame([(1, "X", "p"), (2, "X", None), (3, None, None), (4, "Z", "p")],
                                  "id int, canal string, plan string")
    arr = rules_array(rules, "rule_id", ["canal", "plan"])
    hits = (facts.withColumn("_rules", arr)
            .select("id", matching_rules(F.col("_rules"), {"canal": F.col("canal"), "plan": F.col("plan")})
                    ["rule_id"].alias("ids")))
    got = {r["id"]: list(r["ids"]) for r in hits.collect()}
    # The all-wildcard rule 1 matches every fact; a null fact value matches only wildcards.
    assert got == {1: [1, 2, 3], 2: [1, 3], 3: [1], 4: [1]}
