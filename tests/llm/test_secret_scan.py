"""The secret ledger. All passwords, keys and tokens are made up for the tests."""

from clickgraph.llm.secret_scan import RULES, Rule, SecretLedger, count_spans, find_secrets, find_spans, written_spans
from clickgraph.session import new_path
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, blob int, spans string"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], SCHEMA)


def scanned(ledger):
    """How many texts each scan rule was applied to, over all scans."""
    return {r["rule"]: r["count"] for r in ledger.table().select(F.explode("rules").alias("rule")).groupBy("rule").count().collect()}


def test_rules():
    assign, access, hexadecimal = RULES[:3]
    assert find_spans('a Password : "hunter22" b', assign) == [(2, 22)]
    assert find_spans("token=abc", assign) == []
    # A match that is too short still takes its characters.
    assert find_spans("token:token:abcdef", assign) == []
    # The Kelvin sign is no letter k.
    assert find_spans("to\u212aen=abcdefgh", assign) == []
    assert find_spans("é AKIA" + "A1" * 8 + ".", access) == [(2, 22)]
    assert find_spans("AKIA" + "A" * 15, access) == []
    assert find_spans("x" + "0f" * 12 + "g" + "a" * 23, hexadecimal) == [(1, 25)]


def test_findings_reach_every_copy(spark):
    secret = "é my secret = " + "ab" * 12
    rows = find_secrets(
        docs(spark, [(1, secret), (2, secret), (2, secret), (None, secret), (3, None), (4, ""), (5, "x " * 100_000 + secret)]),
        SecretLedger(spark, new_path(spark, "ledger")),
    )
    found = {(r[0], r[1], r[2]) for r in rows.select("doc_id", written_spans(F.col("spans")), count_spans(F.col("spans"), "hex")).collect()}
    near, far = "assign:5:38,hex:14:38", "assign:200005:200038,hex:200014:200038"
    assert rows.count() == 7 and found == {(1, near, 1), (2, near, 1), (None, near, 1), (3, "", 0), (4, "", 0), (5, far, 1)}


def test_only_unseen_pairs_are_scanned(spark):
    ledger = SecretLedger(spark, new_path(spark, "ledger"))
    one, two = Rule("pin", 1, "pin[0-9]+"), Rule("key", 1, "key[0-9]+")
    find_secrets(docs(spark, [(1, "pin1 key1"), (2, "pin2"), (3, "pin2")]), ledger, rules=(one, two))
    assert scanned(ledger) == {"pin@1": 2, "key@1": 2}
    later = docs(spark, [(1, "pin1 key1"), (4, "key3")])
    find_secrets(later, ledger, rules=(one, two))
    assert scanned(ledger) == {"pin@1": 3, "key@1": 3}
    changed = Rule("pin", 2, "pi")
    rows = find_secrets(later, ledger, rules=(changed, two)).select("doc_id", written_spans(F.col("spans")).alias("s")).collect()
    assert scanned(ledger) == {"pin@1": 3, "key@1": 3, "pin@2": 2}
    assert {r.doc_id: r.s for r in rows} == {1: "pin:0:2,key:5:9", 4: "key:0:4"}


def test_empty_table(spark):
    ledger = SecretLedger(spark, new_path(spark, "ledger"))
    assert find_secrets(docs(spark, []), ledger).count() == 0
    assert find_secrets(docs(spark, [(1, "token=abcdef")]), ledger).count() == 1
