"""Rings of accounts, against a plain search of the same links."""

from ledgerline.operators.rings import device_rings

SCHEMA = "account_id string, device_id string"


def test_chain_busy_terminal_and_case_variants(spark):
    rows = [(f"C{i:03d}", f"d{i + k}") for i in range(40) for k in (0, 1)]
    rows += [(f"t{i:03d}", "terminal") for i in range(300)] + [("T000", "own"), ("Z1", "own")]
    rows += [("alone", "x"), ("ALONE", "x"), ("N1", None), ("N2", None), (None, "d3"), ("é", "y"), ("É", "y")]
    found = device_rings(spark.createDataFrame(rows * 2, SCHEMA)).collect()
    want = {(f"C{i:03d}", "C000", 40) for i in range(40)}
    want |= {(f"T{i:03d}", "T000", 301) for i in range(300)} | {("Z1", "T000", 301), ("é", "É", 2), ("É", "É", 2)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_without_shared_devices(spark):
    assert device_rings(spark.createDataFrame([("a", "1"), ("b", "2")], SCHEMA)).count() == 0
    assert device_rings(spark.createDataFrame([], SCHEMA)).count() == 0
