"""How far one host's documents decide about the host."""

import pytest
from ledgerline.llm import host_rules


def verdicts(spark, hosts: dict[str, tuple[int, int]]) -> dict[str, bool]:
    """Whether hosts are rejected that have so many good documents and so many full of symbols."""
    good, bad = (60, 0, 0, 5, 0), (60, 60, 0, 5, 0)
    rows = [(host, *row) for host, (n_good, n_bad) in hosts.items() for row in [good] * n_good + [bad] * n_bad]
    names = "host string, n_words long, n_symbols long, n_dup_lines long, n_lines long, n_repeat_words long"
    return {r["host"]: r["host_rejected"] for r in host_rules.host_verdicts(spark.createDataFrame(rows, names)).collect()}


def test_one_bad_document_does_not_condemn_a_small_host(spark):
    assert not any(verdicts(spark, {f"h{i}": (0, 1) if i < 20 else (1, 0) for i in range(200)}).values())


def test_a_host_with_many_bad_documents_is_rejected(spark):
    found = verdicts(spark, {"bad": (2, 60), "small": (0, 1), **{f"h{i}": (30, 1) for i in range(20)}})
    assert [h for h, rejected in found.items() if rejected] == ["bad"]


def test_hosts_that_differ_by_chance_alone_share_one_rate():
    # 100 hosts of 10 documents, failures spread as a fair binomial draw of 20 % would: variance 1.6
    failures = [2] * 36 + [1] * 24 + [3] * 24 + [0] * 8 + [4] * 8
    mean = sum(failures) / 1000
    squares = sum(f * f / 10 for f in failures)
    assert host_rules.prior_weight(mean, squares, 100, 1000.0, 10_000.0) == host_rules.MAX_PRIOR_DOCS


@pytest.mark.parametrize("case", [(0.0, 0.0, 0, 0.0, 0.0), (0.0, 0.0, 3, 9.0, 27.0), (1.0, 9.0, 3, 9.0, 27.0), (0.5, 2.0, 1, 8.0, 64.0)])
def test_prior_without_evidence(case):
    assert host_rules.prior_weight(*case) == host_rules.MAX_PRIOR_DOCS
