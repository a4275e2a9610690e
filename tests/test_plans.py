"""Executed plans: images are decoded once, and file bytes are not shuffled for small results."""

import re

import pytest

from featureflow.plans import corpus


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("query, functions", [
    
    
    (corpus.corpus_summary, 1),
])
def test_each_function_runs_once_per_file(spark, sf0001, query, functions):
    plan = final_plan(query(spark, sf0001))
    called = [re.findall(r"(\w+)\(", line.split("[", 1)[1]) for line in plan.splitlines() if "ArrowEvalPython" in line]
    # versions are ranked in one branch, other files pass through another
    branches = 2 if "Union" in plan else 1
    assert len([names for names in called if names]) <= functions * branches, plan


@pytest.mark.parametrize("query", [ corpus.corpus_summary])
def test_file_bytes_are_not_shuffled(spark, sf0001, query):
    df = query(spark, sf0001)
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().finalPhysicalPlan()]
    exchanges = 0
    while nodes:
        node = nodes.pop()
        if "QueryStage" in node.nodeName():
            nodes.append(node.plan())
            continue
        if "Exchange" in node.nodeName():
            exchanges += 1
            assert "content#" not in node.output().toString()
        children = node.children()
        nodes.extend(children.apply(i) for i in range(children.size()))
    assert exchanges
