"""Ledger account classification by ordered account rules.

The rules table is the report's chart-of-accounts configuration: each rule has
an order, a metric, a match kind (``exact`` or ``prefix``) and a pattern. An
account takes the metric of the lowest-ordered rule it matches. The table is
compiled into one CASE expression (exact patterns become a hash-set ``IN``), so
classifying a ledger line is a map-side expression inside whole-stage codegen,
with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import as_money
from ..sources.ledger import distinct_lines
from ..sources.tables import Inputs


def load_rules(rules: DataFrame) -> list[tuple[int, int, str, str]]:
    """The rules as (rule_order, metric_id, match_kind, pattern), lowest order first."""
    rows = (rules.select("rule_order", "metric_id",
                         F.lower(F.trim("match_kind")).alias("match_kind"), "account_pattern")
            .distinct().collect())
    return sorted((int(r.rule_order), int(r.metric_id), r.match_kind, r.account_pattern)
                  for r in rows)


def rule_match(code: Column, rules: list[tuple[int, int, str, str]]) -> Column:
    """Struct (rule_order, metric_id) of the first matching rule, NULL when none."""
    text = code.cast("string")
    groups: dict[tuple[int, int], dict[str, list[str]]] = {}
    for order, metric, kind, pattern in rules:
        groups.setdefault((order, metric), {"exact": [], "prefix": []})
        if kind in ("exact", "prefix"):
            groups[(order, metric)][kind].append(pattern)
        else:
            raise ValueError(f"unknown match kind {kind!r} in rule {order}")
    expr = None
    for (order, metric), kinds in sorted(groups.items()):
        cond = F.lit(False)
        if kinds["exact"]:
            cond = cond | text.isin(sorted(set(kinds["exact"])))
        for prefix in sorted(set(kinds["prefix"])):
            cond = cond | text.startswith(prefix)
        value = F.struct(F.lit(order).alias("rule_order"), F.lit(metric).alias("metric_id"))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.lit(None).cast("struct<rule_order:int,metric_id:int>")
    return expr


def metric_of(code: Column, rules: list[tuple[int, int, str, str]]) -> Column:
    return rule_match(code, rules)["metric_id"]


def classify_ledger_accounts(inputs: Inputs) -> DataFrame:
    """Every ledger account with its metric, rule, distinct line count and amount."""
    rules = load_rules(inputs.account_rules)
    lines = distinct_lines(inputs.ledger_entries.select("source_file", "line_no", "account_code", "amount"))
    per_account = (lines.groupBy("account_code")
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum(as_money(F.col("amount"))).alias("amount")))
    match = rule_match(F.col("account_code"), rules)
    return per_account.select(
        "account_code", match["metric_id"].alias("metric_id"), match["rule_order"].alias("rule_order"),
        "lines", F.coalesce("amount", F.lit(0).cast("decimal(38,0)")).alias("amount"))
