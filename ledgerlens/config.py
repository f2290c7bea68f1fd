"""Business rules of the monthly report, held as data.

The values here define the report: which areas are network areas, which
ledger metric each allocation driver spreads, how the statement's subtotals
are built and which manager KPIs are averaged and scored.
"""

from __future__ import annotations

# Area codes: '0' is the head-office pool that is allocated, 'A' head office
# itself, 'B'..'H' the seven network areas; 'All' and 'TPB' are derived totals.
POOL_AREA = "0"
HEAD_OFFICE_AREA = "A"
NETWORK_AREAS = ["B", "C", "D", "E", "F", "G", "H"]
NETWORK_TOTAL = "All"
POOL_TOTAL = "TPB"

# Allocation drivers: D1 bucket-1 balance, D2 bucket-2 balance, D3 new customers,
# D4 overdue (buckets 2-5) balance, D5 total balance, D6 headcount,
# D7 cumulative overdue balance plus write-offs, D8 cumulative balance.
DRIVERS = ["D1", "D2", "D3", "D4", "D5", "D6", "D7", "D8"]

# Leaf metric -> driver that spreads the pool's amount of it over the areas.
LEAF_DRIVER = {
    4: "D1", 7: "D1",
    5: "D2",
    6: "D3",
    8: "D4",
    11: "D8", 12: "D8", 13: "D8",
    17: "D5", 18: "D5", 19: "D5", 20: "D5",
    22: "D6", 23: "D6", 24: "D6", 25: "D6",
    26: "D7",
}
# Leaf lines forced to 0 whatever the ledger holds.
ZERO_LEAVES = [10, 15, 16]
LEAF_METRICS = sorted(list(LEAF_DRIVER) + ZERO_LEAVES)

# Subtotal -> the metrics it adds up (m3 = m4+..+m8, ..., m1 = m2+m21+m26).
SUBTOTALS = {
    3: [4, 5, 6, 7, 8],
    9: [10, 11, 12, 13],
    14: [15, 16, 17, 18, 19, 20],
    2: [3, 9, 14],
    21: [22, 23, 24, 25],
    1: [2, 21, 26],
}
HEADCOUNT_METRIC = 27
PNL_METRICS = list(range(1, 28))


def leaf_ancestors() -> dict[int, list[int]]:
    """Each leaf metric with itself and every subtotal above it."""
    parents: dict[int, list[int]] = {}
    for total, parts in SUBTOTALS.items():
        for part in parts:
            parents.setdefault(part, []).append(total)

    def up(metric: int) -> list[int]:
        found = [metric]
        for parent in parents.get(metric, []):
            found.extend(up(parent))
        return found

    return {leaf: sorted(set(up(leaf))) for leaf in LEAF_METRICS}


# Financial ratios: metric -> (scale, numerator metrics, denominator metrics).
# m28 cost-to-income, m29 margin, m30 return on funding cost, m31 profit per head.
RATIOS = {
    28: (-100.0, [21], [2]),
    29: (100.0, [1], [3, 17]),
    30: (-100.0, [1], [9]),
    31: (1.0, [1], [27]),
}

# NPL metrics: m32 ratio before write-off, m48 bad debt, m49 total debt, m50 YTD write-offs.
NPL_RATIO, BAD_DEBT, TOTAL_DEBT, YTD_WRITE_OFFS = 32, 48, 49, 50

# Manager KPI sheet columns and the raw metric id each one loads as.
SHEET_KPIS = {
    "loan_to_new": 36,
    "approval_rate": 37,
    "app_in": 38,
    "psdn": 39,
    "app_approved": 40,
}
# YTD manager averages: average metric -> raw metric it averages.
MANAGER_AVERAGES = {33: 36, 34: 39, 44: 38, 45: 40}
APPROVAL_RATE = 35          # sum of approved (40) / sum of submitted (38)
APPROVED_RAW, SUBMITTED_RAW = 40, 38
# Log min-max score metric -> the averaged metric it scales.
MANAGER_SCORES = {41: 33, 42: 34, 43: 35, 46: 44, 47: 45}
MANAGER_METRICS = sorted(list(MANAGER_AVERAGES) + [APPROVAL_RATE])

# Statement columns: output column -> area code.
STATEMENT_COLUMNS = {
    "head": POOL_AREA,
    "total_pool": POOL_TOTAL,
    "area_b": "B", "area_c": "C", "area_d": "D", "area_e": "E",
    "area_f": "F", "area_g": "G", "area_h": "H",
    "total_network": NETWORK_TOTAL,
}
WHOLE_NUMBER_COLUMNS = ["head", "total_pool"]

# Leaderboard: KPI column -> (metric id, owner, rank function, descending).
RANKED_KPIS = [
    ("ltn_avg", 33, "manager", "rank", True),
    ("psdn_avg", 34, "manager", "rank", True),
    ("approval_rate_avg", 35, "manager", "rank", True),
    ("npl_truoc_wo_luy_ke", 32, "area", "rank", False),
    ("cir", 28, "area", "dense_rank", False),
    ("margin", 29, "area", "dense_rank", True),
    ("hs_von", 30, "area", "dense_rank", True),
    ("hsbq_nhan_su", 31, "area", "dense_rank", True),
]
SCALE_KPIS = ["ltn_avg", "psdn_avg", "approval_rate_avg", "npl_truoc_wo_luy_ke"]
FINANCIAL_KPIS = ["cir", "margin", "hs_von", "hsbq_nhan_su"]
TIER_SIZE = 5

# Character of analysis_code (1-based) that names the area.
ANALYSIS_AREA_POSITION = 9

DEFAULT_REPORT_MONTH = 202305
DEFAULT_YEAR_MONTHS = [202300 + m for m in range(1, 13)]
