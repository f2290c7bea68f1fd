"""The leaderboard's ranks, scores, tiers and flags agree with a brute-force recount."""

from ledgerlens import jobs

DESC = {"ltn_avg": ("rank", True), "psdn_avg": ("rank", True), "approval_rate_avg": ("rank", True),
        "npl_truoc_wo_luy_ke": ("rank", False), "cir": ("dense", False), "margin": ("dense", True),
        "hs_von": ("dense", True), "hsbq_nhan_su": ("dense", True)}


def _key(v, descending):
    # NULL counts as the largest value
    big = v is None
    return (not big, -(v or 0.0)) if descending else (big, v or 0.0)


def _ranks(values, kind, descending):
    keys = [_key(v, descending) for v in values]
    ordered = sorted(set(keys))
    if kind == "dense":
        return [ordered.index(k) + 1 for k in keys]
    return [sum(1 for o in keys if o < k) + 1 for k in keys]


def test_leaderboard_matches_brute_force(spark, small_dir):
    rows = [r.asDict() for r in jobs.manager_ranking(spark, small_dir, [202303, 202305]).collect()]
    assert rows
    months = {}
    for r in rows:
        months.setdefault(r["year_month"], []).append(r)
    for group in months.values():
        for name, (kind, desc) in DESC.items():
            expected = _ranks([r[name] for r in group], kind, desc)
            assert [r[f"rank_{name}"] for r in group] == expected, name
        totals = [r["total_score"] for r in group]
        for r in group:
            assert r["scale_score"] == sum(r[f"rank_{n}"] for n in list(DESC)[:4])
            assert r["financial_score"] == sum(r[f"rank_{n}"] for n in list(DESC)[4:])
            assert r["total_score"] == r["scale_score"] + r["financial_score"]
            best = sum(1 for t in totals if t < r["total_score"]) + 1
            worst = sum(1 for t in totals if t > r["total_score"]) + 1
            assert r["rank_final"] == best
            tier = "good" if best <= 5 else "bad" if worst <= 5 else "mid"
            flag = "top" if best == 1 else "bot" if worst == 1 else None
            assert (r["performance_tier"], r["top_bot_asm"]) == (tier, flag)
