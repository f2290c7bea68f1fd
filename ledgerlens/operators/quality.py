"""Data-quality checks on the raw feeds: rule violations, load reconciliation,
repeats, corrections, late arrivals, ledger exceptions and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import dealt, sized
from ..functions.numeric import as_money
from ..functions.periods import add_months_key, month_key, month_start
from ..sources.ledger import LINE_KEY, direction, distinct_lines
from ..sources.loans import KEY, latest_versions, pos_areas
from ..sources.managers import sheet_cells, with_area
from ..sources.tables import Inputs
from .accounts import load_rules, metric_of
from .ledger_metrics import area_char
from .loan_totals import zero

# Loan snapshot rows equal on these columns are copies of one delivered version.
VERSION_KEY = ["kpi_month", "application_id", "loaded_at"]


def _rule_rows(table: str, counts: dict[str, F.Column]) -> list:
    return [F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     col.cast("long").alias("violations")) for rule, col in counts.items()]


def validate_inputs(inputs: Inputs) -> DataFrame:
    """One row per (table_name, rule) with its violation count, zeros included."""
    snaps = inputs.loan_snapshots
    # copies per version, then versions per key, within one shuffle
    per_key = (dealt(snaps.select(*VERSION_KEY), *KEY).groupBy(*VERSION_KEY).agg(F.count(F.lit(1)).alias("copies"))
               .groupBy(*KEY).agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")))
    loan_raw = per_key.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
                           F.coalesce(F.sum("versions"), F.lit(0)).alias("versions"),
                           F.count(F.lit(1)).alias("keys"))
    latest = (latest_versions(snaps)
              .join(pos_areas(inputs), F.col("pos_cde") == F.col("pos_code"), "left"))
    b = F.col("max_bucket")
    loan_cur = latest.agg(
        F.count(F.when(F.col("pos_code").isNull(), 1)).alias("unknown_pos"),
        F.count(F.when(F.col("outstanding_principal").isNull(), 1)).alias("null_balance"),
        F.count(F.when(b.isNotNull() & ~b.between(1, 5), 1)).alias("bad_bucket"))

    rules = load_rules(inputs.account_rules)
    ledger = inputs.ledger_entries
    led_raw = (dealt(ledger.select(*LINE_KEY), *LINE_KEY).groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies"))
               .agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("lines")))
    ids = [r.area_id for r in inputs.area_ids.collect()]
    lines = distinct_lines(dealt(ledger.select(*LINE_KEY, "account_code", "analysis_code"), *LINE_KEY))
    led_cur = lines.agg(
        F.count(F.when(metric_of(F.col("account_code"), rules).isNull(), 1)).alias("unmapped"),
        F.count(F.when(area_char().isNull() | ~area_char().isin(ids), 1)).alias("unknown_area"))

    sheet = inputs.manager_kpi_sheet
    sheet_rows = (with_area(sheet, inputs)
                  .agg(F.count(F.when(F.col("area_id").isNull(), 1)).alias("unknown_area")))
    rates = (sheet_cells(sheet).where(F.col("metric_id") == 37)
             .agg(F.count(F.when(F.col("raw_value") > 1, 1)).alias("rate_above_one")))

    parts = [
        loan_raw.select(F.inline(F.array(*_rule_rows("loan_snapshots", {
            "repeated_row": F.col("rows") - F.col("versions"),
            "superseded_version": F.col("versions") - F.col("keys")})))),
        loan_cur.select(F.inline(F.array(*_rule_rows("loan_snapshots", {
            "unknown_pos": F.col("unknown_pos"), "null_balance": F.col("null_balance"),
            "bad_bucket": F.col("bad_bucket")})))),
        led_raw.select(F.inline(F.array(*_rule_rows("ledger_entries", {
            "repeated_line": F.col("rows") - F.col("lines")})))),
        led_cur.select(F.inline(F.array(*_rule_rows("ledger_entries", {
            "unmapped_account": F.col("unmapped"), "unknown_area": F.col("unknown_area")})))),
        sheet_rows.select(F.inline(F.array(*_rule_rows("manager_kpi_sheet", {
            "unknown_area": F.col("unknown_area")})))),
        rates.select(F.inline(F.array(*_rule_rows("manager_kpi_sheet", {
            "rate_above_one": F.col("rate_above_one")})))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_loads(inputs: Inputs) -> DataFrame:
    """Per source file: raw, distinct and kept rows and their balance or amount totals."""
    snaps = inputs.loan_snapshots
    versions = (snaps.groupBy(*VERSION_KEY)
                .agg(F.count(F.lit(1)).alias("copies"), F.first("source_file").alias("source_file"),
                     F.first("pos_cde").alias("pos_cde"),
                     F.first("outstanding_principal").alias("outstanding_principal")))
    newest = Window.partitionBy(*KEY).orderBy(F.col("loaded_at").desc())
    flagged = (versions.withColumn("_latest", F.row_number().over(newest) == 1)
               .join(pos_areas(inputs), F.col("pos_cde") == F.col("pos_code"), "left")
               .withColumn("kept", F.col("_latest") & F.col("pos_code").isNotNull()))
    op = as_money(F.col("outstanding_principal"))
    loans = flagged.groupBy("source_file").agg(
        F.sum("copies").cast("long").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("kept"), 1)).alias("kept_rows"),
        F.coalesce(F.sum(op), zero()).alias("raw_total"),
        F.coalesce(F.sum(F.when(F.col("kept"), op)), zero()).alias("kept_total"))
    lines = (inputs.ledger_entries.groupBy(*LINE_KEY)
             .agg(F.count(F.lit(1)).alias("copies"), F.first("amount").alias("amount")))
    amount = as_money(F.col("amount"))
    ledger = lines.groupBy("source_file").agg(
        F.sum("copies").cast("long").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.lit(1)).alias("kept_rows"), F.coalesce(F.sum(amount), zero()).alias("raw_total"),
        F.coalesce(F.sum(amount), zero()).alias("kept_total"))
    return (loans.withColumn("table_name", F.lit("loan_snapshots"))
            .unionByName(ledger.withColumn("table_name", F.lit("ledger_entries")))
            .select("table_name", "source_file", "raw_rows", "distinct_rows", "kept_rows",
                    "raw_total", "kept_total"))


def duplicate_loan_snapshots(snapshots: DataFrame) -> DataFrame:
    repeated = (dealt(snapshots.select(*VERSION_KEY, "source_file"), *KEY)
                .withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*KEY))).where("_rows > 1"))
    return (repeated.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("loaded_at").alias("distinct_versions"),
                 F.count_distinct("source_file").alias("files"))
            .withColumn("exact_repeats", F.col("rows") - F.col("distinct_versions"))
            .select("kpi_month", "application_id", "rows", "distinct_versions", "exact_repeats", "files"))


def loan_corrections_audit(snapshots: DataFrame) -> DataFrame:
    version = F.struct("loaded_at", "outstanding_principal", "max_bucket")
    audit = (snapshots.groupBy(*KEY)
             .agg(F.count_distinct("loaded_at").alias("versions"),
                  F.min(version).alias("first"), F.max(version).alias("final"))
             .where(F.col("versions") >= 2))
    return audit.select(
        "kpi_month", "application_id", F.col("versions").cast("long"),
        F.col("first.loaded_at").alias("first_loaded_at"), F.col("final.loaded_at").alias("final_loaded_at"),
        F.col("first.outstanding_principal").alias("first_balance"),
        F.col("final.outstanding_principal").alias("final_balance"),
        F.col("first.max_bucket").alias("first_bucket"), F.col("final.max_bucket").alias("final_bucket"),
        (F.col("final.outstanding_principal") - F.col("first.outstanding_principal")).alias("balance_change"))


MICROS_PER_DAY = 86_400_000_000


def _lateness(month_col: F.Column, loaded_at: F.Column, grace_days: int):
    """(is_late, whole days late) against the start of the next month, in UTC."""
    next_start_micros = F.unix_date(month_start(add_months_key(month_col, 1))).cast("long") * MICROS_PER_DAY
    delay = F.unix_micros(loaded_at) - next_start_micros
    return delay > F.lit(grace_days * MICROS_PER_DAY), F.floor(delay / F.lit(MICROS_PER_DAY)).cast("long")


def late_arrivals(inputs: Inputs, grace_days: int = 7) -> DataFrame:
    loans = dealt(inputs.loan_snapshots.select(*VERSION_KEY), *KEY).distinct().select(
        F.lit("loan_snapshots").alias("table_name"), F.col("kpi_month").alias("month"), "loaded_at")
    lines = distinct_lines(dealt(inputs.ledger_entries.select(*LINE_KEY, "transaction_date", "loaded_at"), *LINE_KEY)).select(
        F.lit("ledger_entries").alias("table_name"), month_key(F.col("transaction_date")).alias("month"),
        "loaded_at")
    rows = loans.unionByName(lines)
    late, days = _lateness(F.col("month"), F.col("loaded_at"), grace_days)
    return (rows.groupBy("table_name", "month")
            .agg(F.count(F.lit(1)).alias("total_rows"), F.count(F.when(late, 1)).alias("late_rows"),
                 F.max(F.when(late, days)).alias("max_days_late")))


def late_postings(lines: DataFrame, grace_days: int = 7) -> DataFrame:
    """Distinct ledger lines loaded after their month closed, with days late."""
    late, days = _lateness(month_key(F.col("transaction_date")), F.col("loaded_at"), grace_days)
    return lines.where(late).select("source_file", "line_no", "transaction_date", "account_code", "amount",
                                    "loaded_at", days.alias("days_late"))


def ledger_exceptions(inputs: Inputs) -> DataFrame:
    rules = load_rules(inputs.account_rules)
    ids = [r.area_id for r in inputs.area_ids.collect()]
    lines = distinct_lines(inputs.ledger_entries)
    code = F.col("analysis_code")
    reason = (F.when(F.length(code) < 9, F.lit("short_code"))
              .when(~F.substring(code, 9, 1).isin(ids), F.lit("unknown_area"))
              .when(metric_of(F.col("account_code"), rules).isNull(), F.lit("unmapped_account")))
    return (lines.select("source_file", "line_no", "transaction_date", "account_code", "analysis_code",
                         "amount", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def ledger_trial_balance(ledger: DataFrame) -> DataFrame:
    lines = distinct_lines(ledger.select(*LINE_KEY, "transaction_date", "account_code", "amount", "d_c"))
    d = direction()
    amount = as_money(F.col("amount"))
    return (lines.groupBy(month_key(F.col("transaction_date")).alias("transaction_month"), "account_code")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum(F.when(d == "D", amount)), zero()).alias("debit_total"),
                 F.coalesce(F.sum(F.when(d == "C", amount)), zero()).alias("credit_total"),
                 F.coalesce(F.sum(amount), zero()).alias("net_total")))


def ledger_amount_outliers(ledger: DataFrame, factor: float = 20.0) -> DataFrame:
    lines = distinct_lines(ledger.select(*LINE_KEY, "account_code", "amount"))
    means = lines.groupBy("account_code").agg(
        (F.sum(F.abs(as_money(F.col("amount")))).cast("double") / F.count(F.lit(1))).alias("mean_abs"))
    size = F.abs(F.col("amount")).cast("double")
    return (lines.join(sized(means), "account_code")
            .where(size > F.lit(factor) * F.col("mean_abs"))
            .select("source_file", "line_no", "account_code", "amount", "mean_abs",
                    (size / F.col("mean_abs")).alias("ratio")))


def registry_name_changes(inputs: Inputs) -> DataFrame:
    """Registry managers whose name differs from every name in their latest workbook."""
    from ..functions.text import email_key, tidy_name_udf
    sheet = inputs.manager_kpi_sheet.where(F.col("email").isNotNull()).select(
        email_key(F.col("email")).alias("sales_email"), "month_key", "sale_name")
    latest = Window.partitionBy("sales_email")
    names = (sheet.withColumn("_top", F.max("month_key").over(latest))
             .where(F.col("month_key") == F.col("_top"))
             .select("sales_email", "sale_name").distinct()
             .select("sales_email", tidy_name_udf(F.col("sale_name")).alias("name"))
             .groupBy("sales_email").agg(F.array_sort(F.collect_set("name")).alias("names")))
    registry = inputs.manager_registry.select(
        "id", email_key(F.col("sales_email")).alias("sales_email"),
        F.col("sales_name").alias("registry_name"),
        tidy_name_udf(F.col("sales_name")).alias("_tidy"))
    return (registry.join(names, "sales_email", "inner")
            .where(F.col("_tidy").isNull() | ~F.array_contains(F.col("names"), F.col("_tidy")))
            .select("sales_email", "id", "registry_name",
                    F.array_join(F.col("names"), " | ").alias("sheet_names")))


def approval_rate_mismatch(kpis: DataFrame, tolerance: float = 0.001) -> DataFrame:
    per = (kpis.where(F.col("metric_id").isin(37, 38, 40))
           .groupBy("sales_email", "area_id", "year_month")
           .agg(*[F.max(F.when(F.col("metric_id") == m, F.col("value").cast("double"))).alias(f"m{m}")
                  for m in (37, 38, 40)]))
    computed = F.col("m40") / F.col("m38")
    rows = (per.where(F.col("m37").isNotNull() & F.col("m40").isNotNull() & (F.col("m38") > 0))
            .select("sales_email", "area_id", "year_month", F.col("m37").alias("reported_rate"),
                    computed.alias("computed_rate")))
    gap = F.abs(F.col("reported_rate") - F.col("computed_rate"))
    kind = F.when(F.abs(F.col("reported_rate") / 100 - F.col("computed_rate")) <= tolerance,
                  "percent_scale").otherwise("mismatch")
    return rows.where(gap > tolerance).withColumn("kind", kind)


def manager_area_moves(kpis: DataFrame) -> DataFrame:
    sets = (kpis.groupBy("sales_email", "year_month")
            .agg(F.array_sort(F.collect_set("area_id")).alias("areas")))
    w = Window.partitionBy("sales_email").orderBy("year_month")
    return (sets.withColumn("previous_month", F.lag("year_month").over(w))
            .withColumn("_prev", F.lag("areas").over(w))
            .where(F.col("previous_month").isNotNull() & (F.col("_prev") != F.col("areas")))
            .select("sales_email", "year_month", "previous_month",
                    F.array_join("_prev", ",").alias("from_areas"),
                    F.array_join("areas", ",").alias("to_areas")))


def check_constraints(df: DataFrame, key: list[str], unique: list[str] | None = None,
                      max_lengths: dict[str, int] | None = None) -> DataFrame:
    """Violations of a table's declared constraints: (rule, column, violations).

    NULL key parts, repeated keys, repeated values of unique columns (NULLs may
    repeat) and strings longer than allowed. Each check is one aggregate.
    """
    checks = [df.where(" OR ".join(f"`{c}` IS NULL" for c in key))
              .agg(F.count(F.lit(1)).alias("violations"))
              .select(F.lit("null_key").alias("rule"), F.lit(",".join(key)).alias("column"), "violations"),
              df.groupBy(*key).count().where(F.col("count") > 1)
              .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("violations"))
              .select(F.lit("duplicate_key").alias("rule"), F.lit(",".join(key)).alias("column"), "violations")]
    for col in unique or []:
        checks.append(df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)
                      .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("violations"))
                      .select(F.lit("duplicate_unique").alias("rule"), F.lit(col).alias("column"), "violations"))
    for col, limit in (max_lengths or {}).items():
        checks.append(df.agg(F.count(F.when(F.length(col) > limit, 1)).alias("violations"))
                      .select(F.lit("too_long").alias("rule"), F.lit(col).alias("column"), "violations"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def assert_constraints(df: DataFrame, name: str, key: list[str], **kwargs) -> None:
    """Raise when ``df`` breaks its constraints, naming the table and rules."""
    bad = [r for r in check_constraints(df, key, **kwargs).collect() if r.violations]
    if bad:
        detail = ", ".join(f"{r.rule}({r.column})={r.violations}" for r in bad)
        raise ValueError(f"{name} breaks its constraints: {detail}")
