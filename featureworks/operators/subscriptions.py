"""Subscription histories: effective expiry, renewal gaps, churn labels and spells.

All operators start from :func:`transactions`, which parses the ``yyyyMMdd``
integer dates of the raw subscription table.  Per-member state is derived with
window functions partitioned by member (one shuffle on ``msno``) and with
partial aggregations, never by collecting a member's rows on the driver.

Canonical order of a member's transactions
------------------------------------------
``transaction_date`` ascending, then the plan signature (plan price, plan days
and payment method concatenated as text) descending, then non-cancellations
before cancellations, then expiry ascending among non-cancellations and
descending among cancellations.  The transaction that comes *last* in this
order sets the member's effective expiry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureworks.functions.dates import epoch_days, month_range, month_start, ymd_to_date

HISTORY_START = "2015-01-01"
RAW_COLUMNS = ["msno", "payment_method_id", "payment_plan_days", "plan_list_price",
               "actual_amount_paid", "is_auto_renew", "transaction_date",
               "membership_expire_date", "is_cancel"]
NO_RENEWAL_GAP = 9999


def transactions(subscriptions: DataFrame) -> DataFrame:
    """Typed transactions: adds ``txn_date``/``expire_date`` DATE columns and the
    plan signature, and drops rows whose dates are not real dates."""
    return (subscriptions
            .withColumn("txn_date", ymd_to_date("transaction_date"))
            .withColumn("expire_date", ymd_to_date("membership_expire_date"))
            .where(F.col("txn_date").isNotNull() & F.col("expire_date").isNotNull())
            .withColumn("signature", F.concat(F.col("plan_list_price").cast("string"),
                                              F.col("payment_plan_days").cast("string"),
                                              F.col("payment_method_id").cast("string"))))


def _last_first_key() -> Column:
    """Sort key whose *minimum* is the last row in canonical order."""
    exp = epoch_days("expire_date")
    return F.struct(
        (-epoch_days("txn_date")).alias("k_date"),
        F.col("signature").alias("k_sig"),
        (-F.col("is_cancel")).alias("k_cancel"),
        F.when(F.col("is_cancel") == 1, exp).otherwise(-exp).alias("k_exp"),
        F.col("actual_amount_paid").alias("k_paid"),
        F.col("is_auto_renew").alias("k_auto"),
    )


def canonical_order() -> list[Column]:
    """Window ordering that lists a member's rows in canonical order."""
    exp = epoch_days("expire_date")
    return [F.col("txn_date").asc(), F.col("signature").desc(), F.col("is_cancel").asc(),
            F.when(F.col("is_cancel") == 1, -exp).otherwise(exp).asc(),
            F.col("actual_amount_paid").desc(), F.col("is_auto_renew").desc()]


def _distinct_by_member(tx: DataFrame) -> DataFrame:
    """Drop exact repeated raw rows with a single shuffle on ``msno``.

    The repartition on the member key satisfies the clustering that the later
    member windows need, so deduplication adds no second exchange.
    """
    return tx.repartition("msno").dropDuplicates(RAW_COLUMNS)


def effective_expiry(tx: DataFrame, cutoff: str = "2017-02-28") -> DataFrame:
    """Per member, the expiry of the last transaction (canonical order) dated
    from 2015-01-01 up to ``cutoff`` inclusive.  A partial min-aggregation."""
    hist = tx.where((F.col("txn_date") >= F.lit(HISTORY_START).cast("date"))
                    & (F.col("txn_date") <= F.lit(cutoff).cast("date")))
    return (hist.groupBy("msno")
            .agg(F.min(F.struct(_last_first_key().alias("k"),
                                F.col("expire_date"))).alias("m"))
            .select("msno", F.col("m.expire_date").alias("last_expire")))


def renewal_walk(tx: DataFrame) -> DataFrame:
    """Annotate every deduplicated transaction with what follows it.

    For each row (in canonical order per member) adds ``next_date`` (date of
    the next row), ``after_nc_date`` (date of the first non-cancellation after
    the row) and ``after_cancel_min`` (smallest cancellation expiry between the
    row and that non-cancellation).  If the row decides a member's effective
    expiry at some cutoff, these give the renewal gap without re-reading the
    member's history.  Three windows share one shuffle on ``msno``.
    """
    rows = _distinct_by_member(tx.where(F.col("txn_date") >= F.lit(HISTORY_START).cast("date")))
    member = Window.partitionBy("msno")
    ordered = member.orderBy(*canonical_order())
    nc = (F.col("is_cancel") == 0).cast("int")
    rows = (rows
            .withColumn("pos", F.row_number().over(ordered))
            .withColumn("next_date", F.lead("txn_date").over(ordered))
            .withColumn("nc_from_here",
                        F.sum(nc).over(member) - F.sum(nc).over(ordered) + nc))
    # Rows sharing ``nc_from_here`` are a run of cancellations closed by one
    # non-cancellation; a reverse running min gives the cancellation minimum
    # from each row to the end of its run.
    run = Window.partitionBy("msno", "nc_from_here")
    run_rev = run.orderBy(F.col("pos").desc())
    rows = (rows
            .withColumn("run_nc_date", F.max(F.when(nc == 1, F.col("txn_date"))).over(run))
            .withColumn("run_cancel_min",
                        F.min(F.when(nc == 0, F.col("expire_date"))).over(run_rev)))
    by_pos = member.orderBy("pos")
    return (rows
            .withColumn("after_nc_date", F.lead("run_nc_date").over(by_pos))
            .withColumn("after_cancel_min", F.lead("run_cancel_min").over(by_pos))
            .drop("run_nc_date", "run_cancel_min", "nc_from_here"))


def _gap(last_expire: Column) -> Column:
    running = F.least(last_expire, F.col("after_cancel_min"))
    return (F.when(F.col("next_date").isNull(), F.lit(None).cast("int"))
            .when(F.col("after_nc_date").isNull(), F.lit(NO_RENEWAL_GAP))
            .otherwise(F.datediff(F.col("after_nc_date"), running)))


def renewal_gap(tx: DataFrame, cutoff: str = "2017-02-28", month: str = "2017-03") -> DataFrame:
    """Days from the effective expiry (inside ``month``) to the first renewal
    after ``cutoff``; cancellations in between can pull the expiry earlier.
    9999 when only cancellations follow; members with nothing later are omitted."""
    walk = renewal_walk(tx)
    c = F.lit(cutoff).cast("date")
    m = F.lit(month + "-01").cast("date")
    decided = walk.where((F.col("txn_date") <= c)
                         & (F.col("next_date").isNull() | (F.col("next_date") > c))
                         & (month_start("expire_date") == m))
    return (decided.where(F.col("next_date").isNotNull())
            .select("msno", F.col("expire_date").alias("last_expire"),
                    _gap(F.col("expire_date")).cast("int").alias("gap")))


def churn_label_panel(tx: DataFrame, first_month: str = "2015-03",
                      last_month: str = "2017-04", grace_days: int = 30) -> DataFrame:
    """Churn labels for every target month in a range.

    A transaction decides month M when it expires in M, is dated before M and
    the next transaction (canonical order) is absent or dated in M or later.
    So every row decides at most one month and no member x month product is
    ever formed.  ``is_churn`` is true when nothing follows the cutoff or the
    renewal gap is ``grace_days`` or more.
    """
    walk = renewal_walk(tx)
    month = month_start("expire_date")
    decided = walk.where((F.col("txn_date") < month)
                         & (F.col("next_date").isNull() | (F.col("next_date") >= month))
                         & (month >= F.lit(first_month + "-01").cast("date"))
                         & (month <= F.lit(last_month + "-01").cast("date")))
    gap = _gap(F.col("expire_date"))
    return decided.select(
        month.alias("month"), "msno",
        (F.col("next_date").isNull() | (gap >= grace_days)).alias("is_churn"),
        F.col("expire_date").alias("last_expire"),
        "payment_method_id", "payment_plan_days", "plan_list_price", "actual_amount_paid",
        "is_auto_renew", F.col("txn_date").alias("transaction_date"), "is_cancel")


def churn_labels_monthly(tx: DataFrame, month: str = "2017-03", grace_days: int = 30) -> DataFrame:
    """Churn label of each member whose effective expiry falls in ``month``
    (history cut at the last day of the previous month)."""
    return (churn_label_panel(tx, month, month, grace_days)
            .select("msno", "is_churn"))


def churn_labels_by_extension(tx: DataFrame, first_month: str | None = None,
                              last_month: str | None = None, grace_days: int = 30) -> DataFrame:
    """Second churn definition based on extensions.

    Anchor for month M: the last non-cancellation (ordered by date, expiry)
    expiring in M and dated before M.  Retained (0) when a later
    non-cancellation is dated less than ``grace_days`` after the anchor's
    expiry and extends it.  The check is a band join keyed on member and month
    bucket, so a very active member is spread over many join tasks.
    """
    nc = tx.where(F.col("is_cancel") == 0)
    m = month_start("expire_date")
    cand = nc.where(F.col("txn_date") < m)
    if first_month:
        cand = cand.where(m >= F.lit(first_month + "-01").cast("date"))
    if last_month:
        cand = cand.where(m <= F.lit(last_month + "-01").cast("date"))
    anchors = (cand.groupBy("msno", m.alias("month"))
               .agg(F.max(F.struct("txn_date", "expire_date")).alias("a"))
               .select("msno", "month", F.col("a.txn_date").alias("a_date"),
                       F.col("a.expire_date").alias("a_exp")))
    limit = F.date_add(F.col("a_exp"), grace_days - 1)
    probes = anchors.withColumn(
        "bucket", F.explode(F.sequence(month_start("a_date"), month_start(limit),
                                       F.expr("INTERVAL 1 MONTH"))))
    later = nc.select("msno", F.col("txn_date").alias("s_date"),
                      F.col("expire_date").alias("s_exp"),
                      month_start("txn_date").alias("bucket"))
    retained = (probes.join(later, ["msno", "bucket"])
                .where((F.col("s_date") >= F.col("a_date"))
                       & (F.datediff(F.col("s_date"), F.col("a_exp")) < grace_days)
                       & (F.col("s_exp") > F.col("a_exp")))
                .select("msno", "month").distinct()
                .withColumn("retained", F.lit(True)))
    return (anchors.join(retained, ["msno", "month"], "left")
            .select("month", "msno", F.col("a_exp").alias("expire_date"),
                    F.when(F.col("retained"), 0).otherwise(1).alias("is_churn")))


def compare_churn_labelings(tx: DataFrame, month: str = "2017-03") -> DataFrame:
    """Both churn definitions side by side for one month, with agreement."""
    a = churn_labels_monthly(tx, month).select(
        "msno", F.col("is_churn").cast("int").alias("label_a"))
    b = (churn_labels_by_extension(tx, month, month)
         .select("msno", F.col("is_churn").alias("label_b")))
    return (a.join(b, "msno", "left")
            .withColumn("agree", F.when(F.col("label_b").isNotNull(),
                                        F.col("label_a") == F.col("label_b"))))


def membership_spells(tx: DataFrame) -> DataFrame:
    """Continuous membership spells per member from non-cancellation rows.

    Rows are ordered by (date, expiry); a row opens a new spell when it is
    dated after the previous row's expiry and does not end before it.
    """
    rows = _distinct_by_member(tx.where(F.col("is_cancel") == 0))
    w = Window.partitionBy("msno").orderBy("txn_date", "expire_date", "payment_method_id",
                                           "payment_plan_days", "plan_list_price",
                                           "actual_amount_paid", "is_auto_renew")
    prev_exp = F.lag("expire_date").over(w)
    starts = F.when(prev_exp.isNull()
                    | ((F.col("txn_date") > prev_exp) & (F.col("expire_date") >= prev_exp)), 1
                    ).otherwise(0)
    rows = (rows.withColumn("pos", F.row_number().over(w))
            .withColumn("new_spell", starts))
    rows = rows.withColumn("spell", F.sum("new_spell").over(w.rowsBetween(
        Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return (rows.groupBy("msno", "spell")
            .agg(F.min("txn_date").alias("spell_start"),
                 F.max_by("expire_date", "pos").alias("spell_end"),
                 F.count(F.lit(1)).alias("n_transactions")))


def membership_calendar(tx: DataFrame, first_month: str = "2015-01",
                        last_month: str = "2017-04") -> DataFrame:
    """1 for each month in the range that one of the member's spells touches,
    otherwise -1, for every member with a spell."""
    spells = membership_spells(tx)
    end = F.when(F.col("spell_end") >= F.col("spell_start"), F.col("spell_end")) \
        .otherwise(F.col("spell_start"))
    touched = F.sequence(month_start("spell_start"), month_start(end), F.expr("INTERVAL 1 MONTH"))
    per_member = (spells.groupBy("msno")
                  .agg(F.array_distinct(F.flatten(F.collect_list(touched))).alias("touched")))
    return (per_member
            .select("msno", "touched", F.explode(month_range(first_month, last_month)).alias("month"))
            .select("msno", "month",
                    F.when(F.array_contains("touched", F.col("month")), 1).otherwise(-1)
                    .alias("active")))


def cohort_retention(tx: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """``cohort, months_since, members, active, retention`` for members whose first spell starts in
    the range, up to its last month; members who return count as active again."""
    firsts = (membership_spells(tx).where("spell = 1").select("msno", month_start("spell_start").alias("cohort"))
              .where(F.col("cohort") >= F.lit(first_month + "-01").cast("date")))
    months = membership_calendar(tx, first_month, last_month).join(firsts, "msno").where("month >= cohort")
    return (months.groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
            .agg(F.count("*").alias("members"), F.count_if(F.col("active") == 1).alias("active"))
            .withColumn("retention", F.col("active") / F.col("members")))


def membership_survival(tx: DataFrame, members: DataFrame) -> DataFrame:
    """``registered_via, days, at_risk, ended, survival``: the share of spells that outlast each number of days.

    A spell that ends on the newest non-cancellation's date or later still runs: it counts among those at
    risk for the days it was watched, and never as ended.  Members without a profile form the group null;
    spells that end before they start are left out.  Spells are counted per day before they are ordered,
    so a channel's rows are at most one per day of history."""
    spells = membership_spells(tx).where("spell_end >= spell_start")
    newest = tx.where("is_cancel = 0").agg(F.max("txn_date").alias("newest"))
    channel = members.groupBy("msno").agg(F.min("registered_via").alias("registered_via"))
    over = F.col("spell_end") < F.col("newest")
    counts = (spells.join(channel, "msno", "left").crossJoin(F.broadcast(newest))  # one row: the newest date
              .groupBy("registered_via", F.datediff(F.when(over, F.col("spell_end")).otherwise(F.col("newest")),
                                                    "spell_start").alias("days"))
              .agg(F.count("*").alias("spells"), F.count_if(over).alias("ended")))
    by_days = Window.partitionBy("registered_via").orderBy("days")
    return (counts.withColumn("at_risk", F.sum("spells").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
            .where("ended > 0")
            .select("registered_via", "days", "at_risk", "ended",
                    F.product(1 - F.col("ended") / F.col("at_risk")).over(by_days).alias("survival")))


def membership_summary(tx: DataFrame) -> DataFrame:
    """Per member: transactions, cancellations, lapses (spells - 1) and the
    length in days of the final spell."""
    counts = (_distinct_by_member(tx).groupBy("msno")
              .agg(F.count(F.lit(1)).alias("n_transactions"),
                   F.sum(F.when(F.col("is_cancel") == 1, 1).otherwise(0)).cast("long")
                   .alias("n_cancels")))
    spells = (membership_spells(tx).groupBy("msno")
              .agg(F.count(F.lit(1)).alias("n_spells"),
                   F.max_by(F.struct("spell_start", "spell_end"), "spell").alias("last")))
    return (counts.join(spells, "msno", "left")
            .select("msno", "n_transactions", "n_cancels",
                    (F.col("n_spells") - 1).alias("n_lapses"),
                    F.datediff(F.col("last.spell_end"), F.col("last.spell_start"))
                    .alias("final_spell_days")))


def payment_features(subscriptions: DataFrame) -> DataFrame:
    """Per transaction: discount, discount flag, amount paid per plan day and
    the auto-renew / cancel combinations."""
    discount = F.col("plan_list_price") - F.col("actual_amount_paid")
    return subscriptions.select(
        "msno", "transaction_date",
        discount.alias("discount"),
        F.when(discount > 0, 1).otherwise(0).alias("is_discount"),
        F.when(F.col("payment_plan_days") != 0,
               F.col("actual_amount_paid") / F.col("payment_plan_days")).alias("amount_per_day"),
        F.when((F.col("is_auto_renew") == 1) & (F.col("is_cancel") == 0), 1).otherwise(0)
        .alias("auto_renew_not_cancel"),
        F.when((F.col("is_auto_renew") == 0) & (F.col("is_cancel") == 1), 1).otherwise(0)
        .alias("not_auto_renew_cancel"))


def member_timeline(tx: DataFrame, members: list[str] | None = None) -> DataFrame:
    """One readable interval string per member in canonical order, e.g.
    ``2016-01-01..2016-01-31, 2016-01-20..2016-01-20 x``."""
    if members is not None:
        tx = tx.where(F.col("msno").isin(members))
    entry = F.concat(F.date_format("txn_date", "yyyy-MM-dd"), F.lit(".."),
                     F.date_format("expire_date", "yyyy-MM-dd"),
                     F.when(F.col("is_cancel") == 1, F.lit(" x")).otherwise(F.lit("")))
    rows = _distinct_by_member(tx).select("msno", F.struct(_last_first_key().alias("k"),
                                                           entry.alias("e")).alias("x"))
    return (rows.groupBy("msno")
            .agg(F.sort_array(F.collect_list("x"), asc=False).alias("xs"))
            .select("msno", F.size("xs").alias("n"),
                    F.array_join(F.transform("xs", lambda x: x["e"]), ", ").alias("timeline")))


RAW_SCHEMA = ("msno string, payment_method_id int, payment_plan_days int, plan_list_price int, "
              "actual_amount_paid int, is_auto_renew int, transaction_date int, "
              "membership_expire_date int, is_cancel int")
EARLIEST_EXPIRY = "2000-01-01"


def subscription_problem() -> Column:
    """Why a raw subscription row is invalid (NULL when valid): unparseable
    dates, an expiry before 2000-01-01, negative plan days or amounts, or
    flags other than 0 and 1."""
    txn = ymd_to_date("transaction_date")
    exp = ymd_to_date("membership_expire_date")
    negative = ((F.col("payment_plan_days") < 0) | (F.col("plan_list_price") < 0)
                | (F.col("actual_amount_paid") < 0))
    return (F.when(txn.isNull(), "invalid_transaction_date")
            .when(exp.isNull(), "invalid_expire_date")
            .when(exp < F.lit(EARLIEST_EXPIRY).cast("date"), "expire_before_2000")
            .when(negative, "negative_amount")
            .when(~F.col("is_cancel").isin(0, 1) | ~F.col("is_auto_renew").isin(0, 1),
                  "invalid_flag"))


def validate_subscriptions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): distinct valid rows typed with DATE columns and
    boolean flags; invalid rows with their raw values and a ``reason``."""
    tagged = raw.select(*RAW_COLUMNS).withColumn("reason", subscription_problem())
    bad = tagged.where(F.col("reason").isNotNull())
    good = (tagged.where(F.col("reason").isNull()).drop("reason").dropDuplicates(RAW_COLUMNS)
            .select("msno", "payment_method_id", "payment_plan_days", "plan_list_price",
                    "actual_amount_paid", (F.col("is_auto_renew") == 1).alias("is_auto_renew"),
                    ymd_to_date("transaction_date").alias("transaction_date"),
                    ymd_to_date("membership_expire_date").alias("membership_expire_date"),
                    (F.col("is_cancel") == 1).alias("is_cancel")))
    return good, bad
