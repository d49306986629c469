"""Repeat-purchase analytics over order headers and order lines.

Inputs are the order table (one row per order: ``order_id``, ``user_id``,
``eval_set``, ``order_number``, ``order_dow``, ``order_hour_of_day``,
``days_since_prior_order``) and the line table (one row per product in an
order: ``order_id``, ``product_id``, ``add_to_cart_order``, ``reordered``).

Plan shape
----------
The line table is by far the largest input and one product can sit in a
tenth (or more) of all baskets.  Every feature is therefore derived from two
shared building blocks:

* :func:`prior_lines` - lines of prior orders, exact repeats removed, joined to
  their order header and hash-partitioned once by user, which the
  de-duplication and everything per user, order or (user, product) reuse;
* :func:`user_product_agg` - one aggregate to (user, product), from which the
  product, aisle, department and user grains are rolled up with partial
  (map-side) aggregation, so the hot product never funnels raw lines into one
  task.

Per-user windows are safe: a user has at most a few hundred orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureworks.sources import stored

LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]
TARGET_SETS = ["train", "test"]
#: Order lines that one task groups by order or user, on average.
LINES_PER_TASK = 1 << 18


def _tasks(lines: DataFrame) -> int:
    """Partitions for the lines: their number follows the number of lines, so
    a task's memory stays the same as the table grows."""
    return 1 + lines.count() // LINES_PER_TASK


def _by_order(lines: DataFrame) -> DataFrame:
    return lines.repartition(_tasks(lines), "order_id")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exact repeats removed, hash-partitioned by order."""
    return _by_order(lines.select(*LINE_COLUMNS)).dropDuplicates(LINE_COLUMNS)


def prior_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("eval_set") == "prior")


def prior_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of prior orders (exact repeats once) with their order header."""
    return _by_user(lines, prior_orders(orders).select(
        "order_id", "user_id", "order_number", "order_dow", "order_hour_of_day",
        "days_since_prior_order"))


def _by_user(lines: DataFrame, header: DataFrame) -> DataFrame:
    """Lines (exact repeats once) joined to their order's ``header``.

    The joined lines are hash-partitioned once by user: that spreads a hot
    product over all its buyers, and the de-duplication (its keys include the
    user, which the order determines), every aggregate per user, order or
    (user, product) and every join on the user reuse this partitioning
    instead of shuffling the largest table again.
    """
    return (_by_order(lines.select(*LINE_COLUMNS)).join(header, "order_id")
            .repartition(_tasks(lines), "user_id").dropDuplicates(["user_id", *LINE_COLUMNS]))


def user_prior_counts(orders: DataFrame) -> DataFrame:
    """Per user: ``n_prior`` = number of prior orders."""
    return prior_orders(orders).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_prior"))


def user_product_agg(plines: DataFrame, *more: Column) -> DataFrame:
    """One row per (user, product) over prior lines: purchases, reorders, both again
    without the user's first order, first/last order number, mean cart position and
    ``more`` aggregates."""
    later = F.col("order_number") > 1
    return (plines.groupBy("user_id", "product_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("reordered").alias("reorders"),
                 F.count_if(later).alias("later_n"),
                 F.sum(F.when(later, F.col("reordered"))).alias("later_reorders"),
                 F.min("order_number").alias("first_order"),
                 F.max("order_number").alias("last_order"),
                 F.avg("add_to_cart_order").alias("mean_cart"), *more))


def product_reorder_stats(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product: purchases, reorders, first and second buys and the derived
    reorder probability, ratio and times.

    The k-th purchase of a product by a user is numbered by order number, so
    a user contributes one first buy and, if they bought it twice or more, one
    second buy; both follow from the (user, product) aggregate.
    """
    return _product_stats(user_product_agg(prior_lines(orders, lines)))


def _product_stats(pairs: DataFrame) -> DataFrame:
    return (pairs.groupBy("product_id")
            .agg(F.sum("n").alias("purchases"),
                 F.sum("reorders").alias("reorders"),
                 F.count(F.lit(1)).alias("first_buys"),
                 F.count_if(F.col("n") >= 2).alias("second_buys"))
            .withColumn("reorder_probability", F.col("second_buys") / F.col("first_buys"))
            .withColumn("reorder_ratio", F.col("reorders") / F.col("purchases"))
            .withColumn("reorder_times", 1 + F.col("reorders") / F.col("first_buys")))


def user_order_stats(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per user over prior orders: order count, day-gap sum and mean, items,
    distinct items, mean basket size and the reorder ratio of lines in orders
    after the first."""
    return _user_stats(orders, user_product_agg(prior_lines(orders, lines)))


def _user_stats(orders: DataFrame, pairs: DataFrame) -> DataFrame:
    per_order = (prior_orders(orders).groupBy("user_id")
                 .agg(F.count(F.lit(1)).alias("n_orders"),
                      F.sum(F.col("days_since_prior_order").cast("double")).alias("gap_sum"),
                      F.avg(F.col("days_since_prior_order").cast("double")).alias("gap_mean")))
    per_line = (pairs.groupBy("user_id")
                .agg(F.sum("n").alias("n_items"), F.count(F.lit(1)).alias("n_distinct"),
                     F.sum("later_reorders").alias("_re"), F.sum("later_n").alias("_nl")))
    return (per_order.join(per_line, "user_id", "left")
            .select("user_id", "n_orders", "gap_sum", "gap_mean",
                    F.coalesce("n_items", F.lit(0)).alias("n_items"),
                    F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
                    (F.coalesce("n_items", F.lit(0)) / F.col("n_orders")).alias("avg_basket"),
                    F.when(F.col("_nl") > 0, F.col("_re") / F.col("_nl")).alias("reorder_ratio")))


def _with_user_n(up: DataFrame, orders: DataFrame) -> DataFrame:
    return up.join(user_prior_counts(orders), "user_id")


def user_product_stats(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (user, product) over prior orders: count, first and last order,
    mean cart position, order rate, orders since the last purchase and the
    rate since the first purchase."""
    pairs = _with_user_n(user_product_agg(prior_lines(orders, lines)), orders)
    return pairs.select("user_id", "product_id", *_pair_stats())


def _pair_stats() -> list[Column]:
    return [*map(F.col, ("n", "first_order", "last_order", "mean_cart")),
            (F.col("n") / F.col("n_prior")).alias("order_rate"),
            (F.col("n_prior") - F.col("last_order")).cast("int").alias("orders_since_last"),
            (F.col("n") / (F.col("n_prior") - F.col("first_order") + 1)).alias("rate_since_first")]


def category_reorder_stats(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aisle and department statistics, overall and per user.

    Each (user, product) aggregate row is tagged with its aisle and its
    department (an ``explode`` of two levels), then one grouping-sets
    aggregate produces both the overall and the per-user grain in a single
    shuffle.
    """
    return _category_stats(user_product_agg(prior_lines(orders, lines)), products)


def _category_stats(pairs: DataFrame, products: DataFrame) -> DataFrame:
    cats = products.select("product_id", "aisle_id", "department_id")
    tagged = (pairs.join(cats, "product_id", "inner")
              .select("user_id", "n",
                      F.explode(F.array(
                          F.struct(F.lit("aisle").alias("level"), F.col("aisle_id").alias("level_id")),
                          F.struct(F.lit("department").alias("level"),
                                   F.col("department_id").alias("level_id")))).alias("c"))
              .select("user_id", "n", "c.level", "c.level_id"))
    agg = tagged.groupingSets(
        [["level", "level_id"], ["level", "level_id", "user_id"]],
        "level", "level_id", "user_id").agg(
        F.sum("n").alias("total"),
        F.count(F.lit(1)).alias("first_buys"),
        F.count_if(F.col("n") >= 2).alias("second_buys"))
    return agg.select("level", "level_id", "user_id", "total", "first_buys", "second_buys",
                      ((F.col("total") - F.col("first_buys")) / F.col("total")).alias("reorder_rate"))


def order_novelty(lines: DataFrame) -> DataFrame:
    """Per order: lines, share of new (not reordered) items, and 1 when no
    line is a reorder."""
    return (distinct_lines(lines).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.avg((F.col("reordered") == 0).cast("double")).alias("new_share"),
                 F.when(F.max(F.col("reordered") == 1), 0).otherwise(1).alias("no_reorder")))


def user_novelty(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per user: new-item share and no-reorder rate over prior orders after the
    first, weighted by order and by item; distinct aisles and departments."""
    plines = prior_lines(orders, lines)
    per_order = (plines.groupBy("user_id", "order_id", "order_number")
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.sum((F.col("reordered") == 0).cast("int")).alias("n_new"),
                      F.max("reordered").alias("any_re")))
    later = per_order.where(F.col("order_number") > 1)
    flag = (F.col("any_re") == 0).cast("double")
    rates = (later.groupBy("user_id")
             .agg(F.avg(F.col("n_new") / F.col("n_lines")).alias("new_share_by_order"),
                  (F.sum("n_new") / F.sum("n_lines")).alias("new_share_by_item"),
                  F.avg(flag).alias("no_reorder_by_order"),
                  (F.sum(flag * F.col("n_lines")) / F.sum("n_lines")).alias("no_reorder_by_item")))
    cats = products.select("product_id", "aisle_id", "department_id")
    spread = (plines.select("user_id", "product_id").distinct().join(cats, "product_id", "left")
              .groupBy("user_id")
              .agg(F.count_distinct("aisle_id").alias("n_aisles"),
                   F.count_distinct("department_id").alias("n_departments")))
    return (spread.join(rates, "user_id", "left")
            .select("user_id", "new_share_by_order", "new_share_by_item", "no_reorder_by_order",
                    "no_reorder_by_item", "n_aisles", "n_departments"))


def purchase_time_profile(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean hour and weekday per user (over orders), per (user, product) (over
    lines) and per product (mean of its users' means), stacked with a
    ``grain`` column."""
    plines = prior_lines(orders, lines)
    user = (plines.select("user_id", "order_id", "order_hour_of_day", "order_dow")
            .dropDuplicates(["user_id", "order_id"])
            .groupBy("user_id")
            .agg(F.avg("order_hour_of_day").alias("mean_hour"), F.avg("order_dow").alias("mean_dow"))
            .select(F.lit("user").alias("grain"), "user_id",
                    F.lit(None).cast("int").alias("product_id"), "mean_hour", "mean_dow"))
    pair = (plines.groupBy("user_id", "product_id")
            .agg(F.avg("order_hour_of_day").alias("mean_hour"), F.avg("order_dow").alias("mean_dow")))
    product = (pair.groupBy("product_id")
               .agg(F.avg("mean_hour").alias("mean_hour"), F.avg("mean_dow").alias("mean_dow"))
               .select(F.lit("product").alias("grain"), F.lit(None).cast("long").alias("user_id"),
                       "product_id", "mean_hour", "mean_dow"))
    pair = pair.select(F.lit("user_product").alias("grain"), "user_id", "product_id",
                       "mean_hour", "mean_dow")
    return user.unionByName(pair).unionByName(product)


def purchase_streaks(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Longest and current run of consecutive prior orders holding a product,
    per (user, product), and the product's mean longest run.

    Runs are islands of ``order_number - row_number`` inside a window
    partitioned by (user, product); the product mean is a partial aggregate
    joined back, not a window over the (possibly hot) product.
    """
    plines = prior_lines(orders, lines).select("user_id", "product_id", "order_number")
    w = Window.partitionBy("user_id", "product_id").orderBy("order_number")
    runs = (plines.withColumn("island", F.col("order_number") - F.row_number().over(w))
            .groupBy("user_id", "product_id", "island")
            .agg(F.count(F.lit(1)).cast("int").alias("run"),
                 F.max("order_number").alias("run_end")))
    last = prior_orders(orders).groupBy("user_id").agg(F.max("order_number").alias("last_n"))
    pairs = (runs.join(last, "user_id")
             .groupBy("user_id", "product_id")
             .agg(F.max("run").alias("longest_streak"),
                  F.coalesce(F.max(F.when(F.col("run_end") == F.col("last_n"), F.col("run"))),
                             F.lit(0)).alias("current_streak")))
    per_product = pairs.groupBy("product_id").agg(
        F.avg("longest_streak").alias("product_mean_longest"))
    # The products' means are hashed; their buyers need no sorting.
    return pairs.join(per_product.hint("shuffle_hash"), "product_id").select(
        "user_id", "product_id", "longest_streak", "current_streak", "product_mean_longest")


def recent_purchase_count(orders: DataFrame, lines: DataFrame, n: int = 4) -> DataFrame:
    """Per (user, product): purchases within the user's last ``n`` prior orders."""
    plines = prior_lines(orders, lines).join(user_prior_counts(orders), "user_id")
    return plines.groupBy("user_id", "product_id").agg(_recent(n))


def _recent(n: int) -> Column:
    return F.count_if(F.col("order_number") > F.col("n_prior") - n).alias("recent")


def target_orders(orders: DataFrame) -> DataFrame:
    """Each user's order to predict (eval_set train or test)."""
    return orders.where(F.col("eval_set").isin(TARGET_SETS))


def reorder_candidates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every product of a user's prior lines for the user's target order, with
    core features and the label (1 if in the target basket, 0 if not, NULL for
    test orders)."""
    ups = user_product_stats(orders, lines)
    targets = target_orders(orders).select("order_id", "user_id", "eval_set")
    truth = (distinct_lines(lines).select("order_id", "product_id")
             .join(targets.select("order_id"), "order_id", "left_semi")
             .withColumn("_in", F.lit(1)))
    cand = targets.join(ups.select("user_id", "product_id", "n", "order_rate", "orders_since_last"),
                        "user_id")
    return (cand.join(truth, ["order_id", "product_id"], "left")
            .select("order_id", "user_id", "eval_set", "product_id", "n", "order_rate",
                    "orders_since_last",
                    F.when(F.col("eval_set") == "test", F.lit(None).cast("int"))
                    .otherwise(F.coalesce(F.col("_in"), F.lit(0))).alias("label")))


def reorder_features(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per reorder candidate with the statistics of its (user, product) pair, product,
    user, aisle and department over prior orders, the target order's own columns and the label.

    The history is read once, into a table with one row per user and product that all statistics share."""
    return _candidate_rows(orders, lines, products, _purchase_history(orders, lines)).drop("recent")


def reorder_model_features(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`reorder_features` with ``recent`` (purchases within the user's last four prior orders) and,
    over the user's prior orders after the first, ``user_no_reorder_rate`` and ``user_new_share`` (those of
    :func:`user_novelty` by order and by item)."""
    history = _purchase_history(orders, lines)
    share = history.groupBy("user_id").agg(F.sum("later_new").alias("_new"), F.sum("later_n").alias("_all"))
    reordered = lines.groupBy("order_id").agg(F.max("reordered").alias("_any"))
    rate = (prior_orders(orders).where(F.col("order_number") > 1).select("order_id", "user_id")
            .join(reordered, "order_id").groupBy("user_id")
            .agg(F.avg((F.col("_any") == 0).cast("double")).alias("user_no_reorder_rate")))
    novelty = share.join(rate, "user_id").select("user_id", "user_no_reorder_rate",
                                                 (F.col("_new") / F.col("_all")).alias("user_new_share"))
    return _candidate_rows(orders, lines, products, history).join(novelty, "user_id", "left")


def _purchase_history(orders: DataFrame, lines: DataFrame) -> DataFrame:
    new = F.count_if((F.col("order_number") > 1) & (F.col("reordered") == 0))
    plines = prior_lines(orders, lines).join(user_prior_counts(orders), "user_id")
    return stored(user_product_agg(plines, F.max("n_prior").alias("n_prior"), new.alias("later_new"), _recent(4)),
                  "purchase_history")


def _candidate_rows(orders: DataFrame, lines: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """Candidates with their features, hash-partitioned by user.

    The history is shuffled twice: to its products, whose statistics and categories it takes along, and
    back to its users, where all that is left is joined or summed in place."""
    def prefixed(stats: DataFrame, key: str, prefix: str) -> DataFrame:
        return stats.select(key, *[F.col(c).alias(prefix + c) for c in stats.columns if c != key])

    def bought_again(n: Column, first: Column) -> Column:
        return (n - first) / n

    levels = ("aisle", "department")
    per_product = prefixed(_product_stats(history), "product_id", "product_")
    known = stored(per_product.join(products.select("product_id", "aisle_id", "department_id"), "product_id", "left"),
                   "product_statistics")
    sold = known
    for level in levels:
        rate = bought_again(F.sum("product_purchases"), F.sum("product_first_buys"))
        known = known.join(sold.groupBy(f"{level}_id").agg(rate.alias(f"{level}_reorder_rate")), f"{level}_id", "left")
    # The products are hashed; their buyers need no sorting.
    rows = (history.select("user_id", "product_id", "recent", *_pair_stats())
            .join(known.hint("shuffle_hash"), "product_id").repartition(_tasks(lines), "user_id"))
    for level in levels:
        own = Window.partitionBy("user_id", f"{level}_id")
        rate = bought_again(F.sum("n").over(own), F.count(F.lit(1)).over(own))
        rows = rows.withColumn(f"user_{level}_reorder_rate", F.when(F.col(f"{level}_id").isNotNull(), rate))

    target = target_orders(orders).select("order_id", "user_id", "eval_set", "order_dow", "order_hour_of_day",
                                          "days_since_prior_order")
    baskets = (_by_order(lines.select("order_id", "product_id")).join(target.select("order_id"), "order_id", "left_semi")
               .groupBy("order_id").agg(F.collect_set("product_id").alias("basket")))
    users = prefixed(_user_stats(orders, history), "user_id", "user_")
    rows = rows.join(target.join(baskets, "order_id", "left").join(users, "user_id"), "user_id")
    label = F.when(F.col("eval_set") != "test",
                   F.coalesce(F.array_contains("basket", F.col("product_id")), F.lit(False)).cast("int"))
    return rows.select("order_id", "product_id", "user_id", "eval_set", "n", "first_order", "last_order", "mean_cart",
                       "order_rate", "orders_since_last", "rate_since_first", *per_product.columns[1:],
                       *users.columns[1:], *[f"{level}_reorder_rate" for level in levels],
                       *[f"user_{level}_reorder_rate" for level in levels], *target.columns[3:],
                       label.alias("label"), "recent")


def join_ids(ids: Column, empty: str = "None") -> Column:
    """Space-joined ids of an array, or ``empty`` when the array is empty."""
    return F.when(F.size(ids) > 0, F.array_join(ids.cast("array<string>"), " ")).otherwise(
        F.lit(empty))


def reorder_baseline(orders: DataFrame, lines: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Rule-based basket per target order: products whose reorder rate
    ``reorders / (N - 1)`` reaches ``threshold``, ascending, or 'None'."""
    up = _with_user_n(user_product_agg(prior_lines(orders, lines)), orders)
    rate = F.when(F.col("n_prior") > 1, F.col("reorders") / (F.col("n_prior") - 1)).otherwise(0.0)
    picked = (up.where(rate >= threshold)
              .groupBy("user_id").agg(F.sort_array(F.collect_list("product_id")).alias("ids")))
    return (target_orders(orders).select("order_id", "user_id")
            .join(picked, "user_id", "left")
            .select("order_id", join_ids(F.coalesce("ids", F.array().cast("array<int>")))
                    .alias("products")))


def order_truth(orders: DataFrame, lines: DataFrame, eval_set: str = "train") -> DataFrame:
    """Per order of ``eval_set``: ascending reordered product ids (``ids``)."""
    heads = orders.where(F.col("eval_set") == eval_set).select("order_id", "user_id")
    re = (_by_order(lines.where(F.col("reordered") == 1).select("order_id", "product_id"))
          .groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("ids")))
    return (heads.join(re, "order_id", "left")
            .withColumn("ids", F.coalesce("ids", F.array().cast("array<int>"))))


def set_f1(truth: Column, predicted: Column) -> Column:
    """F1 of two string sets: 2 |T & P| / (|T| + |P|)."""
    return (2.0 * F.size(F.array_intersect(truth, predicted))
            / (F.size(truth) + F.size(predicted)))


def basket_tokens(products: Column) -> Column:
    """A space-joined basket string as a set of tokens ('None' is a token)."""
    return F.array_distinct(F.split(products, " "))


def basket_f1_evaluation(orders: DataFrame, lines: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Mean per-order F1 of the rule-based baskets on train orders, with
    'None' as an item."""
    truth = order_truth(orders, lines).select("order_id", join_ids(F.col("ids")).alias("truth"))
    pred = reorder_baseline(orders, lines, threshold)
    scored = truth.join(pred, "order_id", "left").select(
        set_f1(basket_tokens(F.col("truth")),
               basket_tokens(F.coalesce(F.col("products"), F.lit("None")))).alias("f1"))
    return scored.agg(F.count(F.lit(1)).alias("n_orders"), F.avg("f1").alias("mean_f1"))


def top_products_per_user(orders: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` most bought prior products (ties by product id)."""
    up = user_product_agg(prior_lines(orders, lines))
    w = Window.partitionBy("user_id").orderBy(F.col("n").desc(), F.col("product_id"))
    return (up.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", "rank", "product_id", "n"))


def hot_product_share(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product: lines, distinct orders and users, and share of all lines.

    Lines are counted per (user, product, order), then per (user, product) and
    then per product, so a product held by a third of all baskets is still
    spread over many tasks and no distinct values are collected.
    """
    joined = _by_user(lines, orders.select("order_id", "user_id"))
    per_product = (joined.groupBy("user_id", "product_id", "order_id").agg(F.count(F.lit(1)).alias("n"))
                   .groupBy("user_id", "product_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("orders"))
                   .groupBy("product_id")
                   .agg(F.sum("n").alias("n_lines"), F.sum("orders").alias("n_orders"),
                        F.count("user_id").alias("n_users")))
    total = per_product.agg(F.sum("n_lines").alias("_all"))
    return (per_product.crossJoin(F.broadcast(total))
            .select("product_id", "n_lines", "n_orders", "n_users",
                    (F.col("n_lines") / F.col("_all")).alias("line_share")))


def no_reorder_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per target order: the user's prior history (totals and means), the
    target order's weekday, hour and day gap, and ``label`` = 1 when the
    target basket holds no reordered product (NULL for test orders)."""
    plines = prior_lines(orders, lines)
    per_order = (plines.groupBy("user_id", "order_id", "order_number")
                 .agg(F.count(F.lit(1)).alias("size"), F.sum("reordered").alias("re")))
    later = F.col("order_number") > 1
    hist = (per_order.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("size").alias("n_items"),
                 F.sum("re").alias("n_reorders"),
                 F.count_if(later & (F.col("re") == 0)).alias("n_no_reorder_orders"),
                 F.avg("size").alias("mean_basket"),
                 F.avg(F.when(later, F.col("re") / F.col("size"))).alias("mean_reorder_share"),
                 F.avg(F.when(later, (F.col("re") == 0).cast("double"))).alias("no_reorder_rate")))
    distinct = plines.groupBy("user_id").agg(F.count_distinct("product_id").alias("n_distinct"))
    habits = (prior_orders(orders).groupBy("user_id")
              .agg(F.sum(F.col("days_since_prior_order").cast("double")).alias("gap_sum"),
                   F.avg(F.col("days_since_prior_order").cast("double")).alias("mean_gap"),
                   F.avg("order_hour_of_day").alias("mean_hour"),
                   F.avg("order_dow").alias("mean_dow")))
    any_re = (distinct_lines(lines).groupBy("order_id")
              .agg(F.max("reordered").alias("_any_re")))
    t = target_orders(orders).select("order_id", "user_id", "eval_set", "order_dow",
                                     "order_hour_of_day", "days_since_prior_order")
    return (t.join(hist, "user_id", "left").join(distinct, "user_id", "left")
            .join(habits, "user_id", "left").join(any_re, "order_id", "left")
            .select("order_id", "user_id", "eval_set", "n_orders", "n_items", "n_reorders",
                    "n_distinct", "n_no_reorder_orders", "order_dow", "order_hour_of_day",
                    F.col("days_since_prior_order").cast("double").alias("days_since_prior_order"),
                    "mean_basket", "mean_reorder_share", "no_reorder_rate", "mean_gap",
                    "mean_hour", "mean_dow",
                    F.when(F.col("eval_set") == "test", F.lit(None).cast("int"))
                    .when(F.coalesce(F.col("_any_re"), F.lit(0)) == 1, 0).otherwise(1)
                    .alias("label")))


def purchase_matrix(orders: DataFrame, lines: DataFrame, user_ids: list[int] | None = None
                    ) -> DataFrame:
    """Order x product grid per user: 0 absent, 1 first buy, 2 later buy.

    Products are indexed from 0 by first appearance (order number, then cart
    position).  The grid pairs a user's orders with the user's products, each
    of which knows the orders that hold it, so the grid itself is never
    shuffled; a user has at most a few hundred orders, so each user's grid is
    bounded.
    """
    heads = orders.where(F.col("eval_set").isin("prior", "train")).select(
        "order_id", "user_id", "order_number")
    if user_ids is not None:
        heads = heads.where(F.col("user_id").isin(user_ids))
    ul = _by_user(lines, heads)
    firsts = (ul.groupBy("user_id", "product_id")
              .agg(F.min(F.struct("order_number", "add_to_cart_order")).alias("f"),
                   F.collect_set("order_number").alias("held_by")))
    w = Window.partitionBy("user_id").orderBy(F.col("f.order_number"), F.col("f.add_to_cart_order"),
                                              F.col("product_id"))
    items = firsts.select("user_id", "product_id", F.col("f.order_number").alias("first_order"), "held_by",
                          (F.row_number().over(w) - 1).cast("int").alias("item_index"))
    user_orders = ul.groupBy("user_id").agg(F.collect_set("order_number").alias("numbers"))
    grid = items.join(user_orders, "user_id").withColumn("order_number", F.explode("numbers"))
    return grid.select(
        "user_id", "order_number", "item_index", "product_id",
        F.when(~F.array_contains("held_by", F.col("order_number")), 0)
        .when(F.col("order_number") == F.col("first_order"), 1).otherwise(2).alias("state"))


def validation_orders(orders: DataFrame, lines: DataFrame, k: int = 10, seed: int = 0
                      ) -> DataFrame:
    """Assign each train order to one of ``k`` folds of sizes differing by at
    most one, deterministically from (seed, order_id), with its true
    reordered set.

    Orders are ranked by a seeded hash of the id (ties by id) with the
    range-partitioned global rank, then dealt round-robin into folds.
    """
    from featureworks.operators.ordering import global_row_number
    truth = order_truth(orders, lines)
    keyed = truth.withColumn("_h", F.xxhash64(F.lit(seed), F.col("order_id")))
    ranked = global_row_number(keyed, None, ["_h", "order_id"])
    return ranked.select("order_id", "user_id",
                         F.pmod(F.col("pos") - 1, F.lit(k)).cast("int").alias("fold"),
                         join_ids(F.col("ids")).alias("truth"))


def promote_last_prior(orders: DataFrame, min_history: int = 5) -> DataFrame:
    """Validation copy of the orders: for users whose target order is a train
    order and who have at least ``min_history`` prior orders, the prior order
    just before the train order is promoted to a training order.

    Returns every order with ``eval_set`` as in the validation copy,
    ``original_eval_set`` and a ``promoted`` flag.
    """
    w = Window.partitionBy("user_id").orderBy("order_number")
    n_prior = F.count_if(F.col("eval_set") == "prior").over(Window.partitionBy("user_id"))
    flagged = (orders
               .withColumn("_next", F.lead("eval_set").over(w))
               .withColumn("_n_prior", n_prior))
    promote = ((F.col("eval_set") == "prior") & (F.col("_next") == "train")
               & (F.col("_n_prior") >= min_history))
    return flagged.select(
        "order_id", "user_id", "order_number",
        F.when(promote, F.lit("train")).otherwise(F.col("eval_set")).alias("eval_set"),
        F.col("eval_set").alias("original_eval_set"),
        promote.alias("promoted"))


def products_bought_together(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with support, confidence both ways and lift.

    Each order's pairs are formed inside the order, whose products one basket bounds, and are
    counted before they are shuffled; no join pairs the orders of a frequent product."""
    baskets = (lines.select("order_id", "product_id").join(orders.select("order_id"), "order_id", "left_semi")
               .groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("ids")))
    later = F.transform("ids", lambda a, i: F.transform(
        F.slice("ids", i + 2, F.size("ids")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    pairs = (baskets.select(F.explode(F.flatten(later)).alias("pair")).groupBy("pair.product_a", "pair.product_b")
             .agg(F.count("*").alias("n_orders")))
    held = baskets.select(F.explode("ids").alias("id")).groupBy("id").agg(F.count("*").alias("n"))
    total = baskets.agg(F.count("*").alias("n_all"))
    a, b, both, n = (F.col(c) for c in ("n_a", "n_b", "n_orders", "n_all"))
    return (pairs.join(held.toDF("product_a", "n_a"), "product_a").join(held.toDF("product_b", "n_b"), "product_b")
            .crossJoin(F.broadcast(total))  # one row: the number of orders
            .select("product_a", "product_b", "n_orders", (both / n).alias("support"),
                    (both / a).alias("confidence_ab"), (both / b).alias("confidence_ba"),
                    (both * n / (a * b)).alias("lift")))
