"""Account and payment jobs over tables copied from a source database.

Payments arrive as a change history: one row per status change, so a payment id
repeats. Its latest row has the greatest ``updated_at``, then the greatest status
in text order; exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators.latest import latest_per_key
from keyfold.operators.neighbours import with_neighbour
from keyfold.operators.schema import conform, drop_null_fields
from keyfold.operators.sharding import md5_shard
from keyfold.sources.tables import read_table

PAYMENT_COLUMNS = ["payment_id", "account_id", "amount", "currency", "status", "fee", "note", "updated_at"]

# The declared column list that accounts are conformed to.
DECLARED_ACCOUNT_COLUMNS = [
    ("account_id", "bigint"),
    ("account_name", "string"),
    ("balance", "double"),
    ("created_at", "timestamp_ntz"),
    ("is_active", "boolean"),
    ("region", "string"),
]


# Jobs of this module that take (spark, tables_dir).
JOBS = [
    "payments_latest_state",
    "payments_by_account",
    "payments_status_history",
    "payment_status_durations",
    "account_monthly_statement",
    "account_hash_shard",
    "account_shard_sizes",
    "conform_to_declared_schema",
    "drop_empty_columns",
]


def latest_payments(payments: DataFrame) -> DataFrame:
    """Latest row of every payment plus ``versions``, its number of distinct rows.

    Exact repeats are removed by an aggregate over every column, and the latest row
    is a ``max`` over a struct per payment; both reduce rows inside each task before
    their shuffle, so even a payment id holding a large share of all rows reaches
    any single task pre-aggregated. (Partitioning once by payment id would save a
    shuffle but send such a payment's raw rows to one task.)
    """
    distinct = payments.select(*PAYMENT_COLUMNS).distinct()
    rest = [c for c in PAYMENT_COLUMNS if c not in ("payment_id", "updated_at", "status")]
    latest = latest_per_key(
        distinct,
        ["payment_id"],
        ["updated_at", "status"],
        ["updated_at", "status", *rest],
        [F.count(F.lit(1)).alias("versions")],
    )
    return latest.select(*PAYMENT_COLUMNS, "versions")


def payments_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of every payment from its change history."""
    return latest_payments(read_table(spark, tables_dir, "src_payments"))


def payments_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status change of every payment in order, one row each, to audit late rows.

    A row is a change if its status differs from the one before it by ``updated_at``, then by
    status. Repeated rows are dropped before the payments are put in order.
    """
    changes = status_changes(read_table(spark, tables_dir, "src_payments"))
    in_order = Window.partitionBy("payment_id", "month").orderBy("changed_at", "status")
    earlier = Window.partitionBy("payment_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = changes.groupBy("payment_id", "month").agg(F.count(F.lit(1)).alias("n"))
    months = months.select("payment_id", "month", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = changes.withColumn("number", F.row_number().over(in_order)).join(months, ["payment_id", "month"])
    return numbered.select(
        "payment_id", (F.col("number") + F.col("before")).alias("change_no"), "status", "previous_status", "changed_at"
    )


def status_changes(steps: DataFrame) -> DataFrame:
    """``payment_id, month, status, previous_status, changed_at`` of every status change.

    ``steps`` holds ``payment_id, updated_at, status`` in any order and number. A payment is put in order
    month by month, so one that holds a large share of all rows isn't a single task.
    """
    distinct = steps.select("payment_id", "updated_at", "status", F.trunc("updated_at", "month").alias("month")).distinct()
    before = with_neighbour(distinct, "payment_id", "month", ["updated_at", "status"], "status", "previous_status")
    changes = before.where(~F.col("status").eqNullSafe(F.col("previous_status")))
    return changes.select("payment_id", "month", "status", "previous_status", F.col("updated_at").alias("changed_at"))


def microseconds(length: Column) -> Column:
    """The length of an interval between two times."""
    days, hours, minutes, seconds = (F.extract(F.lit(p), length) for p in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return ((days.cast("bigint") * 24 + hours) * 60 + minutes) * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def status_durations(steps: DataFrame) -> DataFrame:
    """Per payment and status that it changed to: ``entries``, ``micros`` spent in it and whether it ``is_current``.

    A stay lasts from its change to the next one; the last stay is open and adds no time yet.
    """
    changes = status_changes(steps)
    stays = with_neighbour(changes, "payment_id", "month", ["changed_at", "status"], "changed_at", "ended_at", after=True)
    return stays.groupBy("payment_id", "status").agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum(microseconds(F.col("ended_at") - F.col("changed_at"))), F.lit(0)).cast("bigint").alias("micros"),
        F.max(F.col("ended_at").isNull()).alias("is_current"),
    )


def payment_status_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each payment was in each status, and for how long."""
    return status_durations(read_table(spark, tables_dir, "src_payments"))


def account_monthly_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, currency and month: opening balance of settled payments, what was settled and reversed, and closing.

    A payment counts with its latest account, currency and amount, in the month in which it became
    settled or stopped being so. Months without such a change have no row.
    """
    payments = read_table(spark, tables_dir, "src_payments")
    came, went = F.col("status") == "settled", F.col("previous_status") == "settled"
    moves = status_changes(payments).where(came | went).groupBy("payment_id", "month").agg(
        F.count(F.when(came, 1)).alias("came"), F.count(F.when(went, 1)).alias("went")
    )
    latest = latest_payments(payments).select("payment_id", "account_id", "currency", "amount")
    sums = [F.sum(F.col("amount") * F.col(c)).cast("decimal(28,2)").alias(name) for c, name in (("came", "settled"), ("went", "reversed"))]
    months = moves.join(latest, "payment_id").groupBy("account_id", "currency", "month").agg(*sums)
    so_far = Window.partitionBy("account_id", "currency").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("settled") - F.col("reversed")
    closing = F.sum(change).over(so_far)
    return months.select(
        "account_id", "currency", "month", (closing - change).cast("decimal(28,2)").alias("opening"), "settled", "reversed",
        closing.cast("decimal(28,2)").alias("closing"),
    )


def payments_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account in the payments: name, number of payments, and the amount now settled.

    Both figures are aggregated to one row per account before the name lookup, so
    an account holding a large share of payments reaches the join as a single row;
    the accounts side is joined by key, and Spark broadcasts it only when its
    measured size is under the broadcast threshold.
    """
    payments = read_table(spark, tables_dir, "src_payments")
    counts = payments.select("account_id", "payment_id").distinct().groupBy("account_id").agg(
        F.count(F.lit(1)).alias("payments")
    )
    settled = (
        latest_payments(payments)
        .where(F.col("status") == "settled")
        .groupBy("account_id")
        .agg(F.sum("amount").alias("settled"))
    )
    accounts = read_table(spark, tables_dir, "src_accounts").select("account_id", "account_name")
    joined = counts.join(settled, "account_id", "left").join(accounts, "account_id", "left")
    return joined.select(
        "account_id",
        "account_name",
        "payments",
        F.coalesce(F.col("settled"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("settled_amount"),
    )


def account_hash_shard(spark: SparkSession, tables_dir: str, n: int = 7) -> DataFrame:
    """Shard of every account by the MD5 of its name as stored, modulo ``n``."""
    accounts = read_table(spark, tables_dir, "src_accounts")
    return accounts.select("account_id", md5_shard("account_name", n).alias("shard"))


def account_shard_sizes(spark: SparkSession, tables_dir: str, n: int = 7) -> DataFrame:
    """Number of accounts in each of the ``n`` shards, empty shards included."""
    sizes = account_hash_shard(spark, tables_dir, n).groupBy("shard").agg(F.count(F.lit(1)).alias("accounts"))
    shards = spark.range(n).select(F.col("id").cast("int").alias("shard"))
    return shards.join(F.broadcast(sizes), "shard", "left").select(
        "shard", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts")
    )


def conform_to_declared_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts conformed to the declared column list; a missing column is a typed NULL."""
    return conform(read_table(spark, tables_dir, "src_accounts"), DECLARED_ACCOUNT_COLUMNS)


def drop_empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts without the columns and struct fields that never hold a value."""
    return drop_null_fields(read_table(spark, tables_dir, "src_accounts"))


# Reference SQL (DuckDB) for the account and payment jobs.
LATEST_PAYMENTS_SQL = """
SELECT payment_id, account_id, amount, currency, status, fee, note, updated_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC, status DESC,
         account_id DESC, amount DESC, currency DESC, fee DESC NULLS LAST, note DESC NULLS LAST) AS _rn,
         count(*) OVER (PARTITION BY payment_id) AS versions
  FROM (SELECT DISTINCT payment_id, account_id, amount, currency, status, fee, note, updated_at FROM src_payments))
WHERE _rn = 1
"""

PAYMENTS_LATEST_STATE_SQL = LATEST_PAYMENTS_SQL

PAYMENTS_BY_ACCOUNT_SQL = f"""
SELECT p.account_id, a.account_name, p.payments,
       CAST(coalesce(s.settled, 0) AS DECIMAL(28,2)) AS settled_amount
FROM (SELECT account_id, count(DISTINCT payment_id) AS payments FROM src_payments GROUP BY account_id) p
LEFT JOIN (SELECT account_id, sum(amount) AS settled FROM ({LATEST_PAYMENTS_SQL}) WHERE status = 'settled'
           GROUP BY account_id) s USING (account_id)
LEFT JOIN src_accounts a USING (account_id)
"""

ACCOUNT_HASH_SHARD_SQL = """
SELECT account_id, CAST(((CAST('0x' || substr(md5(account_name), 1, 16) AS UBIGINT) % 7) * 2
       + CAST('0x' || substr(md5(account_name), 17, 16) AS UBIGINT) % 7) % 7 AS INTEGER) AS shard
FROM src_accounts
"""

ACCOUNT_SHARD_SIZES_SQL = f"""
SELECT CAST(s AS INTEGER) AS shard, count(h.account_id) AS accounts
FROM range(7) r(s) LEFT JOIN ({ACCOUNT_HASH_SHARD_SQL}) h ON h.shard = r.s GROUP BY s
"""

CONFORM_TO_DECLARED_SCHEMA_SQL = """
SELECT account_id, account_name, CAST(balance AS DOUBLE) AS balance, created_at, is_active,
       CAST(NULL AS VARCHAR) AS region FROM src_accounts
"""

DROP_EMPTY_COLUMNS_SQL = """
SELECT account_id, account_name, email, tier, balance, created_at, is_active, tags, address FROM src_accounts
"""

PAYMENTS_STATUS_HISTORY_SQL = """
WITH steps AS (SELECT DISTINCT payment_id, updated_at, status FROM src_payments),
     before AS (SELECT *, lag(status) OVER (PARTITION BY payment_id ORDER BY updated_at, status) AS previous_status FROM steps)
SELECT payment_id, row_number() OVER (PARTITION BY payment_id ORDER BY updated_at, status) AS change_no, status,
       previous_status, updated_at AS changed_at
FROM before WHERE status IS DISTINCT FROM previous_status
"""

PAYMENT_STATUS_DURATIONS_SQL = f"""
WITH stays AS (SELECT *, lead(changed_at) OVER (PARTITION BY payment_id ORDER BY change_no) AS ended_at
               FROM ({PAYMENTS_STATUS_HISTORY_SQL}))
SELECT payment_id, status, count(*) AS entries, CAST(coalesce(sum(date_diff('microsecond', changed_at, ended_at)), 0) AS BIGINT) AS micros,
       bool_or(ended_at IS NULL) AS is_current
FROM stays GROUP BY payment_id, status
"""

ACCOUNT_MONTHLY_STATEMENT_SQL = f"""
WITH moves AS (SELECT h.*, p.account_id, p.currency, p.amount, CAST(date_trunc('month', changed_at) AS DATE) AS month
               FROM ({PAYMENTS_STATUS_HISTORY_SQL}) h JOIN ({LATEST_PAYMENTS_SQL}) p USING (payment_id)),
     months AS (SELECT account_id, currency, month, coalesce(sum(amount) FILTER (h.status = 'settled'), 0) AS settled,
                       coalesce(sum(amount) FILTER (h.previous_status = 'settled'), 0) AS reversed
                FROM moves h WHERE h.status = 'settled' OR h.previous_status = 'settled' GROUP BY ALL),
     summed AS (SELECT *, sum(settled - reversed) OVER (PARTITION BY account_id, currency ORDER BY month) AS closing FROM months)
SELECT account_id, currency, month, closing - settled + reversed AS opening, settled, reversed, closing FROM summed
"""
