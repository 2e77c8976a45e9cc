"""Data-quality jobs: copy removal, orphans, unmatched rows, key integrity and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.links import unique_payments
from reelflow.session import job_dir
from reelflow.tables import TABLE_NAMES, column_names, read_table, read_tables

PAYMENT_COLUMNS = ["payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date"]


# --------------------------------------------------------------------------
# payment copies

def dedup_payments(payment: DataFrame) -> DataFrame:
    """One row per ``payment_id`` with its values and ``copies``, the rows it had."""
    values = [F.any_value(c).alias(c) for c in PAYMENT_COLUMNS[1:]]
    return payment.groupBy("payment_id").agg(*values, F.count(F.lit(1)).alias("copies"))


PAYMENT_DEDUP_SQL = """
SELECT payment_id, min(customer_id) AS customer_id, min(staff_id) AS staff_id,
       min(rental_id) AS rental_id, min(amount) AS amount, min(payment_date) AS payment_date,
       count(*) AS copies
FROM payment GROUP BY payment_id
"""


def write_payment_dedup(payment: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated payments as a Parquet table at ``path`` (replacing it); read it back."""
    deduped = dedup_payments(payment)
    deduped.write.mode("overwrite").parquet(path)
    return deduped.sparkSession.read.parquet(path)


def payment_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    target = job_dir(spark, "payment_dedup", root) + "/payment"
    return write_payment_dedup(read_table(spark, root, "payment"), target)


# --------------------------------------------------------------------------
# rows that do not link up

def orphan_payments(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Payments with no rental id ('no_rental_id') or one that matches no rental ('unknown_rental')."""
    cols = ["payment_id", "rental_id", "customer_id", "amount"]
    pays = unique_payments(payment).select(*cols)
    no_id = pays.where(F.col("rental_id").isNull()).withColumn("reason", F.lit("no_rental_id"))
    known = rental.select("rental_id").distinct()
    unknown = (
        pays.where(F.col("rental_id").isNotNull())
        .join(known, "rental_id", "left_anti")
        .select(*cols)
        .withColumn("reason", F.lit("unknown_rental"))
    )
    return no_id.unionByName(unknown)


ORPHAN_PAYMENTS_SQL = """
SELECT DISTINCT p.payment_id, p.rental_id, p.customer_id, p.amount,
       CASE WHEN p.rental_id IS NULL THEN 'no_rental_id' ELSE 'unknown_rental' END AS reason
FROM payment p
WHERE p.rental_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
"""


def orphan_payments_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "payment", "rental")
    return orphan_payments(t["payment"], t["rental"])


def unpaid_rentals(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Rentals whose id appears on no payment (any amount counts as paid)."""
    paid = payment.where(F.col("rental_id").isNotNull()).select("rental_id").distinct()
    return (
        rental.join(paid, "rental_id", "left_anti")
        .select("rental_id", "customer_id", "rental_date", "return_date")
    )


UNPAID_RENTALS_SQL = """
SELECT r.rental_id, r.customer_id, r.rental_date, r.return_date FROM rental r
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
"""


def unpaid_rentals_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "rental", "payment")
    return unpaid_rentals(t["rental"], t["payment"])


def renters_without_rentals(renter: DataFrame, rental: DataFrame) -> DataFrame:
    """Renters whose id appears on no rental."""
    renting = rental.select("customer_id").distinct()
    return (
        renter.join(renting, "customer_id", "left_anti")
        .select("customer_id", "first_name", "last_name", "active", "create_date")
    )


RENTERS_WITHOUT_RENTALS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, c.active, c.create_date FROM renter c
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.customer_id = c.customer_id)
"""


def renters_without_rentals_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "renter", "rental")
    return renters_without_rentals(t["renter"], t["rental"])


# --------------------------------------------------------------------------
# foreign keys

# The foreign-key links of the rental model: (child, column, parent, column).
FOREIGN_KEYS = [
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("renter", "address_id", "address", "address_id"),
    ("address", "city_id", "city", "city_id"),
]


def link_name(child: str, ccol: str, parent: str, pcol: str) -> str:
    return f"{child}.{ccol}->{parent}.{pcol}"


def key_integrity(tables: dict[str, DataFrame], child: str, ccol: str, parent: str,
                  pcol: str) -> DataFrame:
    """One row for a link: child rows, rows with a NULL key, rows whose key has no parent.

    Child keys are counted per distinct value first, so the check against the
    parent joins one row per key value, however often the key repeats.
    """
    per_key = tables[child].groupBy(F.col(ccol).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    parents = tables[parent].select(F.col(pcol).alias("k")).distinct().withColumn("found", F.lit(True))
    joined = per_key.join(parents, "k", "left")
    return joined.agg(
        F.sum("n").cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull() & F.col("found").isNull(), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("orphan_keys"),
    ).select(F.lit(link_name(child, ccol, parent, pcol)).alias("link"), "child_rows", "null_keys", "orphan_keys")


def referential_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every foreign-key link of the rental model, one row each."""
    parts = [key_integrity(tables, *fk) for fk in FOREIGN_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{link_name(c, cc, p, pc)}' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE x.{cc} IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.{cc} IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})) AS orphan_keys
FROM {c} x"""
    for c, cc, p, pc in FOREIGN_KEYS
)


def referential_integrity_report_job(spark: SparkSession, root: str) -> DataFrame:
    names = sorted({fk[0] for fk in FOREIGN_KEYS} | {fk[2] for fk in FOREIGN_KEYS})
    return referential_integrity_report(read_tables(spark, root, *names))


# --------------------------------------------------------------------------
# column profiles

def table_profile(df: DataFrame, table_name: str, approx_rsd: float | None = None) -> DataFrame:
    """Per column of one table: rows, NULLs, distinct non-NULL values and repeated rows.

    One scan computes every count; exact distinct counts (including distinct
    whole rows, compared as a struct so NULL fields count) are planned by
    Spark as a single expand-and-aggregate, which shuffles each column's
    distinct values once. With ``approx_rsd`` the distinct counts are
    HyperLogLog estimates of that relative error instead: mergeable sketches,
    no shuffle of values, for tables too large to profile exactly.
    """
    cols = df.columns

    def distinct(col):
        return F.count_distinct(col) if approx_rsd is None else F.approx_count_distinct(col, approx_rsd)

    aggs = [F.count(F.lit(1)).alias("_rows"), distinct(F.struct(*cols)).alias("_distinct_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        aggs.append(distinct(F.col(c)).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    stacked = ", ".join(f"'{c}', _nn{i}, _d{i}" for i, c in enumerate(cols))
    long = wide.selectExpr("_rows", "_distinct_rows",
                           f"stack({len(cols)}, {stacked}) AS (column_name, non_null, distinct_values)")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("_rows").alias("row_count"),
        (F.col("_rows") - F.col("non_null")).alias("nulls"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        (F.col("_rows") - F.col("_distinct_rows")).alias("repeated_rows"),
    )


def table_quality_report(tables: dict[str, DataFrame], approx_rsd: float | None = None) -> DataFrame:
    """Column profiles of every given table, one row per (table, column); exact unless ``approx_rsd``."""
    parts = [table_profile(df, name, approx_rsd) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _profile_sql(table: str) -> str:
    cols = column_names(table)
    return "\nUNION ALL\n".join(
        f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count,
       count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows
FROM {table}"""
        for c in cols
    )


TABLE_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in TABLE_NAMES)


def table_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return table_quality_report(read_tables(spark, root, *TABLE_NAMES))
